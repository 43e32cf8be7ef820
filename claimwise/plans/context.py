"""One run of the claims jobs over a data folder.

A run reads the raw shards once, stores their lines and freezes the procedure
baseline. The line fact is written by service month for those who read it; a
mart that is built without it prices the stored lines on the way.
Marts are written to a folder of this run under the shared folder the cluster
names in ``spark.checkpoint.dir``; a rerun writes a new folder, so it
replaces what readers see and never appends.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..operators import baseline as bl
from ..operators import claims as cl
from ..operators import denials as dn
from ..operators import fact as fa
from ..operators import lines as ln
from ..operators import pareto as pa
from ..operators import weekly as wk
from ..session import cut_lineage, files_state, new_run_dir, spread_scan
from ..sources.catalogue import Catalogue
from ..sources.readers import OUTCOME_TEXT_SCHEMA, ClaimsInputs
from ..sources.sinks import write_table

log = logging.getLogger("claimwise")


class ClaimsRun:
    """Inputs, frozen baseline, line fact and marts of one run, each built once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date | None = None,
        cfg: ClaimsConfig = ClaimsConfig(),
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.inputs = ClaimsInputs(data_dir, fmt)
        self.cfg = cfg
        self._as_of = as_of

    # ---- inputs -------------------------------------------------------
    @cached_property
    def wide(self) -> DataFrame:
        """Both raw shards; a feed of a few unsplittable files is spread over the cores."""
        return spread_scan(self.inputs.claims(self.spark))

    @cached_property
    def codes(self) -> DataFrame:
        return self.inputs.codes(self.spark)

    @cached_property
    def lines(self) -> DataFrame:
        return ln.claim_lines(self.wide)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched lines, stored once: medians and the fact both start from these and not from the wide records."""
        return self.table("lines", ln.enrich_lines(self.lines))

    @cached_property
    def as_of(self) -> dt.date:
        """Given as-of date, else the day after the latest service date (read from the code stats)."""
        if self._as_of:
            return self._as_of
        latest = self.code_stats.agg(F.max("latest_svc_dt")).first()[0]
        if latest is None:
            raise ValueError("the claim feed has no dated service line")
        return latest + dt.timedelta(days=1)

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "claims")

    # ---- staging ------------------------------------------------------
    @cached_property
    def code_stats(self) -> DataFrame:
        """Per-code baseline and latest service date in one pass, checkpointed (a frozen copy)."""
        return cut_lineage(bl.code_stats(self.enriched, self.cfg))

    @cached_property
    def baseline(self) -> DataFrame:
        """Procedure baseline over all lines; the fact joins this frozen copy."""
        return bl.baseline_from_stats(self.code_stats)

    @cached_property
    def baseline_rows(self) -> int:
        return self.baseline.count()

    @cached_property
    def fact(self) -> DataFrame:
        """The at-risk line fact, written by service month."""
        df = fa.line_fact(self.enriched, self.codes, self.baseline, self.cfg, self.baseline_rows)
        return write_table(df, f"{self.run_dir}/line_fact", partition_by="svc_month")

    @property
    def fact_rows(self) -> DataFrame:
        """Rows of the line fact: from the stored table if this run has written it, else priced as they are read."""
        if "fact" in self.__dict__:
            return self.fact
        return fa.line_fact(self.enriched, self.codes, self.baseline, self.cfg, self.baseline_rows)

    @cached_property
    def workqueue(self) -> DataFrame:
        claims = cl.claim_workqueue(self.fact_rows, self.as_of, self.cfg, self.enriched.count())
        return write_table(claims, f"{self.run_dir}/claim_workqueue")

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly KPIs of mature lines joined with their top drivers, written as a table."""
        kpis = wk.weekly_exec_kpis(self.fact_rows, self.as_of, self.cfg)
        drivers = wk.weekly_top_drivers(self.fact_rows, self.as_of, self.cfg)
        return write_table(kpis.join(drivers, "week_start", "left"), f"{self.run_dir}/weekly_kpis")

    @cached_property
    def complete(self) -> DataFrame:
        """Weekly KPIs with completeness flags (one row per week), checkpointed once for every reader."""
        return cut_lineage(wk.weekly_kpis_complete(self.weekly, self.cfg))

    @cached_property
    def overview(self) -> DataFrame:
        return wk.exec_overview(self.complete, self.as_of, self.cfg)

    @cached_property
    def pareto(self) -> DataFrame:
        return write_table(pa.denial_pareto_monthly(self.fact), f"{self.run_dir}/denial_pareto")

    # ---- denial reports -------------------------------------------------
    @cached_property
    def scored(self) -> DataFrame:
        """Scored denials of the lookback window (anchor = as-of), written once for all reports."""
        return write_table(dn.scored_denials(self.workqueue, self.as_of, self.cfg), f"{self.run_dir}/scored_denials")

    @cached_property
    def split(self) -> DataFrame:
        """Scored claims of the current and prior week, checkpointed once for every report."""
        return cut_lineage(dn.current_and_prior(self.scored))

    @cached_property
    def current(self) -> DataFrame:
        return dn.current_week(self.split)

    @cached_property
    def outcomes_raw(self) -> DataFrame | None:
        return self.inputs.outcomes(self.spark)

    def require_candidates(self) -> None:
        """Fail the run when no claim carries a denial signal."""
        if dn.denial_candidates(self.workqueue).isEmpty():
            raise ValueError("no denial candidates in the claim work queue")

    def export_dir(self, report: str) -> str:
        return f"{self.run_dir}/exports/{report}"

    def table(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        return write_table(df, f"{self.run_dir}/{name}", partition_by)


    @cached_property
    def outcomes_or_empty(self) -> DataFrame:
        """The outcome records, or an empty table if there is no outcome file."""
        if self.outcomes_raw is None:
            return self.spark.createDataFrame([], OUTCOME_TEXT_SCHEMA)
        return self.outcomes_raw


_RUNS: dict = {}


def claims_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    fmt: str = "parquet",
    cfg: ClaimsConfig = ClaimsConfig(),
    refresh: bool = False,
) -> ClaimsRun:
    """The current run for this session, folder and parameters.

    A new run starts on first use, when any file of the folder has changed
    since, and on ``refresh``; later calls then use that one.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), as_of, fmt, repr(cfg))
    state = files_state(spark, data_dir)
    known = _RUNS.get(key)
    if refresh or known is None or known[0] != state:
        known = _RUNS[key] = (state, ClaimsRun(spark, data_dir, as_of, cfg, fmt))
    return known[1]


def _workqueue_source(run: ClaimsRun, as_of: dt.date | None) -> tuple:
    """What a stored claim work queue depends on."""
    paths = [run.inputs.path(t) for t in ("carrier_claims_a", "carrier_claims_b", "processing_codes")]
    state = [files_state(run.spark, path) for path in paths]
    return ("claim_workqueue", tuple(zip(paths, state)), as_of, run.cfg.min_code_support, run.cfg.prefix_length)


def record_workqueue(run: ClaimsRun, as_of: dt.date | None = None) -> dict:
    """Enter the run's claim work queue into the catalogue, where later sessions find it."""
    source = _workqueue_source(run, as_of)
    run.workqueue  # written on first use
    path = f"{run.run_dir}/claim_workqueue"
    return Catalogue(run.spark).record({"path": path, "as_of": run.as_of.isoformat()}, *source)


def run_from_stored_workqueue(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date | None = None,
    cfg: ClaimsConfig = ClaimsConfig(),
    fmt: str = "parquet",
) -> ClaimsRun:
    """A run that starts from the claim work queue any session stored; built first if there is none or its inputs changed."""
    run = ClaimsRun(spark, data_dir, as_of, cfg, fmt)
    entry = Catalogue(spark).find(*_workqueue_source(run, as_of))
    if entry is None:
        entry = record_workqueue(claims_run(spark, data_dir, as_of, fmt, cfg), as_of)
    run = ClaimsRun(spark, data_dir, dt.date.fromisoformat(entry["as_of"]), cfg, fmt)
    run.workqueue = spark.read.parquet(entry["path"])
    return run
