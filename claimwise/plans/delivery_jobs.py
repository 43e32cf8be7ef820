"""Stored marts that grow by deliveries instead of being rebuilt.

Each shard is read once and its lines are stored. Lines that carry money never
change afterwards; denied lines without money, a small part, are stored apart,
since a new delivery moves the medians they are priced by. A delivery then
writes only what it touches: its own lines, the denied lines, and the weeks,
months and claims that have new or repriced lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ClaimsConfig
from ..functions.columns import monday_of
from ..operators import baseline as bl
from ..operators import claims as cl
from ..operators import deliveries as dv
from ..operators import fact as fa
from ..operators import lines as ln
from ..operators import pareto as pa
from ..operators import weekly as wk
from ..session import cut_lineage, files_state, new_run_dir, spread_scan
from ..sources.catalogue import Catalogue
from ..sources.readers import ClaimsInputs, read_claim_shard
from ..sources.sinks import write_table

MART_KEYS = {"weekly_kpis": ["week_start"], "denial_pareto": pa.PARETO_KEY, "claim_workqueue": cl.CLAIM_KEY}


class GrowingMarts:
    """Line fact, weekly KPIs, Pareto and claim work queue over the shards delivered so far.

    The catalogue serves as the ledger: marts are recorded under the list of shards in them, so
    a delivery that was applied before is found and not added again.
    """

    def __init__(self, spark: SparkSession, inputs: ClaimsInputs, cfg: ClaimsConfig = ClaimsConfig()):
        self.spark, self.inputs, self.cfg = spark, inputs, cfg
        self.known = Catalogue(spark)
        self.codes = inputs.codes(spark)
        self.codes_state = files_state(spark, inputs.path("processing_codes"))

    def _shard(self, table: str) -> tuple:
        path = self.inputs.path(table)
        return (path, files_state(self.spark, path), self.codes_state, repr(self.cfg))

    def staged(self, table: str) -> dict:
        """Lines of one shard, read from raw once: the fact without proxies, and how many lines have each price."""
        shard = self._shard(table)
        if entry := self.known.find("staged", shard):
            return entry
        folder = new_run_dir(self.spark, "staged")
        raw = spread_scan(read_claim_shard(self.spark, self.inputs.path(table), self.inputs.fmt))
        unpriced = bl.baseline_from_counts(bl.price_counts(ln.enriched_claim_lines(raw)).limit(0), self.cfg)
        lines = fa.line_fact(ln.enriched_claim_lines(raw), self.codes, unpriced, self.cfg, baseline_rows=0)
        lines = lines.withColumn("unpriced", F.col("eligible_for_denial_proxy").cast("int"))
        lines = write_table(lines, f"{folder}/lines", partition_by=["unpriced", "svc_month"])
        write_table(bl.price_counts(lines), f"{folder}/prices")
        latest = lines.agg(F.max("svc_dt")).first()[0]
        entry = {"lines": f"{folder}/lines", "prices": f"{folder}/prices", "latest": latest and latest.isoformat()}
        return self.known.record(entry, "staged", shard)

    def as_of(self, tables: list[str]) -> dt.date:
        """The day after the latest service date of the shards."""
        dates = [entry["latest"] for entry in map(self.staged, tables) if entry["latest"]]
        if not dates:
            raise ValueError("the claim feed has no dated service line")
        return dt.date.fromisoformat(max(dates)) + dt.timedelta(days=1)

    def marts(self, tables: list[str], as_of: dt.date) -> dict:
        """Stored marts over ``tables``; built from the marts over all but the last one where these are missing."""
        shards = tuple(map(self._shard, tables))
        if entry := self.known.find("marts", shards, as_of):
            return entry
        before = self.marts(tables[:-1], as_of) if len(tables) > 1 else None
        return self.known.record(self._add(before, self.staged(tables[-1]), as_of), "marts", shards, as_of)

    def fact(self, entry: dict) -> DataFrame:
        """The whole line fact."""
        settled = self.known.table(entry["settled"][0]).limit(0)
        for path in entry["settled"]:
            settled = settled.unionByName(self.known.table(path).where("unpriced = 0"))
        return settled.select(*fa.FACT_COLUMNS).unionByName(self.known.table(entry["denied"]).select(*fa.FACT_COLUMNS))

    def _add(self, before: dict | None, staged: dict, as_of: dt.date) -> dict:
        folder, table = new_run_dir(self.spark, "marts"), self.known.table
        after = {"settled": [*(before["settled"] if before else []), staged["lines"]], "denied": f"{folder}/denied"}
        prices = bl.add_price_counts(*(table(e["prices"]) for e in (before, staged) if e))
        after["prices"] = f"{folder}/prices"
        baseline = cut_lineage(bl.baseline_from_counts(write_table(prices, after["prices"]), self.cfg))

        new = table(staged["lines"])
        denied = new.where("unpriced = 1").drop("unpriced").withColumn("is_new", F.lit(True))
        if before:
            old = table(before["denied"]).drop("is_restated").withColumn("is_new", F.lit(False))
            denied = old.unionByName(denied.select(*old.columns))
        denied = write_table(dv.reprice(denied, self.codes, baseline, self.cfg), after["denied"], partition_by="svc_month")

        touched = ["desynpuf_id", "clm_id", "svc_dt", "svc_month"]
        touched = new.where("unpriced = 0").select(*touched).union(denied.where("is_restated").select(*touched))
        fact = self.fact(after)
        parts = self._marts(fact, as_of) if before is None else self._touched_marts(fact, touched, as_of, folder)
        for mart, part in parts.items():
            after[mart] = f"{folder}/{mart}"
            if before is None:
                write_table(part, after[mart])
                continue
            part, old = write_table(part, f"{folder}/new_{mart}"), table(before[mart])
            write_table(dv.replaced(old, part, MART_KEYS[mart]), after[mart])
            after[f"changes_{mart}"] = dv.changes(old, part, MART_KEYS[mart], mart).first().asDict()
        return after

    def _marts(self, fact: DataFrame, as_of: dt.date, weekly: DataFrame | None = None, monthly: DataFrame | None = None) -> dict:
        weekly = fact if weekly is None else weekly
        kpis = wk.weekly_exec_kpis(weekly, as_of, self.cfg)
        return {
            "weekly_kpis": kpis.join(wk.weekly_top_drivers(weekly, as_of, self.cfg), "week_start", "left"),
            "denial_pareto": pa.denial_pareto_monthly(fact if monthly is None else monthly),
            "claim_workqueue": cl.claim_workqueue(fact, as_of, self.cfg),
        }

    def _touched_marts(self, fact: DataFrame, touched: DataFrame, as_of: dt.date, folder: str) -> dict:
        """The rows of each mart that have new or repriced lines; weeks and months are bounded by the calendar."""
        days = touched.select(monday_of("svc_dt").alias("week"), "svc_month").distinct().collect()
        weeks, months = {d["week"] for d in days}, {d["svc_month"] for d in days}
        around = months | {w.replace(day=1) for w in weeks} | {(w + dt.timedelta(days=6)).replace(day=1) for w in weeks}
        in_weeks = fact.where(F.col("svc_month").isin(*around) & monday_of("svc_dt").isin(*weeks))
        claims = write_table(touched.select(*cl.CLAIM_KEY).distinct(), f"{folder}/touched_claims")
        of_claims = fact.join(claims, cl.CLAIM_KEY, "left_semi")
        return self._marts(of_claims, as_of, in_weeks, fact.where(F.col("svc_month").isin(*months)))


def apply_delivery(
    spark: SparkSession,
    inputs: ClaimsInputs,
    stored: list[str],
    delivery: str,
    as_of: dt.date | None = None,
    cfg: ClaimsConfig = ClaimsConfig(),
) -> DataFrame:
    """Add the claims of table ``delivery`` to the marts over the ``stored`` ones; one row per mart on what it restated.

    The session views ``line_fact``, ``weekly_kpis``, ``denial_pareto`` and ``claim_workqueue`` then show the new state.
    """
    marts = GrowingMarts(spark, inputs, cfg)
    tables = [*stored, delivery]
    entry = marts.marts(tables, as_of or marts.as_of(tables))
    marts.fact(entry).createOrReplaceTempView("line_fact")
    for mart in MART_KEYS:
        marts.known.table(entry[mart]).createOrReplaceTempView(mart)
    counts = ["rows_before", "rows_after", "rows_added", "rows_changed", "rows_unchanged"]
    rows = [(mart, *(entry[f"changes_{mart}"][c] for c in counts)) for mart in MART_KEYS]
    return spark.createDataFrame(rows, "mart string, " + ", ".join(f"{c} bigint" for c in counts))


def apply_claims_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the second claim shard to the marts over the first."""
    return apply_delivery(spark, ClaimsInputs(data_dir), ["carrier_claims_a"], "carrier_claims_b")
