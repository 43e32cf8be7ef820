"""Queue-volume jobs: one rollup of the raw intake, then every diagnostic and the decision."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import VolumeConfig
from ..operators import volume as vo
from ..session import cut_lineage, files_state, new_run_dir
from ..sources.readers import ClaimsInputs
from ..sources.sinks import export_csv


class VolumeRun:
    """The raw intake is scanned once into a checkpointed day x segment rollup."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: VolumeConfig = VolumeConfig(), fmt: str = "parquet"):
        self.spark = spark
        self.inputs = ClaimsInputs(data_dir, fmt)
        self.cfg = cfg

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.volume(self.spark)

    @cached_property
    def daily(self) -> DataFrame:
        return cut_lineage(vo.volume_daily_rollup(self.raw))

    @cached_property
    def diag(self) -> dict:
        return vo.diagnose(self.daily, self.cfg, materialize=cut_lineage)


_RUNS: dict = {}


def volume_run(spark: SparkSession, data_dir: str) -> VolumeRun:
    """The run for this session and folder; a new one starts when any file has changed."""
    key, state = (spark.sparkContext.applicationId, data_dir.rstrip("/")), files_state(spark, data_dir)
    if key not in _RUNS or _RUNS[key][0] != state:
        _RUNS[key] = (state, VolumeRun(spark, data_dir))
    return _RUNS[key][1]


def volume_daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).daily.select("date", "segment", "week_start", "dow", "volume", "invalid_volume")


def volume_week_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = volume_run(spark, data_dir).diag["roles"]
    vo.require_roles(roles)
    return roles


def volume_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["shift"]


def volume_validity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["validity"]


def weekday_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["band"]


def weekday_ramp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vo.weekday_ramp(volume_run(spark, data_dir).diag["band"])


def segment_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["deltas"]


def segment_contributors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vo.segment_contributors(volume_run(spark, data_dir).diag["deltas"])


def segment_mix_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vo.segment_mix_shift(volume_run(spark, data_dir).diag["deltas"])


def baseline_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["sensitivity"]


def volume_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_run(spark, data_dir).diag["decision"].select(
        "status", "decision", "cond_change", "cond_agree", "cond_days", "cond_top3"
    )


def backlog_sizing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = volume_run(spark, data_dir)
    return vo.backlog_sizing(run.diag["shift"], run.cfg)


def invalid_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = volume_run(spark, data_dir)
    return vo.invalid_watchlist(run.daily, run.diag["roles"], run.cfg)


def valid_only_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = volume_run(spark, data_dir)
    return vo.valid_only_impact(run.raw, run.cfg)


def volume_shift_brief_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole weekly volume run: diagnostics exported, one decision record returned."""
    run = volume_run(spark, data_dir)
    d = run.diag
    vo.require_roles(d["roles"])
    out = new_run_dir(spark, "volume")
    export_csv(d["sensitivity"], f"{out}/baseline_sensitivity", ["window_weeks", "method"])
    export_csv(d["deltas"], f"{out}/segment_deltas", [F.col("delta").desc()])
    export_csv(d["band"], f"{out}/weekday_band", ["dow"])
    return d["decision"].select("anchor_week_start", "pct_change", "partial_risk", "history_tier", "status", "decision")
