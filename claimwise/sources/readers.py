"""Readers for the input tables, each under a declared schema.

Schemas are declared, never inferred: inference would turn procedure codes
such as ``05600`` into numbers and lose their leading zeros.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("claimwise")

SLOTS = 13
# Per-slot fields of a wide claim: (column prefix, type, long-form name).
SLOT_FIELDS = [
    ("hcpcs_cd", T.StringType(), "hcpcs_cd"),
    ("line_nch_pmt_amt", T.DoubleType(), "nch_pmt_amt"),
    ("line_bene_ptb_ddctbl_amt", T.DoubleType(), "deductible_amt"),
    ("line_bene_prmry_pyr_pd_amt", T.DoubleType(), "primary_payer_paid_amt"),
    ("line_coinsrnc_amt", T.DoubleType(), "coinsurance_amt"),
    ("line_alowd_chrg_amt", T.DoubleType(), "allowed_amt"),
    ("line_prcsg_ind_cd", T.StringType(), "line_prcsg_ind_cd"),
]
CLAIM_KEY_FIELDS = [
    T.StructField("desynpuf_id", T.StringType()),
    T.StructField("clm_id", T.StringType()),
    T.StructField("clm_from_dt", T.LongType()),
    T.StructField("clm_thru_dt", T.LongType()),
]
RAW_CLAIM_SCHEMA = T.StructType(
    CLAIM_KEY_FIELDS
    + [
        T.StructField(f"{prefix}_{n}", dtype)
        for n in range(1, SLOTS + 1)
        for prefix, dtype, _ in SLOT_FIELDS
    ]
)

PROCESSING_CODE_SCHEMA = T.StructType(
    [
        T.StructField("prcsg_code", T.StringType()),
        T.StructField("prcsg_bucket", T.StringType()),
        T.StructField("denial_group", T.StringType()),
        T.StructField("preventability_bucket", T.StringType()),
        T.StructField("next_best_action", T.StringType()),
        T.StructField("is_denial_rate", T.BooleanType()),
        T.StructField("is_benefits_exhausted", T.BooleanType()),
    ]
)

OUTCOME_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in [
            "claim_id",
            "resolution_status",
            "resolution_type",
            "resolved_date",
            "realized_recovery_amt",
            "notes",
        ]
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("desynpuf_id", T.StringType()),
        T.StructField("bene_file_year", T.IntegerType()),
        T.StructField("bene_birth_dt", T.LongType()),
        T.StructField("bene_death_dt", T.LongType()),
        T.StructField("bene_sex_ident_cd", T.StringType()),
        T.StructField("bene_race_cd", T.StringType()),
        T.StructField("bene_esrd_ind", T.StringType()),
        T.StructField("sp_state_code", T.StringType()),
        T.StructField("bene_county_cd", T.StringType()),
        T.StructField("bene_hi_cvrage_tot_mons", T.IntegerType()),
        T.StructField("bene_smi_cvrage_tot_mons", T.IntegerType()),
    ]
)

QUEUE_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("date", T.DateType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("invalid", T.IntegerType()),
        T.StructField("invalid_volume", T.LongType()),
    ]
)


class MissingColumnsError(ValueError):
    """An input lacks columns the job requires."""


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, required) -> DataFrame:
    """Read ``path`` and project it onto ``schema``; fail if a required column is absent.

    For Parquet the file footers give the columns without reading data. CSV is
    read as text with a header and cast by name, so a bad value becomes NULL.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path)
    elif fmt == "csv":
        found = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    have = {c.lower(): c for c in found.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name.lower() in have:
            src = F.col(f"`{have[f.name.lower()]}`")
            cols.append((src if fmt == "parquet" else src.try_cast(f.dataType)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return found.select(*cols)


def read_claim_shard(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw claim shard: member, claim, two dates and 13 slots of 7 fields (95 columns)."""
    return _read(spark, path, RAW_CLAIM_SCHEMA, fmt, RAW_CLAIM_SCHEMA.fieldNames())


def read_claim_shards(spark: SparkSession, paths, fmt: str = "parquet", with_shard: bool = False) -> DataFrame:
    """Union of all shards with duplicates kept (the feed is not deduplicated)."""
    frames = []
    for label, path in paths:
        df = read_claim_shard(spark, path, fmt)
        frames.append(df.withColumn("shard", F.lit(label)) if with_shard else df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_processing_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, PROCESSING_CODE_SCHEMA, fmt, ["prcsg_code"])


def read_outcome_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Raw outcome records as text. A missing table only warns and gives ``None``."""
    try:
        return _read(spark, path, OUTCOME_TEXT_SCHEMA, fmt, ["claim_id"])
    except MissingColumnsError:
        raise
    except Exception as exc:  # the table itself is absent
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            log.warning("no outcome table at %s: continuing without outcomes", path)
            return None
        raise


def read_members(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, MEMBER_SCHEMA, fmt, ["desynpuf_id", "bene_file_year"])


def read_queue_volume(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, QUEUE_VOLUME_SCHEMA, fmt, ["week_start", "date", "dow", "segment", "volume"])


def read_mart(spark: SparkSession, source: str, fmt: str = "table", schema: T.StructType | None = None) -> DataFrame:
    """A stored mart: a table or view by name, or a Parquet or CSV extract at a path.

    Reports can then run from the tables a refresh wrote, or offline from an
    exported extract. A CSV extract is read as text with a header; with a
    ``schema`` each named column is cast to its type (a bad value becomes
    NULL), otherwise the columns stay text.
    """
    if fmt == "table":
        return spark.table(source)
    if fmt == "parquet":
        return spark.read.parquet(source)
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(source)
        if schema is None:
            return df
        have = {c.lower(): c for c in df.columns}
        cols = [
            df[f"`{have[f.name.lower()]}`"].try_cast(f.dataType).alias(f.name)
            if f.name.lower() in have
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        return df.select(*cols)
    raise ValueError(f"unsupported mart source format {fmt!r}")


@dataclass
class ClaimsInputs:
    """Paths of the claims job's inputs inside one data folder."""

    data_dir: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.data_dir.rstrip('/')}/{table}{suffix}"

    def claims(self, spark: SparkSession, with_shard: bool = False) -> DataFrame:
        return read_claim_shards(
            spark,
            [("A", self.path("carrier_claims_a")), ("B", self.path("carrier_claims_b"))],
            self.fmt,
            with_shard,
        )

    def codes(self, spark: SparkSession) -> DataFrame:
        return read_processing_codes(spark, self.path("processing_codes"), self.fmt)

    def outcomes(self, spark: SparkSession) -> DataFrame | None:
        return read_outcome_text(spark, self.path("recovery_outcomes"), self.fmt)

    def members(self, spark: SparkSession) -> DataFrame:
        return read_members(spark, self.path("beneficiary_summary"), self.fmt)

    def volume(self, spark: SparkSession) -> DataFrame:
        return read_queue_volume(spark, self.path("queue_volume"), self.fmt)
