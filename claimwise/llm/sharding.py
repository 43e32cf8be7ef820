"""Documents dealt into shards that are balanced in bytes, tokens and rows at once.

Equal texts form a group and stay in one shard, unless the group alone is
larger than a shard. Groups are placed by vector bin packing: largest first,
each where the dot product of its size with the shard's residual capacity is
highest. Groups too small to matter alone are packed in bundles, so the number
of things to place depends on the number of shards and not on the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

#: Bundles of small groups per shard; larger groups are placed by themselves.
BUNDLES = 64
#: Rows numbered in one task.
NUMBERED = 1_000_000
SIZES = ("size", "tokens", "rows")


def pack(items: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item (rows of sizes in several dimensions), balancing every dimension.

    An item goes to the bin with the highest dot product among those whose
    capacity in the first dimension it fits in; if it fits in none, to the one
    with the most of that left. Ties go to the lowest bin.
    """
    share = items / np.maximum(items.sum(axis=0), 1)
    left = np.full((bins, items.shape[1]), 1 / bins)
    where = np.zeros(len(items), dtype=int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = left[:, 0] >= share[i, 0]
        score = np.where(fits, left @ share[i], -np.inf) if fits.any() else left[:, 0]
        where[i] = score.argmax()
        left[where[i]] -= share[i]
    return where


def group_of(text: str = "text") -> Column:
    """Key of the group of documents with the same text (null counts as empty)."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, group, size, tokens, rows, text_crc32)``: size is the text's UTF-8 bytes plus 16 for the record."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        group_of().alias("group"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


class Placement:
    """Where the groups of a stored table of measured documents go."""

    def __init__(self, docs: DataFrame, shards: int):
        spark, self.shards = docs.sparkSession, shards
        total = docs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()
        self.rows = total.rows
        share = F.greatest(*[F.col(c) / max(total[c], 1) for c in SIZES], F.lit(0.0))
        groups = docs.groupBy("group").agg(*[F.sum(c).alias(c) for c in SIZES]).withColumn("share", share)
        pieces = F.when(F.col("share") * shards > 1, F.ceil(2 * shards * F.col("share"))).otherwise(1)
        # at most one group in (shards * BUNDLES) parts of each of the three totals: small by definition
        large = groups.where(F.col("share") * shards * BUNDLES >= 1)
        self.large = stored(large.select(F.col("group").alias("__group"), pieces.alias("__pieces")), "large-groups")
        units = self._with_unit(docs, F.col("group")).groupBy("__unit").agg(*[F.sum(c).alias(c) for c in SIZES])
        units = units.orderBy("__unit").collect()
        where = pack(np.array([[u[c] for c in SIZES] for u in units], dtype=float).reshape(-1, len(SIZES)), shards)
        rows = [(u["__unit"], int(s)) for u, s in zip(units, where)]
        self.placed = spark.createDataFrame(rows, "__unit bigint, __shard int")

    def _with_unit(self, docs: DataFrame, group: Column) -> DataFrame:
        """Add the unit that a row is placed with: a bundle, a large group, or a piece of one."""
        joined = docs.join(F.broadcast(self.large), group == F.col("__group"), "left")
        piece = F.pmod(F.xxhash64("doc_id"), "__pieces")
        bundle = F.pmod(group, F.lit(self.shards * BUNDLES))
        unit = F.when(F.col("__group").isNull(), bundle).otherwise(F.xxhash64("__group", piece))
        return joined.withColumn("__unit", unit).drop("__group", "__pieces")

    def assign(self, docs: DataFrame, group: Column) -> DataFrame:
        """Add the column ``shard`` without moving a row; an existing one is replaced."""
        joined = self._with_unit(docs, group).join(F.broadcast(self.placed), "__unit", "left")
        return joined.withColumn("shard", F.col("__shard")).drop("__unit", "__shard")

    def number(self, assigned: DataFrame) -> DataFrame:
        """Add ``slot``, gapless from 0 in each shard, with no task that holds a whole shard."""
        parts = 1 + self.rows // (self.shards * NUMBERED)
        part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))
        rows = stored(assigned.withColumn("__part", part), "assigned")
        before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy("shard", "__part").agg(F.count("*").alias("n"))
        starts = counts.select("shard", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
        within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("doc_id", "text_crc32"))
        numbered = rows.withColumn("__n", within).join(starts, ["shard", "__part"])
        return numbered.withColumn("slot", F.col("__start") + F.col("__n") - 1).drop("__part", "__start", "__n")


def shard_table(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of every row, with its size and the checksum of its text.

    Rows that repeat an id and a text are each placed; null texts have size 16.
    """
    rows = stored(measured(docs), "measured")
    placement = Placement(rows, shards)
    numbered = placement.number(placement.assign(rows, F.col("group")))
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def with_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with all their columns, whatever they are called, and a column ``shard`` in place of any they had.

    Rows with equal texts share a shard unless they are more than fit in one; null texts count as empty.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")
    placed = Placement(stored(measured(docs), "measured"), shards).assign(packed, group_of())
    return placed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() != "shard"], "shard")
