"""Phrases whose words occur together more often than apart, for each language.

Every task counts the word sequences of its texts in a trie of hash tables and
hands over whole subtrees as sorted runs. Spark deals these by language and
the first two words, so that no frequent word gathers in one task, and merges
their counts. Phrases of three words are counted in a second pass, only where
both phrases of two words in them are frequent enough themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hat_trie import BITS, LONGEST, HatTrie, distinct_windows, words_of
from .store import stored

#: Sequences one task holds before it hands over half of them.
HELD = 1_000_000
#: Characters of short texts, and words, counted together.
PORTION, TOGETHER = 1 << 22, 1 << 20
#: Slots of the filter of frequent phrases, 2**26 bits or 8 MB at any size of the corpus. Phrases that
#: share a slot are counted without need; none is missed.
SLOTS = 1 << 26
BLOCK = 1 << 20
#: A-Z to lower case; marks that end a piece to a byte that UTF-8 never holds.
FOLD = bytes(0xFF if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b"\xff"
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """Numbers of words in the order in which they turn up; 0 ends a piece."""

    def __init__(self) -> None:
        super().__init__({END: 0})
        self.names = [END]
        self.hashed = np.empty(0, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.names)
        self.names.append(word)
        return number

    def hashes(self) -> np.ndarray:
        """Hash of each word by its number."""
        new = self.names[len(self.hashed) :]
        self.hashed = np.append(self.hashed, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)))
        return self.hashed

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def split_words(texts: Iterable[str]) -> list[bytes]:
    """The words of all texts, with ``END`` after every piece."""
    joined = END.join(t.encode("utf-8", "surrogatepass").translate(FOLD) for t in texts)
    return [*joined.replace(END, b" \xff ").split(), END]


def _slots(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Slot of each phrase in the filter, from the hashes of its first, second, ... words."""
    mixed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))
    for hashes in words:
        mixed = (mixed ^ hashes) * MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(SLOTS)).astype(np.int64)


def _often(lang: str, numbers: np.ndarray, words: Words, length: int, known: np.ndarray) -> np.ndarray:
    """Where both this and the next window of ``length`` words may be frequent phrases."""
    hashes = words.hashes()[numbers]
    slots = _slots(lang, [hashes[k : len(hashes) - length + 1 + k] for k in range(length)])
    often = (known[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    return often[:-1] & often[1:]


def _starts(numbers: np.ndarray, length: int) -> np.ndarray:
    """Where windows of ``length`` words begin that lie within a piece."""
    inside = np.append(numbers != 0, np.zeros(length, bool))
    return np.flatnonzero(np.logical_and.reduce([inside[k : k + len(numbers)] for k in range(length)]))


def _run(lang: str, taken: tuple[np.ndarray, np.ndarray], words: Words) -> pa.RecordBatch:
    """Counted sequences as rows, in order: their first two words, the third, and the count."""
    names = pa.array(words.names, pa.binary())
    first, second, third = (names.take(pa.array(column)) for column in words_of(taken[0]))
    prefix = pc.if_else(pc.equal(second, END), first, pc.binary_join_element_wise(first, second, b" "))
    return _rows(lang, prefix, pc.if_else(pc.equal(third, END), b"", third), taken[1])


def _rows(lang: str, prefix, rest, times) -> pa.RecordBatch:
    langs = pa.array([lang]).take(pa.array(np.zeros(len(prefix), np.int64)))
    texts = [pa.array(part, pa.binary()).cast(pa.string()) for part in (prefix, rest)]
    return pa.RecordBatch.from_arrays([langs, *texts, pa.array(times, pa.int64())], ["lang", "prefix", "rest", "n"])


def _by_lang(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[str, list[str]]]:
    """Values of each language, in portions of about ``PORTION`` characters unless one value alone is longer."""
    groups: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, value in zip(batch.column("lang"), batch.column(column)):
            lang, value = lang.as_py(), value.as_py()
            groups.setdefault(lang, []).append(value)
            sizes[lang] = sizes.get(lang, 0) + len(value)
            if sizes[lang] >= PORTION:
                yield lang, groups.pop(lang)
                sizes[lang] = 0
    yield from groups.items()


def _count(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the phrases of one task; the phrase '' stands for all words of a language."""
    words, tries = Words(), {}
    for lang, texts in _by_lang(batches, "text"):
        found = split_words(texts)
        for at in range(0, len(found), TOGETHER):
            if len(words) + TOGETHER + LONGEST > 1 << BITS:
                yield from (_run(name, t.take(), words) for name, t in tries.items())
                words, tries = Words(), {}
            trie = tries.setdefault(lang, HatTrie())
            numbers = words.numbers(found[at : at + TOGETHER + LONGEST - 1])  # the last ones only end what begins before
            if known is None:
                yield _rows(lang, [b""], [b""], [int(np.count_nonzero(numbers[:TOGETHER]))])
            for length in lengths:
                starts = _starts(numbers, length)
                if known is not None:
                    starts = starts[_often(lang, numbers, words, length - 1, known)[starts]]
                trie.add(*distinct_windows(numbers, starts[starts < TOGETHER], length))
        while (held := sum(t.size for t in tries.values())) > HELD:
            name, trie = max(tries.items(), key=lambda t: t[1].size)
            yield _run(name, trie.take(max(0, trie.size - held + HELD // 2)), words)
    yield from (_run(lang, t.take(), words) for lang, t in tries.items())


def _merged(rows: DataFrame, at_least: int, lengths: tuple[int, ...], known: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, n)`` over all documents, for phrases that occur ``at_least`` times, and for all words together."""
    runs = rows.mapInArrow(lambda batches: _count(batches, lengths, known), "lang string, prefix string, rest string, n bigint")
    merged = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("rest") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "rest"))
    merged = merged.select("lang", phrase.alias("phrase"), "n")
    return stored(merged.where((F.col("n") >= at_least) | (F.col("phrase") == "")), "phrases")


def _filter(phrases: DataFrame) -> np.ndarray:
    """Bits of the slots that hold any of the phrases."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _by_lang(batches, "phrase"):
            hashes = [[xxhash.xxh3_64_intdigest(w) for w in p.encode("utf-8", "surrogatepass").split(b" ")] for p in some]
            found = np.unique(_slots(lang, list(np.array(hashes, np.uint64).T)))
            yield pa.RecordBatch.from_arrays([pa.array(found // BLOCK), pa.array(found % BLOCK)], ["block", "bit"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            at, bits = batch.column("block").to_numpy(), batch.column("bit").to_numpy()
            for block in np.unique(at).tolist():
                blocks.setdefault(block, np.zeros(BLOCK, bool))[bits[at == block]] = True
        packed = [np.packbits(b, bitorder="little").tobytes() for b in blocks.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(packed, pa.binary())], ["block", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(slots, "block bigint, bit bigint")
    table = np.zeros((SLOTS // BLOCK, BLOCK // 8), np.uint8)
    for row in found.repartition("block").mapInArrow(fold, "block bigint, bits binary").toLocalIterator():
        table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def frequent_phrases(docs: DataFrame, at_least: int = 10) -> DataFrame:
    """``(lang, phrase, n)`` for every phrase of up to three words that occurs ``at_least`` times in a language.

    The phrase '' has the number of all words. Phrases lie within a piece of
    text between the marks ``.,;:!?`` and line ends; A-Z count as a-z. Null texts are
    empty, null languages are ``und``, and repeated rows count each time.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = _merged(rows, at_least, (1, 2))
    pairs = short.where(F.contains("phrase", F.lit(" ")))
    return short.union(_merged(rows, at_least, (3,), _filter(pairs)))


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, weakest)``: the cut with the lowest score for each of ``phrases (lang, phrase, n)`` of several words."""
    cuts = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.withColumns(
        {
            "left": F.expr("array_join(slice(words, 1, cut), ' ')"),
            "right": F.expr("array_join(slice(words, cut + 1, size(words)), ' ')"),
        }
    ).drop("words")
    for part, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(times)), ["lang", part])
    exact = "cast({} as decimal(14, 0))".format  # the product of two such and a million has at most 38 digits
    score = f"(cast(1000000 as decimal(7, 0)) * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"
    cuts = cuts.withColumn("score", F.expr(score))
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))


def collocations(docs: DataFrame, at_least: int = 10, best: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``best`` phrases of each language of ``docs (lang, text)``: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of two or three words that occurs ``a`` times is cut in two where it holds
    together least: its parts occur ``l`` and ``r`` times, and the score is a million times
    a * a / (l * r), rounded down. It is left out if a longer phrase around it occurs
    at least ``absorbed`` percent as often. Equal scores are ranked by ``a``, then by the bytes of the
    phrase. ``n`` is the number of words of the language. See ``frequent_phrases`` for
    what counts as a phrase; languages without frequent phrases have no rows.
    """
    phrases = frequent_phrases(docs, at_least)
    scored = weakest_cuts(phrases)

    within = "transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))"
    inner = F.explode(F.expr(f"flatten(transform(sequence(2, size(words) - 1), k -> {within}))"))
    longer = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 2").select("lang", inner.alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * absorbed)
    )

    kept = kept.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = phrases.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
