"""Phrases whose words belong together, mined shard by shard.

A phrase that occurs ``support`` times in the corpus occurs at least
``support / SHARDS`` times in one of its shards.  So every shard is mined
completely at that lowered support, the phrases found in any shard are joined,
and only these are counted over the whole corpus, exactly.

The first two passes count 64-bit keys, which take little room.  Their results
reach the next pass as a table of bits: different phrases that share a bit can only
add candidates, and the last pass counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelscope.llm.texts import documents
from fuelscope.operators.checkpointing import materialize

SUPPORT = 10
TOP = 2000
SHARDS = 4
UNKNOWN = "und"  # stands for a null language
# The table of bits takes 2**FILTER_BITS / 8 bytes in every task, whatever the size of the corpus.
FILTER_BITS = 28
SLICE_CHARS = 4_000_000
RANGE_WORDS = 4_000_000  # words of the corpus for each range of keys
RUN = 1 << 20  # positions counted at once; three word numbers of a run fit 63 bits

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = b"\xff"  # never part of UTF-8 text
_TO_END = bytes.maketrans(PIECE_ENDS, _END * len(PIECE_ENDS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_and_ends(texts: list[str]) -> list[bytes]:
    """The words of all texts, A-Z in lower case, with a mark after every piece."""
    return "\n".join([*texts, ""]).encode().lower().translate(_TO_END).replace(_END, b" \xff ").split()


class Run:
    """Words of one language with their places; a phrase counts where it starts, before ``starts``."""

    def __init__(self, lang: str, tokens: list[bytes], starts: int):
        number = {word: n for n, word in enumerate(dict.fromkeys([_END, *tokens]))}
        self.lang, self.tokens, self.starts, self.words = lang, tokens, starts, list(number)
        self.numbers = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))

    def word_keys(self) -> np.ndarray:
        """The key of each different word, as Spark's ``xxhash64(lang, word)`` gives it."""
        seed = xxhash.xxh64_intdigest(self.lang.encode(), 42)
        return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in self.words), np.uint64, len(self.words))

    def phrases(self, size: int, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each different phrase of ``size`` words that are all ``usable``."""
        many = min(self.starts, len(self.tokens) - size + 1)
        if many <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        fits, phrase = np.ones(many, bool), np.zeros(many, np.int64)
        for at in range(size):
            part = self.numbers[at : at + many]
            fits &= usable[part]
            phrase = phrase * len(self.words) + part
        places = np.flatnonzero(fits)
        _, first, counts = np.unique(phrase[places], return_index=True, return_counts=True)
        return places[first], counts

    def phrase_keys(self, keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """One key per phrase that starts at ``places``, from the keys of its words in order."""
        mixed = np.full(len(places), size, np.uint64)
        for at in range(size):
            mixed = (mixed ^ keys[self.numbers[places + at]]) * _MIX
            mixed ^= mixed >> np.uint64(32)
        return mixed * _MIX


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """The texts of (lang, text) batches by language, in runs of bounded length."""
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            while texts:
                taken = [texts.pop()]
                chars = len(taken[0])
                while texts and chars + len(texts[-1]) <= SLICE_CHARS:
                    taken.append(texts.pop())
                    chars += len(taken[-1])
                tokens = words_and_ends(taken)
                for at in range(0, len(tokens), RUN):
                    yield Run(lang, tokens[at : at + RUN + 2], RUN)


class KeyFilter:
    """A bit for each key of a table.  It may let other keys pass, but never stops one of the table."""

    def __init__(self, keys: DataFrame, key: str):
        place = F.shiftrightunsigned(F.col(key), 64 - FILTER_BITS)
        bits = keys.groupBy(F.shiftright(place, 6).alias("_at")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(`{key}`, {64 - FILTER_BITS}) & 63 AS int)))").alias("_bits")
        )
        found = bits.toArrow()  # at most 2**(FILTER_BITS - 6) rows
        table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        table[found["_at"].to_numpy()] = found["_bits"].to_numpy().view(np.uint64)
        self.table = keys.sparkSession.sparkContext.broadcast(table)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.table.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _rows(fields: dict[str, pa.DataType], *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, fields.values())], names=list(fields))


def _counted(texts: DataFrame, count: Callable[[Run], Iterator[tuple[list[str], np.ndarray]]]) -> DataFrame:
    """(lang, phrase, f): the sums of what ``count`` finds in each run."""
    fields = {"lang": pa.string(), "phrase": pa.string(), "f": pa.int64()}

    def run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            for phrases, counts in count(run):
                yield _rows(fields, [run.lang] * len(phrases), phrases, counts)

    found = texts.mapInArrow(run_counts, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, f) of every single word."""

    def count(run: Run):
        counts = np.bincount(run.numbers[: run.starts], minlength=len(run.words))
        counts[0] = 0
        held = np.flatnonzero(counts)
        yield [run.words[n].decode() for n in held], counts[held]

    return _counted(texts, count)


def shard_phrases(texts: DataFrame, frequent: KeyFilter, support: int, words: int) -> DataFrame:
    """Keys of the phrases that reach the lowered support in one of the shards.

    A shard holds the input partitions that are dealt to it.  Phrases with a word
    that is itself rarer than the support are left out.  Sorted keys travel as whole
    arrays, one for each range of keys; the ranges get narrower as ``words`` grows.
    """
    range_bits = max(5, (words // RANGE_WORDS).bit_length())
    lowered = -(-support // SHARDS)
    fields = {"range": pa.int64(), "shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for run in runs(batches):
            keys = run.word_keys()
            usable = frequent.has(keys)
            usable[0] = False
            found = [(run.phrase_keys(keys, places, size), counts) for size in (2, 3) for places, counts in [run.phrases(size, usable)]]
            phrases, counts = (np.concatenate(parts) for parts in zip(*found))
            order = np.argsort(phrases)
            phrases, counts = phrases[order], np.minimum(counts[order], lowered).astype(np.uint16)
            ranges, starts = np.unique(phrases >> np.uint64(64 - range_bits), return_index=True)
            ends = np.append(starts[1:], len(phrases))
            yield _rows(
                fields,
                ranges.astype(np.int64),
                [shard] * len(ranges),
                [phrases[a:b].tobytes() for a, b in zip(starts, ends)],
                [counts[a:b].tobytes() for a, b in zip(starts, ends)],
            )

    def add(table: pa.Table) -> pa.Table:
        enough = []
        for shard in set(table["shard"].to_pylist()):
            own = table.filter(pc.equal(table["shard"], shard))
            keys = np.frombuffer(b"".join(own["keys"].to_pylist()), np.int64)
            counts = np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint16)
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            enough.append(keys[starts[np.add.reduceat(counts[order], starts, dtype=np.int64) >= lowered]])
        return pa.table({"key": np.unique(np.concatenate(enough))})

    mined = texts.mapInArrow(mine, "range long, shard int, keys binary, counts binary")
    return mined.groupBy("range").applyInArrow(add, "key long")


def phrase_counts(texts: DataFrame, candidates: KeyFilter, support: int) -> DataFrame:
    """(lang, phrase, f) of the phrases of two and three words that reach ``support``."""

    def count(run: Run):
        keys, usable = run.word_keys(), np.ones(len(run.words), bool)
        usable[0] = False
        for size in (2, 3):
            places, counts = run.phrases(size, usable)
            wanted = candidates.has(run.phrase_keys(keys, places, size))
            places, counts = places[wanted], counts[wanted]
            yield [b" ".join(run.tokens[at : at + size]).decode() for at in places.tolist()], counts

    return _counted(texts, count).where(F.col("f") >= support)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: a, l, r and score."""
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    after_first = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    before_last = F.substring_index("phrase", " ", 2)
    short = F.struct(F.lit(1).alias("cut"), first.alias("left"), after_first.alias("right"))
    long = F.struct(F.lit(2).alias("cut"), before_last.alias("left"), last.alias("right"))
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.inline(F.when(before_last == F.col("phrase"), F.array(short)).otherwise(F.array(short, long))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # Up to 14 digits each, so that no product passes the 38 digits of a decimal.
    a, l, r = (f"CAST({c} AS decimal(14,0))" for c in "alr")
    score = F.expr(f"(CAST(1000000 AS decimal(7,0)) * ({a} * {a})) div ({l} * {r})")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("_cut"))
    return lowest.select("lang", "phrase", "_cut.a", "_cut.l", "_cut.r", "_cut.score")


def _without_parts(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """``scored`` without phrases that stand inside a longer one at least half of the time."""
    longer = phrases.where(F.substring_index("phrase", " ", 2) != F.col("phrase"))
    inside = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    parts = longer.select("lang", F.explode(inside).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    joined = scored.join(parts, ["lang", "phrase"], "left")
    return joined.where(F.coalesce(100 * F.col("_longer") < 50 * F.col("a"), F.lit(True))).drop("_longer")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, by how firmly they hold together.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts of its weakest cut), n (all words of the language) and score, which is
    a * a / (l * r) in millionths.

    A null language counts as ``und``.  Null and empty texts hold no words, and an
    empty table gives no rows.  Repeated rows count each time.  Other columns are left out.
    """
    texts = df.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text != ''")
    words = materialize(word_counts(texts))
    frequent = words.where(F.col("f") >= support)
    many = words.agg(F.sum("f")).first()[0] or 0
    usable = KeyFilter(frequent.select(F.xxhash64("lang", "phrase").alias("key")), "key")
    candidates = KeyFilter(shard_phrases(texts, usable, support, many), "key")
    phrases = materialize(phrase_counts(texts, candidates, support))
    kept = _without_parts(_scored(phrases, frequent.unionByName(phrases)), phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firmest phrases of each language over all documents."""
    return collocations(documents(spark, base_dir))
