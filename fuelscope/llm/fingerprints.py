"""Document fingerprints by consistent weighted sampling.

A text is a bag of words with their counts as weights.  For each of ``SAMPLES``
independent draws every word gets gamma-distributed variates that depend only on
the word and the draw; they turn its weight into a level and a rank, and the
word of lowest rank is the sample.  Two texts draw the same sample with a
probability equal to their generalised Jaccard similarity, the sum of smaller
over the sum of larger weights.

The rank is a continuous function of word and level, so the lowest rank alone
identifies the sample.  Spark splits and hashes the words; the ranks of a batch of
texts are drawn together, once for all texts that hold a word equally often.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.llm.texts import documents

SAMPLES = 128  # an estimated similarity is off by 0.044 at most, as a standard deviation
DRAWS_IN_TURN = 4  # a draw is named by its turn and its place there
BLOCK_BITS = 10  # ids that differ only in so many low bits share a block
SUPER_BITS = 12
NO_ID = -(2**63)  # stands for a null id

_WHITE_SPACE = " \t\n\x0b\x0c\r"
AT_ONCE = 8192  # words whose ranks are drawn together, few enough for a processor's cache
CLOSE = 1e-9  # far above the rounding errors of a rank
_UNIT = 1.0 / (1 << 24)
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turned(bits: np.ndarray, by: int) -> np.ndarray:
    return (bits << np.uint64(by)) | (bits >> np.uint64(64 - by))


def _finished(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> np.uint64(33))) * _P2
    bits = (bits ^ (bits >> np.uint64(29))) * _P3
    return bits ^ (bits >> np.uint64(32))


def hash_long(value: np.ndarray, seed: int = 42) -> np.ndarray:
    """64-bit xxHash of 64-bit numbers, as ``xxhash64`` of a long column."""
    mixed = (np.uint64(seed) + _P5 + np.uint64(8)) ^ (_turned(value * _P2, 31) * _P1)
    return _finished(_turned(mixed, 27) * _P1 + _P4)


def hash_int(value: int, seed: np.ndarray) -> np.ndarray:
    """64-bit xxHash of a 32-bit number that continues the hashes ``seed``, as in ``xxhash64`` of several columns."""
    return _finished(_turned((seed + _P5 + np.uint64(4)) ^ (np.array([value], np.uint64) * _P1), 23) * _P2 + _P3)


def portable_log(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of positive normal numbers by a fixed series, as Spark's ``log``.

    Its last bit is the same on every processor, so fingerprints made anywhere can be compared.
    """
    bits = x.view(np.int64)
    high = (bits >> 32) & 0xFFFFF
    up = (high + 0x95F64) & 0x100000  # halve numbers above the root of two
    power = ((bits >> 52) - 1023 + (up >> 20)).astype(float)
    f = ((bits & 0xFFFFFFFFFFFFF) | ((up ^ 0x3FF00000) << 32)).view(float) - 1.0
    s = f / (2.0 + f)
    z = s * s
    w = z * z
    odd = z * (0.6666666666666735130 + w * (0.2857142874366239149 + w * (0.1818357216161805012 + w * 0.1479819860511658591)))
    rest = w * (0.3999999999940941908 + w * (0.2222219843214978396 + w * 0.1531383769920937332)) + odd
    half = np.where(((high - 0x6147A) | (0x6B851 - high)) > 0, 0.5 * f * f, np.nan)
    low = power * 1.90821492927058770002e-10
    far = half - (s * (half + rest) + low)
    near = s * (f - rest) - low
    out = power * 6.93147180369123816490e-01 - (np.where(np.isnan(half), near, far) - f)
    tiny = ((high + 2) & 0xFFFFF) < 3
    if tiny.any():
        g = f[tiny]
        out[tiny] = power[tiny] * 6.93147180369123816490e-01 - ((g * g * (0.5 - 0.33333333333333333 * g) - low[tiny]) - g)
    return out


def _uniform(bits: np.ndarray, part: int) -> np.ndarray:
    """Numbers between 0 and 1 from 24 of the 64 ``bits``."""
    return (((bits >> np.uint64(20 * part)) & np.uint64((1 << 24) - 1)).astype(float) + 0.5) * _UNIT


def draw_ranks(hashes: np.ndarray, log_weights: np.ndarray, log: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Log ranks in one draw of words with these ``hashes``, which differ from draw to draw."""
    others = hash_long(hashes)
    # The product of two uniform numbers gives a gamma variate of shape 2.
    r = -log(_uniform(hashes, 0) * _uniform(hashes, 2))
    shift = _uniform(hash_long(others), 1)
    level = np.floor(log_weights / r + shift)
    return log(-log(_uniform(others, 0) * _uniform(others, 2))) - r * (level - shift + 1)


def least_ranks(terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The lowest rank in every draw (text, draw), given the hashed ``terms`` of all texts, one text after the other."""
    words, word = np.unique(terms, return_inverse=True)
    held, weights = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(words) + word, return_counts=True)
    text, word = np.divmod(held, len(words))
    kinds, kind = np.unique(word * (weights.max() + 1) + weights, return_inverse=True)  # a word and how often it is held
    word, weight = np.divmod(kinds, weights.max() + 1)
    hashes, log_weights = hash_long(words[word].view(np.uint64)), portable_log(weight.astype(float))
    every = np.arange(len(sizes))
    starts = np.searchsorted(text, every)
    out, ranks = np.empty((len(sizes), SAMPLES)), np.empty(len(kinds))
    for draw in range(SAMPLES):
        turn, place = divmod(draw, DRAWS_IN_TURN)
        for at in range(0, len(kinds), AT_ONCE):
            part = slice(at, at + AT_ONCE)
            ranks[part] = draw_ranks(hash_int(place, hash_int(turn, hashes[part])), log_weights[part], np.log)
        found = ranks[kind]
        # The fast logarithm leaves the lowest, nearly always one for each text; the portable one settles their ranks.
        left = np.flatnonzero(found <= (np.minimum.reduceat(found, starts) + CLOSE)[text])
        lowest = kind[left]
        exact = draw_ranks(hash_int(place, hash_int(turn, hashes[lowest])), log_weights[lowest], portable_log)
        out[:, draw] = np.minimum.reduceat(exact, np.searchsorted(text[left], every))
    return out


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _least_ranks(rows: pa.Array) -> pa.Array:
    """Lowest ranks of every text of a row, given the hashes of their words."""
    texts = rows.flatten()
    sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
    ranks = least_ranks(texts.flatten().to_numpy(), sizes) if len(texts) else np.empty(0)
    drawn = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SAMPLES, pa.int32()), pa.array(ranks.ravel()))
    ends = np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), drawn)


def word_terms(text: Column) -> Column:
    """Hashes of the words of ``text``; a text without words has the empty word."""
    return F.transform(F.split(F.btrim(text, F.lit(_WHITE_SPACE)), r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))


def samples(texts: Column) -> Column:
    """The fingerprints of an array of ``texts``, each an array of 32-bit hashes."""
    return F.transform(_least_ranks(F.transform(texts, word_terms)), lambda ranks: F.transform(ranks, lambda rank: F.hash(rank)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1.0).otherwise(0.0)), F.lit(0.0), lambda total, x: total + x) / SAMPLES


def as_text(samples: Column) -> Column:
    """Samples as eight hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def with_next(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` (block, nth, ...) with ``next``, the ``value`` of the row that follows; the first follows the last.

    ``guest`` is that value where the row that follows is in another block, else null.

    Inside a block a window looks ahead.  Only the first row of each block travels, to
    the block before it, which is found in two steps so that no task orders all blocks.
    """
    firsts = rows.where("nth = 1").select("block", F.col(value).alias("_value"))
    blocks = firsts.select("block", F.shiftright("block", SUPER_BITS).alias("_super"))
    ordered = Window.orderBy("_super")
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    supers = blocks.groupBy("_super").agg(F.min("block").alias("_first"))
    after = supers.select("_super", F.coalesce(F.lead("_first").over(ordered), F.first("_first").over(everything)).alias("_after"))
    following = F.coalesce(F.lead("block").over(Window.partitionBy("_super").orderBy("block")), F.col("_after"))
    chain = blocks.join(after, "_super").select(F.col("block").alias("_from"), following.alias("block"))
    guests = chain.join(firsts, "block").select(F.col("_from").alias("block"), "_value")
    ahead = rows.withColumn("_ahead", F.lead(value).over(Window.partitionBy("block").orderBy("nth")))
    return ahead.join(guests, "block").withColumn("next", F.coalesce("_ahead", "_value")).withColumn(
        "guest", F.when(F.col("_ahead").isNull(), F.col("_value"))
    ).drop("_ahead", "_value")


def edited_fingerprints(df: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``df`` (doc_id, text) and of its edited text.

    The edited text has its last half replaced by the start of the next document's,
    by doc_id and from the last to the first.  A null text counts as empty; empty
    texts are alike.  Other columns are left out.
    """
    key = F.coalesce("doc_id", F.lit(NO_ID))
    docs = df.select(F.shiftright(key, BLOCK_BITS).alias("block"), key.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    in_block = Window.partitionBy("block").orderBy("id", F.xxhash64("text"))
    placed = docs.repartition("block").withColumn("nth", F.row_number().over(in_block))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next", F.lit(1), half))
    rows = with_next(placed, "text").withColumn("edited", edited)
    prints = rows.select(
        "block",
        "nth",
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        samples(F.array_compact(F.array("text", "edited", "guest"))).alias("_drawn"),
    )
    prints = prints.select("*", *[F.get("_drawn", F.lit(n)).alias(name) for n, name in enumerate(("samples", "changed", "guest"))])
    # Texts stay in their blocks, so only the last of a block needs the next text's fingerprint drawn again.
    following = F.coalesce(F.lead("samples").over(Window.partitionBy("block").orderBy("nth")), F.col("guest"))
    return prints.withColumn("next", following).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("samples")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("changed")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(documents(spark, base_dir))
