"""Near-duplicate documents by Order MinHash.

A text is a row of five-word shingles, each labelled with its occurrence number.
Every sketch takes the few shingles with the smallest hashes and keeps them in
text order, so two texts share a sketch only if they share those shingles in the
same order: the sketch follows edit similarity, not just the set of words.

Texts that share a sketch are candidates, and a banded alignment of their
shingles decides.  First the most central member of each bucket of candidates is
aligned with the others, then further members in turns, about sixteen times as
many in each.  A pair is left out only if it cannot change the classes: links found
before already connect its texts, or a bound shows them too unlike: the shingles that no
other candidate holds, or the parities.  A text's parities tell for each of 512 slots
whether it has an odd number of shingles there.  Where two texts' parities differ, one
has a shingle that the other lacks, so many differences rule a pair out for certain.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.llm.components import components
from fuelscope.llm.texts import documents
from fuelscope.operators.checkpointing import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SKETCH_SHINGLES = 4
PARITY_BITS = 9  # of a hash choose one of 512 slots
NO_ID = -(2**63)  # stands for a null id

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return (values ^ (values >> _SHIFT)) * _MIX


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word shingles; a shorter text is one shingle, an empty one none."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    many = max(1, len(words) - SHINGLE_WORDS + 1)
    out = np.zeros(many, np.uint64)
    for at in range(min(SHINGLE_WORDS, len(words))):
        out = _mixed(out + hashes[at : at + many])
    return out


def labelled(values: np.ndarray) -> np.ndarray:
    """``values`` made unique by mixing in how often each stood before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    places = np.arange(len(values))
    first = np.r_[True, ranked[1:] != ranked[:-1]] if len(values) else np.zeros(0, bool)
    nth = places - np.maximum.accumulate(np.where(first, places, 0))
    if not nth.any():
        return values
    out = np.empty_like(values)
    out[order] = np.where(nth > 0, _mixed(ranked + nth.astype(np.uint64)), ranked)
    return out


def sketch(text: str) -> list[int]:
    """The order-preserving sketches of a text, each as one number; none for an empty text."""
    values = labelled(shingles(text))
    if not len(values):
        return []
    seeds = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    keep = min(SKETCH_SHINGLES, len(values))
    out = []
    rows = max(1, 1_000_000 // len(values))  # sketches at a time, to bound memory on long texts
    for start in range(0, SKETCHES, rows):
        hashes = _mixed(values[None, :] ^ seeds[start : start + rows, None])
        if keep < len(values):
            least = np.sort(np.argpartition(hashes, keep - 1, axis=1)[:, :keep], axis=1)
        else:
            least = np.tile(np.arange(keep), (len(hashes), 1))
        total = seeds[start : start + rows].copy()
        for nth in range(keep):
            total = _mixed(total + values[least[:, nth]])
        out.append(total)
    return np.concatenate(out).view(np.int64).tolist()


def parities(values: np.ndarray) -> np.ndarray:
    """Whether each slot holds an odd number of the labelled shingles, 64 slots in a number."""
    slots = (labelled(values) >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=1 << PARITY_BITS) % 2 == 1).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that a banded alignment keeps in place, over all shingles of either text.

    Texts at least ``least`` alike differ by a bounded number of insertions and
    deletions, so shingles further apart than that never align.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    _, at_a, at_b = np.intersect1d(labelled(a), labelled(b), assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total * (1 - least) / (1 + least)
    common = int(near.sum())
    if common / (total - common) < least:
        return common / (total - common)
    path = at_b[near][np.argsort(at_a[near])]
    if (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        common = len(ends)
    return common / (total - common)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sketches(texts: pa.Array) -> pa.Array:
    return pa.array([sketch(text or "") for text in texts.to_pylist()], type=pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text or "").tobytes() for text in texts.to_pylist()], type=pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _parities(found: pa.Array) -> pa.Array:
    return pa.array([parities(np.frombuffer(x.as_py(), np.uint64)) for x in found], type=pa.list_(pa.int64()))


@F.arrow_udf(T.BooleanType())
def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left, right)
    found = [aligned_similarity(*(np.frombuffer(x.as_py(), np.uint64) for x in pair)) >= SIMILARITY for pair in pairs]
    return pa.array(found, type=pa.bool_())


def _labelled_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, found in zip(batch["id"].to_pylist(), batch["shingles"]):
            values = labelled(np.frombuffer(found.as_py(), np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.full(len(values), doc))], names=["shingle", "id"])


def shared_shingles(texts: DataFrame) -> DataFrame:
    """``id``, ``size`` (shingles) and ``common`` (those that another text holds too) of every text that can have a match."""
    single = texts.select("id", "shingles").mapInArrow(_labelled_shingles, "shingle long, id long").groupBy("shingle")
    own = single.agg(F.min("id").alias("id"), F.count("*").alias("_n")).where("_n = 1").groupBy("id").agg(F.count("*").alias("own"))
    size = (F.length("shingles") / 8).cast("long")
    counted = texts.select("id", size.alias("size")).join(own, "id", "left").select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    return counted.where(F.col("common") >= SIMILARITY * F.col("size"))


def _can_match() -> F.Column:
    """Whether the shingles that both texts share with others are enough for a match."""
    most = F.least("common", "leader_common")
    return most * (1 + SIMILARITY) >= SIMILARITY * (F.col("size") + F.col("leader_size")) - 1e-6


def _near_parities() -> F.Column:
    """Whether the parities differ in no more slots than the shingles of a match can."""
    differing = [F.bit_count(F.col("parities")[n].bitwiseXOR(F.col("leader_parities")[n])) for n in range((1 << PARITY_BITS) // 64)]
    return reduce(add, differing) * (1 + SIMILARITY) <= (1 - SIMILARITY) * (F.col("size") + F.col("leader_size")) + 1e-6


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (id, leader) whose texts are alike, once each, as ``u`` and ``root``."""
    left = texts.select("id", F.col("shingles").alias("_a"))
    right = texts.select(F.col("id").alias("leader"), F.col("shingles").alias("_b"))
    once = materialize(pairs.select("id", "leader").distinct())  # if few, they are sent to the texts
    return once.join(right, "leader").join(left, "id").where(_alike("_a", "_b")).select(F.col("id").alias("u"), F.col("leader").alias("root"))


def _open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with their present ``root``, without the buckets whose members all have the same."""
    known = roots.select(F.col("u").alias("id"), F.col("root").alias("_root"))
    rooted = members.drop("root").join(known, "id", "left").withColumn("root", F.coalesce("_root", "id")).drop("_root")
    several = rooted.groupBy("key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a < _b").select("key")
    return materialize(rooted.join(several, "key"))


def similar_roots(sketched: DataFrame, texts: DataFrame) -> DataFrame:
    """``u`` and ``root``, the smallest id that links lead to, of every text linked to a smaller id.

    Takes different texts as (id, sketches) and a table of (id, text).
    """
    rows = sketched.select("id", F.posexplode("sketches").alias("band", "sketch"))
    sizes = rows.groupBy("band", "sketch").agg(F.count("*").alias("members")).where("members > 1")
    rows = materialize(rows.join(sizes, ["band", "sketch"]).select("id", F.xxhash64("band", "sketch").alias("key"), "members"))
    # Central members share many sketches with many others.
    centrality = materialize(rows.groupBy("id").agg(F.sum("members").alias("weight"), F.max("members").alias("_most")))
    shingled = materialize(
        texts.join(centrality.select("id"), "id", "left_semi").select("id", _shingle_bytes("text").alias("shingles"))
    )
    # A random place in its largest bucket gives a text its turn, so about 16 ** n members of a bucket lead by turn n.
    place = F.pmod(F.xxhash64("id"), F.col("_most")) + 1
    able = centrality.join(shared_shingles(shingled), "id").withColumn("turn", F.greatest(F.lit(1), F.ceil(F.log2(place) / 4)))
    members = materialize(rows.join(able, "id").select("key", "id", "size", "common", "weight", "turn"))
    facts = [F.col("id").alias("leader"), F.col("size").alias("leader_size"), F.col("common").alias("leader_common")]
    central = members.groupBy("key").agg(F.min_by(F.struct(*facts), F.struct(-F.col("weight"), "id")).alias("_first")).select("key", "_first.*")
    pairs = members.join(central, "key").where((F.col("id") != F.col("leader")) & _can_match())
    roots = components(_aligned(pairs, shingled).withColumnRenamed("root", "v"))
    members = _open_buckets(members.drop("weight"), roots)
    undecided = shingled.join(members.select("id").distinct(), "id", "left_semi")
    members = materialize(members.join(undecided.select("id", _parities("shingles").alias("parities")), "id"))
    facts.append(F.col("parities").alias("leader_parities"))
    while (turn := members.agg(F.min("turn")).first()[0]) is not None:
        leaders = members.where(F.col("turn") == turn).select("key", *facts, F.col("root").alias("leader_root"))
        later = (F.col("turn") > turn) | (F.col("id") > F.col("leader"))
        pairs = members.join(leaders, "key").where(later & (F.col("root") != F.col("leader_root")) & _can_match() & _near_parities())
        found = materialize(_aligned(pairs, shingled))
        if not found.isEmpty():
            roots = components(roots.unionByName(found).withColumnRenamed("root", "v"))
        members = _open_buckets(members.where(F.col("turn") > turn), roots)
    return roots


def duplicate_classes(df: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` per row of ``df`` (doc_id, text).

    A class holds equal texts and texts linked by near-duplicates; its id is its
    smallest doc_id.  A null text counts as empty, and empty texts are equal.  Rows
    that share an id must share their text.  Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = df.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text.alias("text"))
    read = materialize(rows.select("id", F.unhex(F.md5("text")).alias("digest"), _sketches("text").alias("sketches")))
    equal = read.groupBy("digest").agg(F.min("id").alias("first"))
    copies = materialize(read.select("id", "digest").join(equal, "digest").select("id", "first").distinct())
    distinct = read.join(copies.where("id = first"), "id", "left_semi").dropDuplicates(["id"])
    roots = similar_roots(distinct, rows)
    return copies.join(roots, F.col("first") == F.col("u"), "left").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif(F.coalesce("root", "first"), F.lit(NO_ID)).alias("class_id")
    )


def keep_one_of_each(df: DataFrame) -> DataFrame:
    """One row of ``df``, all columns as they are, for each class of near-duplicates."""
    first = duplicate_classes(df).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id"))
    once = Window.partitionBy("_id").orderBy("_id")
    kept = df.join(first, df["doc_id"].eqNullSafe(F.col("_id"))).withColumn("_nth", F.row_number().over(once))
    return kept.where("_nth = 1").select(*df.columns)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(documents(spark, base_dir))
