"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Its documents then all ask for the
same fractional number of copies, target / size; whole copies are taken at once
and the fractions are settled in pairs: words move from one document of a pair
to the other, by a fair random choice, until one of the two asks for a whole
number.  The words asked for stay the same throughout, so each source meets its
target to within one document.

Pairs are settled inside leaves of bounded size; each leaf leaves at most one
open fraction per source, and a reduction tree settles those in turn.  A source
of any size is spread over all leaves.  All random choices follow from document
ids, so reruns and retried tasks agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelscope.llm.texts import documents, per_text
from fuelscope.operators.checkpointing import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2.0
LEAF_ROWS = 10_000
FAN_IN = 100
NO_ID = -(2**63)  # stands for a null id


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of (source, source_size).

    Sources take ``weights`` in turn by code point, null last, and share ``budget``
    times all words.  No target exceeds ``most`` times the source's size: what
    is over goes to the others by weight.  With sources in the order in which
    they reach their limit, the share per unit of weight is final at the first
    source that stays below it, so one pass over the sources settles all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limit, weight = F.col("source_size") * most, F.col("_weight")
    weighed = sizes.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    )
    full_first = Window.orderBy(F.col("source_size") / weight, F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum(weight).over(full_first.rowsBetween(0, Window.unboundedFollowing))
    share = weighed.withColumn("_share", left / open_weight)
    final = F.first(F.when(F.col("_share") * weight < limit, F.col("_share")), ignorenulls=True).over(everything)
    target = F.coalesce(F.least(limit, final * weight), limit)
    numbered = F.row_number().over(order).alias("source_no")
    return share.select("source", "source_size", target.alias("target"), numbered)


def settle(ids: np.ndarray, sizes: np.ndarray, asked: np.ndarray, seed: int) -> tuple[np.ndarray, int]:
    """Round ``asked`` (copies between 0 and 1) pairwise; returns copies and the one place still open, or -1.

    Of two open documents, words move one way or the other until one of them asks for 0 or 1
    copies.  The chances are such that each document's expected copies stay as asked.
    """
    chances = np.random.default_rng([seed, len(ids), abs(int(ids[0]))]).random(len(ids))
    out, held = asked.copy(), -1
    for at in range(len(ids)):
        if not 1e-9 < out[at] < 1 - 1e-9:
            out[at] = round(out[at])
            continue
        if held < 0:
            held = at
            continue
        a, b = sizes[held], sizes[at]
        up = min((1 - out[held]) * a, out[at] * b)
        down = min(out[held] * a, (1 - out[at]) * b)
        moved = up if chances[at] * (up + down) < down else -down
        out[held] += moved / a
        out[at] -= moved / b
        open_places = [i for i in (held, at) if 1e-9 < out[i] < 1 - 1e-9]
        for i in {held, at} - set(open_places):
            out[i] = round(out[i])
        held = open_places[0] if open_places else -1
    return out, held


def _settle_node(rows: pd.DataFrame) -> pd.DataFrame:
    """One node of the tree: every source in it, one after the other."""
    last = bool(rows["last"].iloc[0])
    # Longest first, so that the document left open at the end is a short one.
    rows = rows.sort_values(["source_no", "size", "doc_id"], ascending=[True, False, True], ignore_index=True)
    copies, is_open = rows["asked"].to_numpy(copy=True), np.zeros(len(rows), bool)
    sources, ids, sizes = (rows[c].to_numpy() for c in ("source_no", "doc_id", "size"))
    starts = np.flatnonzero(np.r_[True, sources[1:] != sources[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], len(rows)]):
        seed = int(sources[start])
        copies[start:end], held = settle(ids[start:end], sizes[start:end], copies[start:end], seed)
        if held >= 0:
            at = start + held
            is_open[at] = not last
            if last:
                copies[at] = float(np.random.default_rng([seed, 1]).random() < copies[at])
    return rows.assign(asked=copies, is_open=is_open).drop(columns="last")


_SETTLED = "node long, source_no int, doc_id long, size long, asked double, is_open boolean"


def rounded_copies(asked: DataFrame) -> DataFrame:
    """Settle (source_no, doc_id, size, asked) to whole copies, as (doc_id, asked)."""
    nodes = max(1, -(-asked.count() // LEAF_ROWS))
    level = asked.select("source_no", "doc_id", "size", "asked").withColumn("node", F.pmod(F.xxhash64("doc_id"), F.lit(nodes)))
    settled = []
    while True:
        last = nodes == 1
        done = materialize(
            level.withColumn("last", F.lit(last)).groupBy("node").applyInPandas(_settle_node, _SETTLED)
        )
        settled.append(done.where(~F.col("is_open")).select("doc_id", "asked"))
        if last:
            break
        nodes = -(-nodes // FAN_IN)
        level = done.where("is_open").drop("is_open").withColumn("node", F.floor(F.col("node") / FAN_IN))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def word_count(text: str) -> tuple[int]:
    """Runs of characters other than ASCII white space."""
    return (len(text.encode().split()),)


def mix(df: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document of ``df`` (doc_id, source, text).

    Returns doc_id, size, source_size, target, copies and taken (words, repeats
    counted).  A null text has size 0; a document without words is not taken.  Null
    is a source of its own.  Rows that share an id count as one document, of
    their first source, and are taken together.  Other columns are left out.
    """
    size = per_text(word_count, {"size": pa.int64()})(F.col("text"))["size"]
    sized = materialize(
        df.select("doc_id", "source", size.alias("size")).groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, budget, most).withColumnRenamed("source", "_source")
    placed = materialize(
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("doc_id", "source_no", "size", "source_size", "target", "_copies")
    )
    whole = F.floor("_copies")
    asked = placed.where("size > 0").select(
        "source_no", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "size", (F.col("_copies") - whole).alias("asked")
    )
    settled = rounded_copies(asked).withColumnRenamed("doc_id", "_id")
    copies = (whole + F.coalesce(F.col("asked"), F.lit(0.0))).cast("long")
    return placed.join(settled, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id"), "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def take_mix(df: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``df``, all columns as they are, as often as the mix takes it."""
    taken = mix(df, **settings).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    joined = df.join(taken, df["doc_id"].eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[df[c] for c in df.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix(documents(spark, base_dir))
