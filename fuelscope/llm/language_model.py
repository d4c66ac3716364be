"""Language-model scoring by logistic context mixing.

A text is scored word by word, each word bit by bit.  For every bit several
predictors give a chance of a one, each from the counts of its own context: the
bytes before it in the word (none to three, and all of them), hashed to a table
of fixed size.  A mixer adds their log odds with weights that a gate picks by bit
position and by how well the word so far is known, and learns online: each batch of words is predicted first and then
moves the weights.  A last table maps the mixed chance to what was seen.

The contexts of a word lie within it, so every distinct word is scored once.
Counts and weights come from all words of the training texts; the model itself stays of
fixed size.  The weights are learned in parts of the vocabulary at a time and averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelscope.llm.texts import documents
from fuelscope.operators.checkpointing import materialize

FOLDS, HELD_OUT = 7, 2
ORDERS = (0, 1, 2, 3, 255)  # bytes of context; the last takes the whole word so far
TABLE_BITS = (16, 18, 19, 20, 21)
STARTS = np.concatenate([[0], np.cumsum([1 << bits for bits in TABLE_BITS])])
SLICE = 1 << 16  # slots whose counts travel together
PART_WORDS = 40_000  # distinct words that one mixer learns from, on average
SURE = (0.5, 2.5, 10.5, 100.5)  # how often the word so far was seen, in steps
GATES = 8 * (len(SURE) + 1) * 2
STEPS = 24
WORD_END, TEXT_END = 0x20, ""  # a word ends with a space; the end of a text is a word of no letters
FLUSH_WORDS = 500_000
BLOCK_BITS = 13  # ids that differ only in so many low bits are scored together
NO_ID = -(2**63)  # stands for a null id

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    ones: np.ndarray  # per slot: bits seen that were one
    seen: np.ndarray  # per slot: bits seen
    weights: np.ndarray  # (gate, predictor)
    refined: np.ndarray  # (gate, step of the mixed log odds): log odds


def tokens(text: str) -> list[str]:
    """Words of ``text`` with A-Z in lower case, then the end of the text."""
    return [*(word.decode() for word in text.encode().lower().split()), TEXT_END]


def word_bits(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per bit of all ``words``: its word, its value, its place in the byte and its slot in every table."""
    data = [word.encode() + bytes([WORD_END]) for word in words]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    stream = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(data)), sizes)
    place = np.arange(len(stream)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts, history = [], np.full(len(stream), 1, np.uint64)
    prefix = np.full(len(stream), 7, np.uint64)
    for n in range(int(sizes.max(initial=0)) - 1):  # whole prefixes, one letter further in each turn
        at = np.flatnonzero(place == n + 1)
        prefix[at] = (prefix[at - 1] ^ (stream[at - 1] + np.uint64(1))) * _MIX
        prefix[at] ^= prefix[at] >> np.uint64(29)
    for order in range(4):
        contexts.append(history.copy())
        before = np.zeros_like(stream)
        before[order + 1 :] = stream[: len(stream) - order - 1]
        history = history * np.uint64(257) + np.where(place > order, before + np.uint64(1), np.uint64(0))
    contexts.append(prefix)
    bits = np.arange(7, -1, -1, dtype=np.uint64)
    value = ((stream[:, None] >> bits) & np.uint64(1)).astype(np.int8)
    node = (np.uint64(256) | stream)[:, None] >> (bits + np.uint64(1))  # the byte's bits so far, after a leading one
    slots = np.empty((len(ORDERS), len(stream), 8), np.int64)
    for n, context in enumerate(contexts):
        mixed = (context[:, None] * np.uint64(512) + node) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        slots[n] = STARTS[n] + (mixed >> np.uint64(64 - TABLE_BITS[n])).astype(np.int64)
    return np.repeat(owner, 8), value.ravel(), np.tile(np.arange(8), len(stream)), slots.reshape(len(ORDERS), -1)


def _odds(ones: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Inputs of the mixer: log odds of every predictor, zero where it has seen nothing."""
    return np.log((ones + 0.05) / (np.maximum(seen - ones, 0) + 0.05))


def _gates(bit: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The weight set of every bit, given its place in the byte and what each predictor has seen."""
    return (np.searchsorted(SURE, seen[-1]) * 2 + (seen[-2] > 0)) * 8 + bit


def _mix(model: Model, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = np.clip(np.einsum("pb,bp->b", odds, model.weights[gate]), -11.9, 11.9)
    return mixed, ((mixed + 12) * (STEPS / 24)).astype(np.int64)


def learn_mixer(model: Model, words: list[str], counts: np.ndarray, rate: float = 0.1, batch: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Pass once over ``words``, predicting every batch before learning from it.

    Returns the weights, and how much a zero and a one were seen by gate and step of the mixed log odds.
    """
    model = model._replace(weights=model.weights.copy())
    hits = np.zeros(GATES * STEPS * 2)
    together = 10 * batch  # words whose contexts are looked up at once
    for first in range(0, len(words), together):
        part = words[first : first + together]
        owner, value, bit, slots = word_bits(part)
        known = counts[first : first + together][owner]
        ones, seen = model.ones[slots], model.seen[slots]
        # A word's own counts are in the tables; taking it out once shows the mixer how new words look.
        taken = np.minimum(seen, np.minimum(known, 1))
        ones, seen = np.maximum(ones - taken * value, 0), seen - taken
        odds, gates = _odds(ones, seen), _gates(bit, seen)
        weights, steps = np.minimum(known, 200.0), np.empty(len(owner), np.int64)
        edges = np.searchsorted(owner, range(0, len(part) + batch, batch))
        for start, end in zip(edges, edges[1:]):
            at = slice(start, end)
            gate, weight, inputs = gates[at], weights[at], odds[:, at]
            mixed, steps[at] = _mix(model, inputs, gate)
            error = (value[at] - 1 / (1 + np.exp(-mixed))) * weight
            slope = np.stack([np.bincount(gate, error * row, GATES) for row in inputs], axis=1)
            model.weights[:] += rate * slope / np.maximum(np.bincount(gate, weight, GATES), 1)[:, None]
        hits += np.bincount((gates * STEPS + steps) * 2 + value, weights, len(hits))
    return model.weights, hits.reshape(GATES, STEPS, 2)


def refine(hits: np.ndarray) -> np.ndarray:
    """Log odds of a one by gate and step."""
    centre = (np.arange(STEPS) + 0.5) * (24 / STEPS) - 12
    prior = 20 / (1 + np.exp(-centre))
    chance = (hits[:, :, 1] + prior) / (hits.sum(axis=2) + 20)
    return np.log(chance / (1 - chance))


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    """log10 chance of each word."""
    out = np.zeros(len(words))
    for start in range(0, len(words), 2000):
        part = words[start : start + 2000]
        owner, value, bit, slots = word_bits(part)
        ones, seen = model.ones[slots], model.seen[slots]
        gate = _gates(bit, seen)
        mixed, step = _mix(model, _odds(ones, seen), gate)
        final = (mixed + model.refined[gate, step]) / 2
        out[start : start + 2000] = np.bincount(owner, -np.logaddexp(0, np.where(value == 1, -final, final)), len(part)) / np.log(10)
    return out


def _held_out(doc_id: F.Column) -> F.Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, word, n, trained): how often the texts of a block hold a word, in all and in training."""
    schema = pa.schema([("block", pa.int64()), ("word", pa.string()), ("trained", pa.int64())])
    found: dict[int, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for block, counts in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(counts), pa.int64()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=schema
            )
        found.clear()

    for batch in batches:
        for block, text, held in zip(batch["block"].to_pylist(), batch["text"].to_pylist(), batch["held_out"].to_pylist()):
            counts = found.setdefault(block, Counter())
            if held:
                for word in tokens(text):
                    counts[word] += 0
            else:
                counts.update(tokens(text))
        if sum(map(len, found.values())) > FLUSH_WORDS:
            yield from flush()
    yield from flush()


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the words of one task add to the tables."""
    ones, seen = np.zeros(STARTS[-1]), np.zeros(STARTS[-1])
    for batch in batches:
        words, counts = batch["word"].to_pylist(), batch["c"].to_numpy()
        for start in range(0, len(words), 20_000):
            owner, value, _, slots = word_bits(words[start : start + 20_000])
            many = counts[start : start + 20_000][owner].astype(float)
            for row, low, high in zip(slots, STARTS, STARTS[1:]):
                seen[low:high] += np.bincount(row - low, many, high - low)
                ones[low:high] += np.bincount(row - low, many * value, high - low)
    places = range(0, STARTS[-1], SLICE)
    packed = [_packed(np.stack([ones[at : at + SLICE], seen[at : at + SLICE]])) for at in places]
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(packed, pa.binary())], names=["start", "counts"])


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers in few bytes: most are small, so their equal high bytes are put together."""
    return zlib.compress(counts.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(2, -1)


def _added_counts(rows: pa.Table) -> pa.Table:
    """The sum of what all tasks add to one slice of the tables."""
    total = sum(_unpacked(packed.as_py()) for packed in rows["counts"])
    return pa.table({"start": rows["start"][:1], "counts": pa.array([_packed(total)], pa.binary())})


def mix_all(vocabulary: DataFrame, model: Model, size: int = PART_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and hits, as of :func:`learn_mixer`, from all words of ``vocabulary`` (word, c).

    Every part of about ``size`` words has a mixer of its own.  Their weights are averaged,
    each gate's by how much a part has seen of it, and their hits are added up.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(model)

    def learn(words: pa.Table) -> pa.Table:
        words = words.sort_by("hash")
        weights, hits = learn_mixer(shared.value, words["word"].to_pylist(), words["c"].to_numpy())
        sums = np.concatenate([(weights * hits.sum(axis=(1, 2))[:, None]).ravel(), hits.ravel()])
        return pa.table({"place": np.arange(len(sums)), "value": sums})

    parts = max(1, -(-vocabulary.count() // size))
    hashed = vocabulary.select("word", "c", F.xxhash64("word").alias("hash"))
    learned = hashed.groupBy(F.pmod("hash", F.lit(parts)).alias("part")).applyInArrow(learn, "place long, value double")
    found = learned.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(model.weights.size + GATES * STEPS * 2)
    sums[found["place"].to_numpy()] = found["value"].to_numpy()
    hits = sums[model.weights.size :].reshape(GATES, STEPS, 2)
    total = hits.sum(axis=(1, 2))[:, None]
    weights = sums[: model.weights.size].reshape(model.weights.shape) / np.maximum(total, 1)
    return np.where(total > 0, weights, model.weights), hits


def train(vocabulary: DataFrame) -> Model:
    """Fit the model to all words of (word, c).  Only tables and sums of fixed size reach the driver."""
    known = vocabulary.where("c > 0")
    fields = "start long, counts binary"
    slices = known.mapInArrow(_slot_counts, fields).groupBy("start").applyInArrow(_added_counts, fields).toArrow()
    tables = np.zeros((2, STARTS[-1]), np.float32)
    for start, packed in zip(slices["start"].to_pylist(), slices["counts"].to_pylist()):
        tables[:, start : start + SLICE] = _unpacked(packed)
    model = Model(*tables, np.full((GATES, len(ORDERS)), 0.2), np.zeros((GATES, STEPS)))
    if not tables.any():
        return model
    weights, hits = mix_all(known, model)
    return model._replace(weights=weights, refined=refine(hits))


def score_documents(df: DataFrame) -> DataFrame:
    """Scores of every row of ``df`` (doc_id, text); the model learns from those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the chance
    under word counts, one added to each), score and bits_per_byte.  A null text counts
    as empty: it is a single end.  Other columns are left out.
    """
    spark = df.sparkSession
    key = F.coalesce("doc_id", F.lit(NO_ID))
    docs = df.select(
        F.shiftright(key, BLOCK_BITS).alias("block"), key.alias("id"), F.coalesce("text", F.lit("")).alias("text"), _held_out(key).alias("held_out")
    )
    asked = materialize(docs.select("block", "text", "held_out").mapInArrow(_count_words, "block long, word string, trained long"))
    vocabulary = materialize(asked.groupBy("word").agg(F.sum("trained").alias("c")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    model = spark.sparkContext.broadcast(train(vocabulary))

    @F.arrow_udf(T.DoubleType())
    def scored(words: pa.Array) -> pa.Array:
        return pa.array(word_scores(model.value, words.to_pylist()))

    known = vocabulary.select("word", "c", scored("word").alias("score"))
    answers = asked.select("block", "word").join(known, "word").select("block", "word", "c", "score")

    def score_block(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        place = dict(zip(words["word"], range(len(words))))
        totals, chances = words["c"].to_numpy(), words["score"].to_numpy()
        rows = []
        for doc, text, held in zip(texts["id"], texts["text"], texts["held_out"]):
            at = np.array([place[word] for word in tokens(text)])
            counts = totals[at]
            base = np.log10((counts + 1) / (total + distinct + 1)).sum()
            score = float(chances[at].sum())
            rows.append((doc, held, len(counts), int((counts > 0).sum()), total, base, score, -score / np.log10(2) / (len(text.encode()) + 1)))
        return pd.DataFrame(rows, columns=[name.split()[0] for name in _SCORES.split(", ")])

    scores = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score_block, _SCORES)
    return scores.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(documents(spark, base_dir))
