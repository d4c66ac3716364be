"""Toxic spans by a linear-chain conditional random field.

Labels mark whole documents, so words are labelled first: a word of a toxic document
counts as toxic if it, or its beginning, is found in toxic documents so much more often
than in others that chance cannot explain it.  On these labelled words a random field with
two states learns weights for words, for their beginnings and for keeping or changing
the state.  Forward-backward sums then give every word of a text its probability.  These
add up to the score of the document and give the offsets of the spans.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.texts import documents

# Labelled documents that the model learns from, at most.
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3
SPAN_PROBABILITY = 0.5
NOISE = 0.1  # less likely words don't add to a score, or long texts would all get a high one
FEATURES = 1 << 20
STARTS = range(4, 8)  # lengths of the beginnings of words
GROUP_WORDS = 250_000  # words whose sums are taken together
KNOWN_WORDS = 300_000  # words whose weight a task remembers

WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return WORD.findall(lower(text))


def lower(text: str) -> str:
    """``text`` in lower case and of the same length; only this one capital would become two characters."""
    return text.replace("\u0130", "I").lower()


def pieces(word: str) -> list[str]:
    """The word and its beginnings, told apart by their marks."""
    return [f"={word}", *[f"^{word[:n]}" for n in STARTS if n <= len(word)]]


def features(word: str) -> list[int]:
    return [zlib.crc32(piece.encode()) % FEATURES for piece in pieces(word)]


def forward(weights: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Probabilities of the two states at each word, given the words up to it.

    ``weights`` holds each word's factor for the toxic state and ``links`` the factors
    [from, to] of the link into it.  The chain is cut into about as many parts as each
    has links; all parts are multiplied side by side for both states they may start
    in, then joined, so that the steps grow with the square root.
    """
    many = len(weights)
    side = max(1, int(many**0.5))
    parts = -(-many // side)

    def laid_out(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.pad(values, (0, parts * side - many), constant_values=1).reshape(parts, side).T)

    toxic = laid_out(weights)
    (clean_clean, clean_toxic), (toxic_clean, toxic_toxic) = ([laid_out(to) for to in row] for row in links)
    reached = np.empty((side, 2, 2, parts))  # word of the part, state now, state before the part
    now = np.eye(2)[:, :, None] * np.ones(parts)
    for at in range(side):
        reached[at, 0] = now[0] * clean_clean[at] + now[1] * toxic_clean[at]
        reached[at, 1] = (now[0] * clean_toxic[at] + now[1] * toxic_toxic[at]) * toxic[at]
        if at % 8 == 7:
            reached[at] /= reached[at].sum(axis=(0, 1))
        now = reached[at]
    entering = np.full((2, parts), 0.5)
    for at in range(1, parts):
        through = now[:, :, at - 1] @ entering[:, at - 1]
        entering[:, at] = through / through.sum()
    out = (reached[:, :, 0] * entering[0] + reached[:, :, 1] * entering[1]).transpose(1, 2, 0).reshape(2, -1)[:, :many]
    return out / out.sum(axis=0)


def marginals(weights: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of the toxic state for every word, and expected numbers of moves between states.

    ``weights`` holds each word's log weight of the toxic state, ``first`` marks the
    words that start a text and ``moves`` the log weights [from, to] of links.  A link into
    a first word has the same weight for all states, so texts do not touch.
    """
    factor = np.exp(np.clip(weights, -30, 30))
    links = np.where(first, 1.0, np.exp(moves)[:, :, None])
    ahead = forward(factor, links)
    # The same from the end: what follows a word, through the link into the next one.
    turned = np.roll(links.transpose(1, 0, 2), -1, axis=2)[:, :, ::-1].copy()
    turned[:, :, 0] = 1
    behind = forward(factor[::-1], turned)[:, ::-1]
    # Both hold the word's own weight, so one is taken out.
    both = ahead * behind
    both[1] /= factor
    before = np.roll(ahead, 1, axis=1)
    pairs = before[:, None] * links * behind[None, :]
    pairs /= pairs.sum(axis=(0, 1))
    return both[1] / both.sum(axis=0), pairs[:, :, ~first].sum(axis=2)


def telling(in_toxic: np.ndarray, in_others: np.ndarray, toxic: int, others: int) -> np.ndarray:
    """Features held by toxic texts too often for chance, given the texts of both kinds that hold each.

    The chance that so many of a feature's texts are toxic by luck must be below one in
    the number of features tested, and toxic texts must hold it six times as often.
    """
    tested, share = (in_toxic > 2).sum(), toxic / (toxic + others)
    found = np.zeros(len(in_toxic), bool)
    for at in np.flatnonzero((in_toxic > 2) & (in_toxic * others > 6 * in_others * toxic)):
        t, o = int(in_toxic[at]), int(in_others[at])
        luck = lgamma(t + o + 1) - lgamma(t + 1) - lgamma(o + 1) + t * log(share) + o * log1p(-share)
        found[at] = luck < -log(20 * tested)
    return found


class Adam:
    """Steps of bounded size along averaged gradients."""

    def __init__(self, size: int, rate: float):
        self.mean, self.square, self.turn, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.turn += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.turn), self.square / (1 - 0.99**self.turn)
        return self.rate * mean / (np.sqrt(square) + 1e-8)


@dataclass
class ToxicityModel:
    """Weights of the random field, and of the line that turns its sums into a score."""

    weights: np.ndarray  # by feature
    base: float  # log weight of the toxic state for any word
    moves: np.ndarray  # log weights [from, to]
    line: np.ndarray  # constant, log of the toxic words, log of their share

    def word_weights(self, found: list[str], known: dict[str, float]) -> list[float]:
        """The log weight of the toxic state for each word; ``known`` remembers them."""
        fresh = list(set(found).difference(known))
        if fresh:
            if len(known) > KNOWN_WORDS:
                known.clear()
                fresh = list(set(found))
            parts = [features(word) for word in fresh]
            starts = np.cumsum([0, *map(len, parts[:-1])])
            known.update(zip(fresh, (self.base + np.add.reduceat(self.weights[list(chain.from_iterable(parts))], starts)).tolist()))
        return list(map(known.__getitem__, found))

    def score(self, toxic: np.ndarray, many: np.ndarray) -> np.ndarray:
        """The scores of texts with ``toxic`` expected toxic words among ``many``."""
        return 1 / (1 + np.exp(-measures(toxic, many) @ self.line))


def counted(likely: np.ndarray) -> np.ndarray:
    """What each word adds to the expected number of toxic words."""
    return np.where(likely >= NOISE, likely, 0)


def measures(toxic: np.ndarray, many: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(toxic)), np.log(toxic + 0.05), np.log((toxic + 0.05) / (many + 50))], axis=1)


def _joined(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's text, and a mark on first words."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    return text, np.diff(text, prepend=-1) != 0


class Vocabulary:
    """The different words of some texts, by number, with the features of each."""

    def __init__(self, texts: list[str]):
        number: dict[str, int] = {}
        self.texts = [np.fromiter((number.setdefault(w, len(number)) for w in words(text)), np.int32) for text in texts]
        parts = [features(word) for word in number]
        self.many = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.many) - self.many
        self.features = np.fromiter(chain.from_iterable(parts), np.int32, self.many.sum())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Of each word, the sum of its features' ``weights``."""
        return np.add.reduceat(weights[self.features], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Of each feature, the sum of its words' ``values``."""
        return np.bincount(self.features, np.repeat(values, self.many), FEATURES)

    def texts_with(self, chosen: np.ndarray) -> np.ndarray:
        """Of each feature, how many of the ``chosen`` texts hold it."""
        held = np.zeros(FEATURES, np.int64)
        for at in chosen:
            its = np.unique(self.texts[at])
            held[np.unique(np.concatenate([self.features[s : s + m] for s, m in zip(self.starts[its], self.many[its])] or [[]])).astype(int)] += 1
        return held

    def groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Whole texts in groups of bounded length: their numbers, their words and a mark on first words."""
        ends = np.cumsum([len(found) for found in self.texts])
        for group in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // GROUP_WORDS)) + 1):
            text, first = _joined(np.array([len(self.texts[at]) for at in group]))
            if len(text):
                yield group[text], np.concatenate([self.texts[at] for at in group]), first


def train(texts: list[str], labels: list[int], turns: int = 40) -> ToxicityModel:
    """Fit a model to labelled texts.  Without texts of both kinds every score is the share of toxic ones."""
    toxic = np.array(labels, int)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1) if toxic.any() else 0.0
    model = ToxicityModel(np.zeros(FEATURES), -6.0, np.zeros((2, 2)), np.array([log(share / (1 - share)) if share else -30.0, 0, 0]))
    found = Vocabulary(texts)
    if not 0 < toxic.sum() < len(toxic) or not len(found.many):
        return model
    marks = telling(found.texts_with(np.flatnonzero(toxic)), found.texts_with(np.flatnonzero(toxic == 0)), toxic.sum(), (toxic == 0).sum())
    if not marks.any():
        return model
    marked = found.sums(marks.astype(int)) > 0
    groups = [(text, word, first, (marked[word] & (toxic[text] == 1)).astype(np.int8)) for text, word, first in found.groups()]

    by_feature, by_rest = Adam(FEATURES, 0.3), Adam(5, 0.1)
    for _ in range(turns):
        weights, missing, moved = model.base + found.sums(model.weights), np.zeros(len(found.many)), np.zeros((2, 2))
        for _, word, first, wanted in groups:
            likely, pairs = marginals(weights[word], first, model.moves)
            missing += np.bincount(word, wanted - likely, len(missing))
            links = np.flatnonzero(~first)
            moved += np.bincount(2 * wanted[links - 1] + wanted[links], minlength=4).reshape(2, 2) - pairs
        model.weights += by_feature.step(found.spread(missing) - 0.05 * model.weights)
        step = by_rest.step(np.append((moved - 0.05 * model.moves).ravel(), missing.sum()))
        model.moves, model.base = model.moves + step[:4].reshape(2, 2), model.base + step[4]
    model.weights = model.weights.astype(np.float32)
    weights, expected = model.base + found.sums(model.weights), np.zeros(len(texts))
    for text, word, first, _ in groups:
        expected += np.bincount(text, counted(marginals(weights[word], first, model.moves)[0]), len(texts))
    model.line = fit_line(measures(expected, np.array([len(own) for own in found.texts])), toxic)
    return model


def fit_line(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps, with a small penalty on the slopes."""
    line, penalty = np.zeros(x.shape[1]), np.diag([1e-6, *[0.1] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (wanted - p) - penalty @ line
        line = line + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return line


FIELDS = {
    "score": pa.float64(),
    "n_toxic_words": pa.int64(),
    "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
}


def toxic_spans(text: str, likely: np.ndarray) -> list[dict[str, int]]:
    """Offsets of runs of toxic words, in characters of the text."""
    spans: list[dict[str, int]] = []
    last = -2
    for at, found in enumerate(WORD.finditer(lower(text))):
        if likely[at]:
            if last == at - 1:
                spans[-1]["end"] = found.end()
            else:
                spans.append({"start": found.start(), "end": found.end()})
            last = at
    return spans


def judge(model: ToxicityModel, texts: list[str], known: dict[str, float]) -> Iterator[tuple]:
    """The values of ``FIELDS`` for every text, taken together in groups of whole texts."""
    group: list[tuple[str, list[float]]] = []
    held = 0
    for at, text in enumerate(texts):
        weights = model.word_weights(words(text), known)
        group.append((text, weights))
        held += len(weights)
        if held >= GROUP_WORDS or at == len(texts) - 1:
            lengths = np.array([len(w) for _, w in group])
            number, first = _joined(lengths)
            found = marginals(np.concatenate([w for _, w in group]).astype(float), first, model.moves)[0] if held else np.zeros(0)
            scores = model.score(np.bincount(number, counted(found), len(group)), lengths)
            ends = np.cumsum(lengths)
            for (own, _), end, length, score in zip(group, ends, lengths, scores):
                likely = found[end - length : end] >= SPAN_PROBABILITY
                yield float(score), int(likely.sum()), toxic_spans(own, likely) if likely.any() else []
            group, held = [], 0


def toxicity(model: ToxicityModel) -> Column:
    """A column function: the score, number of toxic words and spans of each text, as a struct."""
    known: dict[str, float] = {}

    def run(texts: pa.Array) -> pa.Array:
        rows = [dict(zip(FIELDS, found)) for found in judge(model, [text or "" for text in texts.to_pylist()], known)]
        return pa.array(rows, pa.struct(list(FIELDS.items())))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "score double, n_toxic_words long, spans array<struct<start: long, end: long>>")


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of at most ``most`` of the labelled rows, chosen by a hash of their keys.

    Keys are chosen first, and one task then learns from the texts of the chosen rows.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = usable.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).orderBy(F.xxhash64("_key"), "_label").limit(most)
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((k, t or "", y) for batch in batches for k, t, y in zip(*[c.to_pylist() for c in batch.columns]))
        yield pa.record_batch([pa.array([pickle.dumps(train([t for _, t, _ in held], [y for *_, y in held]))], pa.binary())], ["model"])

    learned = rows.select("_key", "_text", "_label").repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(learned["model"]) if learned else train([], [])


def toxicity_report(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key``, score, predicted (1 from ``threshold``), n_toxic_words and spans of every row.

    A null text counts as empty and an empty one has the score of a text without
    toxic words.  Repeated rows are judged each on its own; other columns are left
    out, and an empty table gives no rows.
    """
    found = df.select(F.col(key), toxicity(model)(F.col(text)).alias("_found"))
    return found.select(
        key, "_found.score", (F.col("_found.score") >= threshold).cast("int").alias("predicted"), "_found.n_toxic_words", "_found.spans"
    )


def held_out(key: str) -> Column:
    """Rows that are never learned from: a quarter of all, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    found = toxicity_report(docs, fit(docs, labels.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "n_toxic_words", "spans")
