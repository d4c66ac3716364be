"""The random field against all sequences of states, and its accuracy on held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fuelscope.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, score string, _key string"
PLAIN = [a + b + c for a in ("ka", "lo", "mi", "ter", "sa") for b in ("ba", "ren", "su", "vi") for c in ("n", "ta", "vel", "dor", "l")]
RUDE = ["dolt", "oafish", "nitwit", "blockhead"]  # made-up labels mark texts with these words as toxic


def _text(rnd, toxic):
    words = [rnd.choice(PLAIN) for _ in range(rnd.randint(20, 80))]
    for _ in range(rnd.randint(2, 4) if toxic else 0):
        words.insert(rnd.randrange(len(words)), rnd.choice(RUDE) + rnd.choice(["", "s", "ly"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rnd = random.Random(5)
    return [(n, _text(rnd, n % 6 == 0), int(n % 6 == 0)) for n in range(700)]


def test_sums_equal_those_over_all_sequences():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths, moves = rng.integers(1, 7, 3), rng.normal(0, 1, (2, 2))
        weights = rng.normal(0, 2, lengths.sum())
        found, moved = toxicity.marginals(weights, toxicity._joined(lengths)[1], moves)
        expected, pairs = [], np.zeros((2, 2))
        for own in np.split(weights, np.cumsum(lengths)[:-1]):
            total, likely, its = 0.0, np.zeros(len(own)), np.zeros((2, 2))
            for states in itertools.product((0, 1), repeat=len(own)):
                links = list(zip(states, states[1:]))
                weight = np.exp(own @ states + sum(moves[link] for link in links))
                total, likely = total + weight, likely + weight * np.array(states)
                for link in links:
                    its[link] += weight
            expected += list(likely / total)
            pairs += its / total
        assert np.allclose(found, expected) and np.allclose(moved, pairs)


def test_held_out_texts_and_their_spans(labelled):
    model = toxicity.train([text for _, text, _ in labelled[:500]], [label for *_, label in labelled[:500]])
    held = labelled[500:]
    for (_, text, label), (score, many, spans) in zip(held, toxicity.judge(model, [text for _, text, _ in held], {})):
        assert (score >= toxicity.THRESHOLD) == bool(label)
        marked = {word for span in spans for word in text[span["start"] : span["end"]].split()}
        assert marked == {word for word in text.split() if word.startswith(tuple(RUDE))}
        assert many >= len(marked)


def test_report_over_odd_rows(spark, labelled):
    labels = spark.createDataFrame([(n, label) for n, _, label in labelled] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    rude = "İ said: NITWITS, dolt"
    odd = [(9001, None), (9002, ""), (9003, rude), (9003, rude), (9004, "kaban " * 300_000), (None, "dolt oafish")]
    df = spark.createDataFrame([(n, text, None, "", "") for n, text in [*((n, text) for n, text, _ in labelled), *odd]], SCHEMA).repartition(4)
    found = toxicity.toxicity_report(df, toxicity.fit(df, labels)).collect()
    assert len(found) == len(labelled) + len(odd) and all(0 <= row["score"] <= 1 for row in found)
    by_id = {row["doc_id"]: row for row in found}
    assert [by_id[n]["predicted"] for n in (9001, 9002, 9003, 9004, None)] == [0, 0, 1, 0, 1]
    assert [rude[s["start"] : s["end"]] for s in by_id[9003]["spans"]] == ["NITWITS, dolt"]


def test_without_labels_nothing_is_toxic(spark):
    labels, empty = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], SCHEMA)
    model = toxicity.fit(empty, labels)
    assert toxicity.toxicity_report(empty, model).count() == 0
    assert [score < 0.01 for score, *_ in toxicity.judge(model, ["dolt", ""], {})] == [True, True]
