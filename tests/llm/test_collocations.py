"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fuelscope.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f long"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _counts(rows):
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found["und" if lang is None else lang].update(" ".join(words[at : at + size]) for at in range(len(words) - size + 1))
    return found


def _expected(rows, support, top):
    out = []
    for lang, count in _counts(rows).items():
        candidates = {phrase: a for phrase, a in count.items() if " " in phrase and a >= support}
        inside = set()
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if len(words) == 3:
                inside |= {part for part in (" ".join(words[:2]), " ".join(words[1:])) if 100 * a >= 50 * candidates[part]}
        found = []
        for phrase in candidates.keys() - inside:
            a, words = candidates[phrase], phrase.split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.append((-score, -a, phrase.encode(), (phrase, a, *cuts[k])))
        words = sum(f for phrase, f in count.items() if " " not in phrase)
        out += [(lang, rank, *row, words, -score) for rank, (score, _, _, row) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rnd = random.Random(2)
    vocabulary = ["New", "york", "city", "é", "Éa", "x\x00y", "b|c", "of", "the", " ", "a\x1cb"]
    rows = [
        (n, rnd.choice(" \t").join(rnd.choice(vocabulary) + rnd.choice(["", "", "", ",", "\n", "\r"]) for _ in range(60)), rnd.choice(["en", "en", None, "und"]), "p", 1)
        for n in range(60)
    ]
    rows += [(90 + n, "Same words again and again.", "de", None, None) for n in range(12)]  # repeated rows
    rows += [(200, None, "en", "p", 1), (201, "", None, "p", 1), (202, "of the " * 3000, "en", "p", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for support, top in ((10, 2000), (3, 5)):
        found = sorted(tuple(row) for row in collocations.collocations(df, support=support, top=top).collect())
        assert found == _expected(rows, support, top)


def test_scores_pass_64_bits(spark):
    many = 4_000_000_000
    counts = spark.createDataFrame([("en", "a", many), ("en", "b", many + 1)], "lang string, phrase string, f long")
    phrase = spark.createDataFrame([("en", "a b", many - 1)], "lang string, phrase string, f long")
    row = collocations._scored(phrase, counts).first()
    assert row["score"] == 1_000_000 * (many - 1) ** 2 // (many * (many + 1))


def test_empty_tables_give_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA)).count() == 0
