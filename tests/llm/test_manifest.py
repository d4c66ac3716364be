"""The manifest against a tree that is hashed anew for every row."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fuelscope.llm.manifest import BLOCK, manifest

# ``path``, ``digest`` and ``tree`` clash with names that the operator uses inside.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, digest string, tree string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc, source, lang, n_chars, text):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][at : at + 3]) for at in range(0, len(levels[-1]), 3)])
    return levels


def _climb(levels, at):
    for nodes in levels[:-1]:
        yield nodes[at // 3 * 3 : at // 3 * 3 + 3], at % 3
        at //= 3


def _expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([_leaf(*row[:5]) for row in sorted(by_source[s])]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    root = top[-1][0]
    for nth, source in enumerate(sources):
        for at, row in enumerate(sorted(by_source[source])):
            text = row[4].replace("\n", "") if row[4] and row[0] % 2 else row[4]
            digest, siblings = _leaf(*row[:4], text), []
            for run, slot in [*_climb(trees[source], at), *_climb(top, nth)]:
                siblings += run[:slot] + run[slot + 1 :]
                digest = _hash([*run[:slot], digest, *run[slot + 1 :]])
            yield row[0], trees[source][0][at], trees[source][-1][0], root, _hash(siblings), digest, digest == root


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(6)
    hot = [(n, "hot", "en", n, rnd.choice(["a\nb", "a b", "", None, "é\n"]), "p", "d", "t") for n in range(BLOCK + 40)]
    small = [(10_000 + n, rnd.choice([None, "", "a", "Z", "é", "-", "."]), None, None, "x\ny", "p", "d", "t") for n in range(60)]
    return [*hot, *small, (20_000, "alone", "en", 1, "one\n" * 10_000, "p", "d", "t")]


def test_manifest_equals_a_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    arrived = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest(df.withColumn("arrived", arrived), received={"text": "arrived"})
    assert sorted(tuple(row) for row in found.collect()) == sorted(_expected(rows))


def test_unchanged_rows_are_verified(spark, rows):
    few = rows[-20:] + rows[-3:]  # repeated rows are leaves of their own
    found = manifest(spark.createDataFrame(few, SCHEMA)).collect()
    assert len(found) == 23 and all(row["verified"] for row in found)


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark):
    row = manifest(spark.createDataFrame([(None, None, None, None, None, "", "", "")], SCHEMA)).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _hash("-----")
    assert row["proof_sha256"] == _hash("")
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
