"""Corpus reports against short, plain versions of what they count, on random made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from fuelscope.llm import language_model, licenses, mixing, personal_data, quality

SCHEMA = "doc_id long, text string, source string, n_words string, size string"  # the last two clash with results
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["\n", "\n\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "é", "ß", "İ", "😀", "\x00"]


def _joined(rnd, pieces, most):
    return "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, most)))


@pytest.fixture(scope="module")
def texts():
    """Texts made up of pieces of addresses, numbers, license phrases, symbols and odd white space."""
    rnd = random.Random(21)
    contact = ["a.b", "@", "x-y.org", ".", "c", "10", "255", "256", "0.0.1", "+1", "+", "(", ")", " ", "-", "4111 1111", "11111111", "5", "83", *ODD]
    legal = ["gnu", "General", "public", "license", "apache", "License", "cc", "BY", "mit", " ", " ", " ", "-", ", ", "x1", *ODD]
    prose = ["one ", "two ", "three ", "Four ", "#", "<b>", "$ ", "same line\n", "same line \n", *ODD]
    made = [_joined(rnd, pieces, most) for pieces in (contact, legal, prose) for most in (6, 30, 90) for _ in range(120)]
    phrases = ["GNU General Public License", "the apache license", "cc by", "MIT-License", "mit license mit license"]
    made += [f"{_joined(rnd, legal, 8)} {phrase} {_joined(rnd, legal, 8)}" for phrase in phrases for _ in range(20)]
    return [None, "", *made, made[5], made[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(n, text, None, "w", "s") for n, text in enumerate(texts)], SCHEMA).cache()


def _luhn(digits):
    doubled = [int(d) * (2 - n % 2) if n % 2 == 0 else int(d) for n, d in enumerate(digits[::-1], 1)]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _base_spans(text):
    for found in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", found
    for found in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in found[0].split(".")):
            yield "ip", found
    for found in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", found[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            yield "card", found
    for found in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
            yield "phone", found


def test_personal_data(docs, texts):
    seen = Counter()
    for row in personal_data.personal_data_report(docs).collect():
        spans = [(kind, found.start(), found.end()) for kind, found in _base_spans(texts[row["doc_id"]] or "")]
        counts = Counter(kind for kind, *_ in spans)
        seen += counts
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[kind] for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert {f"{kind}:{start}:{end}" for kind, start, end in spans} <= set(row["spans"].split(","))
    assert min(seen[kind] for kind in ("email", "ip", "card", "phone")) > 0


def test_quality_counts(docs, texts):
    for row in quality.quality_report(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4))
        repeated = {at + k for at in range(len(words) - 4) if windows[tuple(words[at : at + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == sum(bool(WORD.search(line)) and line in lines[:n] for n, line in enumerate(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_filter_and_redaction_keep_all_columns(docs, texts):
    kept = {row["doc_id"] for row in quality.quality_report(docs).where("kept").collect()}
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {row["doc_id"] for row in good.collect()} == kept
    clean = personal_data.redact_text(docs)
    assert clean.columns == docs.columns
    for row in clean.collect():
        text = texts[row["doc_id"]]
        assert (row["text"] is None) == (text is None)
        assert row["text"] == text or personal_data.find_spans(text)


def test_license_phrases(docs, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    seen = set()
    for row in licenses.license_report(docs).collect():
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        seen |= labels
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(","))
    assert seen == set(phrases.values())


def test_word_count_scores(docs, texts):
    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")), None]

    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    counts = Counter(token for n, text in enumerate(texts) if not held_out[n] for token in tokens(text))
    total = sum(counts.values())
    for row in language_model.score_documents(docs).collect():
        found = tokens(texts[row["doc_id"]])
        assert row["held_out"] == held_out[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found), rel_tol=1e-9)
        assert row["score"] < 0


def _targets(sizes):
    """Word targets by source: shares of 150 % of all words by weight, at most twice what a source has."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: (3, 1, 2)[n % 3] for n, source in enumerate(order)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_sources:
        whole = sum(weight[source] for source in open_sources)
        full = {source for source in open_sources if left * weight[source] / whole > 2 * sizes[source]}
        for source in full or open_sources:
            target[source] = 2.0 * sizes[source] if full else left * weight[source] / whole
        left -= sum(target[source] for source in full)
        open_sources -= full or open_sources
    return target


def test_mix_targets(spark):
    rnd = random.Random(22)
    names = ["b", "a", "Z", "é", "😀", "￮", "", None]
    rows = [(n, "w " * rnd.randint(0, 30), rnd.choice(names[: 1 + n % 8]), "w", "s") for n in range(900)]
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(text) // 2
    wanted = _targets(sizes)
    for row in mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect():
        _, text, source, *_ = rows[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (len(text) // 2, sizes[source])
        assert math.isclose(row["target"], wanted[source], rel_tol=1e-9)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
