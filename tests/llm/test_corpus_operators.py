"""Corpus operators on small made-up rows: brute-force answers, round trips and odd rows."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelscope.llm import (
    fingerprints,
    html_text,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
)

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ter") for b in ("ba", "ren", "su") for c in ("n", "ta", "vel", "dor")]
# ``extra`` and ``id`` clash with names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, id string, size string"


def _text(seed, words=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, null, empty, tiny and very long texts."""
    base, shared = _text(1, 200), _text(2, 20)
    edited = base.split()
    edited[50] = "changed"
    texts = [base, base, " ".join(edited), None, "", "x", _text(3) + " " + shared, shared + " " + _text(4), _text(5, 20_000), "é ñ ü " * 40]
    return [(n, text, None, None if n % 3 == 0 else f"s{n % 3}", "i", "s") for n, text in enumerate(texts, 10)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_packing_is_gapless_and_keeps_every_token(docs, rows):
    path = packing.default_tokenizer()
    tokenizer, encode = Tokenizer.from_file(path), packing.word_encoder(path)
    for text in ["Don't STOP!! a1b2 <|endoftext|> É́ İ x y", *(text or "" for _, text, *_ in rows[:8])]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    placed = packing.pack(docs).collect()
    ends = Counter()
    for piece in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert piece["offset"] == ends[piece["sequence_id"]]
        ends[piece["sequence_id"]] += piece["length"]
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
    assert len(ends) <= -(-sum(ends.values()) // packing.SEQUENCE_TOKENS) + 1


def test_plan_places_every_piece_once():
    rnd = random.Random(5)
    counts = Counter(rnd.randint(1, 100) for _ in range(3000))
    used, seen = Counter(), Counter()
    for run in packing.plan_rounds(counts, 100):
        for nth in range(run.count):
            sequence, offset = run.sequence + nth // run.each, run.offset + nth % run.each * run.length
            assert used[sequence] == offset
            used[sequence] += run.length
        seen[run.length] += run.count
    assert seen == counts and max(used.values()) <= 100


def test_fingerprints_follow_generalised_jaccard(docs, rows):
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    texts = [text or "" for _, text, *_ in rows]
    for n, (doc, *_) in enumerate(rows):
        text, after = texts[n], texts[(n + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(text.split() or [""]), Counter(edited.split() or [""])
        assert abs(found[doc]["near_edited"] - sum((a & b).values()) / sum((a | b).values())) < 0.15
    assert found[10]["fingerprint"] == found[11]["fingerprint"] and found[10]["near_next"] == 1


def test_fingerprints_are_precise(spark):
    texts = [_text(n) for n in range(60)]
    df = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    errors = []
    for row in fingerprints.edited_fingerprints(df).collect():
        a, b = Counter(texts[row["doc_id"]].split()), Counter(texts[(row["doc_id"] + 1) % len(texts)].split())
        errors.append(row["near_next"] - sum((a & b).values()) / sum((a | b).values()))
        assert len(row["fingerprint"]) == 8 * fingerprints.SAMPLES
    assert np.sqrt(np.mean(np.square(errors))) < 0.06


def test_ranks_are_those_of_spark_functions(spark):
    terms = np.array([3, -8, 5, 3, 2**62 + 1, -8, -8, 9, 5])
    found = fingerprints.least_ranks(terms, np.array([4, 5]))
    df = spark.createDataFrame([(text, int(term)) for text, term in zip([0] * 4 + [1] * 5, terms)], "text int, term long")

    def uniform(bits, part):
        return f"((shiftrightunsigned({bits}, {20 * part}) & 16777215) + 0.5D) / 16777216"

    for draw in (0, 6, 127):
        drawn = df.groupBy("text", "term").count().selectExpr("*", f"xxhash64(term, {draw // 4}, {draw % 4}) a").selectExpr("*", "xxhash64(a) b")
        drawn = drawn.selectExpr("*", f"-ln({uniform('a', 0)} * {uniform('a', 2)}) r", f"{uniform('xxhash64(b)', 1)} shift")
        rank = f"ln(-ln({uniform('b', 0)} * {uniform('b', 2)})) - r * (floor(ln(count) / r + shift) - shift + 1)"
        least = drawn.groupBy("text").agg(F.expr(f"min({rank})").alias("least")).orderBy("text")
        assert [row["least"] for row in least.collect()] == found[:, draw].tolist()


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(7)
    made = [(n, "w " * rnd.randint(0, 40), None, "hot" if n % 3 else rnd.choice(["a", "b", None]), "", "") for n in range(3000)]
    df = spark.createDataFrame(made, SCHEMA)
    source = {n: s for n, _, _, s, *_ in made}
    mixed = mixing.mix(df).collect()
    taken, target = Counter(), {}
    for row in mixed:
        assert row["taken"] <= 2 * row["size"]
        taken[source[row["doc_id"]]] += row["taken"]
        target[source[row["doc_id"]]] = row["target"]
    assert all(abs(taken[s] - target[s]) <= 80 for s in target)
    assert {(r["doc_id"], r["taken"]) for r in mixed} == {(r["doc_id"], r["taken"]) for r in mixing.mix(df.repartition(5)).collect()}
    named = df.withColumn("copies", F.lit("c"))
    assert mixing.take_mix(named).columns == named.columns
    assert mixing.take_mix(named).count() == sum(r["copies"] for r in mixed)


def test_personal_data_spans():
    # Made-up addresses and numbers; 4111 1111 1111 1111 is a public test card, the account number a public example.
    text = "mail a.b@c.example.org, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or 4111 1111 1111 1112 call +1 (663) 555-6869 iban GB82 WEST 1234 5698 7654 32"
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (663) 555-6869"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert not personal_data.find_spans(personal_data.redact(text))
    assert personal_data.find_spans("1" * 50_000 + "@" * 5000 + "a" * 50_000) == []


def test_language_model_learns(spark):
    made = [(n, _text(n), None, None, "", "") for n in range(200)] + [(999, "zqxj wvkq jjxz " * 40, None, None, "", "")]
    found = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    held = [r["bits_per_byte"] for doc, r in found.items() if r["held_out"] and doc != 999]
    assert held and max(held) < 2 < found[999]["bits_per_byte"] + 1
    assert len({r["train_tokens"] for r in found.values()}) == 1


def test_mixer_learns_from_every_word(spark):
    counts = {f"{_text(n).split()[0]}{n}": n % 300 + 1 for n in range(500)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, c long")
    model = language_model.train(vocabulary)
    weights, hits = language_model.mix_all(vocabulary, model, 100)
    assert hits.sum() == sum(8 * (len(word) + 1) * min(c, 200) for word, c in counts.items())
    alone, all_hits = language_model.mix_all(vocabulary, model, 1000)
    assert all_hits.sum() == hits.sum() and 0 < np.abs(weights - alone).max() < 0.5


def test_bit_counts_of_tasks_travel_in_few_bytes(spark):
    words, counts = [f"{_text(n).split()[0]}{n}" for n in range(20_000)], np.arange(20_000) % 300 + 1
    owner, value, _, slots = language_model.word_bits(words)
    ones, seen = (sum(np.bincount(row, counts[owner] * by, language_model.STARTS[-1]) for row in slots) for by in (value, 1))
    sent = list(language_model._slot_counts(iter([pa.RecordBatch.from_pydict({"word": words, "c": counts})])))
    assert sum(batch.nbytes for batch in sent) < 8 * np.count_nonzero(seen)
    halves = spark.createDataFrame(list(zip(words, counts.tolist())), "word string, c long").repartition(2)
    model = language_model.train(halves)
    assert (model.ones == ones.astype(np.float32)).all() and (model.seen == seen.astype(np.float32)).all()


def test_quality_rules():
    rnd = random.Random(8)
    assert quality.judge(" ".join("".join(rnd.choices("abdegiklmnorstuvy", k=rnd.randint(2, 9))) for _ in range(150)))[6]
    assert not quality.judge("and " * 200)[6] and not quality.judge("")[6]
    assert quality.repeated_words(b"a b c d e f a b c d e".split()) == 10
    assert quality.repeated_lines("a\n\na\n b\n b\nb") == 2


def test_junk_at_the_end_of_a_long_text_is_found():
    rnd = random.Random(9)
    prose = " ".join("".join(rnd.choices("abdegiklmnorstuvy", k=rnd.randint(2, 9))) for _ in range(8000))[: 2048 * 15].encode()
    bands = quality.CompressionBands()
    assert bands.accept(prose)[0] and bands.accept(prose + prose[:1000])[0]
    assert not bands.accept(prose + b"-" * 1900)[0]  # made-up junk, shorter than a chunk


def test_license_templates():
    found = licenses.scan("Text. Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")
    assert found[1:6] == (2, 3, 11, "cc-by,mit", "cc-by,cc-by-notice,mit,mit-notice")
    assert licenses.scan("released under the old mit license")[5] == "mit"  # a mandatory word is missing


def test_near_duplicates(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {10: 10, 11: 10, 12: 10, 13: 13, 14: 13, 15: 15, 16: 16, 17: 17, 18: 18, 19: 19}
    assert near_duplicates.keep_one_of_each(docs).count() == 7


def test_links_between_matched_texts_join_their_classes(spark):
    words = [f"w{n}" for n in range(140)]
    chain = [" ".join(words[start : start + 104]) for start in (0, 10, 20, 30)]  # only neighbours are alike
    mixed = [" ".join(words[start : start + 52] + words[start + 70 : start + 100]) for start in (0, 15, 30)]
    texts = [chain[0], chain[3], *mixed, chain[1], chain[2]]
    rows = [(n, text, [7]) for n, text in enumerate(texts, 1)]  # all in one bucket
    df = spark.createDataFrame(rows, "id long, text string, sketches array<long>")
    roots = {r["u"]: r["root"] for r in near_duplicates.similar_roots(df.select("id", "sketches"), df.select("id", "text")).collect()}
    assert roots == {2: 1, 6: 1, 7: 1}


def test_classes_equal_aligning_all_pairs(spark):
    """Copies of one made-up text with a few changed words each, so that many pairs lie near the limit."""
    rnd = random.Random(11)
    base, texts = _text(12, 150).split(), []
    for n in range(150):
        words = list(base)
        for at in rnd.sample(range(150), rnd.randint(1, 5)):
            words[at] = f"new{rnd.randint(0, 400)}"
        texts.append(" ".join(words))
    read = [near_duplicates.shingles(text) for text in texts]
    wanted = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if near_duplicates.aligned_similarity(read[a], read[b]) >= near_duplicates.SIMILARITY:
                low, high = sorted((wanted[a], wanted[b]))
                wanted = [low if root == high else root for root in wanted]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(df).collect()}
    assert 1 < len(set(wanted)) < len(texts)
    assert [found[n] for n in range(len(texts))] == wanted


def test_parities_never_differ_in_more_slots_than_texts_in_shingles():
    rnd = random.Random(13)
    for _ in range(200):
        a, b = (near_duplicates.shingles(" ".join(rnd.choices(WORDS[: rnd.choice([2, 9])], k=rnd.randint(0, 900)))) for _ in range(2))
        differing = sum(bin(int(x) & (2**64 - 1)).count("1") for x in near_duplicates.parities(a) ^ near_duplicates.parities(b))
        assert differing <= len(np.setxor1d(near_duplicates.labelled(a), near_duplicates.labelled(b)))


def test_page_text():
    page = "<head><title>t</title></head><nav><li><a href='/'>Home</a></nav><article><h1>Head</h1><p>One &amp;  two<br>three<p>Four</article><footer>End</footer>"
    model = html_text.train([page.replace("Head", word) for word in WORDS])
    assert html_text.main_texts(model, [page, "", page.replace("article", "main")]) == ["Head\n\nOne & two three\n\nFour", "", "Head\n\nOne & two three\n\nFour"]


PAGE = """<head><title>t</title></head><body><nav><ul><li><a href='/'>Home {n}</a></ul></nav><{box}><h1>{head}</h1><p>{first}</p>
<div class='advert'><p>Buy {n} now</p></div><p>{second}</p></{end}><div class='comments'><p>{comment}</p></div><footer>Ends {n}</footer></body>"""


def _pages(many, box):
    """Made-up pages, and the main text of each."""
    pages, texts = [], []
    for n in range(many):
        parts = [_text(f"{n}{part}", words) for part, words in (("h", 4), ("f", 60), ("s", 30), ("c", 12))]
        head, first, second, comment = parts
        pages.append(PAGE.format(n=n, box=box, end=box.split()[0], head=head, first=first, second=second, comment=comment))
        texts.append("\n\n".join(parts[:3]))
    return pages, texts


@pytest.mark.parametrize("learned", ["article", "div"])
def test_articles_are_found_in_any_container(learned):
    model = html_text.train(_pages(60, learned)[0])
    for box in ("article", "section", "div", "div id='c1'", "div class='page-body'", "td class='wide x9'"):
        pages, texts = _pages(20, box)
        assert html_text.main_texts(model, pages) == texts


def test_odd_pages(spark):
    """Null and empty pages have no text; repeated rows and null ids stay."""
    schema = "page_id long, url string, html string, text string, drawn string"
    assert html_text.extract(spark.createDataFrame([], schema)).count() == 0
    pages, texts = _pages(40, "div class='page-body'")
    rows = [(n, "u", page, "t", "d") for n, page in enumerate(pages)] + [(0, "u", pages[0], "t", "d"), (None, None, pages[1], None, None)]
    rows += [(50, "u", None, "t", "d"), (51, "u", "", "t", "d")]
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract(spark.createDataFrame(rows, schema)).collect()]
    wanted = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (50, ""), (51, "")]
    assert Counter(found) == Counter((page, text, len(text)) for page, text in wanted)


def test_gradients_match_differences():
    model, rng = html_text.BlockLabeller(), np.random.default_rng(1)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, mask = rng.random((5, 2, html_text.INPUTS)), np.ones((5, 2, 1))
    wanted = rng.integers(0, 2, (5, 2))
    slopes = model.gradients(x, mask, wanted)

    def loss():
        p = model.scores(x, mask)
        return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

    for key in ("wf", "ub", "v"):
        model.weights[key][1, 0] += 1e-4
        up = loss()
        model.weights[key][1, 0] -= 2e-4
        assert abs((up - loss()) / 2e-4 - slopes[key][1, 0]) < 1e-3
        model.weights[key][1, 0] += 1e-4
