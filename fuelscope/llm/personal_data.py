"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email addresses, IPv4 addresses, payment cards (Luhn) and phone numbers are
reported whenever their pattern and check hold; context moves only their score.
Bank accounts (ISO 7064 mod 97), national ids and access secrets are reported
when checksum and context together reach ``MIN_SCORE``.

The scanners are linear in the text: each pattern can start only where a run of
its characters starts, so long runs that never match are read once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.texts import documents, per_text, with_result

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")
MIN_SCORE = 0.6
CONTEXT_CHARS = 60

# Score of a confirmed pattern without context, and the words that raise it.
START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3, "secret": 0.3}
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|mobile|\btel\b|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I),
    "national_id": re.compile(r"social security|\bssn\b|national id|tax id", re.I),
    "secret": re.compile(r"token|secret|password|api[_ -]?key|credential", re.I),
}

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{24,}+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    total = sum(doubled[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def mod97(account: str) -> bool:
    """ISO 7064: the country and check digits move to the end, letters count from 10."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  The local part is the run of allowed characters before an ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass their pattern and checksum, by kind and then start."""
    if "@" in text:
        for start, end in emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        if mod97(m[0].replace(" ", "")):
            yield "iban", m.start(), m.end()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()
    for m in _SECRET.finditer(text):
        if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]):
            yield "secret", m.start(), m.end()


def find_spans(text: str) -> list[Span]:
    """All personal data in ``text`` in code points, ordered by kind and start."""
    found = []
    for kind, start, end in _proposed(text):
        around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS // 2]
        score = min(1.0, START_SCORE[kind] + (0.4 if CONTEXT[kind].search(around) else 0.0))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append(Span(kind, start, end, score))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


FIELDS = {f"n_{kind}": pa.int64() for kind in BASE_KINDS} | {"base_sha256": pa.string(), "spans": pa.string(), "score": pa.float64()}


def _report(text: str) -> tuple:
    spans = find_spans(text)
    base = [s for s in spans if s.kind in BASE_KINDS]
    counts = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
    return (*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), max((s.score for s in spans), default=0.0))


def personal_data_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, spans and highest score per row of ``df``; a null text counts as empty."""
    return with_result(df, key, text, per_text(_report, FIELDS))


def redact_text(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the personal data in ``text`` replaced by placeholders; null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t) for t in texts.to_pylist()], type=pa.string())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return df.withColumn(text, F.arrow_udf(run, "string")(F.col(text)))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(documents(spark, base_dir))
