"""Quality rules: compression bands.

Repetitive text compresses far better than prose and random characters hardly
at all.  A text is kept when its zstandard ratio (compressed / original bytes)
lies inside a band that depends on its length, and the ratio of every full
chunk of it lies inside the chunk band, so a junk section cannot hide in a long
text.  The last chunk ends where the text ends and may overlap the one before.  Two plain rules come first: too few words, or too many of them in
repeated five-word windows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from fuelscope.llm.texts import documents, per_text, with_result

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@cache
def _compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=level)


@dataclass(frozen=True)
class CompressionBands:
    """Limits on zstandard ratios.

    ``by_length`` holds (bytes from, lowest ratio, highest ratio); the last entry
    whose length a text reaches applies.  Short texts carry the frame overhead and
    little context, so their band is wide.
    """

    by_length: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 9.0),
        (128, 0.45, 1.1),
        (512, 0.42, 0.95),
        (1024, 0.40, 0.90),
        (2048, 0.38, 0.85),
        (4096, 0.36, 0.80),
        (16384, 0.33, 0.80),
    )
    chunk_bytes: int = 2048
    chunk_low: float = 0.36
    chunk_high: float = 0.90
    level: int = 3

    def accept(self, text: bytes) -> tuple[bool, float]:
        """Whether ``text`` lies inside every band, and its whole ratio (0 if empty)."""
        if not text:
            return False, 0.0
        size = _compressor(self.level)
        ratio = len(size.compress(text)) / len(text)
        low, high = next((low, high) for start, low, high in reversed(self.by_length) if len(text) >= start)
        if not low <= ratio <= high:
            return False, ratio
        step = self.chunk_bytes
        starts = [*range(0, len(text) - step, step), len(text) - step] if len(text) >= step else []
        for start in starts:
            if not self.chunk_low <= len(size.compress(text[start : start + step])) / step <= self.chunk_high:
                return False, ratio
        return True, ratio


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    places = defaultdict(list)
    for at, window in enumerate(windows):
        places[window].append(at)
    covered = bytearray(len(words))
    for at in chain.from_iterable(found for found in places.values() if len(found) > 1):
        covered[at : at + WINDOW] = b"\1" * WINDOW
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "ratio": pa.float64(),
}


def judge(text: str, bands: CompressionBands = CompressionBands()) -> tuple:
    """The values of ``FIELDS`` for one text."""
    data = text.encode()
    words = data.split()
    repeated = repeated_words(words)
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    accepted, ratio = bands.accept(data)
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(text.count(c) for c in SYMBOLS),
        repeated_lines(text),
        repeated,
        failed,
        accepted and not failed,
        ratio,
    )


def quality_report(df: DataFrame, key: str = "doc_id", text: str = "text", bands: CompressionBands = CompressionBands()) -> DataFrame:
    """Counts, whole ratio and verdict per row of ``df``.

    A null text counts as empty; an empty text has no words and is not kept.
    Repeated rows are judged each on its own; other columns are left out.
    """
    return with_result(df, key, text, per_text(lambda t: judge(t, bands), FIELDS))


def keep_good(df: DataFrame, text: str = "text", bands: CompressionBands = CompressionBands()) -> DataFrame:
    """The rows of ``df``, all columns as they are, whose text passes the rules."""
    return df.where(per_text(lambda t: judge(t, bands), FIELDS)(df[text])["kept"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report of every document."""
    return quality_report(documents(spark, base_dir))
