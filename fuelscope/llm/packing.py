"""Best-fit packing of tokenized documents into training sequences.

Documents are tokenized once, and only those longer than a sequence are cut.
Packing then runs in bulk rounds over pieces of one length at a time, longest
first.  In each round the open gaps are swept in order of size; every piece goes
to the smallest gap that holds it, and pieces that want the same gap are told
apart by their rank.  Gaps shrink and the next round follows.

Lengths are whole numbers up to the sequence length, so sequences in the same
state form runs: a round handles a whole run at once, and the table of rounds
stays a few thousand rows however many documents there are.  Spark ranks the
pieces of each length and looks every piece's place up in that table.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fuelscope.llm.texts import documents
from fuelscope.operators.checkpointing import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
BLOCK_PIECES = 20_000

# A word of Latin letters, perhaps with marks after it.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:;=-@\[-`{-~]*)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering recent words.

    It suits tokenizers that drop white space and lower-case: no token then spans
    white space, and a text's ids are those of its words in turn.  Words of plain
    Latin letters skip the normalizer and go straight to the merge model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = str.maketrans({c: _byte_chars(c) for c in map(chr, range(0xC0, 0x100))})
        self.known: dict[bytes, bytes] = {}
        probe = "Ab c\u00c9d, x1 a.b**"
        if self(probe) != _packed(self.tokenizer.encode(probe, add_special_tokens=False).ids):
            raise ValueError(f"{path} is not a lower-casing tokenizer that drops white space")

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if not plain:
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = [plain[1].lower().translate(self.letters), plain[2]]
        return _packed([token.id for part in parts for token in self.model.tokenize(part)])

    def __call__(self, text: str) -> bytes:
        words, known = text.encode().split(), self.known
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.word(word)
            return b"".join([known[word] for word in words])


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else b"".join(i.to_bytes(4, "little") for i in ids)


def _byte_chars(letter: str) -> str:
    """``letter`` in the printable characters that stand for its UTF-8 bytes."""
    return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letter)[0][0]


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(df: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: all its ids and the end id, cut at multiples of ``capacity``.

    A null or empty text is a single end id.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    )
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return df.select("doc_id", "text").mapInArrow(run, PIECE_FIELDS)


class Run(NamedTuple):
    """Pieces of one length, by rank from ``rank`` on, placed ``each`` to a sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def plan_rounds(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, given how many there are of each."""
    placed: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), by size
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, sequence, many = gaps.pop(at)
            else:
                gap, sequence, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            rest = 0 if full == many else left - full * each
            taken = full * each + rest
            placed.append(Run(length, rank, taken, sequence, each, capacity - gap))
            used = full + bool(rest)
            for size, first, number in (
                (gap - each * length, sequence, full),
                (gap - rest * length, sequence + full, int(bool(rest))),
                (gap, sequence + used, many - used),
            ):
                if size and number:
                    insort(gaps, (size, first, number))
            rank, left = rank + taken, left - taken
    return placed


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``rank`` from 0 among those of equal length.

    Pieces are ranked in blocks and blocks are then lined up, so a length that
    very many pieces share is spread over tasks.
    """
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "_block")
        .count()
        .select("length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .withColumn("rank", F.col("_before") + F.col("_within"))
        .drop("_block", "_before", "_within")
    )


def pack(df: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack the documents of ``df`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.  Repeated rows are packed as often as they occur.  An empty table gives
    no rows; other columns are left out.
    """
    pieces = materialize(token_pieces(df, tokenizer or default_tokenizer(), capacity, end_id))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    rounds = df.sparkSession.createDataFrame(
        [tuple(run) for run in plan_rounds(counts, capacity)],
        "_length long, _rank long, _count long, _sequence long, _each long, _offset long",
    )
    nth = F.col("rank") - F.col("_rank")
    found = (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("_count"))
    return ranked(pieces).join(F.broadcast(rounds), found).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack(documents(spark, base_dir))
