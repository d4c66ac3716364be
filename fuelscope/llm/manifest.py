"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

The rows of a source are the leaves of its tree in the order of their keys.  Every
``RUN`` neighbours become one parent until one node is left; the sources' roots are
joined to one root in the same way.  A parent keeps a copy of its hash state from
before each child.  To check another version of a row, the matching state is resumed
with the new digest and the right siblings alone, at every level up to the root.

A tree is built in blocks of ``BLOCK`` neighbours, whose roots are the leaves of the
next turn, so a source of any size is spread over tasks of the same size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.operators.checkpointing import materialize

RUN = 3  # neighbours that share a parent
LEVELS = 7  # levels built in one turn
BLOCK = RUN**LEVELS

# Of each step of a path: the place in the run, and the digests of the whole run.
PATH = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))
PATH_DDL = "array<struct<slot: int, run: array<string>>>"


class Parent:
    """A node with the hash states from before each of its children."""

    def __init__(self, children: Sequence[bytes]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest if the child at ``slot`` had ``digest``."""
        state = self.states[slot].copy()
        state.update(digest)
        for right in self.children[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()


def parents(nodes: list[bytes]) -> list[Parent]:
    return [Parent(nodes[at : at + RUN]) for at in range(0, len(nodes), RUN)]


def height(leaves: int) -> int:
    """Levels above the leaves of a tree; a lone leaf is its own root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def build(nodes: list[bytes], leaves: int, turn: int) -> list[list[Parent]]:
    """The levels that one turn builds over a block of a tree with ``leaves`` leaves."""
    levels: list[list[Parent]] = []
    for _ in range(min(LEVELS, height(leaves) - turn * LEVELS)):
        levels.append(parents(nodes))
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def steps(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above the node at ``place`` of a block, with the slot it comes from."""
    for level in levels:
        yield level[place // RUN], place % RUN
        place //= RUN


def prove(digest: bytes, path: Iterable[tuple[Parent, int]]) -> tuple[str, str]:
    """The hash of all siblings on the path, and the root that follows from ``digest``."""
    siblings = sha256()
    for parent, slot in path:
        for at, child in enumerate(parent.children):
            if at != slot:
                siblings.update(child)
        digest = parent.fold(slot, digest)
    return siblings.hexdigest(), digest.decode()


def _digests(table: pa.Table, column: str) -> list[bytes]:
    return [digest.encode() for digest in table[column].to_pylist()]


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the number of its ``leaves``.

    Rows are sorted into ranges, numbered in each range and moved by the rows of
    earlier ranges, so a large tree is never in one task.
    """
    many = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(many, "tree", *order).withColumn("range", F.spark_partition_id()))
    held = ranged.groupBy("tree", "range").agg(F.count("*").alias("_held"))
    tree = Window.partitionBy("tree")
    before = F.sum("_held").over(tree.orderBy("range")) - F.col("_held")
    starts = held.select("tree", "range", before.alias("_before"), F.sum("_held").over(tree).alias("leaves"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.withColumn("_nth", within).join(starts, ["tree", "range"]).withColumn("place", F.col("_before") + F.col("_nth") - 1).drop(
        "range", "_nth", "_before"
    )


def block_roots(nodes: DataFrame, turn: int) -> DataFrame:
    """The root of every block of ``nodes`` (tree, place, leaves, digest), as nodes of the next turn."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves, digests = table["leaves"][0].as_py(), _digests(table, "digest")
        levels = build(digests, leaves, turn)
        found = levels[-1][0].digest if levels else digests[0]
        place = table["place"][0].as_py() // BLOCK
        return pa.table({"tree": [table["tree"][0].as_py()], "place": [place], "leaves": [leaves], "digest": [found.decode()]})

    plain = nodes.select("tree", "place", "leaves", "digest")
    return plain.groupBy("tree", _block()).applyInArrow(root, "tree string, place long, leaves long, digest string")


def _above(table: pa.Table) -> list[tuple[Parent, int]]:
    return [(Parent([child.encode() for child in step["run"]]), step["slot"]) for step in table["path"][0].as_py()]


def node_paths(nodes: DataFrame, above: DataFrame, turn: int) -> DataFrame:
    """(tree, place, path) of every node up to the end of ``above``, the paths of the blocks' roots."""

    def extend(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, rest = table.sort_by("place"), upper["path"][0].as_py()
        levels = build(_digests(table, "digest"), table["leaves"][0].as_py(), turn)
        paths = [
            [{"slot": slot, "run": [c.decode() for c in parent.children]} for parent, slot in steps(levels, at)] + rest
            for at in range(len(table))
        ]
        return table.select(["tree", "place"]).append_column("path", pa.array(paths, PATH))

    return _with_blocks(nodes, above).applyInArrow(extend, f"tree string, place long, path {PATH_DDL}")


def _with_blocks(nodes: DataFrame, above: DataFrame):
    upper = above.withColumnRenamed("place", "block")
    return nodes.withColumn("block", _block()).groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the nodes of every later turn, up to one node for each tree."""
    turns = [nodes]
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    while most > 1 or len(turns) == 1:
        turns.append(materialize(block_roots(turns[-1], len(turns) - 1)))
        most = -(-most // BLOCK)
    return turns


def descend(turns: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths of the blocks over the first turn, given those of the trees' roots."""
    for turn in range(len(turns) - 2, 0, -1):
        above = materialize(node_paths(turns[turn], above, turn))
    return above


def row_text(columns: Sequence[Column]) -> Column:
    """The values of a row, each after its length in bytes; ``-`` stands for null."""
    values = [c.cast("string") for c in columns]
    return F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values])


def manifest(
    df: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    source: str = "source",
    received: dict[str, str] | None = None,
) -> DataFrame:
    """The digest and proof of every row, and whether its received version belongs to the same root.

    ``received`` names, for some of ``columns``, the column of ``df`` that holds the
    value as it arrived; without it every row is checked as it is.  Columns: ``key``,
    leaf, subroot (of the row's source), root (of all), proof_sha256 (the hash of all
    siblings on the way up), folded_root (what the received version leads to) and
    verified.

    A null source has a tree of its own, the first one.  Null keys come first, and
    rows with the same key are ordered by their digests, so repeated rows are
    leaves of their own.  An empty table gives no rows.  Other columns are left out.
    """
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = materialize(
        df.select(
            F.when(F.col(source).isNull(), "-").otherwise(F.concat(F.lit("."), source)).alias("tree"),
            F.col(key).alias("key"),
            F.sha2(row_text([F.col(c) for c in columns]), 256).alias("digest"),
            F.sha2(row_text(arrived), 256).alias("received"),
        )
    )
    turns = climb(materialize(numbered(leaves, ["key", "digest"])))
    subroots = turns[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = climb(materialize(numbered(subroots, ["name"])))
    root = tops[-1].select("tree", "place", F.array().cast(PATH_DDL).alias("path"))
    top_paths = node_paths(tops[0], descend(tops, root), 0)
    names = tops[0].select("place", "name", F.col("digest").alias("subroot"))
    over_sources = materialize(
        top_paths.drop("tree").join(names, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "subroot")
    )
    blocks = descend(turns, over_sources.drop("subroot")).join(over_sources.select("tree", "subroot"), "tree")

    def check(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, above = table.sort_by("place"), _above(upper)
        digests = _digests(table, "digest")
        levels = build(digests, table["leaves"][0].as_py(), 0)
        found = [prove(digest, [*steps(levels, at), *above]) for at, digest in enumerate(_digests(table, "received"))]
        top = prove(digests[0], [*steps(levels, 0), *above])[1]
        return pa.table(
            {
                key: table["key"],
                "leaf": table["digest"],
                "subroot": [upper["subroot"][0].as_py()] * len(table),
                "root": [top] * len(table),
                "proof_sha256": [proof for proof, _ in found],
                "folded_root": [folded for _, folded in found],
                "verified": [folded == top for _, folded in found],
            }
        )

    kind = df.schema[key].dataType.simpleString()
    return _with_blocks(turns[0], blocks).applyInArrow(
        check, f"`{key}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
