"""A manifest that proves each row of a dataset by hashes, as a tree of trees.

Every row has a digest, its *leaf*. The leaves of a group, in order, are hashed in runs of eight until one node
is left, and the nodes of all groups likewise, up to one root for the dataset. A row is proven by its siblings
on the way up: hashed with them, it must give the root.

A parent keeps a copy of its hash state from before each child. To try another value for a child, hashing goes
on from that copy with the new value and the siblings to its right; what lies to the left is never hashed again.

Spark deals out *blocks* of up to 4096 neighbouring nodes, four levels of a tree. Blocks are built from the
bottom up, and each row is proven with its own block and the siblings above that block. Hash states can't leave
a process, so each task makes those above its block once, for all rows of the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import work_dir

FAN = 8
#: Levels of a tree that one task builds at a time, 4096 nodes wide.
LEVELS = 4

PATH = "array<struct<left: binary, right: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [x.cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


class Parent:
    """A run of nodes with the hash state before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1 :])


def resume(state, replacement: bytes, right: bytes) -> bytes:
    """The digest of a parent with another child in the slot that ``state`` was kept for."""
    state = state.copy()
    state.update(replacement)
    state.update(right)
    return state.hexdigest().encode()


def block_levels(digests: list[bytes], size: int, height: int) -> list[list[Parent]]:
    """The parents above the nodes of one block, ``height`` levels at most, in a tree that has ``size`` nodes beside each other."""
    levels: list[list[Parent]] = []
    while size > 1 and len(levels) < height:
        levels.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [x.digest for x in levels[-1]]
        size = -(-size // FAN)
    return levels


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``index``, the place of each row in its ``tree``, and ``size``, the rows of that tree.

    Rows are dealt out by range, so a tree with most of the rows is sorted in many tasks.
    """
    at = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id())
    at = at.withColumn("part", F.shiftright("at", 33)).checkpoint()
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = at.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return at.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _in_order(block: pa.Table, height: int) -> tuple[pa.Table, list[list[Parent]]]:
    block = block.sort_by("index")
    digests = [x.encode() for x in block["digest"].to_pylist()]
    return block, block_levels(digests, block["size"][0].as_py(), height)


def _blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.floor(F.col("index") / FAN**height)).groupBy("tree", "block")


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``index``, ``size``, ``digest``) and the tops of their blocks, again and again until each tree has one."""

    width = FAN**height

    def top(block: pa.Table) -> pa.Table:
        block, levels = _in_order(block, height)
        digest = levels[-1][0].digest.decode() if levels else block["digest"][0].as_py()
        index, size = (block[x][0].as_py() for x in ("index", "size"))
        return pa.Table.from_pylist([{"tree": block["tree"][0].as_py(), "index": index // width, "size": -(-size // width), "digest": digest}])

    layers = [nodes.select("tree", "index", "size", "digest")]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        layers.append(_blocks(layers[-1], height).applyInArrow(top, "tree string, index long, size long, digest string").checkpoint())
        size = -(-size // width)
    return layers


def _descend(layers: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """``paths`` (``tree``, ``block``, ``path``) of the topmost nodes, carried down layer by layer to the nodes of the first one."""

    def lower(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = _in_order(block, height)
        rows, rest = [], above["path"][0].as_py()
        for node in range(len(block)):
            own, slot = [], node
            for parents in levels:
                left, right = parents[slot // FAN].siblings(slot % FAN)
                own.append({"left": left, "right": right})
                slot //= FAN
            rows.append({"tree": block["tree"][node].as_py(), "block": block["index"][node].as_py(), "path": own + rest})
        kind = pa.struct([("left", pa.binary()), ("right", pa.binary())])
        return pa.Table.from_pylist(rows, pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(kind))]))

    for nodes in reversed(layers):
        paths = _blocks(nodes, height).cogroup(paths.groupBy("tree", "block")).applyInArrow(lower, f"tree string, block long, path {PATH}")
    return paths


def prove_rows(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Prove each row by the manifest of all rows.

    ``rows`` has ``group`` (string), ``doc_id`` (long), ``leaf`` and ``current``, the digest that the row has now.
    Groups are ordered by their bytes, null first; the rows of one by ``doc_id``, null first, then by ``leaf``, so
    repeated rows take neighbouring places. The result has ``doc_id``, ``leaf``, the ``subroot`` of its group, the
    ``root``, ``proof_sha256`` over all siblings from the bottom up, ``folded_root`` as it follows from ``current``,
    and ``verified``, whether that is the root. Without rows there is no root and no result. ``height`` sets how
    many levels a task builds at a time and changes no result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    work_dir(rows.sparkSession)
    digests = rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "current").checkpoint()
    leaves = _number(digests, "doc_id", "digest", "current")
    layers = _climb(leaves, height)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = _number(subroots, "name").checkpoint()
    upper = _climb(groups, height)
    root = upper[-1].select(F.col("digest").alias("root"))
    start = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PATH).alias("path"))
    paths = _descend(upper[:-1], start, height)
    named = groups.join(paths.select(F.col("block").alias("index"), "path"), "index")
    named = named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"))
    above = _descend(layers[1:-1], named.select("tree", "block", "path"), height).join(named.select("tree", "subroot"), "tree")
    found = root.first()
    above = above.withColumn("root", F.lit(found[0] if found else None).cast("string"))

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = _in_order(block, height)
        upper = [(sha256(x["left"]), x["left"], x["right"]) for x in above["path"][0].as_py()]
        proofs, roots = [], []
        for slot, current in enumerate(block["current"].to_pylist()):
            proof, node = sha256(), current.encode()
            for parents in levels:
                parent, place = parents[slot // FAN], slot % FAN
                left, right = parent.siblings(place)
                proof.update(left + right)
                node = resume(parent.states[place], node, right)
                slot //= FAN
            for state, left, right in upper:
                proof.update(left + right)
                node = resume(state, node, right)
            proofs.append(proof.hexdigest())
            roots.append(node.decode())
        same = lambda name: pa.array([above[name][0].as_py()] * len(block), pa.string())
        columns = [block["doc_id"], block["digest"], same("subroot"), same("root"), pa.array(proofs), pa.array(roots)]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = _blocks(leaves, height).cogroup(above.groupBy("tree", "block")).applyInArrow(fold, schema)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
