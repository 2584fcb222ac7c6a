"""Prefix trie of conversations: which first turns they share, and how much text storing those once would save.

Conversations are sorted by the digests of their turns, so those with equal first turns are neighbours. The number of
turns that neighbours share is an edge between them. Union-find over these edges, the longest first, grows the trie from
its tips: every union ends in a branching node. Each sorted slice does so alone. Nodes that may go on in the next slice,
those on the way to its first or last conversation, are contracted to one row each with all that hangs below them, and
the same step merges these rows of many slices, until one slice holds the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.llm.batches import map_batches
from txnlens.operators.joins import skew_safe_join
from txnlens.session import new_output_dir, ship_package, shared_dir, shuffle_partitions

WIDTH = 16  # bytes of a turn's digest
SLICE_BYTES = 1 << 23
MERGED_SLICES = 256
LISTED_IDS = 1 << 16
COLUMNS = {"kind": pa.string(), "conv_id": pa.int64(), "depth": pa.int32(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
           "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_bytes": pa.int64(), "node": pa.binary(), "parent": pa.binary(),
           "path": pa.binary(), "sizes": pa.list_(pa.int64()), "ids": pa.list_(pa.int64()), "slice": pa.int64()}
SCHEMA = ("kind string, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_bytes long, node binary, parent binary, path binary, sizes array<long>, ids array<long>, slice long")


def ordered_turns(rows: DataFrame) -> DataFrame:
    """conv_id and its turns (role, text), ordered by turn with null first, then role and text. Null role or text is
    empty, repeated rows are turns of their own, other columns are ignored."""
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def turn_digests(turns: Column) -> Column:
    """Each turn as the digest of its role and text and the text's length in bytes, which is all that the trie needs."""
    return F.transform(turns, lambda t: F.struct(
        F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")).alias("digest"),
        F.octet_length(t["text"]).cast("long").alias("size")))


class Row:
    """A node with what hangs below it and is finished: members, the smallest of them, children, childless nodes, and
    bytes saved."""

    __slots__ = ("path", "sizes", "n_convs", "conv_id", "n_children", "n_leaves", "saved", "up", "open")

    def __init__(self, path: bytes, sizes: list[int], n_convs: int = 0, conv_id: int | None = None, n_children: int = 0,
                 n_leaves: int = 0, saved: int = 0):
        self.path, self.sizes, self.n_convs, self.conv_id = path, sizes, n_convs, conv_id
        self.n_children, self.n_leaves, self.saved = n_children, n_leaves, saved
        self.up: Row | None = None
        self.open = False

    @property
    def depth(self) -> int:
        return len(self.path) // WIDTH

    def add(self, n_convs: int, conv_id: int | None, n_children: int, n_leaves: int, saved: int) -> None:
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else self.conv_id if conv_id is None else min(self.conv_id, conv_id)
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    for at in range(0, min(len(a), len(b)), WIDTH):
        if a[at:at + WIDTH] != b[at:at + WIDTH]:
            return at // WIDTH
    return min(len(a), len(b)) // WIDTH


def grow(rows: list[Row]) -> list[Row]:
    """All nodes at which the sorted, different paths of ``rows`` end or part, the deepest first, linked by ``up``."""
    shared = [0] + [shared_turns(a.path, b.path) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    group, top, made = list(range(len(rows))), list(rows), []

    def find(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    # Edges of equal length come from left to right, so only the left side can already end at their depth.
    for k in sorted(range(1, len(rows)), key=lambda k: -shared[k]):
        left, right = find(k - 1), find(k)
        node = top[left]
        if node.depth > shared[k]:
            node = Row(node.path[:WIDTH * shared[k]], node.sizes)
            top[left].up = node
            made.append(node)
        top[right].up = node
        group[right] = left
        top[left] = node
    return sorted(rows + made, key=lambda r: -len(r.path))


def contract(rows: list[Row], last: bool) -> Iterator[dict]:
    """Finished nodes of a slice, and rows for those that may go on in its neighbours (none in the ``last`` step)."""
    nodes = grow(rows)
    if last and nodes[-1].path:  # all conversations share a turn; the root is above it
        nodes[-1].up = Row(b"", [])
        nodes.append(nodes[-1].up)
    first = 0  # rows that start the first conversation come before it
    while first + 1 < len(rows) and rows[first + 1].path.startswith(rows[first].path):
        first += 1
    for tip in () if last else (rows[first], rows[-1]):
        while tip is not None and not tip.open:
            tip.open, tip = True, tip.up
    for node in nodes:
        if node.open:
            if node.n_convs:
                yield {"kind": "open", "path": node.path, "sizes": node.sizes[:node.depth], "n_convs": node.n_convs, "conv_id": node.conv_id,
                       "n_children": node.n_children, "n_leaves": node.n_leaves, "saved_bytes": node.saved}
            continue
        node.n_leaves = node.n_leaves or 1
        above = node.up.depth if node.up else -1
        if node.up:
            saved = node.saved + (node.n_convs - 1) * sum(node.sizes[above:node.depth])
            node.up.add(node.n_convs, node.conv_id, 1, node.n_leaves, saved)
    parents = {}
    for node in nodes:
        if node.open:
            continue
        saved, above = node.saved, node.up.depth if node.up else -1
        for depth in range(node.depth, above, -1):
            saved += (node.n_convs - 1) * node.sizes[depth - 1] if depth else 0
            out = {"kind": "node", "conv_id": node.conv_id, "depth": depth, "parent_conv_id": node.conv_id, "n_convs": node.n_convs,
                   "n_children": node.n_children if depth == node.depth else 1, "n_leaves": node.n_leaves, "saved_bytes": saved}
            if depth == node.depth:
                out["node"] = hashlib.md5(node.path).digest()
            if depth == above + 1:
                out["parent_conv_id"] = node.up.conv_id if node.up and not node.up.open else None
                if node.up and node.up.open:
                    if id(node.up) not in parents:
                        parents[id(node.up)] = hashlib.md5(node.up.path).digest()
                    out["parent"] = parents[id(node.up)]
            yield out


def _merged(rows: Iterable[Row]) -> list[Row]:
    """Rows in the order of their paths, with equal paths as one."""
    out: list[Row] = []
    for row in sorted(rows, key=lambda r: r.path):
        if out and out[-1].path == row.path:
            out[-1].add(row.n_convs, row.conv_id, row.n_children, row.n_leaves, row.saved)
        else:
            out.append(row)
    return out


def _first_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a sorted slice of conversations, and list which of them end at each node."""
    part = TaskContext.get().partitionId()

    def found():
        rows = []
        read = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("path", "conv_id", "sizes")), strict=True))
        for path, same in groupby(read, key=lambda r: r[0]):
            row = Row(path, [])
            for some in batched(same, LISTED_IDS):
                row.sizes = some[0][2]
                row.add(len(some), some[0][1], 0, 0, 0)
                yield {"kind": "ends", "node": hashlib.md5(path).digest(), "ids": [r[1] for r in some]}
            rows.append(row)
        if rows:
            yield from contract(rows, last=False)

    for some in batched(found(), 10_000):
        yield pa.RecordBatch.from_pylist([r | {"slice": part} for r in some], schema=pa.schema(COLUMNS))


def _merging(last: bool):
    """The step that merges the open nodes of neighbouring slices."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        names = ("path", "sizes", "n_convs", "conv_id", "n_children", "n_leaves", "saved_bytes")
        rows = _merged(Row(*r) for r in zip(*(table[c].to_pylist() for c in names), strict=True))
        return pa.Table.from_pylist([r | {"slice": key[0].as_py()} for r in contract(rows, last)], schema=pa.schema(COLUMNS))

    return merge


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of all first turns, as two tables. ``conversations`` has conv_id and turns (see ``turn_digests``).

    Nodes: one row per different sequence of first turns, with the smallest conv_id that starts so, depth, the
    parent's conv_id (null for the root, which has no turns), the number of conversations, children and childless nodes
    below (itself, if it has none), and saved_bytes: text that its subtree needs less when each node is stored once.
    Ends: ``node`` and sorted lists of the conversations that end there, in parts of bounded length; ``node`` is null in
    the first table where none ends.

    A conversation without turns, or with null ones, ends at the root. Repeated rows count each; rows without conv_id
    take no part; an empty table gives none."""
    spark = conversations.sparkSession
    shared_dir(spark)
    ship_package(spark)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    flat = (conversations.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), "")).alias("path"),
                    F.transform(turns, lambda t: t["size"]).alias("sizes")).checkpoint())
    size = flat.agg(F.sum(F.octet_length("path") + 64)).first()[0] or 0
    parts = max(shuffle_partitions(spark), size // SLICE_BYTES)
    slices = flat.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    levels = [_written(map_batches(slices, _first_slices, SCHEMA))]
    while len(levels) == 1 or parts > 1:
        parts = -(-parts // MERGED_SLICES)
        opened = levels[-1].filter("kind = 'open'").withColumn("slice", F.floor(F.col("slice") / MERGED_SLICES))
        levels.append(_written(opened.groupBy("slice").applyInArrow(_merging(last=parts == 1), SCHEMA)))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "node"]
    nodes = [level.filter("kind = 'node'").select(*columns, "parent") for level in levels]
    every = nodes[0]
    for more in nodes[1:]:
        every = every.unionAll(more)
    # Parents that were still open when their children were done came out in a later step.
    late = nodes[1]
    for more in nodes[2:]:
        late = late.unionAll(more)
    late = late.filter("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                  F.col("n_children").alias("_rows"))
    waiting = skew_safe_join(every.filter("parent is not null").drop("parent_conv_id"), late, ["parent"])
    ends = levels[0].filter("kind = 'ends'").select("node", "ids")
    return every.filter("parent is null").select(columns).unionByName(waiting.select(columns)), ends


def _written(frame: DataFrame) -> DataFrame:
    path = new_output_dir(frame.sparkSession, "prefix-trie")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Nodes with ``ends_sha256``: the digest of the conversations that end there, as ascending numbers with commas
    between. The lists of a node are read one after the other, so their length doesn't matter."""
    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    state.update(b"," + text)
                    continue
                if state:
                    out.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(text)
            yield result(out)
        if state:
            yield result([(node, state.hexdigest())])

    result = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])
    ordered = ends.repartition("node").sortWithinPartitions("node", "ids")
    known = map_batches(ordered, digest, "node binary, ends_sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    some = nodes.filter("node is not null").join(known, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    return some.unionByName(nodes.filter("node is null").withColumn("ends_sha256", nothing)).drop("node")
