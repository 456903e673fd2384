"""The prefix trie of conversations: which openings they share, and what a cache of them would save.

Conversations become sequences of turn ids. Spark deals them into shards that are ranges of the sorted
sequences, so all conversations below most nodes lie in one shard. There numpy sorts matrices of turn ids, and
a row that differs from the one above it in any column so far starts a node. Only nodes at the ends of a
shard's range can go on in the next shard; these few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitforge.session import ensure_checkpoint_dir, work_dir

SHARD_TURNS = 1_000_000  # a task holds about this many turn ids, of 20 bytes each
WIDTH = 8  # turns that are sorted at a time, so that one long conversation doesn't widen the matrix of all
PIECE = 1000  # ids in one row of a list that goes on in other shards

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, {_COUNTS}, size long, ends string"
_SHARED = f"key binary, conv_id long, depth long, parent_conv_id long, {_COUNTS}"
NO_IDS = hashlib.sha256(b"").hexdigest()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, which have no turns.
    A node of depth d is a sequence of d turns, equal in role and text, that some conversation starts with; its
    members are the conversations that do. Columns: conv_id (its smallest member), depth, parent_conv_id (null at the
    root), n_convs (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (bytes of turn texts that a
    prefix cache needn't process again, over its subtree), ends_sha256 (digest of the ids of members that end here).

    Turns are ordered by number, null first, and those of one number by a hash of their content. A null role or text counts as
    empty, repeated rows as further turns. Rows without a conv_id are left out. An empty table has no nodes. The turn ids of
    a single conversation must fit into a task's memory; texts are never gathered.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "tries")
    _sequences(turns, conversations).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    sequences.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_shard_nodes, _NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # at most two nodes of each depth per shard, whatever the number of conversations
    parts = nodes.where("key is not null and depth is not null").groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("depth", "parent_key", "size")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    ends = nodes.where("depth is null").select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    shared = parts.repartition(1).mapInArrow(_put_together, _SHARED).join(ends.mapInArrow(_digests, "key binary, ends string"), "key", "left")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    whole = nodes.where("key is null")
    below = whole.where("parent_key is not null").drop("parent_conv_id").join(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256")]
    return whole.where("parent_key is null").select(columns).unionByName(below.select(columns)).unionByName(shared.select(columns))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, sizes): two 64-bit hashes and the bytes of each turn, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.expr("flatten(transform(t, x -> array(x.a, x.b)))").alias("ids"), F.col("t.size").alias("sizes"))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; those at the ends of its range have a key, and their members' ids follow in rows without a depth."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    convs = table["conv_id"].to_numpy()
    sizes = table["sizes"].combine_chunks()
    lengths = sizes.value_lengths().to_numpy()
    sizes = sizes.flatten().to_numpy()
    ids = table["ids"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    del table, held

    rows = np.argsort(convs, kind="stable")
    node = np.zeros(len(rows), np.int64)  # of each row, within the level above
    levels = [{"parent": np.array([-1]), "n": np.array([len(rows)]), "conv": convs[rows[:1]], "size": np.array([0]), "edge": np.array([True]), "keys": {0: b""}}]
    levels[0]["ends"] = _members_ending(convs, rows[lengths[rows] == 0], node[lengths[rows] == 0])
    depth, matrix = 0, np.zeros((0, 2, len(rows)), np.int64)
    while True:
        longer = lengths[rows] > depth
        rows, node, matrix = rows[longer], node[longer], matrix[:, :, longer]
        if not len(rows):
            break
        if depth % WIDTH == 0:
            matrix = np.zeros((min(WIDTH, lengths[rows].max() - depth), 2, len(rows)), np.int64)
            for column in range(len(matrix)):
                filled = lengths[rows] > depth + column
                matrix[column][:, filled] = ids[starts[rows[filled]] + depth + column].T
            order = np.lexsort((*matrix.reshape(-1, len(rows))[::-1], node))
            rows, node, matrix = rows[order], node[order], matrix[:, :, order]
        column = matrix[depth % WIDTH]
        changed = np.ones(len(rows), bool)
        changed[1:] = (node[1:] != node[:-1]) | (column[:, 1:] != column[:, :-1]).any(axis=0)
        first = np.flatnonzero(changed)
        above, parent = levels[-1], node[first]
        node = np.cumsum(changed) - 1
        edge = np.zeros(len(first), bool)
        edge[[0, -1]] = above["edge"][parent[[0, -1]]]
        level = {
            "parent": parent,
            "n": np.diff(np.append(first, len(rows))),
            "conv": np.minimum.reduceat(convs[rows], first),
            "size": sizes[starts[rows[first]] + depth],
            "edge": edge,
            "keys": {i: hashlib.md5(above["keys"][parent[i]] + column[:, first[i]].tobytes()).digest() for i in np.flatnonzero(edge).tolist()},
        }
        depth += 1
        ending = lengths[rows] == depth
        level["ends"] = _members_ending(convs, rows[ending], node[ending])
        levels.append(level)
    _add_up(levels)
    schema = _arrow_schema()
    for depth, level in enumerate(levels):
        yield from _rows_of(level, levels[depth - 1] if depth else None, depth, schema)


def _members_ending(convs: np.ndarray, rows: np.ndarray, node: np.ndarray) -> dict[int, list[int]]:
    """{node: ids of the conversations that end there, ascending}; ``rows`` come in order of node and id."""
    if not len(rows):
        return {}
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    return dict(zip(node[first].tolist(), np.split(convs[rows], first[1:])))


def _add_up(levels: list[dict]) -> None:
    """Children, leaves and savings of every subtree, deepest level first. Nodes at the ends of the range leave out their like."""
    below = None
    for level in reversed(levels):
        size = len(level["n"])
        sums = {name: np.zeros(size, np.int64) for name in ("children", "leaves", "saved")}
        if below is not None:
            first = np.flatnonzero(np.append(True, below["parent"][1:] != below["parent"][:-1]))
            inner = (~below["edge"]).astype(np.int64)
            for name, values in (("children", inner), ("leaves", inner * below["leaves"]), ("saved", inner * below["saved"])):
                sums[name][below["parent"][first]] = np.add.reduceat(values, first)
        inner = ~level["edge"]
        sums["leaves"] += inner & (sums["children"] == 0)
        sums["saved"] += inner * (level["n"] - 1) * level["size"].astype(np.int64)
        level |= sums
        below = level


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _NODE.split(", "))])


def _rows_of(level: dict, above: dict | None, depth: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    size = len(level["n"])
    keys, parent_keys, ends = [None] * size, [None] * size, [None] * size
    for i, key in level["keys"].items():
        keys[i] = key
    parents = np.zeros(size, np.int64)
    known = np.zeros(size, bool)
    if above is not None:
        parents, known = above["conv"][level["parent"]], ~above["edge"][level["parent"]]
        for i in np.flatnonzero(~known).tolist():
            parent_keys[i] = above["keys"][level["parent"][i]]
    pieces = []
    for i, members in level["ends"].items():
        if keys[i] is None:
            ends[i] = hashlib.sha256(",".join(map(str, members.tolist())).encode()).hexdigest()
        else:
            pieces += [(keys[i], int(members[at]), ",".join(map(str, members[at : at + PIECE].tolist()))) for at in range(0, len(members), PIECE)]
    columns = {
        "depth": np.full(size, depth), "key": keys, "parent_key": parent_keys, "conv_id": level["conv"],
        "parent_conv_id": pa.array(parents, mask=~known), "n_convs": level["n"], "n_children": level["children"], "n_leaves": level["leaves"],
        "saved_tokens": level["saved"], "size": level["size"], "ends": ends,
    }
    whole = [pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array) else columns[f.name] for f in schema]
    yield pa.RecordBatch.from_arrays(whole, schema=schema)
    if pieces:
        parts = dict(zip(("key", "conv_id", "ends"), zip(*pieces)))
        yield pa.RecordBatch.from_arrays([pa.array(parts.get(f.name, [None] * len(pieces)), f.type) for f in schema], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, read piece by piece."""
    pieces = (piece for batch in batches for piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()))
    for key, group in groupby(pieces, itemgetter(0)):
        digest = hashlib.sha256(next(group)[1].encode())
        for _, ids in group:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends"])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the subtrees of the nodes that several shards may share."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    by_key = {row["key"]: row for row in rows}
    for row in sorted(rows, key=itemgetter("depth"), reverse=True):
        row["n_leaves"] += row["n_children"] == 0
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        parent = by_key.get(row["parent_key"]) if row["depth"] else None
        row["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            for name in ("n_leaves", "saved_tokens"):
                parent[name] += row[name]
    names = [c.split()[0] for c in _SHARED.split(", ")]
    kinds = [pa.binary()] + [pa.int64()] * (len(names) - 1)
    yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in zip(names, kinds)], names=names)
