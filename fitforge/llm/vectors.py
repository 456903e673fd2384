"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a random projection. Vectors
near a split go to both sides. Vectors are compared within the leaves of several trees, and the links found there are united
into components. Since every link lies inside a component, links are then counted exactly there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.llm.components import connected_components
from fitforge.session import ensure_checkpoint_dir

SIMILAR = 0.93
TREES = 6
LEAF = 1000  # largest number of vectors that a leaf compares
DEPTH = 40  # each split leaves at most 0.6 of a node on one side, unless very many vectors have one direction
SPILL = 0.05  # largest distance from a split at which a vector goes to both sides
BLOCK = 1500  # vectors of a component that one task compares with as many others
COPY = ["label", "hash_a", "hash_b"]


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors of equal label and length are linked from a cosine of 0.93 on. ``n_links`` counts the other
    vectors linked directly and ``component_id`` is the smallest id reachable. Vectors that are null, empty or zero or hold null or
    non-finite components, and those without a label, link with nothing and are kept. Rows that share an
    id are separate vectors; a row without an id counts as a link for others and has no component. Equal vectors are compared once. An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = "exists(v, x -> x <> 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).alias("label"))
    rows = rows.withColumn("v", F.expr(f"if(label is not null and coalesce({sound}, false), v, null)"))
    rows = rows.select("*", F.xxhash64("v").alias("hash_a"), F.xxhash64(F.lit(1), "v").alias("hash_b"))
    nodes = (
        rows.where("v is not null")
        .groupBy(*COPY)
        .agg(F.min_by(F.struct("vec_id", "v"), F.struct(F.col("vec_id").isNull(), "vec_id")).alias("one"), F.count("*").alias("copies"))
        .select(*COPY, F.col("one.vec_id").alias("named"), "one.v", "copies", F.xxhash64(*COPY).alias("node"))
        .checkpoint()
    )
    edges = _leaves(nodes).groupBy("cell").applyInArrow(_leaf_links, "a long, b long").distinct()
    grouped = connected_components(edges).withColumnRenamed("component", "group").checkpoint()
    members = nodes.join(grouped, "node")
    names = members.groupBy("group").agg(F.min("named").alias("component_id"))
    links = _count_links(members)
    found = nodes.join(grouped, "node", "left").join(names, "group", "left").join(links, "node", "left").select(
        *COPY, F.coalesce("component_id", "named").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.select("vec_id", *COPY).join(found, COPY, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def _unit(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    matrix = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(batches):
    """The position of every vector along the random direction of each tree and depth."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = np.array([len(x) for x in batch.column("v")])
        for size in np.unique(sizes):
            part = table.filter(pa.array(sizes == size))
            directions = np.random.default_rng(11).normal(size=(int(size), TREES * DEPTH))
            places = (_unit(part.column("v")) @ (directions / np.linalg.norm(directions, axis=0))).astype(np.float32)
            for tree in range(TREES):
                own = np.ascontiguousarray(places[:, tree * DEPTH : (tree + 1) * DEPTH]).reshape(-1)
                offsets = pa.array(np.arange(0, len(own) + 1, DEPTH, dtype=np.int32))
                columns = [part.column("node").combine_chunks(), part.column("label_hash").combine_chunks(), pa.array([tree] * len(part), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(own))], names=["node", "label_hash", "tree", "places"])


def _leaves(nodes: DataFrame) -> DataFrame:
    """(cell, node, v): the vectors in the leaves of all trees.

    All nodes of one depth are split at once. Medians come from an aggregation, so a label that holds most
    rows needs no task of its own. The overlap ends where a side would take over 0.6 of the node. Vectors of one direction
    are never split apart; what is left after the last split is compared in blocks.
    """
    keyed = nodes.select("node", "v", F.xxhash64("label", F.size("v")).alias("label_hash"))
    open_ = keyed.mapInArrow(_project, "node long, label_hash long, tree int, places array<float>")
    open_ = open_.select(F.xxhash64("label_hash", "tree").alias("cell"), "node", "places").checkpoint()
    leaves = None
    for depth in range(DEPTH):
        place = F.col("places")[depth]
        cells = open_.groupBy("cell").agg(F.count("*").alias("size"), F.percentile_approx(place, [0.4, 0.5, 0.6], 1000).alias("q"))
        placed = open_.join(cells, "cell")
        done = placed.where(F.col("size") <= LEAF).select("cell", "node")
        leaves = done if leaves is None else leaves.unionByName(done)
        left = F.when(place <= F.least(F.expr("q[2]"), F.expr(f"q[1] + {SPILL}")), F.xxhash64("cell", F.lit(0)))
        right = F.when(place > F.greatest(F.expr("q[0]"), F.expr(f"q[1] - {SPILL}")), F.xxhash64("cell", F.lit(1)))
        split = placed.where(F.col("size") > LEAF).select(F.explode(F.array_compact(F.array(left, right))).alias("cell"), "node", "places")
        open_ = split.checkpoint()
        if open_.isEmpty():
            break
    else:
        leaves = leaves.unionByName(_paired_blocks(open_))
    return leaves.join(nodes.select("node", "v"), "node")


def _paired_blocks(cells: DataFrame) -> DataFrame:
    """(cell, node): a leaf for every two blocks of a cell, so that all its vectors meet."""
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") * 2 / LEAF).cast("int").alias("blocks"))
    placed = cells.join(sizes, "cell").withColumn("block", F.expr("pmod(xxhash64(node, 1), blocks)").cast("int"))
    pairs = placed.select("cell", "node", "block", "blocks", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    return pairs.where("block <> other or blocks = 1").select(F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "node")


def _leaf_links(leaf: pa.Table) -> pa.Table:
    """Every vector of a leaf with the first one that it reaches over links."""
    names, units = leaf.column("node").to_numpy(), _unit(leaf.column("v"))
    linked = units @ units.T >= SIMILAR
    near = np.flatnonzero(linked.sum(axis=1) > 1)
    linked, root = linked[np.ix_(near, near)], np.arange(len(near))
    while len(near):
        lowest = np.where(linked, root, len(near)).min(axis=1)
        lowest = np.minimum(root, lowest)
        if (lowest == root).all():
            break
        root = lowest
    return pa.table({"a": names[near], "b": names[near][root]})


def _count_links(members: DataFrame) -> DataFrame:
    """(node, links): the vectors linked with each one, copies included, itself and its own copies not.

    A component of many vectors is cut into blocks, and every pair of blocks is compared on its own.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "group").withColumn("block", F.expr("pmod(xxhash64(node, 1), blocks)").cast("int"))
    pairs = placed.select("group", "node", "v", "copies", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    pairs = pairs.select("group", "node", "v", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    counted = pairs.groupBy("group", "low", "high").applyInArrow(_block_links, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def _block_links(pair: pa.Table) -> pa.Table:
    names, units = pair.column("node").to_numpy(), _unit(pair.column("v"))
    copies, block = pair.column("copies").to_numpy(), pair.column("block").to_numpy()
    linked = units @ units.T >= SIMILAR
    if pair.column("low")[0] != pair.column("high")[0]:
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    return pa.table({"node": names, "links": linked @ copies})
