"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles; a document's sketch is its ``SKETCH`` smallest hash
values. Inverted lists over the retained values propose pairs, the sketch of a pair's union
estimates its similarity, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitforge.llm.components import connected_components, packed
from fitforge.llm.words import hashed_words, window_hashes
from fitforge.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# With a similarity of 0.75 each of the 32 smallest values of a pair's union lies in both documents
# with a chance of 0.75. Fewer than 10 of them do in one of about ten million such pairs.
SKETCH = 32
SHARED_AT_LEAST = 10

# Documents that share a shingle with so few others are compared with them directly.
FEW_HOLDERS = 64


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A document's set holds its distinct five-word shingles, A-Z in lower case; a shorter text counts
    as one shingle. Two documents are linked when their sets share at least 75 percent of their union, and
    ``component_id`` is the smallest id reachable over links. ``kept`` marks the row that carries it.

    Odd rows: null, empty and blank texts have an empty set and link with nothing. Rows that share an
    id are one document: they get the same component. A row without an id can't be named by a link;
    its component is null and it is kept. An empty table gives an empty result.

    Documents with equal sets are compared once, through their smallest id. Within an inverted list
    every document is first compared with two hubs only: the one whose retained values are the most common, then
    the one with the smallest share of shingles of its own, mostly the original of its near copies. Pairs that are still
    apart are then compared directly in two ways: those that share a rare shingle (of at most ``FEW_HOLDERS``
    candidates), and the others, for which no rare shingle can lie in both documents. That rules nearly all
    of them out by size alone. So a large group of near copies costs few comparisons, and no link
    between components is lost.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = rows.mapInArrow(_sketch_batches, _SKETCH_SCHEMA).checkpoint()
    nodes = (
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("one"))
        .select(F.col("one.doc_id").alias("id"), F.col("n_shingles").alias("n"), F.col("one.sketch").alias("sketch"), "set_a", "set_b")
        .checkpoint()
    )
    lists = _inverted_lists(nodes).checkpoint()
    texts = (
        rows.withColumnRenamed("doc_id", "id")
        .join(lists.select("id").distinct(), "id")
        .checkpoint()
    )
    links = _verified(_hub_pairs(lists.withColumn("component", F.col("id"))), nodes, texts).checkpoint()
    links = packed(links, links.count())
    still_open = _mixed(_placed(lists, _nearest_hubs(links))).checkpoint()
    open_texts = texts.join(still_open.select("id").distinct(), "id")
    few = _rare_shingles(open_texts).checkpoint()
    sizes = nodes.select("id", "n").join(open_texts.groupBy("id").agg(F.count("*").alias("rows")), "id").checkpoint()
    common = still_open.join(_without_rare(sizes, few), "id").checkpoint()
    central = common.select("value", "id", "component", (-F.col("alone") / F.col("n")).alias("weight"))
    links = links.unionByName(_verified(_hub_pairs(central), nodes, texts)).checkpoint()
    found = connected_components(links)
    apart = _pairs_still_apart(_placed(common.drop("component"), found)).unionByName(_rare_pairs(_placed(few, found), sizes)).distinct()
    same_id = _rows_of_one_id(sketches, nodes)
    joined = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = connected_components(joined.unionByName(_verified(apart, nodes, texts)).unionByName(same_id))
    classes = (
        nodes.join(found, nodes["id"] == found["node"], "left")
        .select("set_a", "set_b", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    )
    named = F.col("doc_id").isNotNull()
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classes, ["set_a", "set_b", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(named, F.coalesce("component", "doc_id")).alias("component_id"),
            F.when(named, F.coalesce("component", "doc_id") == F.col("doc_id")).otherwise(True).alias("kept"),
        )
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for words in hashed_words(texts, lower=True):
        for i in range(len(words)):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            yield np.unique(window_hashes(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_a, set_b, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            # two order-free sums name the set, so documents with equal sets can be grouped
            set_a.append(shingles.sum(dtype=np.uint64))
            set_b.append((shingles * (shingles >> np.uint64(32))).sum(dtype=np.uint64))
            sketches.append(shingles[:SKETCH].view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
        values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(set_a, np.uint64).view(np.int64)),
                pa.array(np.array(set_b, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
        )


def _inverted_lists(nodes: DataFrame) -> DataFrame:
    """(value, id, weight): the documents that retain a value, for as many values per document as needed.

    ``weight`` adds up how many documents retain each of the document's values.

    A similar pair shares at least ``SHARED_AT_LEAST`` retained values (three quarters of them in short
    documents). So it is enough to list each document under all but that many of its values plus one, and
    the rarest are taken. Values of one document only propose nothing but use up places, which
    leaves most documents without any list; very common passages are hardly ever listed.
    """
    entries = nodes.select("id", F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    retained = F.size("sketch")
    needed = F.least(F.lit(SHARED_AT_LEAST), F.ceil(retained * SIMILAR_PERCENT / 100))
    places = nodes.select("id", (retained - needed + 1).cast("int").alias("places"), retained.alias("retained"))
    ranked = (
        entries.join(shared, "value")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("common"))
        .join(places, "id")
        .withColumn("left", F.expr("places - (retained - size(common))"))
        .where("left > 0")
    )
    weight = F.aggregate("common", F.lit(0).cast("long"), lambda total, x: total + x["documents"])
    return ranked.select("id", weight.alias("weight"), F.explode(F.slice("common", F.lit(1), F.col("left"))).alias("one")).select(
        F.col("one.value").alias("value"), "id", "weight"
    )


def _hub_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of each list's heaviest document with all documents of other components."""
    hubs = placed.groupBy("value").agg(F.max_by(F.struct("id", "component"), F.struct("weight", "id")).alias("hub"))
    return (
        placed.join(hubs, "value")
        .where("component <> hub.component")
        .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
        .distinct()
    )


def _nearest_hubs(links: DataFrame) -> DataFrame:
    """(node, component): the node with the most links among each node and its neighbours.

    Nodes with the same one are connected. That is enough to choose the next hubs, and it takes no rounds.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    degrees = both.groupBy("node").agg(F.count("*").alias("links"))
    near = both.join(degrees.withColumnRenamed("node", "near"), "near").select("node", "near", "links")
    choices = near.unionByName(degrees.select("node", F.col("node").alias("near"), "links"))
    return choices.groupBy("node").agg(F.max_by("near", F.struct("links", "near")).alias("component"))


def _placed(lists: DataFrame, found: DataFrame) -> DataFrame:
    """The lists with each document's component so far."""
    return lists.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def _estimate(x: str, y: str) -> str:
    """How many of the smallest values of the union lie in both sketches, scaled to a full sketch."""
    union = f"slice(array_sort(array_union({x}, {y})), 1, {SKETCH})"
    return f"size(array_intersect({union}, array_intersect({x}, {y}))) * {SKETCH} / size({union})"


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = nodes.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    right = nodes.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    likely = (
        pairs.join(left, "a")
        .join(right, "b")
        .where(f"100 * least(n_a, n_b) >= {SIMILAR_PERCENT} * greatest(n_a, n_b)")
        .where(f"{_estimate('sketch_a', 'sketch_b')} >= {SHARED_AT_LEAST}")
        .select("a", "b")
    )
    with_texts = likely.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_similar_batches, "a long, b long").distinct()


def _similar_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * both >= SIMILAR_PERCENT * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _mixed(placed: DataFrame) -> DataFrame:
    """The lists that hold documents of more than one component."""
    mixed = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("value"), "value")


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """(id, value, times, documents): the shingles that at most ``FEW_HOLDERS`` of the documents have.

    Shingles with the same holders, such as those of one passage, are named by the smallest of them; ``times`` says how
    many there are.
    """
    shingles = texts.mapInArrow(_all_shingles, "id long, shingles array<long>").select("id", F.explode("shingles").alias("value"))
    holders = F.try_sum(F.shiftright(F.xxhash64("id"), 8))  # the sum names the set; it can overflow for frequent shingles only
    few = (
        shingles.groupBy("value")
        .agg(F.count("*").alias("documents"), F.min("id").alias("first"), F.max("id").alias("last"), holders.alias("holders"))
        .where(F.col("documents") <= FEW_HOLDERS)
        .groupBy("documents", "first", "last", "holders")
        .agg(F.min("value").alias("value"), F.count("*").alias("times"))
        .checkpoint()
    )
    own = few.where("documents = 1").select(F.col("first").alias("id"), "value", "times", "documents")
    return own.unionByName(shingles.join(few.where("documents > 1").select("value", "times", "documents"), "value"))


def _most(unshared: Column) -> Column:
    """The largest set that can be similar to one of n shingles, ``unshared`` of which it lacks: (4n - 7 unshared) / 3.

    That follows from the share of the union that the pair must have. Rows that share an id have different sets, so
    nothing is ruled out for them.
    """
    share = SIMILAR_PERCENT / (100 + SIMILAR_PERCENT)  # of both sizes' sum, the least overlap of a similar pair
    return (F.col("n") - F.when(F.col("rows") == 1, unshared).otherwise(0)) / share - F.col("n") + 1e-6


def _without_rare(sizes: DataFrame, few: DataFrame) -> DataFrame:
    """(id, n, most, alone) of the documents that can be similar to one with which they share no rare shingle.

    ``alone`` counts the shingles that no other candidate has.
    """
    counts = few.groupBy("id").agg(F.sum("times").alias("rare"), F.sum(F.when(F.col("documents") == 1, F.col("times"))).alias("alone"))
    return (
        sizes.join(counts, "id", "left")
        .fillna(0, ["rare", "alone"])
        .withColumn("most", _most(F.col("rare")))
        .where(f"100 * most >= {SIMILAR_PERCENT} * n")
        .select("id", "n", "most", "alone")
    )


def _rare_pairs(few: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs in different components that share a rare shingle and could be similar.

    A pair is sought at the rarest shingle that it shares. Neither document then has any of the other's still rarer ones.
    """
    rarer = Window.partitionBy("id").orderBy("documents", "value").rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        few.withColumn("before", F.coalesce(F.sum("times").over(rarer), F.lit(0)))
        .where("documents > 1")
        .join(sizes.select("id", "n", "rows"), "id")
        .withColumn("most", _most(F.col("before")))
        .where(f"100 * most >= {SIMILAR_PERCENT} * n")
        .select("value", "id", "component", "n", "most")
        .checkpoint()
    )
    left = shared.select("value", *(F.col(c).alias(f"{c}_a") for c in shared.columns[1:]))
    right = shared.select("value", *(F.col(c).alias(f"{c}_b") for c in shared.columns[1:]))
    close = F.expr("id_a < id_b and component_a <> component_b and n_a <= most_b and n_b <= most_a")
    return left.join(right, (left["value"] == right["value"]) & close).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _pairs_still_apart(side: DataFrame) -> DataFrame:
    """Pairs of one list in different components that could be similar without a rare shingle in both.

    One of the two is always outside the list's largest component, so only those documents look for partners.
    """
    lists = (
        side.groupBy("value", "component")
        .agg(F.count("*").alias("members"), F.min("n").alias("n"))
        .groupBy("value")
        .agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.min("n").alias("smallest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    side = side.join(lists, "value").where("most >= smallest").select("value", "id", "component", "n", "most", "largest").checkpoint()
    left = side.where("component <> largest").select("value", *(F.col(c).alias(f"{c}_a") for c in side.columns[1:]))
    right = side.select("value", *(F.col(c).alias(f"{c}_b") for c in side.columns[1:]))
    close = F.expr(
        "component_a <> component_b and n_a <= most_b and n_b <= most_a and (id_a < id_b or component_b = largest_b)"
    )
    joined = left.join(right, (left["value"] == right["value"]) & close)
    return joined.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def _all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=["id", "shingles"]
        )


def _rows_of_one_id(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that tie the sets of rows sharing an id together."""
    repeated = (
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .where("rows > 1")
        .select("doc_id")
    )
    return (
        sketches.join(repeated, "doc_id")
        .join(nodes.select("set_a", "set_b", F.col("n").alias("n_shingles"), "id"), ["set_a", "set_b", "n_shingles"])
        .select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    )
