"""Entity grouping and near-duplicate detection over exercise names.

Entity groups are the connected components of the bipartite graph between
ids and cleaned names, found by alternating minimum-label propagation
(id -> name -> id) with DataFrame joins and aggregations.  Each round's
labels are written with ``checkpoint()`` to the shared checkpoint folder so
the plan does not grow with the rounds and a lost executor only costs the
current round.  The loop runs until no label changes; labels only decrease,
so it always ends.

Near-duplicate names use exact prefix filtering for the Jaccard index:
with the words of every name sorted by a global order (rarest first), two
word sets with Jaccard >= t always share a word among the first
``n - ceil(t*n) + 1`` words of each.  Candidates are the pairs sharing such
a prefix word and of compatible sizes; every candidate's similarity is then
computed exactly.  No pair is skipped and no partner list is capped.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.functions.text import word_set
from fitforge.plans.exercise_catalog import FREE_FIELDS, exercise_catalog_history, exercise_text_clean
from fitforge.session import ensure_checkpoint_dir


def connected_groups(edges: DataFrame, node: str = "id", via: str = "name") -> DataFrame:
    """(node, group_id) where group_id is the least node linked through shared ``via`` values."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(node, via).distinct().checkpoint()
    label = edges.groupBy(node).agg(F.min(node).alias("label")).checkpoint()
    while True:
        via_label = edges.join(label, node).groupBy(via).agg(F.min("label").alias("vl"))
        new = edges.join(via_label, via).groupBy(node).agg(F.min("vl").alias("label")).checkpoint()
        changed = new.alias("n").join(label.alias("o"), node) \
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        label = new
        if changed == 0:
            return label.withColumnRenamed("label", "group_id")


def exercise_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id with the least id of its entity and the entity's size."""
    rows = exercise_text_clean(spark, tables_dir).where(F.col("name").isNotNull()).select("id", "name")
    groups = connected_groups(rows)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_ids"))
    return groups.join(sizes, "group_id").select("id", "group_id", F.col("group_ids").cast("bigint"))


def similar_pairs(items: DataFrame, threshold: float = 0.8, key: str = "id", text: str = "name") -> DataFrame:
    """All pairs (key_a < key_b) whose word sets have Jaccard index >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    t = Fraction(threshold).limit_denominator(10_000)
    num, den = t.numerator, t.denominator
    sets = items.select(F.col(key).alias("k"), word_set(F.col(text)).alias("w")) \
        .withColumn("n", F.size("w")).where(F.col("n") > 0)
    df = sets.select(F.explode("w").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ranked = sets.select("k", F.explode("w").alias("tok")).join(df, "tok") \
        .groupBy("k").agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("ordered"))
    # ceil(t * n) = floor((num * n + den - 1) / den); prefix = n - ceil(t * n) + 1
    need = F.floor((F.lit(num) * F.col("n") + F.lit(den - 1)) / F.lit(den))
    sets = sets.join(ranked, "k").withColumn("plen", F.col("n") - need + 1)
    prefix = sets.select("k", "n", F.explode(F.slice(F.col("ordered"), F.lit(1), F.col("plen"))).alias("e")) \
        .select("k", "n", F.col("e.tok").alias("tok"))
    # Size filter t*|a| <= |b| <= |a|/t as part of the join key: each prefix
    # word of ``a`` asks for every compatible size of ``b``, so a frequent word
    # splits into one join key per size and incompatible pairs never meet.
    upper = F.floor(F.col("n") * F.lit(den) / F.lit(num))
    a = prefix.select(F.col("k").alias("ka"), "tok",
                      F.explode(F.sequence(need, upper)).alias("nb"))
    b = prefix.select(F.col("k").alias("kb"), "tok", F.col("n").alias("nb"))
    cands = a.join(b, ["tok", "nb"]).where(F.col("ka") < F.col("kb")).select("ka", "kb").distinct()
    w = sets.select("k", "w")
    pairs = cands.join(w.withColumnsRenamed({"k": "ka", "w": "wa"}), "ka") \
        .join(w.withColumnsRenamed({"k": "kb", "w": "wb"}), "kb")
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    out = pairs.where(inter * F.lit(den) >= union * F.lit(num)) \
        .select(F.col("ka").alias(f"{key}_a"), F.col("kb").alias(f"{key}_b"),
                (inter.cast("double") / union.cast("double")).alias("similarity"))
    return out


def exercise_near_duplicate_names(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of catalog exercises whose cleaned names are nearly the same word set."""
    cat = exercise_catalog_history(spark, tables_dir, unused=FREE_FIELDS).select("id", "name")
    return similar_pairs(cat, threshold)
