"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Every document starts in a shard of its own accord. Round by round, linked documents then move towards the
shards that hold most of their neighbours, as far as the quota of each shard allows, until none moves. At the end
unlinked documents fill the shards up to counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitforge.operators.ordering import with_sequence_index
from fitforge.session import ensure_checkpoint_dir

SHARDS = 40
ROUNDS = 50  # ends earlier once no document moves; shards without any free room could trade places for much longer
ROW_BYTES = 16  # stored per document besides its text
LINK = ["text_hash", "text_crc32", "size"]


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; documents of equal text are linked.

    Counts differ by at most one between shards, and slots number each shard's rows from 0 without
    gaps. A link group larger than a shard takes as few shards as the quotas allow. Null texts count as empty, and
    rows that share an id, or lack one, are placed like any other. An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = with_sequence_index(rows, [F.xxhash64("doc_id", "size"), F.col("doc_id"), F.col("text_hash")], "row").checkpoint()
    quota = rows.count() / shards
    linked = rows.join(rows.groupBy(*LINK).count().where("count > 1").drop("count"), LINK)
    linked = linked.select("row", *LINK, (F.col("row") % shards).cast("int").alias("shard")).checkpoint()
    for round_no in range(ROUNDS):
        linked = _propagate(linked, quota, shards, round_no).checkpoint()
        if linked.where("moved").isEmpty():
            break
    placed = rows.join(linked.select("row", F.col("shard").alias("home")), "row", "left").select(
        *rows.columns, F.coalesce("home", (F.col("row") % shards).cast("int")).alias("shard"), F.col("home").isNull().alias("free")
    )
    return _levelled(placed, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the whole ``documents`` table, under the law that row counts are at most one apart."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _propagate(linked: DataFrame, quota: float, shards: int, round_no: int) -> DataFrame:
    """One round: every document outside its group's strongest shards asks to move to one of them.

    A small group prefers shards with room for the rest of it. If it holds none, it asks as a whole for one of the emptiest
    shards. A group's neighbours are counted per shard, so no pair of documents is ever formed. Requests between two shards
    are granted in equal numbers both ways. A shard with less room than further requests grants the same share of them
    everywhere, chosen by hash.
    """
    held = dict(linked.groupBy("shard").count().collect())  # one row per shard
    free = [max(quota - held.get(shard, 0), 0.0) for shard in range(shards)]
    room = F.lit(free)
    emptiest = F.lit(sorted(range(shards), key=lambda shard: -free[shard])[: max(shards // 4, 1)])
    group = Window.partitionBy(*LINK)  # at most one row per shard
    votes = linked.groupBy(*LINK, "shard").agg(F.count("*").alias("votes")).withColumn("members", F.sum("votes").over(group))
    votes = votes.withColumn("fits", (F.col("members") <= quota) & (room[F.col("shard")] >= F.col("members") - F.col("votes")))
    other = emptiest[F.pmod(F.xxhash64(*LINK, F.lit(round_no)), F.size(emptiest)).cast("int")]
    # a group that fills whole shards gets one more, for other groups hold places there too
    ranked = votes.select(
        *LINK,
        "shard",
        F.row_number().over(group.orderBy(F.desc("fits"), F.desc("votes"), F.xxhash64(*LINK, "shard"), "shard")).alias("place"),
        F.expr(f"if(members <= {quota}D, 1, ceil(members / {max(quota, 1.0)}D) + 1)").alias("homes"),
        F.when((F.col("members") <= quota) & ~F.max("fits").over(group) & (room[other] >= F.col("members")), other).alias("other"),
    )
    homes = ranked.where("place <= homes").groupBy(*LINK).agg(F.array_sort(F.collect_list(F.struct("place", "shard"))).alias("targets"))
    wishes = ranked.join(homes, LINK).select(
        *LINK,
        "shard",
        F.expr("place <= homes and other is null").alias("home"),
        F.expr("if(other is null, targets.shard, array(other))").alias("targets"),
    )
    draw = F.xxhash64("row", F.lit(round_no))
    asking = linked.drop("moved").join(wishes, [*LINK, "shard"]).select(
        "row", *LINK, "shard", F.when(~F.col("home"), F.expr("targets[pmod(row, size(targets))]")).alias("wish")
    )
    asked = asking.where("wish is not null").groupBy("shard", "wish").agg(F.count("*").alias("asked"))
    back = asked.select(F.col("wish").alias("shard"), F.col("shard").alias("wish"), F.col("asked").alias("back"))
    traded = asked.join(back, ["shard", "wish"], "left").withColumn("traded", F.least("asked", F.coalesce("back", F.lit(0))))
    rest = F.col("asked") - F.col("traded")
    entering = F.least(F.lit(1.0), room[F.col("wish")] / F.greatest(F.sum(rest).over(Window.partitionBy("wish")), F.lit(1)))
    share = traded.select("shard", "wish", ((F.col("traded") + rest * entering) / F.col("asked")).alias("share"))
    granted = F.coalesce(F.pmod(draw, F.lit(1_000_000)) < F.col("share") * 1_000_000, F.lit(False))
    # ``share`` has at most one row per pair of shards
    return asking.join(F.broadcast(share), ["shard", "wish"], "left").select(
        "row", *LINK, F.when(granted, F.col("wish")).otherwise(F.col("shard")).alias("shard"), granted.alias("moved")
    )


def _levelled(placed: DataFrame, shards: int) -> DataFrame:
    """Move rows beyond a shard's quota, unlinked ones first, into the open slots of others."""
    numbered = with_sequence_index(placed, [F.col("shard"), F.col("free"), F.col("row")], "seq").checkpoint()
    total = numbered.count()
    held = numbered.groupBy("shard").agg(F.min("seq").alias("first"), F.count("*").alias("held"))
    every = placed.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"), (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("quota")
    )
    state = every.join(held, "shard", "left").fillna(0, ["held", "first"])  # one row per shard
    slotted = numbered.join(F.broadcast(state), "shard").withColumn("slot", F.col("seq") - F.col("first"))
    staying = slotted.where("slot < quota").select(*placed.columns, "slot")
    surplus = with_sequence_index(slotted.where("slot >= quota").select(*placed.columns), [F.col("row")], "place")
    open_slots = state.where("held < quota").select(F.col("shard").alias("to"), F.explode(F.expr("sequence(held, quota - 1)")).alias("slot"))
    open_slots = with_sequence_index(open_slots, [F.col("slot"), F.col("to")], "place")
    moved = surplus.join(open_slots, "place").withColumn("shard", F.col("to")).select(*placed.columns, "slot")
    return staying.unionByName(moved)
