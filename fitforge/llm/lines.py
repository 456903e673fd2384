"""Removal of boilerplate lines by their frequency within a site.

A line that a large share of a site's pages repeat is navigation, a notice or a footer there. The
same line on another site may be content, so each site is judged by its own pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.session import ensure_checkpoint_dir, work_dir

BOILERPLATE_RATIO = 0.1
COLUMNS = ("kept_lines", "n_lines", "n_removed")


def drop_boilerplate(pages: DataFrame, site: Column, lines: Column, ratio: float = BOILERPLATE_RATIO, spare_copies: bool = False) -> DataFrame:
    """``pages`` with ``kept_lines``, ``n_lines`` and ``n_removed``; columns of these names are replaced.

    A line goes if more than ``ratio`` of the site's pages have it, and at least two do. A page counts once for each of its lines;
    blank lines are never counted or removed. A page may lose all its lines, unless ``spare_copies`` is set: then a page that
    consists of such lines only is taken for a copy of another and stays as it is, for a later search for duplicates. Pages
    without a site form one site of their own. Null lines give null ``kept_lines`` and zero counts.

    A site has at most (lines per page / ratio) such lines, so they fit into one array per site.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in COLUMNS]).alias("page"), F.coalesce(site, F.lit("")).alias("site"), lines.alias("lines"))
    totals = keyed.groupBy("site").agg(F.count("*").alias("total"))
    distinct = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    frequent = (
        keyed.select("site", F.explode(distinct).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("on_pages"))
        .where("on_pages > 1")
        .join(totals, "site")
        .where(F.col("on_pages") > ratio * F.col("total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )
    # stored, so that the join below is planned by the table's true size and texts need no shuffle if it is small
    folder = f"{work_dir(spark, 'boilerplate')}/lines"
    frequent.write.parquet(folder)
    judged = keyed.join(spark.read.parquet(folder), "site", "left").withColumn(
        "rest", F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(F.expr("filter(lines, x -> not array_contains(boilerplate, xxhash64(x)))"))
    )
    kept = F.when(F.exists("rest", lambda x: F.trim(x) != ""), F.col("rest")).otherwise(F.col("lines")) if spare_copies else F.col("rest")
    size = lambda column: F.greatest(F.coalesce(F.size(column), F.lit(0)), F.lit(0))
    return judged.withColumn("kept_lines", kept).select(
        "page.*", "kept_lines", size("lines").alias("n_lines"), (size("lines") - size("kept_lines")).alias("n_removed")
    )


def html_lines(html: Column) -> Column:
    """The visible text of a web page, one entry per block element."""
    hidden = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1>", "")
    blocks = F.split(hidden, r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|nav|header|footer|article|section|table|tr|td|br|body|html)\b[^>]*>|[\r\n]+")
    return F.filter(F.transform(blocks, lambda x: F.trim(F.regexp_replace(x, "<[^>]*>", ""))), lambda x: x != "")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page in ``pages`` without its host's boilerplate."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    found = drop_boilerplate(pages.select("page_id", host.alias("host"), "html"), F.col("host"), html_lines(F.col("html")))
    return found.select("page_id", "host", F.array_join("kept_lines", "\n").alias("text"), "n_lines", "n_removed")
