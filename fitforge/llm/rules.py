"""Quality rules whose cutoffs come with a bound on the good documents they reject.

Counts describe every text. Fixed limits on them make the base rules. Further cutoffs are taken from documents labelled good: half of
those propose ever stricter cutoffs, the other half test them. A stricter set is accepted only while an exact binomial bound
shows that it rejects at most ``RISK`` of the good documents of its stratum. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitforge.session import ensure_checkpoint_dir, work_dir

RISK = 0.02  # largest share of good documents that the cutoffs of a stratum may reject
ERROR = 0.05  # probability that this fails to hold in any stratum
LEVELS = (1.0, 0.9995, 0.999, 0.998, 0.996, 0.993, 0.99, 0.985)  # shares of good documents below each cutoff, loosest first

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")
MEASURES = {  # each is higher for worse texts
    "symbols": "n_symbols / n_words",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``COUNTS`` and ``base_failed``.

    Words are runs of characters other than ASCII white space. n_dup_lines counts lines with a word that equal an earlier line, and
    n_repeat_words the words in runs of three that occur twice or more. base_failed: fewer than 50 words, or over half of
    the words repeated. A null text counts as empty. Columns of ``docs`` that have one of these names are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, *COUNTS, "base_failed")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    text = docs.select(row, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    counted = text.select(
        "row",
        _bound(F.filter(F.split("text", SPACE), lambda w: w != ""), _word_counts).alias("w"),
        _bound(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), _line_counts).alias("l"),
        F.struct(count("[#*$%&|<>]").alias("n_symbols"), count(r"[!-+\-/:-@\[-`{-~]").alias("n_marks"), count("[A-Z]").alias("n_capitals")).alias("c"),
    )
    named = counted.select("row.*", "w.*", "l.*", "c.*")
    return named.select(*[F.col(f"`{c}`") for c in others], *COUNTS, F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias("base_failed"))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often and wherever ``use`` names it.

    A plain column wouldn't do: the optimizer may copy its expression into functions that run for each element of an array.
    """
    return F.transform(F.array(value), use)[0]


def _word_counts(words: Column) -> Column:
    # hash and place of each run of three words, in order of the hash, so that equal ones are neighbours
    run = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("at"))
    runs = F.when(F.size(words) > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))), run)))

    def repeated(runs: Column) -> Column:
        same = lambda x, i: (x["run"].eqNullSafe(F.get(runs, i - 1)["run"])) | (x["run"].eqNullSafe(F.get(runs, i + 1)["run"]))
        return F.sort_array(F.transform(F.filter(runs, same), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda n, x: n + x)

    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.coalesce(_bound(runs, lambda r: _bound(repeated(r), covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), F.size(lines).cast("long").alias("n_lines"))


def proven_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, cutoffs, level, n_tested, n_rejected): per stratum the strictest cutoffs that keep to ``risk``.

    ``counted`` has doc_id, ``stratum`` and the counts; ``labels`` has doc_id and a 0/1 quality. Only good documents that pass the base
    rules matter. ``cutoffs`` holds one largest allowed value per measure. The levels of a stratum are tested in turn until one
    fails, which needs no correction; ``error`` is shared out evenly among the strata. Strata with too few labelled documents to
    prove anything have no row. Conflicting labels of a document count as good.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1").select("doc_id")
    measures = F.array(*[F.expr(m).cast("double") for m in MEASURES.values()])
    rows = counted.where("NOT base_failed").join(good, "doc_id").select("doc_id", F.col(stratum).alias("stratum"), measures.alias("m"))
    proposing = F.crc32(F.concat(F.lit("half "), F.col("doc_id").cast("string")).cast("binary")) % 2 == 0
    cuts = [F.percentile_approx(F.col("m")[i], [*LEVELS], 10_000) for i in range(len(MEASURES))]
    folder = work_dir(counted.sparkSession, "cutoffs")
    # stored, so that the join below is planned by the true size of a table with one row per stratum
    rows.where(proposing).groupBy("stratum").agg(F.array(*cuts).alias("cuts")).write.parquet(f"{folder}/proposed")
    proposed = counted.sparkSession.read.parquet(f"{folder}/proposed")
    # the loosest level at which a document would go
    goes = "array_min(transform(sequence(0, size(m) - 1), i -> size(filter(cuts[i], c -> m[i] <= c))))"
    tested = rows.where(~proposing).join(proposed, "stratum").groupBy("stratum").agg(
        F.first("cuts").alias("cuts"),
        F.count("*").alias("n_tested"),
        F.array(*[F.count_if(F.expr(goes) <= level) for level in range(len(LEVELS))]).alias("rejected"),
    ).cache()
    try:
        strata = max(tested.count(), 1)
        levels = tested.select("*", F.posexplode("rejected").alias("level", "n_rejected"))
        failed = binomial_tail(F.col("n_rejected"), F.col("n_tested"), risk) > error / strata
        first_failed = F.coalesce(F.min(F.when(failed, F.col("level"))), F.lit(len(LEVELS)))
        chosen = (
            levels.groupBy("stratum")
            .agg((first_failed - 1).alias("level"), *[F.first(c).alias(c) for c in ("cuts", "n_tested", "rejected")])
            .where("level >= 0")
            .select("stratum", F.expr("transform(cuts, c -> c[level])").alias("cutoffs"), "level", "n_tested", F.expr("rejected[level]").alias("n_rejected"))
        )
        chosen.write.parquet(f"{folder}/chosen")
    finally:
        tested.unpersist()
    return counted.sparkSession.read.parquet(f"{folder}/chosen")


def with_verdicts(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``counted`` with ``kept``: the base rules passed, and no measure above its stratum's cutoff, if there is one."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    measures = [F.expr(m) <= F.col("_cutoffs")[i] for i, m in enumerate(MEASURES.values())]
    within = measures[0]
    for measure in measures[1:]:
        within = within & measure
    kept = F.when(F.col("base_failed"), False).when(F.col("_cutoffs").isNull(), True).otherwise(within)
    joined = counted.drop("kept").join(limits, F.col(stratum) == F.col("_stratum"), "left")
    return joined.withColumn("kept", kept).drop("_stratum", "_cutoffs")


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X binomial; 1 where ``successes`` reaches the mean, since no test of interest passes there."""
    k, n = successes.cast("double"), trials.cast("double")
    log_term = _log_factorial(trials) - _log_factorial(successes) - _log_factorial(trials - successes) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    # below the mean the terms fall faster than a normal density; those left out are under 1e-20 of the sum
    terms = F.least(k, F.ceil(10 * F.sqrt(n * rate * (1 - rate)) + 60)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    step = lambda s, i: F.struct((s["term"] * (k - i) / (n - k + i + 1) * ((1 - rate) / rate)).alias("term"), (s["sum"] + s["term"]).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0), terms), start, step, lambda s: s["sum"])
    return F.when(k >= n * rate, 1.0).otherwise(F.exp(log_term) * total)


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series from 20 on, where its error is below 1e-12."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n < 20, F.log(F.factorial(F.least(n, F.lit(19)).cast("int")))).otherwise(series)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for the whole ``documents`` table, with cutoffs proven on ``labels`` for each language."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    folder = f"{work_dir(spark, 'rules')}/counts"
    text_counts(docs).write.parquet(folder)  # texts are read once; the counts take a few bytes a row
    counted = spark.read.parquet(folder)
    cutoffs = proven_cutoffs(counted, spark.read.parquet(f"{tables_dir}/labels.parquet"), "lang")
    return with_verdicts(counted, cutoffs, "lang").select("doc_id", *COUNTS[:5], "base_failed", "kept", "lang")
