"""Models over member profiles: experience classifier, fitness segments,
exercise recommendations.

Training and scoring run as Spark ML pipelines (distributed fitting of
imputation, scaling, logistic regression and k-means).  Recommendations are
ranked per member segment, not per member: each segment's top exercises are
computed once from per-(category, level, band) top lists, then joined to the
segment's members, so no member x exercise pair table is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitforge.functions.numbers import bucketize
from fitforge.plans.exercise_catalog import exercise_catalog_history
from fitforge.plans.member_profiles import member_profiles_history
from fitforge.session import work_dir

BODY_FEATURES = ("age", "weight_kg", "height_m", "max_bpm", "avg_bpm", "resting_bpm",
                 "session_duration_hours", "calories_burned", "body_fat_pct", "water_intake_liters",
                 "workout_frequency_days_week", "bmi")
LEVELS = ("beginner", "intermediate", "expert")


def stored_profiles(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Some columns of the member profiles, built once and stored in the session's work folder.

    Fitting reads its input once per stage; without this every stage would build all profiles again.
    """
    folder = f"{work_dir(spark, 'model_profiles')}/profiles"
    member_profiles_history(spark, tables_dir).select("file_id", "line_no", *columns).write.parquet(folder)
    return spark.read.parquet(folder)


def _imputed(cols):
    return [f"{c}_f" for c in cols]


def experience_pipeline(reg: float = 0.01) -> Pipeline:
    """Impute -> one-hot gender/workout type -> assemble -> scale -> multinomial logistic regression."""
    cols = list(BODY_FEATURES)
    stages = [
        Imputer(inputCols=cols, outputCols=_imputed(cols), strategy="median"),
        StringIndexer(inputCols=["gender", "workout_type"], outputCols=["gender_i", "workout_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["gender_i", "workout_i"], outputCols=["gender_v", "workout_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=_imputed(cols) + ["gender_v", "workout_v"], outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        StringIndexer(inputCol="experience_level", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages)


def _prepared(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns({c: F.col(c).cast("double") for c in BODY_FEATURES})


def fit_experience_model(profiles: DataFrame):
    """Fit on profiles whose experience level is one of the three known levels."""
    known = _prepared(profiles).where(F.col("experience_level").isin(list(LEVELS)))
    return experience_pipeline().fit(known)


def predict_levels(model, profiles: DataFrame) -> DataFrame:
    """Predicted level and its probability for each profile."""
    labels = model.stages[-2].labels
    scored = model.transform(_prepared(profiles))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def experience_level_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label profiles whose experience level is missing or unrecognised with a predicted level."""
    prof = stored_profiles(spark, tables_dir, [*BODY_FEATURES, "gender", "workout_type", "experience_level"])
    model = fit_experience_model(prof)
    unknown = prof.where(~F.coalesce(F.col("experience_level").isin(list(LEVELS)), F.lit(False)))
    out = predict_levels(model, unknown)
    return out.select("file_id", "line_no", "workout_type", "experience_level", "predicted_level", "confidence")


CLUSTER_FEATURES = ("fitness_score", "bmi", "calorie_burn_rate", "session_duration_hours",
                    "workout_frequency_days_week", "resting_bpm", "body_fat_pct")


def cluster_pipeline(k: int = 4, seed: int = 7) -> Pipeline:
    cols = list(CLUSTER_FEATURES)
    return Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=_imputed(cols), strategy="median"),
        VectorAssembler(inputCols=_imputed(cols), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])


def fit_clusters(profiles: DataFrame, k: int = 4):
    """Fit the segment model; returns (model, profiles with segment and scaled features)."""
    prof = profiles.withColumns({c: F.col(c).cast("double") for c in CLUSTER_FEATURES})
    model = cluster_pipeline(k).fit(prof)
    return model, model.transform(prof)


def member_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Each profile's fitness segment (k-means over standardized measures)."""
    _, out = fit_clusters(stored_profiles(spark, tables_dir, ["workout_type", *CLUSTER_FEATURES]), k)
    return out.select("file_id", "line_no", "workout_type", *CLUSTER_FEATURES,
                      F.col("segment").cast("int").alias("segment"),
                      vector_to_array("features").alias("scaled_features"))


# Exercise categories that suit each cleaned workout type.
WORKOUT_CATEGORIES = {
    "cardio": ("cardio",),
    "hiit": ("plyometrics", "cardio"),
    "strength": ("strength", "powerlifting", "olympic weightlifting", "strongman"),
    "yoga": ("stretching",),
}
# Exercise levels open to each experience level.
EXPERIENCE_LEVELS = {
    "beginner": ("beginner",),
    "intermediate": ("beginner", "intermediate"),
    "expert": ("beginner", "intermediate", "expert"),
}
# Members of an unknown type or level are served as these.
DEFAULT_WORKOUT, DEFAULT_EXPERIENCE = "cardio", "beginner"
# Target complexity score of each fitness band (low, mid, high).
BAND_TARGETS = {"low": 1.5, "mid": 2.5, "high": 3.5}


def _pairs(mapping: dict, key: str, value: str, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k, v) for k, vs in mapping.items() for v in vs], f"{key} string, {value} string")


def exercise_recommendation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k catalog exercises for each member, chosen by workout type, experience and fitness band.

    A missing or unknown workout type or level counts as the default one, so every member gets exercises.
    """
    prof = stored_profiles(spark, tables_dir, ["workout_type", "experience_level", "fitness_score"])
    cat = exercise_catalog_history(spark, tables_dir)
    cuts = prof.agg(F.percentile_approx("fitness_score", [1 / 3, 2 / 3], 10000).alias("q")).first()["q"]
    cuts = cuts if cuts else [0.0, 0.0]
    band = bucketize(F.col("fitness_score"), cuts, ("low", "mid", "high"))
    known = lambda c, names, default: F.when(F.col(c).isin(*names), F.col(c)).otherwise(default)
    members = prof.withColumns({
        "fitness_band": F.when(F.col("fitness_score").isNotNull(), band).otherwise("mid"),
        "workout_type": known("workout_type", WORKOUT_CATEGORIES, DEFAULT_WORKOUT),
        "experience_level": known("experience_level", EXPERIENCE_LEVELS, DEFAULT_EXPERIENCE)})
    bands = F.array(*[F.struct(F.lit(b).alias("fitness_band"), F.lit(t).alias("target"))
                      for b, t in BAND_TARGETS.items()])
    # Per (category, level, band): the k exercises closest to the band's target complexity.
    scored = cat.select("id", "name", "category", "level", "complexity_score", F.explode(bands).alias("b")) \
        .select("*", "b.fitness_band", "b.target").drop("b") \
        .withColumn("score", -F.abs(F.col("complexity_score") - F.col("target")))
    w = Window.partitionBy("category", "level", "fitness_band").orderBy(F.col("score").desc(), F.col("id"))
    top = scored.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r", "target")
    segments = members.select("workout_type", "experience_level", "fitness_band").distinct()
    cats = _pairs(WORKOUT_CATEGORIES, "workout_type", "category", spark)
    lvls = _pairs(EXPERIENCE_LEVELS, "experience_level", "level", spark)
    seg = segments.join(F.broadcast(cats), "workout_type").join(F.broadcast(lvls), "experience_level")
    cand = seg.join(top, ["category", "level", "fitness_band"])
    ws = Window.partitionBy("workout_type", "experience_level", "fitness_band") \
        .orderBy(F.col("score").desc(), F.col("id"))
    seg_top = cand.withColumn("rank", F.row_number().over(ws)).where(F.col("rank") <= k)
    # seg_top holds at most k rows per (workout type, level, band), all three
    # from the fixed tables above, so it is broadcast: a shuffle join on these
    # few keys would put every member into a handful of tasks.
    out = members.select("file_id", "line_no", "workout_type", "experience_level", "fitness_band") \
        .join(F.broadcast(seg_top), ["workout_type", "experience_level", "fitness_band"])
    return out.select("file_id", "line_no", "workout_type", "experience_level", "fitness_band",
                      F.col("rank").cast("int").alias("rank"), F.col("id").alias("exercise_id"),
                      F.col("name").alias("exercise_name"), "category", "level", "complexity_score")
