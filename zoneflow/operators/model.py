"""A medal-chance model from sport, sex and body measures (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.numbers import is_finite, to_number
from zoneflow.operators.enrich import KEY
from zoneflow.operators.medals import medal_kind
from zoneflow.operators.quality import dedupe_rows
from zoneflow.sinks.interim import saved


# Category standing for a missing sport or sex.
MISSING = "(missing)"


def athlete_features(bio: DataFrame) -> DataFrame:
    """One row per athlete: mean finite height and weight over its distinct records, and its sex."""
    b = dedupe_rows(bio.filter(F.col(KEY).isNotNull())).select(
        KEY, "sex", to_number("height").alias("h"), to_number("weight").alias("w")
    )
    return b.groupBy(KEY).agg(
        F.avg(F.when(is_finite(F.col("h")), F.col("h"))).alias("height_cm"),
        F.avg(F.when(is_finite(F.col("w")), F.col("w"))).alias("weight_kg"),
        F.min("sex").alias("sex"),
    )


def medal_model(results: DataFrame, bio: DataFrame, model_path: str, max_iter: int = 50) -> DataFrame:
    """Train logistic regression on every result, save it, and score every result with the saved model.

    Label: the result carries a gold, silver or bronze medal.  Features: sport
    and sex one-hot encoded, height and weight with missing values imputed by
    the mean.  The fitted pipeline is saved to ``model_path`` and scoring uses
    the model read back from there.  Output: the result row, its label and
    the medal probability.

    Every training step reads all results, so they are joined with the biographies once and saved.
    """
    joined = (
        results.join(athlete_features(bio), KEY, "left")
        .withColumn("label", medal_kind().isNotNull().cast("double"))
        .withColumn("sport_key", F.coalesce("sport", F.lit(MISSING)))
        .withColumn("sex_key", F.coalesce("sex", F.lit(MISSING)))
    )
    data = saved(joined, "medal-data")
    stages = [
        StringIndexer(inputCols=["sport_key", "sex_key"], outputCols=["sport_ix", "sex_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["sport_ix", "sex_ix"], outputCols=["sport_vec", "sex_vec"], handleInvalid="keep"),
        Imputer(inputCols=["height_cm", "weight_kg"], outputCols=["height_f", "weight_f"]),
        VectorAssembler(inputCols=["sport_vec", "sex_vec", "height_f", "weight_f"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=0.01, featuresCol="features", labelCol="label"),
    ]
    Pipeline(stages=stages).fit(data).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(data)
    return scored.select(
        *results.columns,
        "height_cm",
        "weight_kg",
        F.col("label").cast("int").alias("has_medal"),
        vector_to_array("probability")[1].alias("medal_probability"),
    )
