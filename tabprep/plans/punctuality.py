"""Forecasting late arrivals from the schedule alone.

How often flights of an airline, a route or an airport were late is learned from the
years before and saved inside the model, so a forecast needs no past
flights and nothing of a test year can leak into it.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.plans.flights import distinct_flights, flights
from tabprep.session import scratch_dir

LATE_MINUTES = 15
CATEGORIES = ["reporting_airline", "origin", "dest", "hour", "month", "day_of_week"]
SCHEDULE = ["reporting_airline", "origin", "dest", "month", "day_of_week", "crs_dep_time", "crs_elapsed_time", "distance"]


def arrivals(df: DataFrame) -> DataFrame:
    """Distinct flights that arrived, with their schedule, ``year`` and whether they were ``late``."""
    df = distinct_flights(df.select("flight_id", "year", "cancelled", "diverted", "arr_delay", *SCHEDULE))
    df = df.where((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arr_delay").isNotNull())
    return df.select("flight_id", "year", *SCHEDULE, (F.col("arr_delay") >= LATE_MINUTES).cast("int").alias("late"))


def schedule_model(smoothing: float = 100.0) -> Pipeline:
    """Logistic regression on the late share of each category, drawn towards the overall
    share as by ``smoothing`` more flights, and on time of day, duration and distance.  Categories
    that the training flights lack count as the overall share."""
    turn = 2 * math.pi / 2400
    derived = SQLTransformer(statement=f"""
        SELECT *, cast(floor(crs_dep_time / 100) AS string) AS hour, sin(crs_dep_time * {turn}) AS day_sin,
               cos(crs_dep_time * {turn}) AS day_cos, log1p(greatest(distance, 0)) AS far,
               coalesce(crs_elapsed_time, 0) / 60 AS hours FROM __THIS__""")
    index, share = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("index", "share"))
    return Pipeline(stages=[
        derived, StringIndexer(inputCols=CATEGORIES, outputCols=index, handleInvalid="keep"),
        TargetEncoder(inputCols=index, outputCols=share, labelCol="late", targetType="binary", handleInvalid="keep",
                      smoothing=smoothing),
        VectorAssembler(inputCols=[*share, "day_sin", "day_cos", "far", "hours"], outputCol="features"),
        LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50)])


def late_arrival_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability that each flight of the latest year arrives at least 15 minutes late, by a model
    of the years before that is saved in the new folder ``model_path`` and loaded again."""
    path = model_path or f"{scratch_dir(spark, 'punctuality')}/model"
    rows = arrivals(flights(spark, data_dir))
    years = [r["year"] for r in rows.select("year").distinct().orderBy("year").collect()]
    test = rows.where(F.col("year") == (years[-1] if years else None))
    if len(years) < 2:
        return test.select("flight_id", "late", F.lit(0.0).alias("late_probability")).where("false")
    schedule_model().fit(rows.where(F.col("year") < years[-1])).write().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select("flight_id", "late", vector_to_array("probability")[1].alias("late_probability"))
