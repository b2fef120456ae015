"""What shot attempts are worth.

The chance that an attempt becomes a goal is learned from where and when it
was taken, each season's from the attempts of all other seasons, so that no
player is judged by a model that knows the outcome.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.numeric import mmss_to_seconds
from tabprep.plans import games
from tabprep.session import scratch_dir, stored

#: Feet from the centre of the rink to the goal line.
GOAL_LINE = 89.0
INPUTS = ["distance", "nearness", "angle", "behind", "overtime", "minute"]


def attempts(stored_games: DataFrame) -> DataFrame:
    """Every shot attempt with both coordinates and a shooter: ``season``, ``player_id``, whether it was
    a ``goal``, and the ``INPUTS``.  Teams change ends: x, y and -x, -y are the same place."""
    plays = games.play_rows(stored_games.withColumn("season", F.col("doc.gameData.game.season")), ["season"])
    part = F.when(F.col("event") == "Goal", "Scorer").otherwise("Shooter")
    shooters = F.filter(F.map_entries("players"), lambda p: p["value"]["player_type"] == part)
    plays = plays.where(F.col("event").isin(games.SHOT_EVENTS) & F.col("x").isNotNull() & F.col("y").isNotNull())
    ahead, aside = GOAL_LINE - F.abs("x"), F.abs("y")
    distance = F.hypot(ahead, aside)
    minute = F.coalesce(mmss_to_seconds("period_time"), F.lit(0)) / 60
    return plays.select(
        "season", F.get(shooters, F.lit(0))["key"].cast("long").alias("player_id"), (F.col("event") == "Goal").cast("int").alias("goal"),
        distance.alias("distance"), (1 / (1 + distance)).alias("nearness"), (F.atan2(aside, F.abs(ahead)) / math.pi).alias("angle"),
        (ahead < 0).cast("double").alias("behind"), F.coalesce((F.col("period") > 3).cast("double"), F.lit(0.0)).alias("overtime"),
        minute.cast("double").alias("minute")).where("player_id is not null")


def goal_model() -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(labelCol="goal", regParam=1e-4)])


def expected_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, goals and expected goals of each player and season; null expected goals where no
    other season has an attempt.  One model is fitted for each season."""
    rows = attempts(games.stored_games(games.landings(spark, data_dir)))
    rows = stored(rows, f"{scratch_dir(spark, 'shots')}/attempts")
    seasons = [r["season"] for r in rows.select("season").distinct().collect()]
    found = rows.where("false").withColumn("chance", F.lit(None).cast("double"))
    for season in seasons:
        own = F.col("season").eqNullSafe(season)
        chance = F.lit(None).cast("double")
        scored = rows.where(own)
        if len(seasons) > 1:
            scored, chance = goal_model().fit(rows.where(~own)).transform(scored), vector_to_array("probability")[1]
        found = found.union(scored.select(*rows.columns, chance.alias("chance")))
    return found.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("goal").cast("long").alias("goals"), F.sum("chance").alias("expected_goals"))
