"""The streaming jobs: keyed order store, running token counts, running
cancellation rates and the game-feed load."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabprep.functions.shipping import ship_with_tasks
from tabprep.operators.profile import split_tokens
from tabprep.plans import games as game_jobs
from tabprep.plans.orders import ITEM_COLUMNS, KEYS as ORDER_KEYS
from tabprep.streaming.runner import (landed_stream, latest_versions, run_available,
                                      run_update_log)


def order_upsert_stream(spark: SparkSession, landing: str, schema: T.StructType,
                        log_path: str, checkpoint: str) -> None:
    """Keep the order store current: per key the running maximum of
    (loaded_at, load_id, item...) is state in the checkpointed state store,
    so a late-arriving older delivery never replaces a newer one and the
    result does not depend on batch cuts."""
    rows = landed_stream(spark, landing, schema)
    latest = F.max(F.struct("loaded_at", "load_id", *[c for c in ITEM_COLUMNS if c not in ORDER_KEYS]))
    agg = rows.groupBy(*ORDER_KEYS).agg(latest.alias("item"))
    run_update_log(agg.select(*ORDER_KEYS, "item.*"), log_path, checkpoint, ORDER_KEYS)


def order_store(spark: SparkSession, log_path: str) -> DataFrame:
    return latest_versions(spark, log_path, ORDER_KEYS).select(*ITEM_COLUMNS)


def word_count_stream(spark: SparkSession, landing: str, schema: T.StructType, log_path: str,
                      checkpoint: str, text_col: str = "line") -> None:
    """Running counts of space-separated tokens."""
    tokens = split_tokens(landed_stream(spark, landing, schema), text_col)
    run_update_log(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")), log_path, checkpoint,
                   ["word"])


def token_counts(spark: SparkSession, log_path: str, min_count: int = 3) -> DataFrame:
    return latest_versions(spark, log_path, ["word"]).where(F.col("count") >= min_count)


def cancellation_rate_stream(spark: SparkSession, landing: str, schema: T.StructType,
                             log_path: str, checkpoint: str) -> None:
    """Running flights and cancellations per day of week; the seen flight
    ids are kept in state, so a re-sent copy counts once however late it
    arrives."""
    rows = landed_stream(spark, landing, schema).select("flight_id", "day_of_week", "cancelled")
    unique = rows.dropDuplicates(["flight_id"])
    agg = unique.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(F.col("cancelled") == 1, 1).otherwise(0)).cast("long").alias("cancelled_flights"))
    run_update_log(agg, log_path, checkpoint, ["day_of_week"])


def cancellation_rates(spark: SparkSession, log_path: str) -> DataFrame:
    rates = latest_versions(spark, log_path, ["day_of_week"])
    return rates.withColumn("pct_cancelled",
                            F.lit(100.0) * F.col("cancelled_flights") / F.col("flights"))


def _keep_earliest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on landings that are no document, and of a game's final documents the earliest if
    none before it was earlier.  The state holds when that one landed, and its id."""
    best, found = state.get if state.exists else None, None
    for rows in batches:
        yield rows[~rows["final"]]
        rows = rows[rows["final"]]
        if len(rows):
            first = rows.sort_values(["landed", "landing_id"]).iloc[:1]
            place = int(first["landed"].iloc[0]), int(first["landing_id"].iloc[0])
            if best is None or place < tuple(best):
                best, found = place, first
    if found is not None:
        state.update(best)
        yield found


def ingest_game_feed_stream(spark: SparkSession, landing: str, schema: T.StructType,
                            target: str, checkpoint: str) -> None:
    """The game-feed load over landings as they arrive.

    The checkpointed state knows the earliest final landing of every game, so a micro-batch reads
    nothing that was stored before and costs the same however long the history is.
    Each one writes folders of its own, which a repeated one replaces."""
    rows = game_jobs.parsed_landings(landed_stream(spark, landing, schema))
    final = F.col("valid") & F.col("doc.gameData.status.detailedState").eqNullSafe(game_jobs.FINAL)
    rows = rows.select(F.coalesce("doc.gamePk", "game_pk").alias("game_pk"), "landing_id", "landed_at",
                       F.unix_micros("landed_at").alias("landed"), "payload", final.alias("final"), "valid")
    rows = rows.where(F.col("final") | ~F.col("valid")).drop("valid")
    kept = rows.groupBy("game_pk").applyInPandasWithState(
        _keep_earliest, rows.schema, "landed long, landing_id long", "update", GroupStateTimeout.NoTimeout)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            columns = ["landing_id", "game_pk", "landed_at", "payload"]
            invalid = batch.where(~F.col("final")).select(*columns[:3], F.char_length("payload").cast("long").alias("payload_chars"))
            game_jobs.write_load(batch.where("final").select(*columns), invalid, target, str(batch_id))
        finally:
            batch.unpersist()

    run_available(kept.writeStream.outputMode("update").foreachBatch(load), checkpoint)


ship_with_tasks(__name__)
