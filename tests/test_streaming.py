"""Streaming jobs over invented landings, in several drops with a restart."""

import tempfile
from datetime import datetime as dt

import pytest

from tabprep.streaming import jobs

ORDER_SCHEMA = ("load_id long, customer_id string, order_id string, order_date date, "
                "total_amount decimal(12,2), product_category string, quantity int, loaded_at timestamp")


def _drops(spark, rows, schema, cut):
    root = tempfile.mkdtemp(prefix="tabprep-stream-")
    df_schema = spark.createDataFrame([], schema).schema
    return root, [spark.createDataFrame(rows[:cut], schema), spark.createDataFrame(rows[cut:], schema)], df_schema


def test_order_store_late_older_delivery_does_not_win(spark):
    from datetime import date
    from decimal import Decimal
    rows = [(1, "C1", "O1", date(2023, 1, 1), Decimal("10.00"), "Books", 1, dt(2023, 1, 1)),
            (2, "C1", "O1", date(2023, 1, 1), Decimal("12.00"), "Books", 2, dt(2023, 2, 1)),
            (3, "C1", "O2", date(2023, 1, 2), None, "Toys ", None, dt(2023, 1, 3)),
            (4, "C1", "O1", date(2023, 1, 1), Decimal("99.00"), "Books", 9, dt(2023, 1, 15)),
            (5, "c1", "O1", date(2023, 1, 1), Decimal("1.00"), "Books", 1, dt(2023, 1, 15))]
    root, parts, schema = _drops(spark, rows, ORDER_SCHEMA, 2)
    landing = f"{root}/landing"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.order_upsert_stream(spark, landing, schema, f"{root}/log", f"{root}/cp")
    store = {(r["customer_id"], r["order_id"]): r for r in jobs.order_store(spark, f"{root}/log").collect()}
    assert set(store) == {("C1", "O1"), ("C1", "O2"), ("c1", "O1")}
    assert store[("C1", "O1")]["quantity"] == 2
    assert store[("C1", "O2")]["total_amount"] is None


def test_word_counts_survive_restart(spark):
    rows = [(i, "f", i, line) for i, line in enumerate(["a b", "a  b", "", "a", "b b"])]
    root, parts, schema = _drops(spark, rows, "line_id long, file_name string, line_no int, line string", 3)
    landing = f"{root}/landing"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.word_count_stream(spark, landing, schema, f"{root}/log", f"{root}/cp")
    expected = {}
    for _, _, _, line in rows:
        for token in line.split(" "):
            expected[token] = expected.get(token, 0) + 1
    for least in (2, 3):
        got = {r["word"]: r["count"] for r in jobs.token_counts(spark, f"{root}/log", least).collect()}
        assert got == {w: n for w, n in expected.items() if n >= least}


def test_cancellation_copies_count_once(spark):
    rows = [(1, 1, 1.0), (2, 1, 0.0), (3, 2, 0.0), (1, 1, 1.0), (4, 2, 0.0)]
    root, parts, schema = _drops(spark, rows, "flight_id long, day_of_week int, cancelled double", 2)
    landing = f"{root}/landing"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.cancellation_rate_stream(spark, landing, schema, f"{root}/log", f"{root}/cp")
    got = {r["day_of_week"]: (r["flights"], r["cancelled_flights"], r["pct_cancelled"])
           for r in jobs.cancellation_rates(spark, f"{root}/log").collect()}
    assert got == {1: (2, 1, 50.0), 2: (2, 0, 0.0)}


def test_log_compaction_keeps_latest_versions(spark):
    """Three drops, each run folded into a snapshot: the result read from
    the snapshot plus later batches equals the result over the whole log,
    and a snapshot is written once per new batch range."""
    import os
    from tabprep.streaming.runner import snapshot_root
    rows = [(i, "f", i, line) for i, line in enumerate(["x y", "y", "z x", "x", "", "q y"])]
    root = tempfile.mkdtemp(prefix="tabprep-stream-")
    schema_str = "line_id long, file_name string, line_no int, line string"
    schema = spark.createDataFrame([], schema_str).schema
    landing, log = f"{root}/landing", f"{root}/log"
    for cut in ((0, 2), (2, 4), (4, 6)):
        spark.createDataFrame(rows[cut[0]:cut[1]], schema_str).coalesce(1).write.mode("append").parquet(landing)
        jobs.word_count_stream(spark, landing, schema, log, f"{root}/cp")
    jobs.word_count_stream(spark, landing, schema, log, f"{root}/cp")
    snapshots = sorted(os.listdir(snapshot_root(log)))
    assert snapshots == ["upto=0", "upto=1", "upto=2"]
    expected = {}
    for _, _, _, line in rows:
        for token in line.split(" "):
            expected[token] = expected.get(token, 0) + 1
    got = {r["word"]: r["count"] for r in jobs.token_counts(spark, log, 1).collect()}
    assert got == expected
    from pyspark.sql import functions as F
    whole = spark.read.parquet(log)
    last = whole.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    assert {r["word"]: r["count"] for r in last.collect()} == expected


FEED_SCHEMA = "landing_id long, game_pk long, landed_at timestamp, payload string"


def _game(pk, state="Final", season="20232024", plays=2):
    """A game document made up for the tests."""
    import json
    return json.dumps({"gamePk": pk, "gameData": {"status": {"detailedState": state}, "game": {"season": season},
                                                  "teams": {"away": {"name": "A"}, "home": {"name": "H"}}},
                       "liveData": {"plays": {"allPlays": [{"result": {"event": "Shot"}}] * plays}}})


def _feed(spark, root, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(2).write.mode("append").parquet(f"{root}/landing")
    jobs.ingest_game_feed_stream(spark, f"{root}/landing", spark.createDataFrame([], FEED_SCHEMA).schema,
                                 f"{root}/target", f"{root}/checkpoint")


def test_game_feed_restarts_late_landings_and_repeated_batches(spark, monkeypatch):
    import os
    from tabprep.plans import games
    monkeypatch.setattr(games, "games_log", lambda *_: pytest.fail("a batch must not read what is stored"))
    root = tempfile.mkdtemp(prefix="tabprep-stream-")
    _feed(spark, root, [(1, 5, dt(2024, 1, 3), _game(5, season="late")), (2, 6, dt(2024, 1, 3), _game(6, "Live")),
                        (3, 7, dt(2024, 1, 3), _game(7) + "] stray"), (4, 8, dt(2024, 1, 3), "{")])
    # The same landing again, an earlier one that comes late, and a game that has ended.
    _feed(spark, root, [(5, 5, dt(2024, 1, 4), _game(5, season="later")), (6, 5, dt(2024, 1, 2), _game(5, season="first", plays=3)),
                        (7, 6, dt(2024, 1, 4), _game(6))])
    _feed(spark, root, [(8, 5, dt(2024, 1, 5), _game(5, season="last"))])
    monkeypatch.undo()
    target = f"{root}/target"

    def stored():
        return ({(r["game_pk"], r["season"]) for r in games.read_games(spark, target).collect()},
                sorted(r["game_pk"] for r in games.read_stored(spark, target, "plays").collect()),
                sorted(r["landing_id"] for r in games.read_stored(spark, target, "raw").collect()),
                sorted(r["landing_id"] for r in spark.read.parquet(f"{target}/quarantine").collect()))

    expected = {(5, "first"), (6, "20232024")}, [5, 5, 5, 6, 6], [6, 7], [3, 4]
    assert stored() == expected
    # As after a crash before the last batch was committed: it runs again and replaces its own folders.
    last = max(int(name) for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    _feed(spark, root, [(9, 9, dt(2024, 1, 5), _game(9, "Live"))])
    assert stored() == expected


def test_interrupted_game_load_adds_nothing_twice(spark, monkeypatch):
    from tabprep.plans import games
    target = tempfile.mkdtemp(prefix="tabprep-load-")
    feed = spark.createDataFrame([(1, 5, dt(2024, 1, 3), _game(5)), (2, 6, dt(2024, 1, 3), _game(6))], FEED_SCHEMA)
    games.ingest_batch(spark, feed.where("game_pk = 5"), target, "a")
    with monkeypatch.context() as patch:
        patch.setattr(games, "header_columns", lambda: pytest.fail("stopped before the games log"))
        with pytest.raises(pytest.fail.Exception):
            games.ingest_batch(spark, feed, target, "b")
    assert [r["game_pk"] for r in games.read_stored(spark, target, "raw").collect()] == [5]
    for load in ("c", "d"):
        games.ingest_batch(spark, feed, target, load)
        assert sorted(r["game_pk"] for r in games.read_stored(spark, target, "raw").collect()) == [5, 6]
        assert games.read_stored(spark, target, "plays").count() == 4 and games.read_games(spark, target).count() == 2
