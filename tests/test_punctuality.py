"""Laws of the forecast of late arrivals."""

import pytest
from pyspark.sql import functions as F
from tabprep.plans import punctuality


def _forecast(spark, rows, folder):
    rows.write.parquet(f"{folder}/flight_records.parquet")
    return {r["flight_id"]: (r["late"], r["late_probability"]) for r in punctuality.late_arrival_forecast(spark, str(folder)).collect()}


def test_forecast_keeps_its_laws(spark, data_dir, tmp_path):
    flights = spark.read.parquet(f"{data_dir}/flight_records.parquet")
    arrived = flights.where("cancelled = 0 and diverted = 0 and arr_delay is not null").dropDuplicates(["flight_id"])
    last = arrived.agg(F.max("year")).first()[0]
    found = _forecast(spark, flights, tmp_path / "as-is")
    assert len(found) == arrived.where(F.col("year") == last).count()
    assert all(0 <= p <= 1 for _, p in found.values())
    share = arrived.where(F.col("year") < last).agg(F.avg((F.col("arr_delay") >= 15).cast("int"))).first()[0]
    assert sum(p for _, p in found.values()) / len(found) == pytest.approx(share, abs=0.05)
    # What happened to the test flights is no input, nor is an airline or airport that is new.
    test = F.col("year") == last
    changed = flights.withColumns({c: F.when(test & F.col(c).isNotNull(), F.lit(99.0)).otherwise(F.col(c)) for c in
                                   ("arr_delay", "dep_delay", "taxi_out", "taxi_in", "air_time", "actual_elapsed_time")})
    again = _forecast(spark, changed, tmp_path / "changed")
    assert {k: p for k, (_, p) in again.items()} == pytest.approx({k: p for k, (_, p) in found.items()}, abs=1e-9)
    unseen = flights.withColumns({c: F.when(test, F.lit("new")).otherwise(F.col(c)) for c in ("reporting_airline", "origin")})
    assert all(p is not None and 0 <= p <= 1 for _, p in _forecast(spark, unseen, tmp_path / "unseen").values())


def test_few_flights(spark, data_dir, tmp_path):
    flights = spark.read.parquet(f"{data_dir}/flight_records.parquet")
    assert _forecast(spark, flights.where("year = 2023"), tmp_path / "one-year") == {}
    assert _forecast(spark, flights.where("false"), tmp_path / "none") == {}
    # Years in which every flight was on time, or late, still give a probability.
    for name, delay in (("on-time", 0.0), ("late", 60.0)):
        same = flights.where("flight_id % 10 = 0").withColumn("arr_delay", F.when(F.col("year") == 2023, delay).otherwise(5.0))
        assert all((p > 0.5) == (name == "late") for _, p in _forecast(spark, same, tmp_path / name).values())
