"""Laws of the expected goals."""

import pytest
from pyspark.sql import functions as F

from tabprep.plans import shots


def _sheet(spark, feed, folder):
    feed.write.parquet(f"{folder}/game_feed.parquet")
    return {(r["season"], r["player_id"]): (r["attempts"], r["goals"], r["expected_goals"])
            for r in shots.expected_goals(spark, str(folder)).collect()}


def test_expected_goals_keep_their_laws(spark, data_dir, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/game_feed.parquet")
    sheet = _sheet(spark, feed, tmp_path / "as-is")
    attempts, goals, expected = (sum(x) for x in zip(*sheet.values()))
    assert expected / attempts == pytest.approx(goals / attempts, abs=0.02)
    # Teams change ends: the signs of all coordinates change.
    turned = F.col("payload")
    for sign, other in (("-", "~"), ("(?=[0-9])", "-"), ("~", "")):
        turned = F.regexp_replace(turned, f'("[xy]": ?){sign}', f"$1{other}")
    again = _sheet(spark, feed.withColumn("payload", turned), tmp_path / "turned")
    assert {k: v[2] for k, v in again.items()} == pytest.approx({k: v[2] for k, v in sheet.items()})
    # A season alone has nothing to learn from.
    season = next(iter(sheet))[0]
    alone = _sheet(spark, feed.where(F.col("payload").contains(f'"{season}"')), tmp_path / "alone")
    assert alone and all(e is None for _, _, e in alone.values())
    assert {k: v[:2] for k, v in alone.items()} == {k: v[:2] for k, v in sheet.items() if k[0] == season}
