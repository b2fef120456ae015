"""Jobs without a SQL statement of their result, against plain Python."""

import json

import duckdb

from tabprep.plans import games


def _stored(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT landing_id, landed_at, payload FROM '{data_dir}/game_feed.parquet'").fetchall()
    best = {}
    for lid, at, payload in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("gamePk") is None:
            continue
        if doc.get("gameData", {}).get("status", {}).get("detailedState") != "Final":
            continue
        key = (at, lid)
        pk = doc["gamePk"]
        if pk not in best or key < best[pk][0]:
            best[pk] = (key, doc)
    return {pk: doc for pk, (_, doc) in best.items()}


def test_game_plays_match_python(spark, data_dir):
    expected = {}
    for pk, doc in _stored(data_dir).items():
        for i, play in enumerate(doc["liveData"]["plays"]["allPlays"]):
            players = {}
            for entry in play.get("players") or []:
                players[str(entry["player"]["id"])] = (entry["player"].get("fullName"), entry.get("playerType"))
            coords = play.get("coordinates") or {}
            expected[(pk, i)] = (play["result"]["event"], play["about"]["period"],
                                 play["about"]["goals"]["home"], coords.get("x"),
                                 (play.get("team") or {}).get("name"), players)
    got = {}
    for r in games.game_plays(spark, data_dir).collect():
        players = {k: (v["full_name"], v["player_type"]) for k, v in r["players"].items()}
        got[(r["game_pk"], r["play_index"])] = (r["event"], r["period"], r["home_goals"], r["x"],
                                                r["team_name"], players)
    assert got == expected
