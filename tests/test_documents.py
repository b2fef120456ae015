"""JSON documents and HTML pages on small invented inputs."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tabprep.operators.nested import last_entry_wins_map, parse_documents
from tabprep.plans import games


def _doc(pk, state, plays=None, players=None, home_box=None, away_box=None):
    """A game document made up for the tests (teams and players are invented)."""
    return json.dumps({
        "gamePk": pk,
        "gameData": {"status": {"detailedState": state}, "game": {"season": "20212022"},
                     "datetime": {"dateTime": "2021-10-12T23:00:00Z"},
                     "teams": {"away": {"name": "Away"}, "home": {"name": "Home"}},
                     "players": players or {}},
        "liveData": {"boxscore": {"teams": {"home": {"players": home_box or {}},
                                            "away": {"players": away_box or {}}}},
                     "plays": {"allPlays": plays or []}}})


def _landings(spark, rows):
    return spark.createDataFrame(rows, "landing_id long, game_pk long, landed_at timestamp, payload string")


def test_stored_games_pick_earliest_valid_final(spark):
    from datetime import datetime as dt
    final = _doc(5, "Final")
    rows = [(1, 5, dt(2021, 10, 13, 1), _doc(5, "In Progress")),
            (2, 5, dt(2021, 10, 13, 3), final[:40]),           # deliberately cut off for the test
            (3, 5, dt(2021, 10, 13, 4), final),
            (4, 5, dt(2021, 10, 13, 2), final),                # earlier landing time wins
            (5, 6, dt(2021, 10, 14), "[1, 2]"),                # not an object
            (6, 7, dt(2021, 10, 14), json.dumps({"gameData": {}}))]  # object without gamePk
    feed = _landings(spark, rows)
    stored = games.stored_games(feed).select("game_pk", "landing_id").collect()
    assert [(r[0], r[1]) for r in stored] == [(5, 4)]
    bad = sorted(r["landing_id"] for r in games.invalid_landings(feed).collect())
    assert bad == [2, 5, 6]


def test_roster_and_plays_rules(spark):
    from datetime import datetime as dt
    players = {"ID1": {"fullName": "A", "active": True, "rosterStatus": "Y", "currentTeam": {"name": "Home"}},
               "ID2": {"fullName": "B", "active": False, "rosterStatus": "Y", "currentTeam": {"name": "Home"}},
               "ID3": {"fullName": "C", "active": True}}
    home = {"ID1": {"stats": {}}, "ID9": {"stats": {"skaterStats": {"timeOnIce": "01:00"}}}}
    away = {"ID1": {"stats": {"skaterStats": {"timeOnIce": "09:09"}}},
            "ID2": {"stats": {"skaterStats": {"timeOnIce": "10:30", "powerPlayTimeOnIce": "00:10",
                                              "shortHandedTimeOnIce": "00:00"}}}}
    plays = [{"result": {"event": "Goal", "description": "g"},
              "about": {"period": 1, "periodTime": "01:00", "goals": {"away": 0, "home": 1}},
              "coordinates": {"x": 12.0, "y": -3.0}, "team": {"name": "Home"},
              "players": [{"player": {"id": 1, "fullName": "A"}, "playerType": "Scorer"},
                          {"player": {"id": 1, "fullName": "A2"}, "playerType": "Assist"}]},
             {"result": {"event": "Period End", "description": "e"},
              "about": {"period": 1, "periodTime": "20:00", "goals": {"away": 2, "home": 1}}}]
    feed = _landings(spark, [(1, 5, dt(2021, 10, 13), _doc(5, "Final", plays, players, home, away))])
    g = games.stored_games(feed)
    roster = {r["player_key"]: r for r in games.roster_rows(g).collect()}
    assert set(roster) == {"ID1", "ID2"}
    assert roster["ID1"]["team_name"] == "Home" and roster["ID1"]["time_on_ice"] is None
    assert roster["ID2"]["team_name"] is None and roster["ID2"]["time_on_ice"] == "10:30"
    p = games.play_rows(g).orderBy("play_index").collect()
    assert p[0]["players"] == {"1": ("A2", "Assist")} and p[0]["x"] == 12.0
    assert p[1]["players"] == {} and p[1]["x"] is None and p[1]["team_name"] is None


def test_last_entry_wins_map(spark):
    df = spark.createDataFrame([([("a", 1), ("b", 2), ("a", 3)],), ([],)], "xs array<struct<k:string,v:int>>")
    out = df.select(last_entry_wins_map(F.col("xs"), lambda e: e["k"], lambda e: e["v"]).alias("m")).collect()
    assert out[0]["m"] == {"a": 3, "b": 2} and out[1]["m"] == {}


# Invented page: unclosed tags, entities, NBSP, a decoy table and a list section.
PAGE = """<html><body><ul><li><a>adult men link</a></li><li>Some 12 of 100 adult men<b>(12%)</b> smoke</li>
<li>Some adult women smoke</li><li>notes<div><h4>By Age</h4></div><div><ul><li> 18&ndash;24: 1% <li>25+: 2%</ul></div>
<div><p>no list</div><div><ul><li>x<b>bold</b> y</li></ul></div></ul>
<table><caption>Other table</caption><tbody><tr><td>no</td></tr></tbody></table>
<table><caption>Daily smokers aged 15 and over, by age group &amp; year</caption>
<thead><tr><td>ignored</td></tr></thead><tbody><tr><th>Age</th><th>2019</th><th>2020
<tr><th>15&ndash;17</th><td>\n  1.0 \n</td><td>&nbsp;2.0 <sup>(a)</sup>
<tr><td>18</td></tbody></table><p>open<p>again</body></html>"""


def test_one_ill_typed_field_does_not_lose_its_document(spark):
    # Made-up payloads: a field of a wrong type, trailing text, two objects, no object.
    texts = ['{"a": 1, "b": [{"c": 1}, {"c": "x"}]}', '{"a": "x", "b": [{"c": 2}]}', '{"a": 1} stray',
             '{"a": 1}, {"a": 2}', '[1]', '{"a": 1', "null", "", None]
    schema = T.StructType.fromDDL("a int, b array<struct<c: int>>")
    docs = parse_documents(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), "t", schema)
    got = {r["i"]: r["doc"] for r in docs.collect()}
    assert got[0]["a"] == 1 and got[0]["b"][0]["c"] == 1
    assert got[1]["a"] is None and got[1]["b"][0]["c"] == 2
    assert all(got[i] is None for i in range(2, 9))
