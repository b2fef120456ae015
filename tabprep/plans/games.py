"""Landed game-feed documents: stored games, rosters, ice times, plays,
season and team summaries, and the incremental load.

Each ``game_feed`` row is one landing of a JSON document.  A game may land
several times (identical bytes, or first unfinished then final), some
payloads are cut off, and some games are not final.  A game is *stored*
from its earliest valid final landing (``landed_at``, then
``landing_id``).  The winner per game is chosen on a two-column projection
first and the full documents are joined to it afterwards, so the large
payloads are not shuffled through the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.numeric import mmss_to_seconds
from tabprep.operators.joins import new_records
from tabprep.operators.nested import last_entry_wins_map, parse_documents
from tabprep.operators.select import page
from tabprep.session import scratch_dir
from tabprep.sources.catalog import table_stage
from tabprep.sources.tables import load_table

TABLE = "game_feed"
FINAL = "Final"

_NAME = T.StructType([T.StructField("name", T.StringType())])
PLAYER = T.StructType([
    T.StructField("fullName", T.StringType()), T.StructField("active", T.BooleanType()),
    T.StructField("rosterStatus", T.StringType()), T.StructField("currentTeam", _NAME)])
SKATER = T.StructType([T.StructField(n, T.StringType()) for n in
                       ("timeOnIce", "powerPlayTimeOnIce", "shortHandedTimeOnIce")])
BOX_ENTRY = T.StructType([T.StructField("stats", T.StructType([T.StructField("skaterStats", SKATER)]))])
PLAY = T.StructType([
    T.StructField("result", T.StructType([T.StructField("event", T.StringType()),
                                          T.StructField("description", T.StringType())])),
    T.StructField("about", T.StructType([
        T.StructField("period", T.IntegerType()), T.StructField("periodTime", T.StringType()),
        T.StructField("goals", T.StructType([T.StructField("away", T.IntegerType()),
                                             T.StructField("home", T.IntegerType())]))])),
    T.StructField("coordinates", T.StructType([T.StructField("x", T.DoubleType()),
                                               T.StructField("y", T.DoubleType())])),
    T.StructField("team", _NAME),
    T.StructField("players", T.ArrayType(T.StructType([
        T.StructField("player", T.StructType([T.StructField("id", T.LongType()),
                                              T.StructField("fullName", T.StringType())])),
        T.StructField("playerType", T.StringType())])))])
_SIDE_PLAYERS = T.StructType([T.StructField("players", T.MapType(T.StringType(), BOX_ENTRY))])
GAME = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("gameData", T.StructType([
        T.StructField("status", T.StructType([T.StructField("detailedState", T.StringType())])),
        T.StructField("game", T.StructType([T.StructField("season", T.StringType())])),
        T.StructField("datetime", T.StructType([T.StructField("dateTime", T.StringType())])),
        T.StructField("teams", T.StructType([T.StructField("away", _NAME), T.StructField("home", _NAME)])),
        T.StructField("players", T.MapType(T.StringType(), PLAYER))])),
    T.StructField("liveData", T.StructType([
        T.StructField("boxscore", T.StructType([T.StructField("teams", T.StructType([
            T.StructField("away", _SIDE_PLAYERS), T.StructField("home", _SIDE_PLAYERS)]))])),
        T.StructField("plays", T.StructType([T.StructField("allPlays", T.ArrayType(PLAY))]))]))])

# The header fields only: parsing with this schema still reads (and so
# validates) the whole text, but builds no rosters, box scores or plays.
HEADER = T.StructType([
    T.StructField("gamePk", T.LongType()),
    T.StructField("gameData", T.StructType([
        T.StructField("status", T.StructType([T.StructField("detailedState", T.StringType())])),
        T.StructField("game", T.StructType([T.StructField("season", T.StringType())])),
        T.StructField("datetime", T.StructType([T.StructField("dateTime", T.StringType())])),
        T.StructField("teams", T.StructType([T.StructField("away", _NAME), T.StructField("home", _NAME)]))]))])

# Header plus each play's running score, for the final-score summaries.
SCORES = T.StructType([*HEADER.fields, T.StructField("liveData", T.StructType([
    T.StructField("plays", T.StructType([T.StructField("allPlays", T.ArrayType(T.StructType([
        T.StructField("about", T.StructType([T.StructField("goals", T.StructType([
            T.StructField("away", T.IntegerType()), T.StructField("home", T.IntegerType())]))]))])))]))]))])

GAME_COLUMNS = ["game_pk", "season", "game_time", "away_team", "home_team"]


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def parsed_landings(df: DataFrame, schema: T.StructType = HEADER) -> DataFrame:
    """Landings with ``doc`` (null unless the payload is one JSON object)
    and ``valid`` (an object with a gamePk)."""
    out = parse_documents(df, "payload", schema)
    return out.withColumn("valid", F.coalesce(F.col("doc.gamePk").isNotNull(), F.lit(False)))


def final_landings(df: DataFrame) -> DataFrame:
    """Valid landings whose detailed state is exactly 'Final'."""
    parsed = parsed_landings(df)
    return parsed.where(F.col("valid") & (F.col("doc.gameData.status.detailedState") == F.lit(FINAL)))


def stored_games(df: DataFrame, schema: T.StructType = GAME) -> DataFrame:
    """One parsed landing per game: its earliest valid final landing.

    The winner is chosen from a header-only parse; only the winning
    payloads are parsed with ``schema``.  Returns landing columns plus
    ``doc`` and ``game_pk``."""
    finals = final_landings(df.select("landing_id", "landed_at", "payload"))
    winners = finals.groupBy(F.col("doc.gamePk").alias("game_pk")).agg(
        F.min_by("landing_id", F.struct("landed_at", "landing_id")).alias("landing_id"))
    chosen = df.select("landing_id", "landed_at", "payload").join(winners, "landing_id", "inner")
    return parsed_landings(chosen, schema).select("game_pk", "landing_id", "landed_at", "payload", "doc")


def header_columns() -> list[Column]:
    """Id, season, UTC start time and team names of parsed documents."""
    return [F.col("doc.gamePk").alias("game_pk"),
            F.col("doc.gameData.game.season").alias("season"),
            F.to_timestamp(F.col("doc.gameData.datetime.dateTime")).alias("game_time"),
            F.col("doc.gameData.teams.away.name").alias("away_team"),
            F.col("doc.gameData.teams.home.name").alias("home_team")]


def game_header(games: DataFrame) -> DataFrame:
    return games.select(*header_columns())


def games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_header(stored_games(landings(spark, data_dir), HEADER))


def game_page(spark: SparkSession, data_dir: str, skip: int = 5, n: int = 8) -> DataFrame:
    """Stored games ``skip+1 .. skip+n`` in game-id order."""
    g = games_table(spark, data_dir).select("game_pk", "season", "away_team", "home_team")
    return page(g, skip, n, ["game_pk"])


def most_frequent_home_team(games: DataFrame) -> str | None:
    row = (games.groupBy("home_team").count().where(F.col("home_team").isNotNull())
           .orderBy(F.desc("count"), F.asc("home_team")).first())
    return row["home_team"] if row else None


def find_game_documents(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Stored games whose home team is ``team`` (by default the most frequent
    home team), with season, start time and away team."""
    games = games_table(spark, data_dir)
    team = team if team is not None else most_frequent_home_team(games)
    return games.where(F.col("home_team") == F.lit(team)).select(
        "game_pk", "season", "game_time", "away_team")


def key_manifest(spark: SparkSession, seasons: range, numbers: int) -> DataFrame:
    """Expected game ids: season, then '02', then a 4-digit number."""
    ids = spark.range(0, len(seasons) * numbers)
    season = (F.lit(seasons.start) + (F.col("id") / numbers).cast("long")).cast("int")
    number = F.col("id") % numbers
    return ids.select(season.alias("season"),
                      (season.cast("long") * 1000000 + 20000 + number).alias("game_pk"))


def missing_game_ids(spark: SparkSession, data_dir: str, first_season: int = 2019,
                     last_season: int = 2023, numbers: int = 1500) -> DataFrame:
    """Expected ids of each season not stored as a valid final game."""
    expected = key_manifest(spark, range(first_season, last_season + 1), numbers)
    stored = final_landings(landings(spark, data_dir).select("payload")) \
        .select(F.col("doc.gamePk").alias("game_pk"))
    return new_records(expected, stored, ["game_pk"]).select("season", "game_pk")


def _box_entry(doc, key):
    home = F.col(f"{doc}.liveData.boxscore.teams.home.players")
    away = F.col(f"{doc}.liveData.boxscore.teams.away.players")
    return F.when(F.coalesce(F.map_contains_key(home, key), F.lit(False)), F.try_element_at(home, key)) \
        .otherwise(F.try_element_at(away, key))


def roster_rows(games: DataFrame) -> DataFrame:
    """Rostered players per stored game with team and box-score ice times."""
    rows = games.select("game_pk", F.col("doc.gameData.game.season").alias("season"), "doc",
                        F.explode("doc.gameData.players").alias("player_key", "p"))
    rows = rows.where(F.col("p.rosterStatus").isNotNull())
    entry = _box_entry("doc", F.col("player_key"))
    skater = entry["stats"]["skaterStats"]
    team = F.when((F.col("p.rosterStatus") == "Y") & F.coalesce(F.col("p.active"), F.lit(False)),
                  F.col("p.currentTeam.name"))
    return rows.select("game_pk", "season", "player_key",
                       F.col("p.fullName").alias("full_name"),
                       F.col("p.rosterStatus").alias("roster_status"), team.alias("team_name"),
                       skater["timeOnIce"].alias("time_on_ice"),
                       skater["powerPlayTimeOnIce"].alias("power_play_time_on_ice"),
                       skater["shortHandedTimeOnIce"].alias("short_handed_time_on_ice"))


def game_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rostered players of every stored game with team and box-score ice times."""
    return roster_rows(stored_games(landings(spark, data_dir))).drop("season")


def _players_by_id(play: str):
    """The players of a play by id text; an id listed twice keeps its last entry."""
    listed = F.filter(F.coalesce(F.col(f"{play}.players"), F.array()), lambda e: e["player"]["id"].isNotNull())
    return last_entry_wins_map(
        listed, lambda e: e["player"]["id"].cast("string"),
        lambda e: F.struct(e["player"]["fullName"].alias("full_name"),
                           e["playerType"].alias("player_type")))


def play_rows(games: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per play of each stored game, players keyed by id text; ``extra`` columns of the
    games stay."""
    plays = games.select("game_pk", *extra,
                         F.posexplode("doc.liveData.plays.allPlays").alias("play_index", "pl"))
    players = _players_by_id("pl")
    return plays.select(
        "game_pk", *extra, F.col("play_index").cast("int"), F.col("pl.result.event").alias("event"),
        F.col("pl.result.description").alias("description"), F.col("pl.about.period").alias("period"),
        F.col("pl.about.periodTime").alias("period_time"),
        F.col("pl.about.goals.away").alias("away_goals"), F.col("pl.about.goals.home").alias("home_goals"),
        F.col("pl.coordinates.x").alias("x"), F.col("pl.coordinates.y").alias("y"),
        F.col("pl.team.name").alias("team_name"), players.alias("players"))


def game_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play of every stored game, players keyed by id."""
    return play_rows(stored_games(landings(spark, data_dir)))


def season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored final games per season."""
    return games_table(spark, data_dir).groupBy("season").agg(F.count(F.lit(1)).alias("games"))


def team_goals_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins and goals per team and season from each game's final
    score (the goals of its last play; 0-0 without plays)."""
    games = stored_games(landings(spark, data_dir), SCORES)
    last = F.try_element_at(F.col("doc.liveData.plays.allPlays"), F.lit(-1))
    g = games.select(F.col("doc.gameData.game.season").alias("season"),
                     F.col("doc.gameData.teams.home.name").alias("home"),
                     F.col("doc.gameData.teams.away.name").alias("away"),
                     F.coalesce(last["about"]["goals"]["home"], F.lit(0)).alias("hg"),
                     F.coalesce(last["about"]["goals"]["away"], F.lit(0)).alias("ag"))
    sides = F.array(F.struct(F.col("home").alias("team"), F.col("hg").alias("gf"), F.col("ag").alias("ga")),
                    F.struct(F.col("away").alias("team"), F.col("ag").alias("gf"), F.col("hg").alias("ga")))
    rows = g.select("season", F.explode(sides).alias("s")).select("season", "s.*")
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.sum("gf").cast("long").alias("goals_for"), F.sum("ga").cast("long").alias("goals_against"))


def ice_times(games: DataFrame) -> DataFrame:
    """Games and total seconds on ice per rostered player and season."""
    rows = roster_rows(games)
    secs = mmss_to_seconds(F.col("time_on_ice"))
    rows = rows.where(secs.isNotNull()).select(
        "season", F.regexp_extract("player_key", r"^ID(\d+)$", 1).try_cast("long").alias("player_id"),
        secs.alias("toi"))
    return rows.groupBy("season", "player_id").agg(F.count(F.lit(1)).alias("games"),
                                                   F.sum("toi").cast("long").alias("toi_seconds"))


def player_ice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ice times from the box scores of all stored games."""
    return ice_times(stored_games(landings(spark, data_dir)))


#: What a player did in a play: its event and the player's part in it.
PLAY_COUNTS = {"goals": ("Goal", "Scorer"), "assists": ("Goal", "Assist"), "shots": ("Shot", "Shooter"),
               "penalties": ("Penalty", "PenaltyOn")}


def play_counts(games: DataFrame) -> DataFrame:
    """Goals, assists, shots and penalties of every player listed in a play, per season."""
    plays = games.select(F.col("doc.gameData.game.season").alias("season"), F.explode("doc.liveData.plays.allPlays").alias("pl"))
    rows = plays.select("season", F.col("pl.result.event").alias("event"), F.explode(_players_by_id("pl")).alias("id", "player"))
    return rows.groupBy("season", F.col("id").cast("long").alias("player_id")).agg(*[
        F.count_if((F.col("event") == event) & (F.col("player.player_type") == part)).alias(name)
        for name, (event, part) in PLAY_COUNTS.items()])


def season_sheet(ice: DataFrame, plays: DataFrame) -> DataFrame:
    """Ice times beside play counts, one row per season and player on either side; what
    only one side knows is null for the others.  Both sides have a row per key
    at most, so a union summed by key does, also where the season is null."""
    both = ice.unionByName(plays, allowMissingColumns=True)
    return both.groupBy("season", "player_id").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])


def player_season_sheet(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Season sheet per player, built in stages that hand over named tables.

    ``player_ice_times``, ``player_play_counts`` and ``player_season_sheet`` get the ``prefix``,
    which may name a database.  The play counts are dropped at the end."""
    ice, plays, sheet = (f"{prefix}player_{name}" for name in ("ice_times", "play_counts", "season_sheet"))
    games = stored_games(landings(spark, data_dir))
    table_stage(spark, [], lambda: {ice: ice_times(games), plays: play_counts(games)})
    return table_stage(spark, [ice, plays], lambda a, b: {sheet: season_sheet(a, b)}, drop=[plays])[sheet]


SHOT_EVENTS = ["Shot", "Missed Shot", "Goal"]


def shot_location_cells(spark: SparkSession, data_dir: str, cell: float = 10.0) -> DataFrame:
    """Shot attempts and goals per rink cell of ``cell`` x ``cell`` units."""
    plays = play_rows(stored_games(landings(spark, data_dir)))
    shots = plays.where(F.col("event").isin(SHOT_EVENTS) & F.col("x").isNotNull() & F.col("y").isNotNull())
    return shots.groupBy(F.floor(F.col("x") / cell).cast("int").alias("x_cell"),
                         F.floor(F.col("y") / cell).cast("int").alias("y_cell")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("event") == "Goal").alias("goals"))


def invalid_landings(df: DataFrame) -> DataFrame:
    """Landings that are not one JSON object with a gamePk."""
    parsed = parsed_landings(df)
    return parsed.where(~F.col("valid")).select(
        "landing_id", "game_pk", "landed_at", F.char_length("payload").cast("long").alias("payload_chars"))


def invalid_feed_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings set aside because the payload is not a game document."""
    return invalid_landings(landings(spark, data_dir))


GAMES_LOG_SCHEMA = ("game_pk bigint, landing_id bigint, landed_at timestamp, season string, "
                    "game_time timestamp, away_team string, home_team string, load string")


def games_log(spark: SparkSession, target: str) -> DataFrame:
    """Every landing that was stored, one row each; empty before the first load."""
    try:
        return spark.read.schema(GAMES_LOG_SCHEMA).parquet(f"{target}/games")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], GAMES_LOG_SCHEMA)


def earliest_games(spark: SparkSession, target: str) -> DataFrame:
    """The games table: per game the earliest logged landing.  The log may
    hold a later correction when an earlier landing arrived late."""
    log = games_log(spark, target)
    return log.groupBy("game_pk").agg(
        F.min_by(F.struct(*[c for c in log.columns if c != "game_pk"]),
                 F.struct("landed_at", "landing_id", "load")).alias("g")).select("game_pk", "g.*")


def read_games(spark: SparkSession, target: str) -> DataFrame:
    return earliest_games(spark, target).select(*GAME_COLUMNS)


def read_stored(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Rows of the ``raw`` or ``plays`` table that belong to each game's chosen landing.  What a
    load wrote before it failed is not in the games log, and so not here."""
    chosen = earliest_games(spark, target).select("game_pk", "landing_id", "load")
    rows = spark.read.option("basePath", f"{target}/{table}").parquet(f"{target}/{table}/load=*")
    return rows.withColumn("load", F.col("load").cast("string")).join(
        chosen, ["game_pk", "landing_id", "load"], "left_semi").drop("load")


def write_load(games: DataFrame, invalid: DataFrame, target: str, load: str) -> None:
    """Write the landings of one load into its own folder of each table: the
    invalid ones, then raw documents and plays of ``games``, and the games log last,
    which makes them count.  Repeating a load replaces its folders."""
    def write(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{target}/{table}/load={load}")

    write(invalid, "quarantine")
    write(games, "raw")
    stored = parsed_landings(games.sparkSession.read.parquet(f"{target}/raw/load={load}"), GAME)
    write(play_rows(stored, ["landing_id"]), "plays")
    write(stored.select("landing_id", "landed_at", *header_columns()), "games")


def ingest_batch(spark: SparkSession, batch: DataFrame, target: str, load: str) -> None:
    """Load one batch of landings into the tables under ``target``.

    A game is stored when it is new or its landing is earlier than the one stored
    (a late correction).  Of what is stored, only the log of games is read.
    """
    batch = batch.select("landing_id", "game_pk", "landed_at", "payload")
    stored = games_log(spark, target).groupBy("game_pk").agg(
        F.min(F.struct("landed_at", "landing_id")).alias("_stored"))
    found = stored_games(batch, HEADER).select("game_pk", "landing_id", "landed_at", "payload").join(stored, "game_pk", "left")
    better = found.where(F.col("_stored").isNull() | (F.struct("landed_at", "landing_id") < F.col("_stored"))).drop("_stored")
    write_load(better, invalid_landings(batch), target, load)


def ingest_game_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Batch load of all landings into empty targets, run twice to show that
    a re-run adds nothing; writes the per-season game counts and returns the
    games table."""
    target = target or scratch_dir(spark, "game_feed_load")
    feed = landings(spark, data_dir)
    ingest_batch(spark, feed, target, "first")
    ingest_batch(spark, feed, target, "again")
    games = read_games(spark, target)
    games.groupBy("season").agg(F.count(F.lit(1)).alias("games")) \
        .write.parquet(f"{target}/season_counts")
    return games


# Stored games in DuckDB: valid objects with a gamePk, final, earliest landing.
STORED_GAMES_QUERY = """
WITH j AS (
  SELECT landing_id, landed_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM game_feed),
v AS (
  SELECT landing_id, landed_at, payload, TRY_CAST(json_extract(payload, '$.gamePk') AS BIGINT) AS gpk
  FROM j WHERE json_type(payload) = 'OBJECT'),
f AS (SELECT * FROM v WHERE gpk IS NOT NULL
      AND json_extract_string(payload, '$.gameData.status.detailedState') = 'Final'),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gpk ORDER BY landed_at, landing_id) AS rn
                     FROM f) WHERE rn = 1),
g AS (SELECT gpk AS game_pk, json_extract_string(payload, '$.gameData.game.season') AS season,
             (json_extract_string(payload, '$.gameData.datetime.dateTime')::TIMESTAMPTZ) AS game_time,
             json_extract_string(payload, '$.gameData.teams.away.name') AS away_team,
             json_extract_string(payload, '$.gameData.teams.home.name') AS home_team, payload FROM s)
"""

GAME_PAGE_SQL = STORED_GAMES_QUERY + """
SELECT game_pk, season, away_team, home_team FROM g ORDER BY game_pk OFFSET 5 LIMIT 8"""

FIND_GAME_DOCUMENTS_SQL = STORED_GAMES_QUERY + """
, t AS (SELECT home_team FROM g WHERE home_team IS NOT NULL GROUP BY home_team
        ORDER BY count(*) DESC, home_team LIMIT 1)
SELECT game_pk, season, game_time, away_team FROM g WHERE home_team = (SELECT home_team FROM t)"""

MISSING_GAME_IDS_SQL = STORED_GAMES_QUERY + """
, e AS (SELECT s.range::INT AS season, s.range * 1000000 + 20000 + n.range AS game_pk
        FROM range(2019, 2024) s, range(0, 1500) n)
SELECT season, game_pk FROM e WHERE game_pk NOT IN (SELECT gpk FROM f)"""

SEASON_GAME_COUNTS_SQL = STORED_GAMES_QUERY + """
SELECT season, count(*) AS games FROM g GROUP BY season"""

TEAM_GOALS_BY_SEASON_SQL = STORED_GAMES_QUERY + """
, sc AS (SELECT season, home_team, away_team,
   coalesce(TRY_CAST(json_extract(payload, '$.liveData.plays.allPlays[#-1].about.goals.home') AS INT), 0) AS hg,
   coalesce(TRY_CAST(json_extract(payload, '$.liveData.plays.allPlays[#-1].about.goals.away') AS INT), 0) AS ag
   FROM g),
r AS (SELECT season, home_team AS team, hg AS gf, ag AS ga FROM sc
      UNION ALL SELECT season, away_team, ag, hg FROM sc)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE gf > ga) AS wins,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against FROM r GROUP BY season, team"""

_ROSTER_QUERY = """
, k AS (SELECT game_pk, season, payload, unnest(json_keys(payload, '$.gameData.players')) AS player_key FROM g),
p AS (SELECT game_pk, season, player_key,
        json_extract(payload, '$.gameData.players.' || player_key) AS pj,
        CASE WHEN json_extract(payload, '$.liveData.boxscore.teams.home.players.' || player_key) IS NOT NULL
             THEN json_extract(payload, '$.liveData.boxscore.teams.home.players.' || player_key)
             ELSE json_extract(payload, '$.liveData.boxscore.teams.away.players.' || player_key) END AS bj
      FROM k),
r AS (SELECT game_pk, season, player_key, json_extract_string(pj, '$.fullName') AS full_name,
        json_extract_string(pj, '$.rosterStatus') AS roster_status,
        CASE WHEN json_extract_string(pj, '$.rosterStatus') = 'Y'
                  AND coalesce(TRY_CAST(json_extract(pj, '$.active') AS BOOLEAN), false)
             THEN json_extract_string(pj, '$.currentTeam.name') END AS team_name,
        json_extract_string(bj, '$.stats.skaterStats.timeOnIce') AS time_on_ice,
        json_extract_string(bj, '$.stats.skaterStats.powerPlayTimeOnIce') AS power_play_time_on_ice,
        json_extract_string(bj, '$.stats.skaterStats.shortHandedTimeOnIce') AS short_handed_time_on_ice
      FROM p WHERE json_extract_string(pj, '$.rosterStatus') IS NOT NULL)
"""

GAME_ROSTERS_SQL = STORED_GAMES_QUERY + _ROSTER_QUERY + """
SELECT game_pk, player_key, full_name, roster_status, team_name, time_on_ice, power_play_time_on_ice,
       short_handed_time_on_ice FROM r"""

PLAYER_ICE_TIME_SQL = STORED_GAMES_QUERY + _ROSTER_QUERY + """
, t AS (SELECT season, TRY_CAST(substr(player_key, 3) AS BIGINT) AS player_id,
          TRY_CAST(split_part(time_on_ice, ':', 1) AS BIGINT) * 60
          + TRY_CAST(split_part(time_on_ice, ':', 2) AS BIGINT) AS toi
        FROM r WHERE len(string_split(time_on_ice, ':')) = 2)
SELECT season, player_id, count(*) AS games, sum(toi)::BIGINT AS toi_seconds FROM t
WHERE toi IS NOT NULL GROUP BY season, player_id"""

PLAYER_SEASON_SHEET_SQL = PLAYER_ICE_TIME_SQL.replace("""
SELECT season, player_id, count(*)""", """
, ice AS (SELECT season, player_id, count(*)""") + """),
pl AS (SELECT season, row_number() OVER () AS play, p FROM (
  SELECT season, unnest(json_extract(payload, '$.liveData.plays.allPlays[*]')) AS p FROM g)),
li AS (SELECT season, play, json_extract_string(p, '$.result.event') AS event, json_extract(p, '$.players') AS ps,
              unnest(range(json_array_length(json_extract(p, '$.players'))::BIGINT)) AS i FROM pl),
e AS (SELECT season, play, event, i, TRY_CAST(json_extract(ps, '$[' || i || '].player.id') AS BIGINT) AS player_id,
             json_extract_string(ps, '$[' || i || '].playerType') AS part FROM li),
u AS (SELECT * FROM e WHERE player_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY play, player_id ORDER BY i DESC) = 1),
c AS (SELECT season, player_id, count(*) FILTER (WHERE event = 'Goal' AND part = 'Scorer') AS goals,
             count(*) FILTER (WHERE event = 'Goal' AND part = 'Assist') AS assists,
             count(*) FILTER (WHERE event = 'Shot' AND part = 'Shooter') AS shots,
             count(*) FILTER (WHERE event = 'Penalty' AND part = 'PenaltyOn') AS penalties FROM u GROUP BY season, player_id)
SELECT coalesce(ice.season, c.season) AS season, coalesce(ice.player_id, c.player_id) AS player_id, games, toi_seconds,
       goals, assists, shots, penalties
FROM ice FULL JOIN c ON ice.season IS NOT DISTINCT FROM c.season AND ice.player_id = c.player_id"""

SHOT_LOCATION_CELLS_SQL = STORED_GAMES_QUERY + """
, pl AS (SELECT unnest(json_extract(payload, '$.liveData.plays.allPlays[*]')) AS p FROM g),
sh AS (SELECT json_extract_string(p, '$.result.event') AS event,
              TRY_CAST(json_extract(p, '$.coordinates.x') AS DOUBLE) AS x,
              TRY_CAST(json_extract(p, '$.coordinates.y') AS DOUBLE) AS y FROM pl)
SELECT floor(x / 10)::INT AS x_cell, floor(y / 10)::INT AS y_cell, count(*) AS attempts,
       count(*) FILTER (WHERE event = 'Goal') AS goals
FROM sh WHERE event IN ('Shot', 'Missed Shot', 'Goal') AND x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2"""

INVALID_FEED_LANDINGS_SQL = """
SELECT landing_id, game_pk, landed_at, length(payload)::BIGINT AS payload_chars FROM game_feed
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                    AND TRY_CAST(json_extract(payload, '$.gamePk') AS BIGINT) IS NOT NULL ELSE false END"""

INGEST_GAME_FEED_SQL = STORED_GAMES_QUERY + """
SELECT game_pk, season, game_time, away_team, home_team FROM g"""
