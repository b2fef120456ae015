"""Token counts over text lines.

Lines are split on the single space character only, so case, punctuation,
tabs and non-ASCII letters stay inside tokens, and doubled, leading or
trailing spaces (and empty lines) give empty tokens.  The empty token is the
most frequent by far; counts are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.profile import split_tokens, word_count as count_tokens
from tabprep.session import scratch_dir
from tabprep.sources.files import format_pairs, read_text, write_text
from tabprep.sources.tables import load_table

TABLE = "text_lines"


def word_count_files(spark: SparkSession, text_path: str, out_path: str,
                     min_count: int = 3) -> DataFrame:
    """Count tokens over every line of the text files under ``text_path``,
    keep those seen at least ``min_count`` times, and write one
    ``('word', n)`` line per pair to ``out_path``.  Returns the counts."""
    lines = read_text(spark, text_path)
    counts = count_tokens(lines, "value", min_count)
    write_text(format_pairs(counts), out_path)
    return counts


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty tokens, ties by code point."""
    tokens = split_tokens(load_table(spark, data_dir, TABLE), "line").where(F.col("word") != "")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> ''
GROUP BY word ORDER BY count DESC, word LIMIT 20
"""


#: Folders over which the words of an index are dealt.
SHELVES = 64


def _shelf(word) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def word_index(lines: DataFrame) -> DataFrame:
    """Where each word stands: one row per word and file with its ``occurrences``, the ``line_nos``
    and its ``weight``, the higher the more often it stands there and the fewer other files have it.
    A word is a run of letters, combining marks and digits, in lower case."""
    files = lines.select("file_name").distinct().count()
    words = lines.select("file_name", "line_no", F.explode(F.regexp_extract_all(
        F.lower("line"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))).alias("word"))
    places = words.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    spread = places.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return places.join(spread, "word").select(
        "word", "file_name", "occurrences", "line_nos", (F.col("occurrences") * F.log(F.lit(files) / F.col("n"))).alias("weight"))


def look_up(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """The entries of one word, most telling file first.  Only the word's shelf is read, and
    there only the row groups that can hold it."""
    word = F.lower(F.lit(word))
    rows = spark.read.parquet(index_path).where((F.col("shelf") == _shelf(word)) & (F.col("word") == word))
    return rows.drop("shelf").orderBy(F.desc("weight"), "file_name")


def text_search_index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Index all text lines in the new folder ``index_path`` (``look_up`` reads it) and return its entries."""
    path = index_path or f"{scratch_dir(spark, 'text_index')}/words"
    index = word_index(load_table(spark, data_dir, TABLE)).withColumn("shelf", _shelf("word"))
    index.repartition("shelf").sortWithinPartitions("shelf", "word").write.partitionBy("shelf").parquet(path)
    return spark.read.parquet(path).drop("shelf")


TEXT_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT file_name, line_no, unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM text_lines),
p AS (SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos FROM w GROUP BY word, file_name)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM p
"""
