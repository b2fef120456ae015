"""Exact histogram of encoded document lengths, for choosing a context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.tokens import encoder_factory
from tabprep.session import scratch_dir, stored
from tabprep.sources.tables import load_table

SPAN = 1024


def token_counts(docs: DataFrame, vocabulary: str | None = None, special: bool = True) -> DataFrame:
    """``n_tokens`` of the whole ``text`` of every row (null or empty: 0); ``special`` as in ``tokens``."""
    encoder = encoder_factory(docs.sparkSession, vocabulary, special)

    def count(batches):
        tokens = encoder()
        for batch in batches:
            for rows in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(tokens.counts(rows["text"]))], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that many
    tokens would mean.

    ``n_docs`` documents have exactly ``n_tokens``; ``docs_cut`` are longer;
    ``kept_tokens`` remain when longer documents are truncated to the limit
    and ``cut_tokens`` are lost; ``share_whole`` of all documents fit whole.
    Sums over longer lengths are made within spans of lengths and then over
    the spans, so no task sees the whole histogram.  No rows give no rows.
    """
    # Written, so that the texts are encoded once: a row for each length that occurs.
    path = f"{scratch_dir(counts.sparkSession, 'token-lengths')}/lengths"
    sizes = (stored(counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")), path)
             .withColumn("span", F.floor(F.col("n_tokens") / SPAN))
             .withColumn("tokens", F.col("n_tokens") * F.col("n_docs")))
    spans = sizes.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    over = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    spans = spans.select("span", over("d", above).alias("docs_above"), over("t", above).alias("tokens_above"),
                         over("d", whole).alias("all_docs"), over("t", whole).alias("all_tokens"))
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    cut = (sizes.join(spans, "span")
           .withColumn("docs_cut", F.col("docs_above") + over("n_docs", longer))
           .withColumn("cut_tokens", F.col("tokens_above") + over("tokens", longer)
                       - F.col("docs_cut") * F.col("n_tokens")))
    return cut.select("n_tokens", "n_docs", "docs_cut",
                      (F.col("all_tokens") - F.col("cut_tokens")).alias("kept_tokens"), "cut_tokens",
                      (1 - F.col("docs_cut") / F.col("all_docs")).alias("share_whole"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest context limit that holds at least ``share`` of the documents whole."""
    return histogram.where(F.col("share_whole") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """Tokens that remain when documents are truncated to any ``limit``, also
    one that no document has as its length."""
    n: Column = F.least(F.col("n_tokens"), F.lit(limit))
    return histogram.agg(F.coalesce(F.sum(n * F.col("n_docs")), F.lit(0)).alias("kept_tokens"))


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of all documents in tokens of the 50k byte-level vocabulary."""
    return length_histogram(token_counts(load_table(spark, data_dir, "documents")))
