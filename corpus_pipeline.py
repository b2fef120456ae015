"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, data_dir) and returns what it keeps with the
columns of ``documents``; the last returns pieces of training sequences.
``docs`` needs ``doc_id`` and ``text``; all other columns stay as they are, whatever
their names, but for ``n_chars``, which follows the text.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import decontaminate, line_dedup, packing, quality, shingle_join
from tabprep.session import scratch_dir, stored, working_folder
from tabprep.sources.tables import load_table

#: Near copies share this percentage of their shingles of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def _folded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns inside one, where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def _unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the labels.  A null or
    empty text has too few words to pass."""
    rules = quality.learn_from_labels(docs, load_table(spark, data_dir, "labels"))
    return _unfolded(quality.judge(_folded(docs), rules).where("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a later document also holds.  Documents that have no
    word left go; their lines are in others."""
    rows = line_dedup.drop_shared_lines(_folded(docs)).where(F.col("n_dropped").eqNullSafe(0) | F.col("text").rlike(r"\S"))
    kept = _unfolded(rows, docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.  Of rows with the same
    id one stays.  A row without an id stays only if its group has no other, once."""
    # Ids made from the text are above all others.
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    rows = _folded(docs).withColumn("doc_id", F.coalesce("doc_id", made))
    groups = shingle_join.similar_documents(rows, COPY_WORDS, COPY_PERCENT)
    groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Written, so that Spark knows how few they are and leaves the documents where they are.
    work = scratch_dir(spark, "near-copies")
    copies = stored(groups.where("doc_id <> first").select("doc_id"), f"{work}/copies")
    repeated = stored(groups.where("n > 1 and doc_id = first").select("doc_id"), f"{work}/repeated")
    kept = rows.join(copies, "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
                F.min_by(F.struct("text", "document"), F.xxhash64("text")).alias("row")).select("doc_id", "row.*"))
    return _unfolded(kept, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item.  Null texts hold none."""
    found = decontaminate.search_documents(docs, load_table(spark, data_dir, "benchmark"))
    texts = stored(found.where("n_hit > 0").select("hash").distinct(), f"{scratch_dir(spark, 'benchmark-texts')}/hashes")
    return docs.join(texts, F.xxhash64(docs["text"]) == texts["hash"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 1,024 tokens.  Special tokens that a
    text spells out are ordinary text."""
    return packing.pack(docs, special=False)


STAGES = [("quality rules", keep_quality), ("line dedup", drop_shared_lines), ("near copies", drop_near_copies),
          ("decontamination", drop_contaminated), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs, result = load_table(spark, data_dir, "documents"), scratch_dir(spark, "sequences")
    with working_folder(spark, "corpus") as work:
        for i, (_, stage) in enumerate(STAGES):
            last = i == len(STAGES) - 1
            docs = stored(stage(spark, docs, data_dir), f"{result}/packed" if last else f"{work}/stage-{i}")
    return docs
