"""Find passages of benchmark items in documents with a positional index.

The index is dealt over shards of documents.  A shard lists, for every term,
its positions in order.  A phrase is looked up from its rarest term: the
positions of that term, moved to the phrase's start, are intersected with the
moved positions of the next rarest term, and so on until none or only true
occurrences are left.  All phrases of a block of items are intersected at once,
and one block after another is sent to the tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import spans, text_slices, words
from tabprep.session import scratch_dir, stored, working_folder
from tabprep.sources.tables import load_table

PHRASE = 10
NEAR = 15
BLOCK_CHARS = 1 << 20
#: Positions of rarest terms that are intersected at once.
POSITIONS = 1 << 20
#: Bytes of words stay (A-Z in lower case), all others become spaces: digits,
#: letters and everything outside ASCII belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
HITS = ("hash bigint, spans array<struct<start: bigint, stop: bigint>>, items array<string>, near_items array<string>")
INDEX = ("doc_ids array<bigint>, hashes array<bigint>, doc_words array<bigint>, terms array<string>, "
         "term_counts array<bigint>, positions binary")


def _doc_starts(counts: np.ndarray) -> np.ndarray:
    """First position of each document; gaps keep phrases from crossing documents."""
    return np.cumsum(counts + PHRASE + NEAR) - counts


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``text``, one row per shard of about 8 MB of text."""

    def index(batches):
        for batch in batches:
            for rows in text_slices(batch):
                coded, counts = words(rows["text"], WORD_BYTES)
                codes = coded.indices.to_numpy().astype(np.int64)
                place = spans(_doc_starts(counts), counts)
                order = np.argsort(codes, kind="stable")
                yield pa.RecordBatch.from_arrays([
                    pa.array([x.to_pylist()], pa.list_(t)) for x, t in (
                        (rows["doc_id"], pa.int64()), (rows["hash"], pa.int64()), (pa.array(counts), pa.int64()),
                        (coded.dictionary, pa.string()),
                        (pa.array(np.bincount(codes, minlength=len(coded.dictionary))), pa.int64()))
                ] + [pa.array([place[order].astype(np.int32).tobytes()], pa.binary())],
                    ["doc_ids", "hashes", "doc_words", "terms", "term_counts", "positions"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).mapInArrow(index, INDEX)


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """The index of ``docs``, written to the new folder ``path`` and read from there.

    A shard takes megabytes.  Parquet looks at the size of what it buffers every 100 rows unless told
    otherwise, and readers load whole row groups: both would hold all shards of a task at once.
    """
    sizes = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    build_index(docs).write.options(compression="zstd", **sizes).parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Phrases:
    """All windows of ``PHRASE`` words of a block of items, as codes of their terms
    (-1: no term, in items of fewer words, which are one window)."""

    def __init__(self, items: list[tuple]):
        coded, counts = words(pa.array([text for _, text in items], pa.string()), WORD_BYTES)
        self.terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        n = np.where(counts > 0, np.maximum(counts - PHRASE + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), n)
        self.names = [str(i) for i, _ in items]
        self.width = np.minimum(counts, PHRASE)[self.item]
        first = spans(np.cumsum(counts) - counts, n)
        at = first[:, None] + np.arange(PHRASE)
        inside = np.arange(PHRASE) < self.width[:, None]
        self.codes = np.where(inside, codes[np.where(inside, at, 0)], -1) if len(codes) else np.zeros((0, PHRASE), int)


class Shard:
    """One row of the index, ready for lookups."""

    def __init__(self, row: dict):
        self.counts = np.array([*row["term_counts"].as_py(), 0], np.int64)
        self.terms = row["terms"].values
        self.positions = np.frombuffer(row["positions"].as_py(), np.int32).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.doc_words = np.array(row["doc_words"].as_py(), np.int64)
        self.doc_starts = _doc_starts(self.doc_words)
        self.size = int(self.doc_starts[-1] + self.doc_words[-1]) + PHRASE + NEAR + 1
        # Sorted by term, then position: one search finds a position in a term's list.
        self.keys = np.repeat(np.arange(len(self.counts)), self.counts) * self.size + self.positions

    def search(self, phrases: Phrases, near: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start positions of all occurrences.  With ``near``
        the words may stand in any order, up to ``near`` words from the rarest."""
        local = pc.fill_null(pc.index_in(phrases.terms, value_set=self.terms), -1).to_numpy()
        codes = np.where(phrases.codes >= 0, np.append(local, -1)[phrases.codes], -2)
        phrase = np.flatnonzero((codes != -1).all(1) & (codes >= 0).any(1))
        codes = codes[phrase]
        rarity = np.where(codes >= 0, self.counts[codes], np.iinfo(np.int64).max)
        order = np.argsort(rarity, 1, kind="stable")
        codes = np.take_along_axis(codes, order, 1)
        n = self.counts[codes[:, 0]] if len(codes) else np.zeros(0, np.int64)
        part = np.cumsum(n) // POSITIONS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(n)]
        found = [self._intersect(codes[a:b], order[a:b], near) for a, b in zip(edges, edges[1:])]
        return (np.concatenate([phrase[a + row] for a, (row, _) in zip(edges, found)]),
                np.concatenate([at for _, at in found]))

    def _intersect(self, codes: np.ndarray, order: np.ndarray, near: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``codes`` (terms of a phrase, rarest first) and start positions of their occurrences."""
        n = self.counts[codes[:, 0]] if len(codes) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(n)), n)
        at = self.positions[spans(self.starts[codes[:, 0]], n)] if len(row) else np.zeros(0, np.int64)
        if near is None:
            at = at - order[row, 0]
        for k in range(1, PHRASE):
            term = codes[row, k]
            base = np.maximum(term, 0) * self.size
            low, high = (base + at + order[row, k],) * 2 if near is None else (base + at - near, base + at + near)
            found = np.append(self.keys, np.iinfo(np.int64).max)[np.searchsorted(self.keys, low)] <= high
            stay = found | (term < 0)
            row, at = row[stay], at[stay]
        return row, at


def _find_block(index: DataFrame, items: list[tuple]) -> DataFrame:
    """The hit ``spans`` (word positions) of every text with an occurrence, and its items."""
    shared = index.sparkSession.sparkContext.broadcast(items)

    def look_up(batches):
        phrases = Phrases(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                shard, rows = Shard({c: batch[c][i] for c in batch.schema.names}), {}
                hashes = batch["hashes"][i].values.to_numpy()
                for kind, near in ((1, None), (2, NEAR)):
                    phrase, at = shard.search(phrases, near)
                    docs = np.searchsorted(shard.doc_starts, at, "right") - 1
                    for d, item in set(zip(docs.tolist(), phrases.item[phrase].tolist())):
                        rows.setdefault(d, ([], set(), set()))[kind].add(phrases.names[item])
                    if near is None:
                        ends = np.zeros(shard.size + 1, np.int64)
                        np.add.at(ends, at, 1)
                        np.add.at(ends, at + phrases.width[phrase], -1)
                        hit = np.diff(np.concatenate([[0], np.cumsum(ends) > 0, [0]]).astype(np.int8))
                        for start, stop in zip(np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)):
                            d = int(np.searchsorted(shard.doc_starts, start, "right")) - 1
                            first = shard.doc_starts[d]
                            rows[d][0].append({"start": int(start - first), "stop": int(stop - first)})
                # Copies of a text have the same hits.
                rows = {hashes[d]: row for d, row in rows.items()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array([r[0] for r in rows.values()], pa.list_(pa.struct(
                        [("start", pa.int64()), ("stop", pa.int64())]))),
                     *(pa.array([sorted(r[k]) for r in rows.values()], pa.list_(pa.string())) for k in (1, 2))],
                    ["hash", "spans", "items", "near_items"])

    return index.mapInArrow(look_up, HITS).dropDuplicates(["hash"])


def find_items(index: DataFrame, items: DataFrame, work: str) -> DataFrame:
    """For every indexed document: ``n_words``; ``n_hit``, its words inside an
    occurrence of any window of an item; ``items``, the ids (as sorted text) of
    those items; ``near_items``, the ids of items with a window whose words all
    stand close together in any order; ``hash``, the xxhash64 of its text.

    A window has 10 words; an item of fewer is one window; an item without
    words is never found.  Items pass through the driver in blocks of about a million
    characters; what a block finds is written below ``work``.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = []
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        found.append(stored(_find_block(index, [tuple(r) for r in rows]), f"{work}/hits-{block}"))
    lists = lambda c: F.flatten(F.collect_list(c))
    hits = reduce(DataFrame.union, found).groupBy("hash").agg(
        F.array_sort(lists("spans")).alias("spans"), *(F.array_sort(F.array_distinct(lists(c))).alias(c) for c in ("items", "near_items")))
    # Spans of different blocks may overlap: each adds what lies behind all before it.
    long = lambda x: F.lit(x).cast("long")
    total = F.aggregate("spans", F.struct(long(0).alias("stop"), long(0).alias("n")), lambda sum_, span: F.struct(
        F.greatest(sum_["stop"], span["stop"]).alias("stop"),
        (sum_["n"] + F.greatest(long(0), span["stop"] - F.greatest(sum_["stop"], span["start"]))).alias("n")))["n"]
    docs = index.select(F.explode(F.arrays_zip("doc_ids", "hashes", "doc_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.hashes").alias("hash"), F.col("d.doc_words").alias("n_words"))
    none = F.array().cast("array<string>")
    return docs.join(hits.select("hash", total.alias("n_hit"), "items", "near_items"), "hash", "left").select(
        "doc_id", "hash", "n_words", F.coalesce("n_hit", long(0)).alias("n_hit"),
        *(F.coalesce(c, none).alias(c) for c in ("items", "near_items")))


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Look all items up in a positional index of ``docs``, which is removed afterwards."""
    spark = docs.sparkSession
    result = f"{scratch_dir(spark, 'benchmark-hits')}/documents"
    with working_folder(spark, "positions") as work:
        return stored(find_items(write_index(docs, f"{work}/index"), items, work), result)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items."""
    found = search_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
