"""Drop lines that many documents share, keeping them in one document.

The distinct line hashes are dealt over shards.  Each shard is a minimal
perfect hash with three arrays: a fingerprint, the number of documents and the
last document of every line.  Groups of documents send their distinct hashes
to the shards as compact probes and get back the lines to drop, so a line that
a third of all documents hold is one probe for each group of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.session import scratch_dir
from tabprep.sources.tables import load_table

MIN_CHARS = 20
MIN_DOCS = 3
LINES_PER_SHARD = 200_000
CHARS_PER_GROUP = 8 << 20
NO_ID = np.iinfo(np.int64).min


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> tuple[list[str], list[int]]:
    """The lines of a text (null: one empty line) and the hash of each line's key,
    0 for keys shorter than ``min_chars``.  A key is the line without ASCII white
    space at its ends and with A-Z in lower case."""
    lines = (text or "").split("\n")
    hashes = []
    for line in lines:
        key = line.encode().strip(b" \t\n\v\f\r").lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        hashes.append(xxhash.xxh3_64_intdigest(key) if long else 0)
    return lines, hashes


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)) % np.uint64(size)


class LineIndex:
    """Minimal perfect hash over distinct keys, with values in arrays.

    A key's slot in a level's bitmap counts if no other key has it; keys that
    collide go on to the next level.  The rank of the bit is the key's index.
    """

    def __init__(self, levels: list[np.ndarray], marks: np.ndarray, docs: np.ndarray, last: np.ndarray):
        self.levels, self.marks, self.docs, self.last = levels, marks, docs, last

    @classmethod
    def build(cls, keys: np.ndarray, docs: np.ndarray, last: np.ndarray) -> "LineIndex":
        levels, left = [], keys
        while len(left):
            slots = _slots(left, len(levels), 2 * len(left))
            used = np.bincount(slots, minlength=2 * len(left))
            levels.append(used == 1)
            left = left[used[slots] != 1]
        index = cls(levels, np.zeros(0), docs, last)
        place = index.places(keys)
        order = np.argsort(place)
        index.marks = (keys[order] >> np.uint64(32)).astype(np.uint32)
        index.docs, index.last = docs[order].astype(np.uint32), last[order]
        return index

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Index of every key; of a key outside the set, any index or -1."""
        found, base, open_ = np.full(len(keys), -1, np.int64), 0, np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            slots = _slots(keys[open_], level, len(bits)).astype(np.int64)
            hit = bits[slots]
            rank = np.cumsum(bits) - 1
            found[open_[hit]] = base + rank[slots[hit]]
            base, open_ = base + int(bits.sum()), open_[~hit]
        return found

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents (0: unknown key) and last document of every key."""
        place = self.places(keys)
        known = (place >= 0) & (self.marks[place] == (keys >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.docs[place], 0), self.last[place]

    def row(self) -> dict:
        return {"sizes": [len(b) for b in self.levels], "bits": np.packbits(np.concatenate(self.levels)).tobytes(),
                "marks": self.marks.tobytes(), "docs": self.docs.tobytes(), "last": self.last.tobytes()}

    @classmethod
    def from_row(cls, row: dict) -> "LineIndex":
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
        return cls(np.split(bits, np.cumsum(row["sizes"])[:-1]), np.frombuffer(row["marks"], np.uint32),
                   np.frombuffer(row["docs"], np.uint32), np.frombuffer(row["last"], np.int64))


INDEX = "shard int, sizes array<bigint>, bits binary, marks binary, docs binary, last binary"


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard from ``line``, ``docs`` and ``last``, summed over equal lines."""

    def build(table: pa.Table) -> pa.Table:
        index = LineIndex.build(_unsigned(table["line"]), table["docs"].to_numpy(), table["last"].to_numpy())
        return pa.Table.from_pylist([{"shard": table["shard"][0].as_py(), **index.row()}], pa.schema([
            ("shard", pa.int32()), ("sizes", pa.list_(pa.int64())), *[
                (c, pa.binary()) for c in ("bits", "marks", "docs", "last")]]))

    return (lines.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
            .withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, INDEX))


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents with shared lines dropped from ``text``, plus ``n_lines`` before
    and ``n_dropped``.

    A line is shared if its key has ``min_chars`` characters and ``min_docs``
    documents hold it; only the largest ``doc_id`` that holds it keeps its
    lines.  Rows are documents, also those with equal ids, which all keep the
    line if theirs is the largest.  A null id is below all others; a null text
    becomes "".  All other columns stay, but for two of the added names.
    """
    spark = docs.sparkSession
    work = scratch_dir(spark, "line-dedup")
    docs = docs.drop("n_lines", "n_dropped")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = chars // CHARS_PER_GROUP + 1
    group: Column = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int")

    def hashes(batches):
        for batch in batches:
            for rows in text_slices(batch):
                seen: dict[tuple[int, int], list[int]] = {}
                ids = rows["doc_id"].fill_null(NO_ID).to_pylist()
                for g, doc, text in zip(rows["group"].to_pylist(), ids, rows["text"].to_pylist()):
                    for h in set(line_keys(text, min_chars)[1]) - {0}:
                        found = seen.setdefault((g, h), [0, NO_ID])
                        found[0], found[1] = found[0] + 1, max(found[1], doc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in seen], pa.int32()),
                     pa.array(np.array([h for _, h in seen], np.uint64).view(np.int64)),
                     pa.array([n for n, _ in seen.values()], pa.int64()),
                     pa.array([d for _, d in seen.values()], pa.int64())], ["group", "line", "docs", "last"])

    (docs.select("doc_id", "text", group.alias("group"))
     .mapInArrow(hashes, "group int, line bigint, docs bigint, last bigint").write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    shards = lines.count() // LINES_PER_SHARD + 1
    build_index(lines, shards).write.parquet(f"{work}/index")

    def probe(probes: pa.Table, index: pa.Table) -> pa.Table:
        keys = _unsigned(probes["line"])
        n, last = LineIndex.from_row(index.to_pylist()[0]).probe(keys)
        shared = n >= min_docs
        return pa.table({"group": probes["group"].filter(pa.array(shared)),
                         "line": pa.array(keys[shared].view(np.int64)), "last": pa.array(last[shared])})

    shared = (lines.select("group", "line", F.pmod("line", F.lit(shards)).cast("int").alias("shard")).distinct()
              .groupBy("shard").cogroup(spark.read.parquet(f"{work}/index").groupBy("shard"))
              .applyInArrow(probe, "group int, line bigint, last bigint"))

    kept = docs.schema

    def rewrite(rows: pa.Table, found: pa.Table) -> pa.Table:
        last = dict(zip(_unsigned(found["line"]).tolist(), found["last"].to_pylist()))
        texts, totals, dropped = [], [], []
        for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
            own = NO_ID if doc is None else doc
            parts, keys = line_keys(text, min_chars)
            stay = [p for p, h in zip(parts, keys) if last.get(h, own) == own]
            texts.append("\n".join(stay))
            totals.append(len(parts))
            dropped.append(len(parts) - len(stay))
        rows = rows.drop_columns(["_group"])
        at = rows.column_names.index("text")
        return (rows.set_column(at, "text", pa.array(texts, pa.string()))
                .append_column("n_lines", pa.array(totals, pa.int64()))
                .append_column("n_dropped", pa.array(dropped, pa.int64())))

    return (docs.withColumn("_group", group).groupBy("_group").cogroup(shared.groupBy("group"))
            .applyInArrow(rewrite, kept.add("n_lines", "long").add("n_dropped", "long")))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after, and a digest of the text that every document keeps."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))
