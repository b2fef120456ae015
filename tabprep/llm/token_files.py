"""Token-id files compressed with a Re-Pair grammar per block.

A file row holds a block of consecutive documents: the start of the block in
its part, the documents' ids and token counts, the grammar and the compressed
symbols.  Symbols below ``base`` are token ids; symbol ``base + r`` stands for
the pair in rule ``r``, whose stored expansion length lets a reader find and
expand only the tokens that it needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.batches import spans, text_slices
from tabprep.llm.tokens import encoder_factory
from tabprep.session import scratch_dir
from tabprep.sources.tables import load_table

BLOCKS = ("part int, block int, part_start bigint, first_doc bigint, last_doc bigint, "
          "doc_ids array<bigint>, doc_tokens array<bigint>, base int, rules binary, "
          "rule_lengths binary, symbols binary")
BUCKETS = 1 << 20
END_OF_DOCUMENT = 2


def compress(ids: np.ndarray, base: int, min_count: int = 64,
             step: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols, in rounds from the most frequent
    pairs down to those seen ``min_count`` times, until a round saves less than
    2%.  Returns the symbols, the rules (one pair per row) and the expansion
    length of each rule."""
    symbols, rules, next_symbol = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], base
    lengths = np.ones(base, np.int64)
    least = None
    while len(symbols) > 1:
        bucket = (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)) >> 12
        sizes = np.bincount(bucket, minlength=BUCKETS)
        least = max(min_count, int(sizes.max()) // step if least is None else least // step)
        at = np.flatnonzero((sizes >= least)[bucket])
        pairs = symbols[at].astype(np.uint64) << 32 | symbols[at + 1]
        distinct, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        often = counts >= least
        hit = often[which]
        at, symbol = at[hit], (np.cumsum(often) - 1)[which[hit]]
        if len(at):
            # Of pairs that overlap, every second one is replaced.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
            taken = (place - run) % 2 == 0
            at, symbol = at[taken], symbol[taken]
            symbols[at] = next_symbol + symbol
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
            new = np.stack([distinct[often] >> 32, distinct[often] & 0xFFFFFFFF], 1).astype(np.uint32)
            rules.append(new)
            lengths = np.concatenate([lengths, lengths[new].sum(1)])
            next_symbol += len(new)
        if least == min_count and len(at) < len(symbols) / 50:
            break
    return symbols, np.concatenate(rules), lengths[base:]


class Grammar:
    """Expands symbols of one block, wholly or for a range of its tokens."""

    def __init__(self, base: int, rules: np.ndarray, rule_lengths: np.ndarray):
        self.lengths = np.concatenate([np.ones(base, np.int64), rule_lengths])
        flat = np.arange(base, base + len(rules), dtype=np.uint32)
        while len(flat) and flat.max() >= base:
            nested = flat >= base
            sizes = 1 + nested
            ends = np.cumsum(sizes)
            wider = np.repeat(flat, sizes)
            pair = rules[flat[nested] - base]
            wider[ends[nested] - 2], wider[ends[nested] - 1] = pair[:, 0], pair[:, 1]
            flat = wider
        self.pool = np.concatenate([np.arange(base, dtype=np.uint32), flat])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        return self.pool[spans(self.starts[symbols], self.lengths[symbols])]

    def expand_range(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the block; only symbols that reach
        into the range are expanded."""
        ends = np.cumsum(self.lengths[symbols])
        lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[lo - 1]) if lo else 0
        return self.expand(symbols[lo:hi])[start - before:stop - before]


def write_token_files(docs: DataFrame, path: str, end_id: int = END_OF_DOCUMENT,
                      vocabulary: str | None = None, special: bool = True) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the ids
    in ascending ``doc_id`` order to a new folder.

    A null text has only the end id.  Rows with the same ``doc_id`` are all
    written, ordered by text; a null ``doc_id`` comes first.  Other columns
    are ignored.  ``special`` tells whether special tokens inside a text count as such.
    """
    encoder = encoder_factory(docs.sparkSession, vocabulary, special)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, number, start = encoder(), TaskContext.get().partitionId(), 0, 0
        base = tokens.n_ids
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()),
                            ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                            ("base", pa.int32()), ("rules", pa.binary()),
                            ("rule_lengths", pa.binary()), ("symbols", pa.binary())])
        for batch in batches:
            for rows in text_slices(batch):
                ids, counts = tokens.encode(rows["text"], end_id)
                symbols, rules, lengths = compress(ids, base)
                known = pc.min_max(rows["doc_id"]).as_py()
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": number, "part_start": start, "first_doc": known["min"],
                    "last_doc": known["max"], "doc_ids": rows["doc_id"].to_pylist(),
                    "doc_tokens": counts, "base": base, "rules": rules.tobytes(),
                    "rule_lengths": lengths.tobytes(), "symbols": symbols.tobytes()}], schema)
                number, start = number + 1, start + len(ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def _grammar(row: dict) -> tuple[np.ndarray, Grammar]:
    return np.frombuffer(row["symbols"], np.uint32), Grammar(
        row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
        np.frombuffer(row["rule_lengths"], np.int64))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Token ids (``doc_id``, ``ids``) of a few documents: the block ranges
    prune the scan, and only the wanted part of a block is expanded."""
    wanted = sorted(set(doc_ids))

    def pick(batches):
        for batch in batches:
            for row in batch.to_pylist():
                symbols, grammar = _grammar(row)
                stops = np.cumsum(row["doc_tokens"])
                found = [(d, grammar.expand_range(symbols, int(e - n), int(e)).tolist()) for d, n, e
                         in zip(row["doc_ids"], row["doc_tokens"], stops) if d in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()),
                     pa.array([x for _, x in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    inside = F.exists(F.array(*map(F.lit, wanted)), lambda d: d.between(
        F.col("first_doc"), F.col("last_doc")))
    reach = F.col("last_doc").__ge__(wanted[0]) & F.col("first_doc").__le__(wanted[-1])
    return blocks.where(reach & inside).mapInArrow(pick, "doc_id bigint, ids array<bigint>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document its ``start`` (ids of all documents
    before it), ``n_tokens`` and the CRC-32 of its ids."""

    def digest(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                symbols, grammar = _grammar(row)
                ids, counts = memoryview(grammar.expand(symbols)).cast("B"), np.array(row["doc_tokens"])
                stops = np.cumsum(counts)
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(stops - counts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row["part"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["part_start"] + stops - counts), pa.array(counts),
                     pa.array(sums, pa.int64())],
                    ["part", "doc_id", "part_start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    docs = blocks.mapInArrow(digest, "part int, doc_id bigint, part_start bigint, "
                                     "n_tokens bigint, ids_crc32 bigint")
    parts = blocks.groupBy("part").agg(
        F.max(F.col("part_start") + F.aggregate("doc_tokens", F.lit(0).cast("long"),
                                                lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # One row for each task of the write.
    return docs.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files and read them back."""
    path = f"{scratch_dir(spark, 'token-files')}/blocks"
    write_token_files(load_table(spark, data_dir, "documents"), path)
    return token_digests(spark, path)
