"""Pack documents into fixed-length training sequences with a source mixture.

Every source is a queue of tokens, cut into quanta of a quarter sequence.
Deficit round-robin serves the queues: at every tick a queue's credit grows by
its weight, and a queue whose credit reaches a quantum emits one.  Credits left
over carry on into the next sequence.  Because a queue's credit at any tick
follows from its weight alone, the place of each quantum is computed directly,
so tasks pack their own documents without talking to each other and the
mixture also holds across partition borders.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.batches import SLICE_BYTES, spans, text_slices
from tabprep.llm.tokens import encoder_factory
from tabprep.session import ensure_checkpoint_dir, scratch_dir
from tabprep.sources.tables import load_table

SEQUENCE = 1024
END_OF_DOCUMENT = 0
OWN_QUEUES = 255
WEIGHT_STEPS = 4096


class Schedule:
    """Places of all queues' tokens in the packed stream.

    ``tokens`` holds each queue's size and ``weights`` its share of a sequence
    while it lasts; the shares of drained queues go to the others.
    """

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, sequence: int = SEQUENCE):
        self.sequence, self.quantum = sequence, max(1, sequence // 4)
        self.full = np.asarray(tokens, np.int64) // self.quantum
        self.weights = np.maximum(1, np.rint(np.asarray(weights, float) / max(weights) * WEIGHT_STEPS)).astype(np.int64)
        rest = np.asarray(tokens, np.int64) % self.quantum
        # What is left of each queue below a quantum follows after all quanta.
        self.rest_at = int(self.full.sum()) * self.quantum + np.cumsum(rest) - rest

    def quantum_at(self, queue: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Place in the stream of the ``k``-th quantum of each given queue."""
        top = int(self.weights.max())
        tick = -(-(k + 1) * top // self.weights[queue])
        place = np.zeros(len(k), np.int64)
        for r, (full, weight) in enumerate(zip(self.full, self.weights)):
            earlier = np.minimum(full, (tick - 1) * weight // top)
            place += np.where(r < queue, np.minimum(full, tick * weight // top), earlier)
        return np.where(k < self.full[queue], place * self.quantum, self.rest_at[queue])

    def pieces(self, queue: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Cut documents at ``start`` in their queues into pieces.  Returns the
        document's index, the piece's start in it, its length and its place."""
        q = self.quantum
        first = start // q
        n = np.where(size > 0, (start + size - 1) // q - first + 1, 0)
        doc, k = np.repeat(np.arange(len(n)), n), spans(first, n)
        lo = np.maximum(start[doc], k * q)
        length = np.minimum((start + size)[doc], (k + 1) * q) - lo
        place = self.quantum_at(queue[doc], k) + lo - k * q
        lo -= start[doc]
        # The rests are not aligned: a piece of one may reach into the next sequence.
        room = self.sequence - place % self.sequence
        over = np.flatnonzero(length > room)
        doc, lo, place = (np.concatenate([a, b]) for a, b in (
            (doc, doc[over]), (lo, (lo + room)[over]), (place, (place + room)[over])))
        length = np.concatenate([np.minimum(length, room), (length - room)[over]])
        order = np.lexsort((lo, doc))
        doc, lo, length, place = doc[order], lo[order], length[order], place[order]
        # Neighbours in a document that are neighbours in a sequence stay one piece.
        new = np.ones(len(doc), bool)
        new[1:] = ((np.diff(doc) != 0) | (place[1:] != place[:-1] + length[:-1])
                   | (place[1:] % self.sequence == 0))
        at = np.flatnonzero(new)
        return doc[at], lo[at], np.add.reduceat(length, at) if len(at) else length, place[at]


def _interleave(rows: DataFrame, starts: DataFrame, quantum: int) -> DataFrame:
    """Cut ``rows`` where the quanta of their sources end and place them in one queue
    that mixes the sources of ``starts`` in proportion to their sizes.

    The quanta of a source lie at equal distances between 0 and 1, from a first
    place that depends on its name; sorting all quanta by place gives the queue.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    before, end = F.col("before"), F.col("before") + F.col("n")
    up = lambda tokens: F.ceil(tokens / quantum)
    # Every quantum is listed by the task that holds its first token.
    quanta = starts.where(up(before) < up(end)).select(
        "source", "source_n", F.explode(F.sequence(up(before), up(end) - 1)).alias("k"))
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    placed = (quanta.select("source", "k", F.least(F.lit(quantum), F.col("source_n") - F.col("k") * quantum).alias("length"),
                            ((F.col("k") + phase) / up(F.col("source_n"))).alias("place"))
              .orderBy("place", "source", "k").withColumn("id", F.monotonically_increasing_id()).checkpoint()
              .withColumn("range", F.shiftright("id", 33)))
    earlier = lambda window: F.coalesce(F.sum("length").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each range of the sort.
    ranges = placed.groupBy("range").agg(F.sum("length").alias("length")).select(
        "range", earlier(Window.orderBy("range")).alias("range_at"))
    placed = placed.withColumn("in_range", earlier(Window.partitionBy("range").orderBy("id"))).join(
        F.broadcast(ranges), "range").select("source", "k", (F.col("range_at") + F.col("in_range")).alias("quantum_at"))

    at, size = F.col("at"), F.col("size")
    width = F.length("ids") / size

    def cut(k: Column) -> Column:
        first = F.greatest(k * quantum - at, F.lit(0))
        length = F.least((k + 1) * quantum - at, size) - first
        ids = F.substring("ids", (first * width + 1).cast("int"), (length * width).cast("int"))
        return F.struct(k.alias("k"), first.alias("first"), length.alias("size"), ids.alias("ids"),
                        (at + first - k * quantum).alias("inside"))

    whole = lambda tokens: F.floor(tokens / quantum)
    parts = rows.select("source", "queue", "doc_id", "doc_tokens", F.explode(
        F.transform(F.sequence(whole(at), whole(at + size - 1)), cut)).alias("part"))
    return parts.select("source", "queue", "doc_id", "doc_tokens", "part.*").join(placed, ["source", "k"]).withColumn(
        "at", F.col("quantum_at") + F.col("inside")).select(rows.columns)


def pack(docs: DataFrame, mixture: dict[str, float] | None = None, sequence: int = SEQUENCE,
         end_id: int = END_OF_DOCUMENT, vocabulary: str | None = None, special: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    ids, and its sequence and offset there.

    ``mixture`` gives the tokens of each ``source`` wanted in a sequence, in
    any unit; sources that it lacks, and all without a mixture, weigh as much
    as they hold.  The sources of the mixture and the 255 largest have queues of
    their own; the rest share one, in which they are mixed by size.  All tokens are packed: only the last sequence can be short,
    and it is to be padded to ``sequence`` unless its length is a power of two.
    A null text is empty (one end id); a null source is the source "", as are all
    without that column.
    Documents with the same ``doc_id`` are packed separately.  ``special`` tells whether special
    tokens inside a text count as such.
    """
    spark = docs.sparkSession
    encoder = encoder_factory(spark, vocabulary, special)
    work = scratch_dir(spark, "packing")

    def encode(batches):
        tokens, part, ends = encoder(), TaskContext.get().partitionId(), {}
        kind = np.uint16 if tokens.n_ids <= 1 << 16 else np.uint32
        for batch in batches:
            # Smaller slices than elsewhere: the encoder holds many times a slice's size.
            for rows in text_slices(batch, limit=SLICE_BYTES // 4):
                ids, counts = tokens.encode(rows["text"], end_id)
                stops = np.cumsum(counts) * np.dtype(kind).itemsize
                starts = []
                for source, n in zip(rows["source"].to_pylist(), counts.tolist()):
                    starts.append(ends.get(source, 0))
                    ends[source] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), part, np.int32)), rows["source"], rows["doc_id"],
                     pa.array(starts, pa.int64()), pa.array(counts),
                     pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(
                         np.concatenate([[0], stops]).astype(np.int32)), pa.py_buffer(ids.astype(kind))])],
                    ["part", "source", "doc_id", "part_start", "doc_tokens", "ids"])

    source = F.coalesce("source", F.lit("")) if "source" in docs.columns else F.lit("")
    (docs.select("doc_id", "text", source.alias("source"))
     .mapInArrow(encode, "part int, source string, doc_id bigint, part_start bigint, "
                         "doc_tokens bigint, ids binary")
     .write.option("compression", "zstd").parquet(f"{work}/ids"))
    encoded = spark.read.parquet(f"{work}/ids")

    sizes = encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    totals = sizes.groupBy("source").agg(F.sum("n").alias("n"))
    own = [r["source"] for r in totals.orderBy(F.desc("n"), "source").limit(OWN_QUEUES).collect()]
    if mixture:
        named = totals.where(F.col("source").isin(list(mixture))).orderBy(F.desc("n"), "source").collect()
        largest = set(own)
        own += [r["source"] for r in named if r["source"] not in largest]
    shared = len(own)
    queues = spark.createDataFrame([(s, i) for i, s in enumerate(own)], "source string, queue int")
    sizes = sizes.join(F.broadcast(queues), "source", "left").fillna(shared, ["queue"])
    source = Window.partitionBy("source")
    earlier = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each source and task; written, so that Spark knows its size.
    (sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
     .withColumn("source_n", F.sum("n").over(source)).write.parquet(f"{work}/starts"))
    starts = spark.read.parquet(f"{work}/starts")

    total = np.zeros(shared + 1, np.int64)
    for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        total[r["queue"]] = r["n"]
    weight = total / max(1, total.sum())
    if mixture:
        asked = sum(mixture.values())
        for i, source in enumerate(own):
            weight[i] = mixture.get(source, weight[i] * asked) / asked
    used = total > 0
    number = np.cumsum(used) - 1
    schedule = Schedule(total[used], weight[used], sequence) if used.any() else None

    def place(batches):
        for whole in batches:
            # Cut ids take several times the space of the encoded ones.
            for batch in text_slices(whole, "ids", SLICE_BYTES // 8):
                column = lambda name: batch[name].to_numpy(zero_copy_only=False).astype(np.int64)
                doc, lo, length, at = schedule.pieces(number[column("queue")],
                                                      column("at"), column("size"))
                data = [x.as_py() for x in batch["ids"]]
                wide = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32).astype(np.uint32)
                        for x, n in zip(data, column("size"))]
                cut = [wide[d][a:a + n] for d, a, n in zip(doc.tolist(), lo.tolist(), length.tolist())]
                ids = np.concatenate(cut) if cut else np.zeros(0, np.uint32)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                docs_at = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch["doc_id"], docs_at), pa.array(column("first")[doc] + lo), pa.array(length),
                     pa.array([zlib.crc32(x) for x in cut], pa.int64()), pc.take(batch["doc_tokens"], docs_at),
                     pa.array(at // sequence), pa.array(at % sequence),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = encoded.join(starts.select("source", "part", "queue", "before"), ["source", "part"]).select(
        "source", "queue", "doc_id", "doc_tokens", F.lit(0).cast("long").alias("first"),
        F.col("doc_tokens").alias("size"), (F.col("before") + F.col("part_start")).alias("at"), "ids")
    if total[shared]:
        mixed = _interleave(rows.where(F.col("queue") == shared), starts.where(F.col("queue") == shared),
                            schedule.quantum)
        rows = rows.where(F.col("queue") < shared).union(mixed)
    return rows.drop("source").mapInArrow(place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                                 "doc_tokens bigint, sequence_id bigint, offset bigint, ids array<int>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, mixed as the sources are."""
    return pack(load_table(spark, data_dir, "documents")).drop("ids")
