"""Link documents whose sets of word shingles are nearly equal.

The documents and their shingles form a sparse matrix of zeros and ones, and its
product with itself counts the shingles that any two documents share.  Only the
entries that can reach the bound are computed, in blocks:

* Equal sets are one row.
* All shingles have one common order, rare ones first.  Two similar sets differ in
  so few shingles that the first ones of both, as many as may be missing in the
  other and one more, have a shingle in common.  In these rare columns every row
  meets one row of the column, that with most such columns.
* A pair is dropped if the sizes or the sketches of both sets rule a link out.  A
  sketch tells for each of its bits whether an even or odd number of shingles
  fell on it.  Two sketches never differ in more bits than the sets in shingles.
* The remaining pairs are multiplied: a row meets all its partners at once, one
  block of columns after another.  Overlaps add up, and a pair is dropped as soon
  as the columns that are left cannot lift it to the bound.

Rows that this leaves apart although they share a rare column meet in a second
product, so no link is lost, and a group of many near copies is not multiplied out.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import spans, text_slices, words
from tabprep.llm.components import connected_components
from tabprep.session import scratch_dir, stored, working_folder
from tabprep.sources.tables import load_table

SHINGLE = 3
PERCENT = 90
COUNT_BITS = 20
#: Pieces in which the table of counts is added up.  A piece takes 2 kB, so that an Arrow batch of
#: pieces stays small however many tasks counted.
COUNT_PARTS = 2048
#: Bits that tell which documents a product needs.
NEEDED_BITS = 1 << 26
SHORT_LONGS = 8
#: Shingles of a row in a block of columns, and partners that a row meets in one task.
COLUMNS = 4096
PARTNERS = 2000
#: ASCII white space becomes a space, A-Z lower case; all other bytes stay.
WORD_BYTES = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, one text after another, and each text's count.  A text
    of fewer than ``length`` words has one shingle, a text without words none."""
    coded, counts = words(texts, WORD_BYTES)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64,
                         len(coded.dictionary))
    flat = np.concatenate([hashes[coded.indices.to_numpy()], np.zeros(length, np.uint64)])
    n = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    first, doc = spans(np.cumsum(counts) - counts, n), np.repeat(np.arange(len(n)), n)
    value = np.zeros(len(first), np.uint64)
    for k in range(length):
        word = np.where(k < counts[doc], flat[first + k], np.uint64(k))
        value = (value ^ word) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value, n


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    value, n = shingles(texts, length)
    ends = np.cumsum(n)
    return [np.unique(value[a:b]) for a, b in zip(ends - n, ends)]


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, length: int = SHINGLE) -> np.ndarray:
    """How many shingles of all texts fall on each slot of a table of fixed size."""
    names = ["part", "counts"]

    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for rows in text_slices(batch):
                total += np.bincount(_slots(shingles(rows["text"], length)[0]), minlength=len(total))
        parts = [p.tobytes() for p in np.split(total.astype(np.uint32), COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts)], names)

    def add(batches):
        total = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                if part not in total:
                    total[part] = np.zeros((1 << COUNT_BITS) // COUNT_PARTS, np.int64)
                total[part] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], names)

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    total = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    for part, counts in parts:
        total[part] = np.frombuffer(counts, np.int64)
    return total.ravel()


def rare_keys(grams: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The rarest shingles of a set (its sorted hashes).  Two similar, unequal sets
    have at least one in common."""
    n = len(grams)
    if 100 * n // percent == n:
        return np.zeros(0, np.int64)  # Only equal sets are similar, and those are one row.
    # Of each set a similar one holds at least ``percent``, rounded up.
    missing = n - -(-percent * n // 100)
    return grams[np.argsort(counts[_slots(grams)], kind="stable")[:missing + 1]].view(np.int64)


def sketch(grams: np.ndarray) -> np.ndarray:
    """Bits of the parity of the number of shingles that fall on each, at least as many as shingles."""
    bits = max(64 * SHORT_LONGS, 1 << (len(grams) - 1).bit_length()) if len(grams) else 64 * SHORT_LONGS
    slots = ((grams >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _differ(a: str, b: str) -> Column:
    """Bits in which two sketches differ.  The longer one is folded to the other's length; where it is
    over twice as long, their sizes rule a link out."""
    n = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    fold = lambda x: F.when(F.size(x) > n, F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, n + 1, n), xor)).otherwise(F.col(x))
    return F.aggregate(F.zip_with(fold(a), fold(b), xor), F.lit(0), lambda total, x: total + F.coalesce(F.bit_count(x), F.lit(0)))


def _can_link(differ: Column, percent: int) -> Column:
    """Whether sets of ``a_n`` and ``b_n`` shingles that differ in at least so many can be similar."""
    a, b = F.col("a_n"), F.col("b_n")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differ <= (100 - percent) * (a + b))


def shingle_classes(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, equal for equal shingle sets, of every document; ``row``,
    a hash of id and text; the rarest shingles of the set (``keys``), of which similar
    sets share one; and its ``sketch``, also folded to a ``short`` one of fixed length."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, length))

    def describe(batches):
        for batch in batches:
            for rows in text_slices(batch):
                sets = shingle_sets(rows["text"], length)
                sketches = [sketch(s) for s in sets]
                short = [np.bitwise_xor.reduce(s.reshape(-1, SHORT_LONGS)) for s in sketches]
                lists = [[rare_keys(s, counts.value, percent) for s in sets], sketches, short]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), rows["row"], pa.array(_nodes(sets)),
                     *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                    ["doc_id", "n_shingles", "row", "node", "keys", "sketch", "short"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, row bigint, node bigint, keys array<bigint>, "
                  "sketch array<bigint>, short array<bigint>")


def _side(rows: DataFrame, name: str, *more: str) -> DataFrame:
    """``rows`` as side ``name`` of a pair, with the columns ``more`` as they are."""
    return rows.select(*more, *(F.col(c).alias(name if c == "node" else f"{name}_{c}")
                                for c in rows.columns if c not in more))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``: nodes) that their sizes and sketches allow."""
    return (pairs.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b")
            .where(_can_link(_differ("a_sketch", "b_sketch"), percent)).select("a", "b"))


def _needed_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``node`` and ``grams``, the sorted shingle hashes, of ``nodes`` and maybe a few others.
    One document of each is read again; a bitmap of fixed size tells which."""
    slot = F.pmod("row", F.lit(NEEDED_BITS))
    rows = classes.select("node", "row").join(nodes, "node").groupBy("node").agg(F.min("row").alias("row"))
    bitmap = rows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((NEEDED_BITS // (1 << 15) + 1, 1 << 12), np.uint8)
    for part, found in bitmap:
        bits[part] = np.frombuffer(found, np.uint8)
    # Buckets are counted from 1, except that the first position belongs to bucket 0.
    needed = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches):
        for batch in batches:
            at = batch["slot"].to_numpy()
            wanted = needed.value[batch["part"].to_numpy(), at >> 3] >> (at & 7).astype(np.uint8) & 1
            for rows in text_slices(batch.filter(pa.array(wanted.astype(bool)))):
                found = shingle_sets(rows["text"], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(found)), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    ["node", "grams"])

    return (docs.select("text", F.xxhash64("doc_id", "text").alias("row"))
            .select("text", F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("slot"))
            .mapInArrow(sets, "node bigint, grams array<bigint>").dropDuplicates(["node"]))


def overlaps(row: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """How many shingles ``row`` shares with each of the ``others`` (all sorted), or -1 where the
    union is so large that this stays below ``percent`` of it."""
    flat, sizes = np.concatenate(others), np.array([len(o) for o in others])
    ends = np.cumsum(sizes)
    # An overlap of x makes 100 x / (n + m - x) percent.
    least = -(-percent * (len(row) + sizes) // (100 + percent))
    total, open_ = np.zeros(len(others), np.int64), np.arange(len(others))
    low, row_low = ends - sizes, 0
    blocks = len(row) // COLUMNS + 1
    for edge in [np.uint64((k << 64) // blocks - 1) for k in range(1, blocks + 1)]:
        row_high = int(np.searchsorted(row, edge, "right"))
        high = np.array([a + np.searchsorted(flat[a:e], edge, "right") for a, e in zip(low[open_], ends[open_])], np.int64)
        columns, lengths = row[row_low:row_high], high - low[open_]
        if len(columns) and lengths.any():
            part = flat[spans(low[open_], lengths)]
            same = columns[np.minimum(np.searchsorted(columns, part), len(columns) - 1)] == part
            total[open_] += np.diff(np.concatenate([[0], np.cumsum(same)])[np.concatenate([[0], np.cumsum(lengths)])])
        low[open_], row_low = high, row_high
        left = np.minimum(len(row) - row_high, ends[open_] - high)
        hopeless = total[open_] + left < least[open_]
        total[open_[hopeless]] = -1
        open_ = open_[~hopeless]
        if not len(open_):
            break
    return total


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``: nodes) whose whole sets are similar.

    Each ``a`` meets its partners in blocks of about ``PARTNERS``, dealt over the tasks.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("blocks"))
    pairs = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks")))
    places = pairs.select(F.col("b").alias("node"), "a", "block", F.lit(True).alias("partner")).union(
        pairs.select("a", "a", "block", F.lit(False)).distinct())
    sets = _needed_sets(places.select("node").distinct(), classes, docs, length)
    rows = places.join(sets, "node").repartition("a", "block").sortWithinPartitions("a", "block", "partner")

    def multiply(batches):
        row = None
        for batch in batches:
            partner, a, b = (batch[c].to_numpy(zero_copy_only=False) for c in ("partner", "a", "node"))
            grams, edges = batch["grams"].flatten().to_numpy().view(np.uint64), batch["grams"].offsets.to_numpy()
            one = lambda i: grams[edges[i] - edges[0]:edges[i + 1] - edges[0]]
            found, heads = [], [*np.flatnonzero(~partner).tolist(), len(partner)]
            for start, stop in zip([-1, *heads], heads):
                if start >= 0:
                    row = one(start).copy()
                if stop > start + 1:
                    shared = overlaps(row, [one(i) for i in range(start + 1, stop)], percent)
                    found += (start + 1 + np.flatnonzero(shared >= 0)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(b[found])], ["a", "b"])

    return rows.select("partner", "a", "node", "grams").mapInArrow(multiply, "a bigint, b bigint")


def _labels(docs: DataFrame, classes: DataFrame, length: int, percent: int, work: str) -> DataFrame:
    """``node`` and ``label``, equal within a component, of all nodes that are linked with another."""
    nodes = classes.where("n_shingles > 0").select("node", F.col("n_shingles").alias("n"), "sketch", "short", "keys")
    nodes = nodes.dropDuplicates(["node"])
    cells = nodes.select("node", F.explode("keys").alias("key"))
    common = cells.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key")
    cells = stored(cells.join(common, "key"), f"{work}/common")
    # The row with most common columns stands in the middle of its copies: it is near most of them.
    middle = cells.join(cells.groupBy("node").agg(F.count(F.lit(1)).alias("columns")), "node").groupBy("key").agg(
        F.max_by("node", F.struct("columns", "node")).alias("first"))
    cells = stored(cells.join(middle, "key").where("first <> node"), f"{work}/cells")
    sketches = nodes.select("node", "n", "sketch")

    stars = stored(cells.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), f"{work}/stars")
    near = stored(_plausible(stars, sketches, percent), f"{work}/near")
    links = stored(_linked(near, classes, docs, length, percent), f"{work}/links")
    labels = connected_components(links, f"{work}/components")

    # Rows with a common key that are still apart are compared with each other.
    # The first row has met all others.
    cells = cells.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = cells.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    cells = cells.join(mixed.select("key"), "key", "left_semi").drop("first").join(nodes.select("node", "n", "short"), "node")
    differ = reduce(lambda total, i: total + F.bit_count(F.col("a_short")[i].bitwiseXOR(F.col("b_short")[i])),
                    range(SHORT_LONGS), F.lit(0))
    rest = (_side(cells, "a", "key").join(_side(cells, "b", "key"), "key")
            .where(F.expr("a < b and a_label <> b_label") & _can_link(differ, percent)).select("a", "b").distinct())
    met = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stored(_plausible(rest, sketches, percent).join(met, ["a", "b"], "left_anti"), f"{work}/rest")
    if rest.isEmpty():
        return labels
    more = stored(_linked(rest, classes, docs, length, percent), f"{work}/more")
    return labels if more.isEmpty() else connected_components(links.union(more), f"{work}/all-components")


def similar_documents(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that is
    reachable over links, of every document.

    Two documents link if their sets of shingles of ``length`` words share at
    least ``percent`` of their union; equal texts always do.  A document without words links with
    nothing.  Null ids count as documents but never name a component that has another id.
    """
    spark = docs.sparkSession
    result = f"{scratch_dir(spark, 'similar-documents')}/components"
    with working_folder(spark, "shingle-join") as work:
        classes = stored(shingle_classes(docs, length, percent), f"{work}/classes")
        labels = _labels(docs, classes, length, percent, work)
        nodes = classes.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
        nodes = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        first = nodes.groupBy("label").agg(F.min("first_doc").alias("component_id"))
        named = nodes.join(first, "label").select("node", "component_id")
        # Empty documents share a node but no component.
        key = F.when(F.col("n_shingles") > 0, F.col("node"))
        rows = classes.select("doc_id", "n_shingles", key.alias("node")).join(named, "node", "left")
        return stored(rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), result)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document."""
    return similar_documents(load_table(spark, data_dir, "documents"))
