"""Fingerprints of documents that stay alike when texts do.

Every word together with the one before it is a term.  Its hash votes on 256
bits, with as much weight as the term has bytes, and the majority decides each
bit.  The share of equal bits tells the angle between the term vectors of two
texts.

Fingerprints that differ in at most ``radius`` bits agree in one of ``radius`` + 1
blocks.  So there is a table for each block, in which the fingerprints stand by
that block first, and every pair is found in the first table where it meets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices, words

LONGS = 4
BITS = 64 * LONGS
DIGITS = BITS // 4
RADIUS = 7
#: Bytes of text that are described at once, terms whose bits are unpacked at once, and the most that a term weighs.
SLICE_BYTES = 2 << 20
CHUNK = 1 << 11
MOST = 255
#: ASCII white space becomes a space, A-Z lower case; all other bytes stay.
WORD_BYTES = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The bits of every text as four signed 64-bit numbers.  Texts without words have none set."""
    coded, counts = words(texts, WORD_BYTES)
    known = coded.dictionary.to_pylist()
    at = coded.indices.to_numpy()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))[at]
    size = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)[at]
    ends = np.cumsum(counts)
    starts = ends - counts
    before, size_before = np.roll(hashes, 1), np.roll(size, 1)
    lead = starts[counts > 0]
    before[lead], size_before[lead] = 0, 0
    terms = _mix(hashes + _mix(before + np.uint64(1)))
    weight = np.minimum(size + size_before, MOST).astype(np.float32)
    salts = _mix(np.arange(1, LONGS + 1, dtype=np.uint64))
    votes = np.zeros((len(counts), BITS))
    for low in range(0, len(terms), CHUNK):
        high = min(low + CHUNK, len(terms))
        bits = np.unpackbits(_mix(terms[low:high, None] ^ salts).view(np.uint8), axis=1).astype(np.float32)
        bits -= 0.5
        # The documents that have terms in this chunk.  Sums of so few halves are exact.
        for d in range(np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")):
            a, b = max(starts[d], low) - low, min(ends[d], high) - low
            votes[d] += weight[low + a:low + b] @ bits[a:b]
    return np.packbits(votes > 0, axis=1).view(np.int64)


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint (array of longs) for each text column of ``texts`` (new
    name to text column) in place of those columns and of any that had the new name.  A
    null counts as an empty text."""
    kept = [f for f in rows.schema.fields if f.name not in {*texts, *texts.values()}]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` array<bigint>" for n in texts)])

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, next(iter(texts.values())), SLICE_BYTES):
                found = [pa.FixedSizeListArray.from_arrays(pa.array(fingerprints(part[c]).ravel()), LONGS)
                         .cast(pa.list_(pa.int64())) for c in texts.values()]
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *found], [*(f.name for f in kept), *texts])

    return rows.mapInArrow(describe, schema)


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    f = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.lower(F.concat(*[F.lpad(F.hex(f[i]), 16, "0") for i in range(LONGS)]))


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(LONGS)), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of two texts' term vectors: 1 for equal texts, about 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def _blocks(fingerprint: str, radius: int) -> list[Column]:
    cuts = [DIGITS * i // (radius + 1) for i in range(radius + 2)]
    return [F.substring(as_text(fingerprint), a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def near_fingerprints(queries: DataFrame, docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a ``fingerprint`` of ``queries`` and one of ``docs`` (``near``) that differ in at
    most ``radius`` bits, below 64, with their ``distance`` and the number ``n_docs`` of documents
    that have the second.

    Equal fingerprints are joined once.  The longer the blocks, the fewer
    unrelated pairs meet: at radius 7 a block has 32 bits.
    """
    if not 0 <= radius < DIGITS:
        raise ValueError(f"radius must be from 0 to {DIGITS - 1}")
    tables = lambda rows, name: rows.select("*", F.posexplode(F.array(*_blocks(name, radius))).alias("table", "block"))
    asked = tables(queries.select("fingerprint").distinct(), "fingerprint")
    held = tables(docs.groupBy(F.col("fingerprint").alias("near")).agg(F.count(F.lit(1)).alias("n_docs")), "near")
    first = F.coalesce(*[F.when(a == b, i) for i, (a, b) in enumerate(zip(_blocks("fingerprint", radius), _blocks("near", radius)))])
    return (asked.join(held, ["table", "block"]).withColumn("distance", distance("fingerprint", "near"))
            .where((F.col("distance") <= radius) & (F.col("table") == first))
            .select("fingerprint", "near", "distance", "n_docs"))
