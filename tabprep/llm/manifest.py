"""A manifest of hashes that shows which rows of a data set have changed.

Every row has a hash.  Runs of three hashes are hashed together, again and
again, until one is left for each source, and likewise one for all sources.
With the other hashes of its runs, any row can be proven against that root.

The trees are stored in blocks: aligned subtrees of at most 2,187 leaves, whose
roots are the leaves of the next blocks.  Within a block the hashes lie in van
Emde Boas order: the upper half of the levels comes first, then each subtree
below it, all of them cut at half height again.  Hashes that a path needs thus
lie close together, whatever the size of a page or cache line.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.ranking import positional_rank

RUN = 3
BLOCK_LEVELS = 7
BLOCK_LEAVES = RUN ** BLOCK_LEVELS
BLOCK = "tree string, block long, digest string, ids array<long>, seen array<string>, n long, hashes binary"
PATHS = "tree string, block long, path array<string>"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values in the given order, each as its length in bytes, a
    colon and its text; a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def places(levels: int) -> list[np.ndarray]:
    """Where each node of a complete tree is stored, level by level from the root."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    first = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(RUN * len(upper[-1]))
    return upper + [(first[:, None] + level).ravel() for level in lower]


class Subtree:
    """The hashes of one block.  A block that is its tree's only one has no more
    levels than its ``n`` leaves need, any other has all."""

    def __init__(self, n: int, only: bool):
        depth = next(k for k in range(BLOCK_LEVELS + 1) if RUN ** k >= n) if only else BLOCK_LEVELS
        self.places = places(depth + 1)
        self.sizes = [-(-n // RUN ** (depth - k)) for k in range(depth + 1)]

    def build(self, leaves: list[str]) -> np.ndarray:
        hashes, level = np.zeros(sum(map(len, self.places)), "V32"), leaves
        for k in reversed(range(len(self.sizes))):
            if k < len(self.sizes) - 1:
                level = [_hash("".join(level[i:i + RUN])) for i in range(0, len(level), RUN)]
            hashes[self.places[k][:self.sizes[k]]] = np.frombuffer(bytes.fromhex("".join(level)), "V32")
        return hashes

    def level(self, hashes: np.ndarray, k: int) -> list[str]:
        text = hashes[self.places[k][:self.sizes[k]]].tobytes().hex()
        return [text[i:i + 64] for i in range(0, len(text), 64)]

    def paths(self, hashes: np.ndarray, above: tuple) -> list[tuple]:
        """For every leaf what stands before and after it in its run, then the same
        for that run's hash, and so on up to what ``above`` says of the root."""
        paths = [above]
        for k in range(1, len(self.sizes)):
            level = self.level(hashes, k)
            paths = [("".join(level[i - i % RUN:i]), "".join(level[i + 1:i - i % RUN + RUN]), *paths[i // RUN])
                     for i in range(len(level))]
        return paths


def _build_blocks(batches):
    for batch in batches:
        rows = {c: batch[c].to_pylist() for c in ("tree", "block", "only", "ids", "leaves", "seen")}
        out = {"digest": [], "n": [], "hashes": []}
        for leaves, only in zip(rows["leaves"], rows["only"]):
            hashes = Subtree(len(leaves), only).build(leaves)
            out["digest"].append(hashes[:1].tobytes().hex())
            out["n"].append(len(leaves) if only else -len(leaves))
            out["hashes"].append(hashes.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["tree"], batch["block"], pa.array(out["digest"], pa.string()), pa.array(rows["ids"], pa.list_(pa.int64())),
             pa.array(rows["seen"], pa.list_(pa.string())), pa.array(out["n"], pa.int64()),
             pa.array(out["hashes"], pa.binary())], ["tree", "block", "digest", "ids", "seen", "n", "hashes"])


def _from_blocks(batches, schema: pa.Schema, rows_of):
    """Batches of the rows that ``rows_of`` makes of each block, about a full block's at once."""
    rows = []
    for batch in batches:
        for i in range(batch.num_rows):
            block = {c: batch[c][i] for c in batch.schema.names}
            n = block["n"].as_py()
            rows += rows_of(block, Subtree(abs(n), n > 0), np.frombuffer(block["hashes"].as_buffer(), "V32"))
            if len(rows) >= BLOCK_LEAVES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _paths_below(batches):
    def rows_of(block, subtree, hashes):
        paths = subtree.paths(hashes, tuple(block["path"].as_py() or ()))
        return zip([block["tree"].as_py()] * len(paths), range(block["block"].as_py() * BLOCK_LEAVES, 1 << 62), paths)

    return _from_blocks(batches, pa.schema(
        [("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(pa.string()))]), rows_of)


def _prove_leaves(batches):
    def rows_of(block, subtree, hashes):
        paths = subtree.paths(hashes, (*(block["path"].as_py() or ()), *block["top"].as_py()))
        leaves, subroot = subtree.level(hashes, len(subtree.sizes) - 1), block["subroot"].as_py()
        for doc, leaf, node, path in zip(block["ids"].as_py(), leaves, block["seen"].as_py(), paths):
            for k in range(0, len(path), 2):
                node = _hash(path[k] + node + path[k + 1])
            yield doc, leaf, subroot, _hash("".join(path)), node

    return _from_blocks(batches, pa.schema([("doc_id", pa.int64())] + [
        (c, pa.string()) for c in ("leaf", "subroot", "proof_sha256", "folded_root")]), rows_of)


def _write_trees(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Build the trees over ``leaves`` (``tree``, ``place`` in it, ``size`` of the tree,
    ``id``, ``digest``, ``seen``) and return their stored blocks, lowest first."""
    spark, stored = leaves.sparkSession, []
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size or not stored:
        block = F.floor(F.col("place") / BLOCK_LEAVES).alias("block")
        rows = (leaves.groupBy("tree", block, (F.col("size") <= BLOCK_LEAVES).alias("only"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "id", "digest", "seen"))).alias("rows")))
        rows = rows.select("tree", "block", "only", F.col("rows.id").alias("ids"), F.col("rows.digest").alias("leaves"),
                           F.col("rows.seen").alias("seen"))
        rows.mapInArrow(_build_blocks, BLOCK).write.parquet(f"{path}/level-{len(stored)}")
        stored.append(spark.read.schema(BLOCK).parquet(f"{path}/level-{len(stored)}"))
        # The roots of blocks are the leaves of the next level; a block with n > 0 is alone.
        size = -(-size // BLOCK_LEAVES) if size > BLOCK_LEAVES else 0
        roots = stored[-1].where("n < 0")
        counts = roots.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
        none = F.lit(None)
        leaves = roots.join(counts, "tree").select("tree", F.col("block").alias("place"), "size",
                                                   none.cast("long").alias("id"), "digest", none.cast("string").alias("seen"))
    return stored


def _paths_to_blocks(stored: list[DataFrame]) -> DataFrame:
    """The lowest blocks with the ``path`` from their root to the root of their tree."""
    blocks = stored[-1].withColumn("path", F.array().cast("array<string>"))
    for lower in stored[-2::-1]:
        blocks = lower.join(blocks.mapInArrow(_paths_below, PATHS), ["tree", "block"], "left")
    return blocks


def write_manifest(rows: DataFrame, path: str) -> DataFrame:
    """Store the hash trees of ``rows`` in the new folder ``path`` and check every row.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the hash of the row) and ``seen``, the
    hash of the same row in the copy to check; other columns are ignored.  The
    leaves of a source ascend by ``doc_id`` (null first), repeated ids by hash; sources
    ascend bytewise, null first.  Returns for every row ``doc_id``, ``leaf``,
    ``subroot``, the root of its source; ``root``; ``proof_sha256``, the hash of all
    hashes that prove it; ``folded_root``, to which ``seen`` leads with them; and
    ``verified``, whether that is the root.  No rows give none.
    """
    # A text for every source, null among them, in the order of the sources.
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
    rows = rows.select(tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"), "seen")
    leaves = positional_rank(rows, ["id", "digest"], by=["tree"], rank_col="place", size_col="size")
    sources = _write_trees(leaves, f"{path}/rows")

    subroots = functools.reduce(DataFrame.union, [s.where("n > 0").select("tree", "digest") for s in sources])
    subroots = positional_rank(subroots, ["tree"], rank_col="place", size_col="size").checkpoint()
    tops = _write_trees(subroots.select(F.lit("").alias("tree"), "place", "size", F.col("place").alias("id"), "digest",
                                        F.col("digest").alias("seen")), f"{path}/sources")
    root = tops[-1].where("n > 0").select("digest").first()
    above = _paths_to_blocks(tops).mapInArrow(_paths_below, PATHS).select(F.col("block").alias("place"), F.col("path").alias("top"))
    subroots = subroots.join(above, "place").select("tree", F.col("digest").alias("subroot"), "top")

    proofs = _paths_to_blocks(sources).join(subroots, "tree").mapInArrow(_prove_leaves, PROOFS)
    root = F.lit(root[0] if root else None).cast("string")
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
