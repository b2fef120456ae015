"""Mine hard negatives: rows of another label that score almost as high as a positive.

The vectors lie in R-trees packed by sort-tile-recursion: sorted by one
coordinate and cut into slabs, each slab by the next, down to leaves of near
rows.  The box around a node bounds every coordinate, and so the inner product
of any row in it with a query.  A queue opens the box with the highest bound first.
Boxes that lie outside a query's score window or strictly below the worst of
its best rows are not opened for it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import scratch_dir

LEAF = 256
FANOUT = 8
#: Vectors in one tree, queries that walk it together, and anchors sent to the tasks at once.
TREE = 1 << 14
TOGETHER = 1 << 12
BLOCK = 1 << 13
SCALE = 256
INDEX = "dims int, ids binary, labels binary, vectors binary"
FOUND = "query long, anchor_id long, positive_id long, positive_score long, score long, vec_id long"
NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def packed_order(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order in which every ``LEAF`` rows are a leaf, ascending by id inside of it."""
    leaves = -(-len(points) // LEAF)
    axes = np.argsort(-np.ptp(points, axis=0), kind="stable")[:max(1, int(leaves).bit_length() - 1)] if len(points) else []

    def tile(rows, axes):
        n = -(-len(rows) // LEAF)
        if n <= 1 or not len(axes):
            return [chunk[np.argsort(ids[chunk], kind="stable")] for chunk in np.split(rows, range(LEAF, len(rows), LEAF))]
        step = -(-n // int(np.ceil(n ** (1 / len(axes))))) * LEAF
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        return [leaf for i in range(0, len(rows), step) for leaf in tile(rows[i:i + step], axes[1:])]

    return np.concatenate(tile(np.arange(len(points)), axes))


class BoxTree:
    """Packed vectors with the boxes of all levels, the leaves' first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels, self.points = ids, labels, points
        level = [f.reduceat(x, np.arange(0, len(x), LEAF), axis=0)
                 for f, x in ((np.minimum, points), (np.maximum, points), (np.minimum, ids))]
        self.levels = [level]
        while len(level[0]) > 1:
            cuts = np.arange(0, len(level[0]), FANOUT)
            level = [f.reduceat(x, cuts, axis=0) for f, x in zip((np.minimum, np.maximum, np.minimum), level)]
            self.levels.append(level)


@dataclass
class Queries:
    """Anchors with the score window and the number of rows that each one asks for.

    ``anchor`` tells the row of ``vectors`` that a query uses.  ``same`` asks for rows of the
    anchor's label, otherwise for those of others.  Rows with the anchor's own id never count.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same: bool


class Search:
    """The best rows so far of every query: higher scores first, then smaller ids."""

    def __init__(self, queries: Queries):
        self.q = queries
        self.score = np.full((len(queries.anchor), queries.k), -np.inf)
        self.vec = np.full(self.score.shape, np.iinfo(np.int64).max)

    def _open(self, rows, upper, lower, first):
        """Which queries may find something in a box with these bounds and this smallest id."""
        worst = self.score[rows, -1]
        return ((upper >= self.q.low[rows]) & (lower <= self.q.high[rows])
                & ((upper > worst) | (upper == worst) & (first < self.vec[rows, -1])))

    def walk(self, tree: BoxTree) -> None:
        for start in range(0, len(self.q.anchor), TOGETHER):
            self._walk(tree, np.arange(start, min(start + TOGETHER, len(self.q.anchor))))

    def _walk(self, tree: BoxTree, rows: np.ndarray) -> None:
        endless = np.full(len(rows), np.inf)
        queue = [(-np.inf, 0, len(tree.levels) - 1, 0, rows, endless, -endless)]
        pushed = 1
        while queue:
            _, _, level, node, rows, upper, lower = heapq.heappop(queue)
            stay = self._open(rows, upper, lower, tree.levels[level][2][node])
            rows = rows[stay]
            if not len(rows):
                continue
            vectors = self.q.vectors[self.q.anchor[rows]]
            if level == 0:
                self._visit(tree, slice(node * LEAF, (node + 1) * LEAF), rows, vectors)
                continue
            low, high, _ = (x[node * FANOUT:(node + 1) * FANOUT] for x in tree.levels[level - 1])
            plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
            upper, lower = plus @ high.T + minus @ low.T, plus @ low.T + minus @ high.T
            for child in range(len(low)):
                heapq.heappush(queue, (-upper[:, child].max(), pushed, level - 1, node * FANOUT + child, rows,
                                       upper[:, child], lower[:, child]))
                pushed += 1

    def _visit(self, tree: BoxTree, leaf: slice, rows: np.ndarray, vectors: np.ndarray) -> None:
        ids, anchor = tree.ids[leaf], self.q.anchor[rows]
        score = vectors @ tree.points[leaf].T
        fits = ((tree.labels[leaf] == self.q.labels[anchor, None]) == self.q.same) & (ids != self.q.ids[anchor, None])
        fits &= (score >= self.q.low[rows, None]) & (score <= self.q.high[rows, None]) & (score >= self.score[rows, -1:])
        some = fits.any(axis=1)
        rows = rows[some]
        score = np.concatenate([self.score[rows], np.where(fits[some], score[some], -np.inf)], axis=1)
        vec = np.concatenate([self.vec[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((vec, -score), axis=1)[:, :self.q.k]
        self.score[rows], self.vec[rows] = np.take_along_axis(score, best, 1), np.take_along_axis(vec, best, 1)


def build_index(rows: DataFrame) -> DataFrame:
    """Trees over the vectors of ``rows`` (``vec_id``, ``label``, ``vector``), one per row, with every
    component as the integer ``floor(SCALE * x)``.  Rows next to each other share a
    task, equal ones are dealt out by their id."""
    x = F.col("vector")

    def pack(batches):
        waiting = {}

        def tree(dims, parts):
            ids, labels, points = map(np.concatenate, zip(*parts))
            order = packed_order(points, ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), *(pa.array([a[order].tobytes()]) for a in (ids, labels, points))],
                ["dims", "ids", "labels", "vectors"])

        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for dims in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == dims))
                flat = some["vector"].flatten().to_numpy(zero_copy_only=False)
                waiting.setdefault(dims, []).append(
                    (some["vec_id"].to_numpy(), some["label"].to_numpy(), np.floor(SCALE * flat).reshape(-1, dims)))
                if sum(len(p[0]) for p in waiting[dims]) >= TREE:
                    yield tree(dims, waiting.pop(dims))
        yield from (tree(dims, parts) for dims, parts in waiting.items())

    near = rows.repartitionByRange(F.size(x), x[0], F.coalesce(F.get(x, F.lit(1)), F.lit(0.0)), "vec_id")
    return near.select("vec_id", "label", "vector").mapInArrow(pack, INDEX)


def _best(index: DataFrame, queries: Queries, positives: tuple | None = None) -> DataFrame:
    """The best rows of each query over all trees.  ``positives`` (ids and scores) go along with the queries."""
    shared = index.sparkSession.sparkContext.broadcast((vars(queries), positives))
    dims = queries.vectors.shape[1]

    def look(batches):
        fields, positives = shared.value
        queries = Queries(**fields)
        search = Search(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, points = (np.frombuffer(batch[c][i].as_buffer(), t) for c, t in (
                    ("ids", np.int64), ("labels", np.int64), ("vectors", np.float64)))
                search.walk(BoxTree(ids, labels, points.reshape(-1, dims)))
        query, place = np.nonzero(search.score > -np.inf)
        known = [p[query] for p in positives] if positives else [np.zeros(len(query), np.int64)] * 2
        out = [query, queries.ids[queries.anchor[query]], *known, search.score[query, place], search.vec[query, place]]
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in out],
                                         ["query", "anchor_id", "positive_id", "positive_score", "score", "vec_id"])

    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, queries.k)
    return (index.where(F.col("dims") == dims).mapInArrow(look, FOUND)
            .groupBy("query", "anchor_id", "positive_id", "positive_score").agg(best.alias("best")))


def mine_hard_negatives(rows: DataFrame, is_anchor: str, n_positives: int = 5, n_negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For every anchor and each of its positives the best rows of other labels whose score
    is ``low`` to ``high`` percent of the positive's.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; ``is_anchor`` is a condition on them; other
    columns are ignored.  Scores are inner products of the vectors' integer parts
    (see ``build_index``), exact up to 2**53.  Higher scores come first, then smaller ids.
    The positives are the best ``n_positives`` rows of the anchor's label with another id.
    Rows with a null, without components or with one that is not finite take no
    part.  Vectors of different length are not compared; an anchor that is
    repeated is asked once.

    Anchors go to the tasks in blocks of about ``BLOCK``; each block reads the index twice.
    """
    spark, work = rows.sparkSession, scratch_dir(rows.sparkSession, "hard-negatives")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    build_index(rows).write.parquet(f"{work}/index")
    index = spark.read.schema(INDEX).parquet(f"{work}/index")
    anchors = rows.where(is_anchor).distinct()
    found = []
    sizes = anchors.groupBy(F.size("vector").alias("dims")).count().collect()
    for dims, n in sizes:
        blocks = -(-n // BLOCK)
        for block in range(blocks):
            asked = anchors.where((F.size("vector") == dims) & (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block)).toArrow()
            ids, labels = (asked[c].to_numpy() for c in ("vec_id", "label"))
            vectors = np.floor(SCALE * asked["vector"].combine_chunks().flatten().to_numpy()).reshape(-1, dims)
            every, endless = np.arange(len(ids)), np.full(len(ids), np.inf)
            best = _best(index, Queries(ids, labels, vectors, every, -endless, endless, n_positives, True))
            best = best.select("query", F.explode("best").alias("b")).select("query", "b.vec_id", (-F.col("b.minus")).alias("score")).toArrow()
            anchor, positive, score = (best[c].to_numpy() for c in ("query", "vec_id", "score"))
            queries = Queries(ids, labels, vectors, anchor, -(-low * score // 100), high * score // 100, n_negatives, False)
            path = f"{work}/found-{len(found)}"
            _best(index, queries, (positive, score)).select(
                "anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "b")).select(
                "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("negative_id"),
                "positive_score", (-F.col("b.minus")).alias("negative_score")).write.parquet(path)
            found.append(spark.read.parquet(path))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], NEGATIVES)
