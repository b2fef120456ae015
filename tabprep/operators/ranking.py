"""Exact positional ranks without a window over a whole group.

``positional_rank`` numbers rows 0..n-1 within each group in a sort order.
A window ``row_number()`` would pull every row of a group into one task; a
group holding a third of a 100 TB table cannot be handled that way.  Instead
the table is range-partitioned on (group, order) by a global sort, which
splits a hot group over many tasks, and each row's rank is the number of
rows of its group in earlier partitions plus its offset inside its own
partition.  The per-(partition, group) counts form a table of at most
``partitions + groups`` rows, which is all that is combined by a window.

Both the counts and the rows must see the same physical partitions.  Two
evaluations of the sort are not guaranteed to agree (adaptive execution
may coalesce the two shuffles differently), so the sorted, id-tagged rows
are materialised once with a reliable checkpoint in the session's shared
checkpoint folder; that also cuts the lineage for retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import ensure_checkpoint_dir


def positional_rank(df: DataFrame, order_by: Sequence, by: Sequence[str] = (),
                    rank_col: str = "rank", size_col: str | None = None,
                    weight: str | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row within its ``by``
    group when sorted by ``order_by`` (ascending unless a sort Column is
    passed).  Rows that tie in every sort key get distinct consecutive
    positions in an arbitrary order.  Exact, and independent of the input
    partitioning.  With ``size_col`` the group's row count is added too
    (taken from the offsets table, without another pass over the data).

    With ``weight`` a row stands for that many equal ones: its rank is the sum of the
    weights before it.  Ranks of values thus need a sort of the counted distinct
    values only, however often one of them occurs.
    """
    by = list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + [
        o if isinstance(o, Column) else F.col(o).asc_nulls_first() for o in order_by]
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*keys)
              .withColumn("_pr_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pr_pid", F.shiftright("_pr_mid", 33)))
    spans = (tagged.groupBy("_pr_pid", *by)
             .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_pr_n"), F.min("_pr_mid").alias("_pr_first")))
    earlier = Window.partitionBy(*by).orderBy("_pr_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    spans = spans.withColumn(
        "_pr_before", F.coalesce(F.sum("_pr_n").over(earlier), F.lit(0))).withColumn(
        "_pr_size", F.sum("_pr_n").over(whole))
    spans = spans.select("_pr_pid", *by, "_pr_before", "_pr_first", "_pr_size")
    if not by:
        # One row per partition of the sort: bounded by the partition count.
        spans = F.broadcast(spans)
    spans = spans.select(*[F.col(c).alias(f"_pr_k_{c}") for c in ["_pr_pid", *by]],
                         "_pr_before", "_pr_first", "_pr_size")
    cond = tagged["_pr_pid"] == spans["_pr_k__pr_pid"]
    for c in by:
        cond = cond & tagged[c].eqNullSafe(spans[f"_pr_k_{c}"])
    joined = tagged.join(spans, cond, "inner")
    inside = F.col("_pr_mid") - F.col("_pr_first")
    if weight:
        # A partition of the sort has a bounded number of rows.
        above = Window.partitionBy("_pr_pid", *by).orderBy("_pr_mid").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum(weight).over(above), F.lit(0))
    ranked = joined.withColumn(rank_col, (F.col("_pr_before") + inside).cast("long"))
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("_pr_size").cast("long"))
    return ranked.drop("_pr_mid", "_pr_pid", "_pr_before", "_pr_first", "_pr_size",
                       *[f"_pr_k_{c}" for c in ["_pr_pid", *by]])
