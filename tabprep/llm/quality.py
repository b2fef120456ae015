"""Quality rules for documents, learned as a decision list.

Every text is measured with built-in functions.  Sequential covering then
learns rules from labelled rows: a rule grows by the threshold condition with
the best information gain, is pruned on rows held back for that, and the rows
that it covers leave before the next rule grows.  The list becomes one
conditional expression, tested in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import scratch_dir
from tabprep.sources.tables import load_table

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5
MEASURES = ["n_words", "word_length", "symbol_share", "upper_share", "mark_share",
            "dup_line_share", "repeat_share", "distinct_share"]


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has a hash for
    each start.  Sorting brings equal windows together."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _with(placed, lambda s: F.filter(s, lambda x, j: F.coalesce(
        x["h"] == F.get(s, j + 1)["h"], F.lit(False)) | F.coalesce(
        (j > 0) & (x["h"] == F.get(s, F.greatest(j - 1, F.lit(0)))["h"]), F.lit(False))))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"),
                              (i + WINDOW).alias("end")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered["n"]).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` (null: no words), counts as long values.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in 5-word windows found twice or more.
    ``base_failed`` marks texts of under 10 words or with over 20% such words.
    Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    n = F.size("_words")
    docs = docs.withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), ""))
    docs = docs.withColumns({
        "_lines": lines,
        "_windows": F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))})
    counts = {
        "n_words": n, "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(text) - left("[#*$%&|<>]+"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
        "_upper": left(r"[^\p{Lu}]+"), "_marks": left("[^!?]+"),
        "_distinct": F.size(F.array_distinct("_words")), "_n_lines": F.size("_lines")}
    # A generated row keeps later filters from computing the counts once more.
    once = F.explode(F.array(F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])))
    docs = docs.select("*", once.alias("_counts")).withColumns({k: F.col(f"_counts.{k}") for k in counts})
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return docs.withColumns({
        "word_length": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("_upper") / chars, "mark_share": F.col("_marks") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words, "distinct_share": F.col("_distinct") / words,
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    }).drop("_counts", "_words", "_lines", "_windows", "_upper", "_marks", "_distinct", "_n_lines")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def verdict(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that covers a row, null if none does."""
    found = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules, 1):
        found = found.when(covers(rule), i)
    return found


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], min_covered: int) -> Condition | None:
    """The condition with the highest gain, from counts per measure and bin."""
    def steps_below(name: str, edges: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges)), lambda t: t < F.col(name)))

    bins = F.array(*[steps_below(name, edges) for name, edges in cuts.items()])
    counts = (rows.select("reject", F.posexplode(bins)).groupBy("pos", "col")
              .agg(F.sum("reject").alias("bad"), F.count(F.lit(1)).alias("all")).collect())
    table = {(r["pos"], r["col"]): (r["bad"], r["all"]) for r in counts}
    best, most = None, 1e-9
    for pos, (name, edges) in enumerate(cuts.items()):
        column = [table.get((pos, b), (0, 0)) for b in range(len(edges) + 1)]
        bad, total = sum(x[0] for x in column), sum(x[1] for x in column)
        below_bad = below = 0
        for edge, (b, n) in zip(edges, column):
            below_bad, below = below_bad + b, below + n
            for above, p, size in ((False, below_bad, below), (True, bad - below_bad, total - below)):
                if p >= min_covered and size < total:
                    gain = p * (math.log2(p / size) - math.log2(bad / total))
                    if gain > most:
                        best, most = Condition(name, above, edge), gain
    return best


def learn_rules(rows: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_covered: int = 5, steps: int = 40) -> list[Rule]:
    """Learn rules for ``reject`` (0 or 1) from the ``MEASURES`` of labelled rows.

    ``grow`` tells the rows that rules grow on from those that prune them.  A
    rule is kept if at least ``min_precision`` of the pruning rows that it
    covers are to be rejected; the first that is not ends the list.  Without
    rows to reject there are no rules.  The driver sees only counts.
    """
    shares = [i / steps for i in range(1, steps)]
    found = rows.agg(*[F.percentile_approx(m, shares, 2000).alias(m) for m in MEASURES]).first()
    cuts = {}
    for m in MEASURES:
        values = sorted(set(map(float, found[m] or [])))
        # Halfway between values that occur, a threshold leaves both sides some room.
        cuts[m] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    cuts = {m: edges for m, edges in cuts.items() if edges}
    rules: list[Rule] = []
    while cuts and len(rules) < max_rules:
        left = rows.where(verdict(rules).isNull())
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition = _best_condition(left.where("grow").where(covers(rule)), cuts, min_covered)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        sizes = left.where(~F.col("grow")).agg(*[x for k in range(1, len(rule) + 1) for x in (
            F.count_if(covers(rule[:k])), F.count_if(covers(rule[:k]) & (F.col("reject") == 1)))]).first()
        worth = [((2 * bad - n) / n if n else -1.0, -k) for k, (n, bad) in enumerate(zip(sizes[::2], sizes[1::2]), 1)]
        value, k = max(worth)
        if value < 2 * min_precision - 1:
            break
        rules.append(rule[:-k])
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> list[Rule]:
    """Rules that reject documents like those labelled ``quality`` 0.

    About ``rows`` labelled documents, chosen by a hash of the id, are enough
    for the counts; of repeated labels the lowest counts.  Documents that fail
    the base rules are not learned from.
    """
    labels = labels.where("quality is not null and doc_id is not null")
    n = labels.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = (labels.where(draw < rows / max(n, 1)).groupBy("doc_id")
              .agg(F.when(F.min("quality") == 0, 1).otherwise(0).alias("reject")))
    path = f"{scratch_dir(docs.sparkSession, 'quality')}/measures"
    (measure(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).where(~F.col("base_failed"))
     .select("reject", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0).alias("grow"), *MEASURES)
     .write.parquet(path))
    return learn_rules(docs.sparkSession.read.parquet(path))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the measures, the ``rule`` that rejects a document (null: none) and ``kept``."""
    return measure(docs).withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with rules learned from the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_from_labels(docs, load_table(spark, data_dir, "labels"))
    return judge(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed", "kept", "rule")
