"""Laws of the model-selection jobs at sf0.01 (slow: each trains several models)."""

import math

from tabprep.plans import survival


def _majority(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_survival_tuning_laws(spark, data_dir):
    rows = survival.survival_forest_tuned(spark, data_dir).collect()
    assert [r["max_depth"] for r in rows] == [2, 4, 6, 8, 10]
    assert sum(r["chosen"] for r in rows) == 1
    chosen = next(r for r in rows if r["chosen"])
    assert chosen["mean_cv_auc"] == max(r["mean_cv_auc"] for r in rows)
    assert len({r["test_auc"] for r in rows}) == 1 and chosen["test_auc"] >= 0.75
    assert all(0 <= r["mean_cv_auc"] <= 1 for r in rows)
