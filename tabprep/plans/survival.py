"""Survival classifier on the passenger list, tuned over tree depth.

Text columns are indexed by frequency (fitted on training rows; null and
unseen values take the modal index), numeric nulls take the training mean,
and products of numeric pairs are added by a pipeline stage.  Depth is
chosen by 3-fold cross-validated AUC with seeded, stratification-free
folds assigned from the passenger key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.evaluate import roc_auc
from tabprep.operators.features import value_codes
from tabprep.operators.models import PairwiseProduct, forest
from tabprep.operators.profile import join_on
from tabprep.operators.sample import assign_folds, split_weighted
from tabprep.operators.select import select_by_type
from tabprep.plans.passengers import KEY, passengers

LABEL = "survived"
SEED = 7576
DEPTHS = [2, 4, 6, 8, 10]


def survival_forest_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CV AUC per depth, the chosen depth and the refitted model's test AUC."""
    df = passengers(spark, data_dir)
    numeric = select_by_type(df, "numeric", exclude=[KEY, LABEL])
    text = select_by_type(df, "string", exclude=["name"])
    split = split_weighted(df, {"train": 0.8, "test": 0.2}, SEED, key=[KEY])
    train = split.where(F.col("split") == "train")
    indexed = split
    # Codes fitted on training rows, all text columns in one pass; null and
    # unseen values take the modal index 0.
    codes = value_codes(train, text, by_frequency=True)
    for c in text:
        mine = codes.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(c), F.col("code").cast("double").alias(f"{c}_index"))
        indexed = join_on(indexed, mine, [c], "left").withColumn(
            f"{c}_index", F.coalesce(F.col(f"{c}_index"), F.lit(0.0)))
    indexed = indexed.withColumn("label", F.col(LABEL).cast("double")).withColumns(
        {c: F.col(c).cast("double") for c in numeric})
    indexed = assign_folds(indexed, 3, SEED, key=[KEY]).persist()
    try:
        train = indexed.where(F.col("split") == "train")
        test = indexed.where(F.col("split") == "test")
        filled = [f"{c}_filled" for c in numeric]
        products = [f"{a}_x_{b}" for i, a in enumerate(filled) for b in filled[i + 1:]]
        rf = forest(features="features", label="label", trees=40, depth=DEPTHS[0], seed=SEED)
        pipeline = Pipeline(stages=[
            Imputer(inputCols=numeric, outputCols=filled, strategy="mean"),
            PairwiseProduct(inputCols=filled, outputCols=products),
            VectorAssembler(inputCols=filled + [f"{c}_index" for c in text] + products,
                            outputCol="features"),
            rf])
        grid = ParamGridBuilder().addGrid(rf.maxDepth, DEPTHS).build()
        cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, foldCol="fold",
                            evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                            parallelism=2, seed=SEED)
        model = cv.fit(train)
        metrics = list(model.avgMetrics)
        best = max(range(len(DEPTHS)), key=lambda i: (metrics[i], -i))
        scored = model.bestModel.transform(test).select(
            "label", vector_to_array("probability")[1].alias("score"))
        test_auc = roc_auc(scored, "label", "score").first()["auc"]
    finally:
        indexed.unpersist()
    rows = [(d, float(metrics[i]), i == best, test_auc) for i, d in enumerate(DEPTHS)]
    return spark.createDataFrame(rows, "max_depth int, mean_cv_auc double, chosen boolean, test_auc double")
