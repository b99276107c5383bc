"""Training data preparation and model evaluation."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.amounts import total
from cartload.operators.joins import enrich
from cartload.operators.ordering import with_row_numbers
from cartload.sources.storage import cached, materialize

ROWS_PER_TASK = 100_000
MIN_TASKS = 4

_COUNT_COLUMNS = ("support", "predicted_count", "correct_count")
_SCORE_EXPRESSIONS = {
    "precision_score": "try_divide({correct_count}, {predicted_count})",
    "recall_score": "try_divide({correct_count}, {support})",
    "f1_score": "try_divide(2 * {correct_count}, {support} + {predicted_count})",
}


def cache_training_set(df: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Cache `df`, deterministically partitioned and sorted by its unique `key`, so a seeded fit is reproducible.

    The cache is populated from shared storage, so partitions are cheap to reload if an executor is lost.
    """
    materialized = materialize(df)
    num_partitions = max(MIN_TASKS, math.ceil(materialized.count() / ROWS_PER_TASK))
    return cached(
        materialized.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def stratified_holdout(
    df: DataFrame, label: str, key: str, fraction: float
) -> DataFrame:
    """Flag `fraction` of each label's rows as `held_out`, rounded to the nearest row and sampled by a hash of `key`."""
    label_counts = df.groupBy(label).agg(F.count("*").alias("_size"))
    ranked = with_row_numbers(
        df.withColumn("_draw", F.xxhash64(key)),
        [label],
        ["_draw", key],
        position="_place",
    )
    is_held_out = F.col("_place") <= F.round(F.col("_size") * fraction)
    return enrich(ranked, label_counts, label).select(
        *df.columns, is_held_out.alias("held_out")
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus 'micro', 'macro' and 'weighted' averages.

    `predictions` has one row per example and `label`, with the boolean columns `actual` and `predicted`.
    """
    counts = predictions.groupBy("label").agg(
        F.expr("count_if(actual) AS support"),
        F.expr("count_if(predicted) AS predicted_count"),
        F.expr("count_if(actual AND predicted) AS correct_count"),
    )
    # Every label contributes to its own row and to the three averages.
    exploded = counts.selectExpr(
        "*", "explode(array(NULL, 'micro', 'macro', 'weighted')) AS average"
    )
    per_label_exprs = {name: name for name in _COUNT_COLUMNS}
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    score_exprs = (
        f"""coalesce(CASE average
                WHEN 'macro' THEN avg(coalesce({formula.format(**per_label_exprs)}, 0))
                WHEN 'weighted' THEN try_divide(sum(support * {formula.format(**per_label_exprs)}), sum(support))
                ELSE {formula.format(**sum_exprs)} END, 0) AS {name}"""
        for name, formula in _SCORE_EXPRESSIONS.items()
    )
    grouped = exploded.groupBy("average", F.coalesce("average", "label").alias("label"))
    return grouped.agg(*map(total, _COUNT_COLUMNS), *map(F.expr, score_exprs)).drop(
        "average"
    )
