"""Hierarchical out-of-fold target encoding, fitted in a single aggregation without target leakage.

Each group's mean is shrunk towards its parent group's estimate, more strongly when the group has fewer labels.
Labels are integers, so their sums are exact in any order and the estimates are deterministic.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from cityreach.operators.skew import lookup_table

NUM_FOLDS = 10
# Pseudo-count: the parent group's estimate is weighted as this many labels.
PRIOR_WEIGHT = 2


def smoothed_mean(levels: Iterable[tuple[Column, Column]], prior: float) -> Column:
    """Compute the smoothed mean from the label ``(sum, count)`` at each grouping level, coarsest first."""
    estimate = lit(float(prior))
    for total, count in levels:
        estimate = (total + PRIOR_WEIGHT * estimate) / (count + PRIOR_WEIGHT)
    return estimate


def with_out_of_fold_means(
    df: DataFrame,
    labels: dict[str, Column],
    feature_cols: Sequence[str],
    unit: str,
    prior: float = 0.0,
) -> DataFrame:
    """Add an out-of-fold estimate of each named label. A row's labels must be either all present or all null.

    Groups are defined by successively longer prefixes of ``feature_cols``. Each feature must have a fixed, low
    cardinality to bound the fitted table. Rows with the same ``unit`` share a fold, preventing leakage between them.
    """
    df = df.withColumn("fold", pmod(xxhash64(unit), lit(NUM_FOLDS)))
    label_sums = [
        coalesce(F.sum(label), lit(0)).alias(f"sum_{name}")
        for name, label in labels.items()
    ]
    fold_stats_df = df.groupBy(*feature_cols, "fold").agg(
        *label_sums, F.count(next(iter(labels.values()))).alias("known")
    )

    levels = [feature_cols[:depth] for depth in range(len(feature_cols) + 1)]
    windows = [
        (Window.partitionBy(*group_cols), Window.partitionBy(*group_cols, "fold"))
        for group_cols in levels
    ]

    def sum_out_of_fold(column: str) -> list[Column]:
        total = F.sum(column)
        return [
            total.over(group_window) - total.over(fold_window)
            for group_window, fold_window in windows
        ]

    label_counts = sum_out_of_fold("known")
    estimates = [
        smoothed_mean(zip(sum_out_of_fold(f"sum_{name}"), label_counts), prior).alias(
            name
        )
        for name in labels
    ]
    estimates_df = fold_stats_df.select(*feature_cols, "fold", *estimates)
    return df.join(lookup_table(estimates_df), [*feature_cols, "fold"]).drop("fold")
