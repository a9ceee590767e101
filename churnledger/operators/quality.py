"""Evaluation metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnledger.functions.numbers import safe_divide, total
from churnledger.functions.scores import SCORE_DECIMAL_PLACES


def evaluate_scores(
    df: DataFrame, score: Column, label: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, positive count, mean score, exact ROC AUC and Brier score per group.

    Scores are rounded to six decimal places, so any group reduces to at most about a million
    histogram bins before ranking. AUC is derived from those ranks, with ties counting as half,
    which avoids pairwise comparisons.
    """
    histogram = df.groupBy(
        *keys, F.round(score, SCORE_DECIMAL_PLACES).cast("double").alias("score")
    ).agg(F.count_if(label).alias("hits"), F.count_if(~label).alias("misses"))
    prob = F.col("score")
    positives = F.col("hits")
    negatives = F.col("misses")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy(prob)) - negatives / 2
    )
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        histogram.withColumn("outranked", negatives_below)
        .groupBy(*keys)
        .agg(
            total(positives + negatives).alias("rows"),
            total(positives).alias("positives"),
            safe_divide(F.sum(prob * (positives + negatives)), row_count).alias(
                "mean_score"
            ),
            safe_divide(F.sum(positives * F.col("outranked")), pair_count).alias("auc"),
            safe_divide(
                F.sum(positives * (1 - prob) ** 2 + negatives * prob**2), row_count
            ).alias("brier"),
        )
    )
