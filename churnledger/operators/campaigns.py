"""Deterministic key-based sampling and splitting, reproducible in any system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.draws import uniform, weighted_choice


def sample_cohort(
    df: DataFrame, key: str, cohort: str, prob: Column | float, seed: int
) -> DataFrame:
    """Sample keys into a cohort with a constant or per-row probability."""
    candidates = df.select(
        F.lit(cohort).alias("cohort"), key, F.lit(prob).alias("prob")
    )
    return candidates.where(uniform(F.col(key), cohort, seed) < F.col("prob"))


def assign_weighted(
    df: DataFrame, key: str, output_column: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add `output_column` with a label sampled from `weights` in proportion to its weight."""
    with_uniform = df.withColumn(
        output_column, uniform(F.col(key), output_column, seed)
    )
    return with_uniform.withColumn(
        output_column, weighted_choice(F.col(output_column), weights)
    )
