"""Deterministic pseudorandom draws derived only from a seed, a name and a row key.

Unlike rand(), they are stable across repartitioning and task retries, and any system with MD5 can
reproduce them.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(key: Column, name: str, seed: int) -> Column:
    """Return a value in [0, 1): the first 8 hex digits of md5('seed:name:key') divided by 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a draw in [0, 1) to a label by cumulative weight. Weights need not sum to 1."""
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if not any(exact_weights) or min(exact_weights) < 0:
        raise ValueError(
            "weights must be non-negative, and at least one must be positive"
        )
    upper_bounds = [
        float(bound / sum(exact_weights)) for bound in accumulate(exact_weights)
    ]
    return F.coalesce(
        *[F.when(draw < bound, label) for label, bound in zip(weights, upper_bounds)]
    )
