"""Stream deduplication by id, with no time limit.

A streaming dropDuplicates without a watermark keeps one state entry per id on the executors
indefinitely, and sends all duplicates of a row to one task. Here, seen ids are stored in a bitmap
table, 64 per row, and duplicates within a batch are removed before the shuffle.

`id_columns` lists any columns that qualify the kind of id, followed by the integer id column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import (
    bitmap_word_index,
    bitmap_bit_mask,
    null_to_zero,
)


def with_id_block(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add id_block, the key of the bitmap row that holds the bit for each row's id."""
    return df.withColumn("id_block", bitmap_word_index(F.col(id_columns[-1])))


def deduplicate_against_seen(
    df: DataFrame, id_columns: Sequence[str], seen_ids: DataFrame | None
) -> DataFrame:
    """Return distinct rows whose id is not in `seen_ids`, with their id_block and its current bits."""
    *qualifier_columns, id_column = id_columns
    distinct_rows = with_id_block(df.distinct(), id_columns)
    if seen_ids is None:
        return distinct_rows.withColumn("id_bits", F.lit(0).cast("long"))
    return distinct_rows.join(seen_ids, [*qualifier_columns, "id_block"], "left").where(
        null_to_zero("id_bits").bitwiseAND(bitmap_bit_mask(F.col(id_column))) == 0
    )


def compute_bitmap_updates(new_rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the bitmap rows to upsert for the output of `deduplicate_against_seen`."""
    *qualifier_columns, id_column = id_columns
    bits = null_to_zero("id_bits").bitwiseOR(bitmap_bit_mask(F.col(id_column)))
    return new_rows.groupBy(*qualifier_columns, "id_block").agg(
        F.bit_or(bits).alias("id_bits")
    )
