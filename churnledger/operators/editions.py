"""What differs between two editions of a table, however they arose.

Editions are multisets of rows. The first column is the record's id, a whole number; null equals
only null, and each row pairs with at most one equal row of the other edition.

Most of a table is the same in both, and is never shuffled. Ids are dealt, in ranges, into a fixed
number of blocks, and only the rows of blocks whose checksums differ are compared.
"""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.numbers import integer_divide
from churnledger.operators.series import union_by_name, explode_range
from churnledger.operators.skew import get_shuffle_partitions, transform_by_keys
from churnledger.sources.schemas import SchemaError
from churnledger.sources.workspace import materialize

# Ranges of 2^8 ids go round 2^20 blocks, so a list of blocks is always small enough to broadcast.
RANGE_BITS, BLOCKS = 8, 1 << 20

_COPIES_AT_ONCE = 1 << 16


def find_changed_blocks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each `_block` in which the editions differ, with the `first_id` and `last_id` in it.

    A block's checksum is its number of rows and three sums of their hashes, so copies cannot
    cancel out. A real difference goes unnoticed about once in 2^96 blocks.
    """
    record_id, sign = old.columns[0], F.col("_sign")
    # Hashes skip nulls, so the pattern of nulls is hashed too.
    values = [
        part for name in old.columns for part in (F.col(name), F.col(name).isNull())
    ]
    first, second = (F.xxhash64(F.lit(seed), *values) for seed in (1, 2))
    parts = [F.lit(1), first % 2**31, F.shiftright(first, 32), F.shiftright(second, 32)]
    is_equal = F.least(*(F.try_sum(sign * part).eqNullSafe(0) for part in parts)).alias(
        "is_equal"
    )
    return (
        _union_editions(old, new)
        .groupBy("_block")
        .agg(
            F.min(record_id).alias("first_id"),
            F.max(record_id).alias("last_id"),
            is_equal,
        )
        .where(~F.col("is_equal"))
        .drop("is_equal")
    )


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row whose `old_copies` and `new_copies` differ.

    Raises SchemaError unless both editions have the same columns and types in the same order.
    Beside a sample of its ids, each is read twice, the second time only from the first changed id
    to the last.
    """

    def count_copies(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*old.columns).agg(
            F.count_if(F.col("_sign") < 0).alias("old_copies"),
            F.count_if(F.col("_sign") > 0).alias("new_copies"),
        )

    _require_same_columns(old, new)
    blocks = materialize(find_changed_blocks(old, new))
    record_id = F.col(old.columns[0])
    first_id, last_id = blocks.agg(F.min("first_id"), F.max("last_id")).first()
    suspects = (
        _union_editions(old, new)
        .where(record_id.isNull() | record_id.between(first_id, last_id))
        .join(F.broadcast(blocks.select("_block")), "_block", "left_semi")
    )
    counted = transform_by_keys(
        suspects, old.columns[:1], count_copies, sampled=_union_editions(old, new)
    )
    return counted.where(_row_count_delta() != 0)


def get_removed_rows(differing: DataFrame) -> DataFrame:
    """The rows of a `difference` to take from the old edition, each as often as it must go."""
    return _replicate_rows(differing, -_row_count_delta())


def get_added_rows(differing: DataFrame) -> DataFrame:
    """The rows of a `difference` to add, after which the old edition is the new one."""
    return _replicate_rows(differing, _row_count_delta())


def get_changed_records(differing: DataFrame) -> DataFrame:
    """A `difference` by record_id, for tables whose rows with one id are copies.

    A record was 'inserted', 'deleted' or 'updated' in its changed_columns, or else only has
    another number of 'copies'.
    """
    record_id, *details = differing.columns[:-2]

    def varies(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    change_type = (
        F.when(F.sum("old_copies") == 0, "inserted")
        .when(F.sum("new_copies") == 0, "deleted")
        .when(F.count("*") > 1, "updated")
        .otherwise("copies")
    )
    changed = F.when(change_type == "updated", F.concat_ws(",", *map(varies, details)))
    return differing.groupBy(F.col(record_id).alias("record_id")).agg(
        change_type.alias("change_type"),
        F.sum(F.greatest(-_row_count_delta(), F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(_row_count_delta(), F.lit(0))).alias("rows_added"),
        changed.alias("changed_columns"),
    )


def _require_same_columns(old: DataFrame, new: DataFrame) -> None:
    columns = zip_longest(
        *(map(" ".join, rows.dtypes) for rows in (old, new)), fillvalue="nothing"
    )
    if changes := [
        f"{before} became {after}" for before, after in columns if before != after
    ]:
        raise SchemaError(f"the editions cannot be compared: {'; '.join(changes)}")


def _union_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    ranges = F.shiftright(F.coalesce(old.columns[0], F.lit(0)), RANGE_BITS)
    signed = union_by_name(
        rows.withColumn("_sign", F.lit(sign)) for rows, sign in ((old, -1), (new, 1))
    )
    return signed.withColumn("_block", F.pmod(ranges, F.lit(BLOCKS)))


def _row_count_delta() -> Column:
    return F.col("new_copies") - F.col("old_copies")


def _replicate_rows(differing: DataFrame, times: Column) -> DataFrame:
    """A row with very many copies is repeated in lots, which go to different tasks."""
    lots = differing.where(times > 0).withColumn(
        "_lot", explode_range(F.lit(0), integer_divide(times - 1, _COPIES_AT_ONCE))
    )
    in_lot = F.least(times - F.col("_lot") * _COPIES_AT_ONCE, F.lit(_COPIES_AT_ONCE))
    spread = lots.repartition(
        get_shuffle_partitions(lots.sparkSession), differing.columns[0], "_lot"
    )
    return spread.withColumn("_copy", explode_range(F.lit(1), in_lot)).select(
        *differing.columns[:-2]
    )
