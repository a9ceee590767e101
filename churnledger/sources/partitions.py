"""Partition-level overwrites of Parquet tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.sources.folders import Folder
from churnledger.sources.workspace import materialize


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, days: Iterable[date]
) -> DataFrame:
    """Overwrite the partitions for `days` with `df`, and return the full table.

    Dynamic partition overwrite only touches partitions that receive rows, so existing
    partitions with no new rows are truncated explicitly.
    """
    spark = df.sparkSession
    table_folder = Folder(df.sparkSession, path)
    stale_days = {day for day in days if table_folder.has(f"{partition_col}={day}")}
    if stale_days:
        df = materialize(df)
        stale_days.difference_update(df.agg(F.collect_set(partition_col)).first()[0])
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    for day in stale_days:
        df.drop(partition_col).limit(0).write.parquet(
            f"{path}/{partition_col}={day}", mode="overwrite"
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
