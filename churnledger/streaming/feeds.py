"""Read tables as streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession

from churnledger.sources.folders import Folder
from churnledger.sources.schemas import SCHEMAS
from churnledger.sources.store import Store
from churnledger.sources.tables import read_parquet

FILES_PER_BATCH = 4
# Maximum bytes per micro-batch, which is also the unit of retry. At least one file is always read.
BATCH_BYTES_SETTING = "spark.churnledger.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 32 << 30


def read_file_stream(
    spark: SparkSession, folder: str, table: str, **rate_limit: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the table's declared schema.

    `rate_limit` may be maxFilesPerTrigger or maxBytesPerTrigger, and defaults to the session's
    maximum batch size.
    """
    rate_limit = rate_limit or {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    return spark.readStream.schema(SCHEMAS[table]).options(**rate_limit).parquet(folder)


def table_stream(store: Store, data_dir: str, table: str, batches: int) -> DataFrame:
    """Stream a stored table in about `batches` micro-batches, or more if they would be too large.

    A folder is streamed in place, and later runs pick up newly added files. A single file cannot
    span micro-batches, so it is split into multiple files in the store, and split again whenever
    it changes. Raises SchemaError if the table lacks a declared column.
    """
    spark = store.spark
    path = f"{data_dir}/{table}.parquet"
    static_df = read_parquet(spark, path, table)
    source = Folder(spark, path)
    total_bytes = source.size()
    num_files = len(static_df.inputFiles())
    if source.is_file():
        num_files = FILES_PER_BATCH * max(
            batches, math.ceil(total_bytes / get_max_batch_bytes(spark))
        )
        path = _split(
            store, table, static_df, num_files, version=[total_bytes, source.modified()]
        )
    if total_bytes > get_max_batch_bytes(spark):
        bytes_per_batch = min(
            get_max_batch_bytes(spark), math.ceil(total_bytes / batches)
        )
        return read_file_stream(spark, path, table, maxBytesPerTrigger=bytes_per_batch)
    return read_file_stream(
        spark, path, table, maxFilesPerTrigger=max(math.ceil(num_files / batches), 1)
    )


def _split(
    store: Store, table: str, df: DataFrame, num_files: int, version: list[int]
) -> str:
    """Write `df` as multiple files if `version` changed, and return a glob for all versions."""
    name = f"{table}_files"
    if store.progress.get(name) != version:
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
        writer.parquet(f"{store.root}/{store.new_part(name)}")
        store.commit({}, **{name: version})
    return f"{store.root}/{name}/*"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the session's maximum micro-batch size in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)))
