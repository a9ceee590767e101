"""Event-time and watermark helpers for streams that arrive in timestamp order.

A stream's clock is the maximum event time seen, truncated to the second. The watermark lags it by
one millisecond, because Spark drops rows at or before the watermark, and the next batch may contain
more rows from the same second. Timestamps are timezone-naive; the session time zone never applies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger.functions.dates import SECOND, to_epoch_micros
from churnledger.functions.numbers import integer_divide

EVENT_TIME = "event_time"
LAG_MILLIS = 1


def with_event_time_watermark(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add a watermarked event-time column, clamped to after the epoch, where watermarks start."""
    epoch_seconds = F.greatest(
        integer_divide(to_epoch_micros(timestamp), SECOND), F.lit(1)
    )
    event_time_df = df.withColumn(EVENT_TIME, F.timestamp_seconds(epoch_seconds))
    return event_time_df.withWatermark(EVENT_TIME, f"{LAG_MILLIS} milliseconds")


def filter_after_watermark(
    df: DataFrame, condition: Column, columns: Sequence[Column | str]
) -> DataFrame:
    """Select the event time and `columns` of matching rows. All rows still advance the watermark.

    Spark would push a plain filter below the watermark, but cannot push it through a generator.
    """
    return df.select(
        EVENT_TIME, F.inline(F.when(condition, F.array(F.struct(*columns))))
    )


def finalization_event_time(finalize_at: Column, watermarked_df: DataFrame) -> Column:
    """Return the event time the watermark reaches when the stream's clock reaches `finalize_at`."""
    watermark_time = F.timestamp_micros(
        to_epoch_micros(finalize_at) - LAG_MILLIS * 1000
    )
    return watermark_time.alias(
        EVENT_TIME, metadata=watermarked_df.schema[EVENT_TIME].metadata
    )
