"""Log streams and the event time Structured Streaming can put a watermark on.

Log times are zone-less wall-clock values. Watermarks and event-time windows
need an instant, so :func:`event_instant` builds the instant whose UTC
reading equals the wall clock. Day and hour windows over it then line up with
the tenant's calendar days and hours whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics import schemas

#: How late a row may arrive, relative to the newest time already seen, and still count.
LATENESS = "3 days"


def event_instant(ts: Column) -> Column:
    """The ``timestamp`` instant whose UTC wall clock equals the zone-less ``ts``."""
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # with its fraction
    return F.timestamp_micros(minutes * 60_000_000 + (seconds * 1_000_000).cast("long"))


def read_log_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of one log's Parquet files under ``path``, with its declared schema.

    Files are picked up in the order they arrive; ``files_per_trigger``
    bounds how many one micro-batch takes.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
