"""Reading the tenant registry export.

The registry is a spreadsheet kept by operations; it is exported as Parquet
or as CSV with a header row. Only the columns the jobs use are selected, so
the sheet's credential columns are never read into a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Output column and the header names it may carry in an export: the
#: normalised name first, then the sheet's own heading.
REGISTRY_COLUMNS = {
    "call_center": ("pr",),
    "server_ip": ("server_ip", "Server IP"),
    "activate_report": ("activate_report", "Activate Report"),
    "dialer_url": ("dialer_url", "Vici URL"),
    "live_date": ("live_date", "Live Date"),
}


def read_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a registry export as it is stored (``fmt`` is ``parquet`` or ``csv``).

    CSV is read with its header row and every column as a string; no schema is
    inferred and no white space is trimmed. Quotes within a quoted cell are
    doubled, as spreadsheets write them, and such a cell may span lines.
    """
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=True)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported registry format: {fmt}")


def registry_scan(registry: DataFrame) -> DataFrame:
    """Keep the used registry columns, with NULL or missing cells as ``''``.

    Values are otherwise unchanged: no trimming and no change of case.
    """
    present = set(registry.columns)
    cols = []
    for out, names in REGISTRY_COLUMNS.items():
        found = next((n for n in names if n in present), None)
        value = F.col(f"`{found}`").cast("string") if found else F.lit(None).cast("string")
        cols.append(F.coalesce(value, F.lit("")).alias(out))
    return registry.select(*cols)


def scan_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a registry export and keep the used columns, blanks as ``''``."""
    return registry_scan(read_registry(spark, path, fmt))
