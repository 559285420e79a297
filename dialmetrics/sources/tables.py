"""Readers for the raw dialer exports.

Each export is one Parquet dataset per table, named ``<table>.parquet`` inside
a source folder (a single file or a folder of part files). Tables are read
with their declared schemas from :mod:`dialmetrics.schemas`; Spark prunes the
columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dialmetrics import schemas


def table_path(folder: str, name: str) -> str:
    """Location of one export inside a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class DialerTables:
    """The dialer tables of all tenants, each carrying a ``call_center`` column.

    ``call_log`` and ``agent_log`` are the two event logs; the other three are
    per-tenant lookups: agent accounts and the system and campaign status
    definitions.
    """

    call_log: DataFrame
    agent_log: DataFrame
    dialer_users: DataFrame
    system_statuses: DataFrame
    campaign_statuses: DataFrame

    def restricted_to(self, tenants: DataFrame) -> DialerTables:
        """The same tables keeping only the tenants listed in ``tenants.call_center``.

        A left semi join never multiplies rows, whatever the list repeats.
        """
        names = tenants.select("call_center").distinct()

        def keep(df: DataFrame) -> DataFrame:
            return df.join(names, "call_center", "left_semi")

        return DialerTables(
            keep(self.call_log),
            keep(self.agent_log),
            keep(self.dialer_users),
            keep(self.system_statuses),
            keep(self.campaign_statuses),
        )


def read_dialer_tables(spark: SparkSession, folder: str) -> DialerTables:
    """Read the five dialer tables of a source folder."""
    return DialerTables(
        call_log=read_export(spark, folder, "call_log"),
        agent_log=read_export(spark, folder, "agent_log"),
        dialer_users=read_export(spark, folder, "dialer_users"),
        system_statuses=read_export(spark, folder, "system_statuses"),
        campaign_statuses=read_export(spark, folder, "campaign_statuses"),
    )


def register_views(spark: SparkSession, folder: str, names=tuple(schemas.RAW_TABLES)) -> list[str]:
    """Register the exports of a folder as temporary views named after their tables.

    Lets analysts query the same declared-schema tables with ``spark.sql``;
    returns the view names.
    """
    for name in names:
        read_export(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
