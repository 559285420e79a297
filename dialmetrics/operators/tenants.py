"""Tenant registry rules: which call centres are active, and registry checks.

A registry row is active when its server address is set and reporting is not
switched off. The rule is a case-sensitive deny-list on exact values, with a
missing cell counting as ``''``: ``'n'``, ``'No'`` and ``' '`` all pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.urls import report_url, url_host

#: Deny rules of the registry: a row is dropped when any column holds the value.
EXCLUSION_RULES = (
    ("server_ip", ""),
    ("activate_report", "N"),
    ("activate_report", ""),
)

#: Header names allowed in a registry export, in sheet order.
ALLOWED_REGISTRY_HEADERS = (
    "pr", "SSH", "Password", "DynaPortal URL", "Vici URL", "Vici Admin User",
    "Pass", "Server IP", "Signalmash", "Tiltx", "Ionos", "Ovh", "Namecheap",
    "Mysql", "Changed", "Dynoportal", "Activate Report", "Live Date",
)


def exclude_rows(df: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Drop a row when any ``(column, value)`` rule matches exactly; NULL compares as ``''``.

    A row passes or fails on its own values alone; no rules keep every row.
    """
    keep = F.lit(True)
    for column, value in rules:
        keep = keep & (F.coalesce(F.col(column).cast("string"), F.lit("")) != F.lit(value))
    return df.where(keep)


def _scanned(registry: DataFrame) -> DataFrame:
    """Registry with ``pr`` as ``call_center`` and NULL cells as ``''``, if not done already."""
    if "call_center" in registry.columns:
        return registry
    return registry.select(
        F.coalesce(F.col("pr"), F.lit("")).alias("call_center"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in registry.columns if c != "pr"],
    )


def active_tenants(registry: DataFrame) -> DataFrame:
    """Active registry rows, repeats kept: ``call_center, server_ip, activate_report``."""
    return exclude_rows(_scanned(registry), EXCLUSION_RULES).select(
        "call_center", "server_ip", "activate_report"
    )


def active_tenant_names(registry: DataFrame) -> DataFrame:
    """Distinct names of active tenants, one row each (``call_center``)."""
    return active_tenants(registry).select("call_center").distinct()


def duplicate_active_tenants(registry: DataFrame) -> DataFrame:
    """Tenant names on two or more active rows, with their distinct server addresses."""
    return (
        active_tenants(registry)
        .groupBy("call_center")
        .agg(
            F.count(F.lit(1)).alias("rows_listed"),
            F.array_sort(F.collect_set("server_ip")).alias("server_ips"),
        )
        .where(F.col("rows_listed") >= 2)
    )


def tenant_union(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Log rows of active tenants only, matched on the exact name, never multiplied."""
    return log.join(active_tenant_names(registry), "call_center", "left_semi")


def union_tenants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One table from the same table of several tenants, each row tagged with its tenant.

    ``tables`` maps a tenant name to that tenant's rows (without a tenant
    column); duplicates are kept, and columns are matched by name.
    """
    tagged = [df.select(F.lit(name).alias("call_center"), *df.columns) for name, df in tables.items()]
    if not tagged:
        raise ValueError("no tenant tables to combine")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def header_audit(sheet_headers: DataFrame, allowed: Sequence[str] = ALLOWED_REGISTRY_HEADERS) -> DataFrame:
    """Per export, the distinct non-blank header cells outside ``allowed``, sorted.

    Missing, reordered, repeated and blank cells are allowed and an empty
    header is valid; a NULL header gives NULL for both columns.
    """
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    unknown = F.array_sort(
        F.array_distinct(
            F.filter(F.col("header"), lambda x: (x != F.lit("")) & ~F.array_contains(allowed_arr, x))
        )
    )
    return sheet_headers.select(
        "source",
        unknown.alias("unknown"),
    ).withColumn("valid", F.when(F.col("unknown").isNotNull(), F.size("unknown") == 0))


def active_tenant_links(
    registry: DataFrame, path: str, first_arg: str = "", args: Sequence[str] = ()
) -> DataFrame:
    """Per active registry row: tenant, dialer host and a report link built from it."""
    active = exclude_rows(_scanned(registry), EXCLUSION_RULES)
    host = url_host(F.col("dialer_url"))
    return active.select(
        "call_center",
        host.alias("host"),
        report_url(host, path, first_arg, args).alias("url"),
    )
