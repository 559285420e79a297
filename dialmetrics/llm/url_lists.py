"""URL filters by dated lists: every capture is judged by the entries active when it was fetched.

List changes become validity intervals per entry. A capture is joined with the
entries of its host, its host's parent domains and its path prefixes, each by
equality, and the fetch time picks the interval. Only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.llm.common import free_name


def entry_key(entry: Column) -> Column:
    """An entry or URL as ``host/path``: lower-case host, no scheme, user, port, query, fragment or last slash."""
    plain = F.regexp_replace(F.trim(F.coalesce(entry, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/]*", 0)), r"^.*@|:[0-9]*$|\.$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(plain, r"^[^/]*", ""), "/+$", ""))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``key``, ``list``, ``allow``, ``since``, ``until`` from dated list changes.

    ``changes`` has ``entry``, ``list``, ``allow`` (an exception rather than a
    block), ``changed_at`` and ``added`` (false: removed). An interval runs
    from an addition to the next removal, that moment excluded, or for ever
    (null). Repeated additions and removals change nothing; of changes at one
    moment, the addition counts. Changes without an entry, time or ``added`` are ignored.
    """
    keyed = changes.select(
        entry_key(F.col("entry")).alias("key"), F.coalesce("list", F.lit("")).alias("list"),
        F.coalesce("allow", F.lit(False)).alias("allow"), "changed_at", "added",
    ).where("key <> '' and changed_at is not null and added is not null")
    moments = keyed.groupBy("key", "list", "allow", "changed_at").agg(F.max("added").alias("added"))
    of_entry = Window.partitionBy("key", "list", "allow").orderBy("changed_at")
    turns = moments.withColumn("before", F.lag("added", 1, False).over(of_entry)).where("added <> before")
    return (
        turns.withColumn("until", F.lead("changed_at").over(of_entry)).where("added")
        .select("key", "list", "allow", F.col("changed_at").alias("since"), "until")
    )


def _lookups(url: Column) -> Column:
    """The keys whose entries cover a URL: its host and parent domains, and its host with each path prefix."""

    def keys(parts: Column) -> Column:
        labels = F.split(parts[0], r"\.")
        domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
        deeper = F.size(parts) - 1
        paths = F.transform(F.sequence(F.lit(1), deeper), lambda n: F.array_join(F.slice(parts, 1, n + 1), "/"))
        return F.when(deeper > 0, F.concat(domains, paths)).otherwise(domains)

    return keys(F.split(entry_key(url), "/"))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with a struct column ``filter``: ``blocked``, ``list``, ``entry`` and ``since``.

    The longest active entry that covers the URL decides; of equally long
    ones, exceptions count first, then the list's name. Captures without such
    an entry, without a URL or without a time aren't blocked and have no
    entry. Repeated captures are judged alike and all returned. A column
    already called ``filter`` is replaced.
    """
    base = captures.drop("filter")
    own_url, own_time, verdict = (free_name(base, c) for c in ("_url", "_time", "_filter"))
    asked = base.select(F.col(url).alias("_u"), F.col(fetched_at).alias("_t")).where("_u is not null and _t is not null").distinct()
    looked_up = asked.select("_u", "_t", F.explode(_lookups(F.col("_u"))).alias("key"))
    active = looked_up.join(validity(changes), "key").where("_t >= since and (until is null or _t < until)")
    strongest = F.max_by(
        F.struct((~F.col("allow")).alias("blocked"), "list", F.col("key").alias("entry"), "since"),
        F.struct(F.length("key"), "allow", "list"),
    )
    verdicts = active.groupBy(F.col("_u").alias(own_url), F.col("_t").alias(own_time)).agg(strongest.alias(verdict))
    judged = base.join(verdicts, (base[url] == verdicts[own_url]) & (base[fetched_at] == verdicts[own_time]), "left")
    none = F.struct(
        F.lit(False).alias("blocked"), F.lit(None).cast("string").alias("list"),
        F.lit(None).cast("string").alias("entry"), F.lit(None).cast(captures.schema[fetched_at].dataType).alias("since"),
    )
    return judged.withColumn("filter", F.coalesce(verdict, none)).drop(own_url, own_time, verdict)
