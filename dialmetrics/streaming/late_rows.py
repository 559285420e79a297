"""Streaming daily load that loses nothing: late rows are kept aside and their days restated.

A log row is late if an earlier row of the same log has a time more than a
given wait after the end of the late row's own day. Both logs are read as
streams without a watermark. Every micro-batch writes

* the agent statistics of its own rows, which add up over all batches;
* its late rows, in full, to a table per log;
* to history, each day for which both logs have passed the wait, and the
  tenant-days that late rows added to after their day was loaded;
* one row of progress: the newest time of each log and the days seen and loaded.

Each of these goes to the batch's own folder or replaces whole tenant-days, so
a batch that runs again after a restart leaves the same tables. Rows count as
arriving in the order of their files' modification times, then of the files'
names, then of the rows in a file, however they are dealt to batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialmetrics import schemas
from dialmetrics.operators.agents import accounts
from dialmetrics.operators.statuses import status_flags
from dialmetrics.operators.tenants import active_tenant_names
from dialmetrics.plans.scorecard import STATS, agent_day_stats, assemble
from dialmetrics.schemas import HISTORY_PARTITIONS, SCORECARD_COLUMNS, struct_of
from dialmetrics.sinks.history import read_history, replace_history
from dialmetrics.sources.tables import DialerTables
from dialmetrics.streaming.events import read_log_stream
from dialmetrics.streaming.sinks import latest_per_key, newest_batch, read_batch, summed, write_batch

#: The time column of each log.
LOGS = {"call_log": "call_date", "agent_log": "event_time"}
#: How long after its end a day waits for its rows.
WAIT = dt.timedelta(days=1)

STAT_KEYS = ["call_center", "agent_key", "log_date"]
DAY_STATS = struct_of("call_center string, agent_key string, log_date date, " + ", ".join(f"{c} bigint" for c in STATS))
PROGRESS = struct_of("call_log timestamp_ntz, agent_log timestamp_ntz, seen array<date>, loaded array<date>")
LATE_COUNTS = struct_of("call_center string, log_date date, late_calls bigint, late_activity bigint")


class LateRowLoad:
    """The tables of one load under ``target``, and the history it fills."""

    def __init__(
        self, spark: SparkSession, lookups: DialerTables, registry: DataFrame, target: str, history_path: str,
        wait: dt.timedelta = WAIT,
    ):
        self.spark, self.lookups, self.registry = spark, lookups, registry
        self.history_path, self.wait = history_path, wait
        self.stats, self.progress, self.counts, self.late_rows = (
            f"{target.rstrip('/')}/{name}" for name in ("agent_days", "progress", "late_counts", "late_rows")
        )

    def start(
        self, calls_path: str, activity_path: str, checkpoint_path: str, files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over both logs; with ``available_now`` it takes what has arrived and stops."""
        place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("place")
        arriving = [
            read_log_stream(self.spark, path, name, files_per_trigger).select(
                F.lit(name).alias("log"), place, F.col(LOGS[name]).alias("at"), F.struct("*").alias(name)
            )
            for name, path in zip(LOGS, (calls_path, activity_path))
        ]
        rows = arriving[0].unionByName(arriving[1], allowMissingColumns=True)
        writer = rows.writeStream.foreachBatch(self._load).option("checkpointLocation", checkpoint_path)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def finish(self) -> DataFrame:
        """Declare the input finished: load every remaining day, then return the ledger."""
        last = newest_batch(self.spark, self.progress)
        state = self._state(last)
        if last >= 0:
            self._write_history(set(state["seen"]) - set(state["loaded"]), None)
            self._save(last, state | {"loaded": state["seen"]})
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Late rows of each log per active tenant and day."""
        late = latest_per_key(self.spark, self.counts, LATE_COUNTS, HISTORY_PARTITIONS, merge=summed)
        return late.join(active_tenant_names(self.registry), "call_center", "left_semi").select(*LATE_COUNTS.fieldNames())

    def history(self) -> DataFrame:
        """All loaded scorecard rows."""
        return read_history(self.spark, self.history_path)

    def _state(self, batch_id: int) -> dict:
        found = read_batch(self.spark, self.progress, batch_id, PROGRESS).first()
        return found.asDict() if found else {"call_log": None, "agent_log": None, "seen": [], "loaded": []}

    def _save(self, batch_id: int, state: dict) -> None:
        row = tuple(sorted(state[c]) if c in ("seen", "loaded") else state[c] for c in PROGRESS.fieldNames())
        write_batch(self.spark.createDataFrame([row], PROGRESS), batch_id, self.progress, PROGRESS, [])

    def _mark_late(self, rows: DataFrame, state: dict) -> DataFrame:
        """``rows`` with ``log_date`` and whether they are ``late``."""
        # a row closes all days up to this one for the rows after it
        closes = F.date_sub(F.to_date(F.col("at") - F.lit(self.wait) - F.lit(dt.timedelta(microseconds=1))), 1)
        rows = rows.withColumn("log_date", F.to_date("at")).withColumn("closes", closes)
        days = rows.select("log", F.explode(F.array(
            F.struct(F.col("log_date").alias("day"), F.lit(None).cast(rows.schema["place"].dataType).alias("place")),
            F.struct(F.col("closes").alias("day"), "place"),
        )).alias("d")).where("d.day is not null")
        # first per file, by row numbers alone: the least of whole places would need all rows sorted
        *file, row = rows.schema["place"].dataType.fieldNames()
        files = days.groupBy("log", "d.day", *[f"d.place.{c}" for c in file]).agg(F.min(f"d.place.{row}").alias(row))
        days = files.groupBy("log", "day").agg(F.min(F.when(F.col(row).isNotNull(), F.struct(*file, row))).alias("place"))
        later = Window.partitionBy("log").orderBy(F.desc("day"))  # a row per day of the batch
        closed = days.select("log", F.col("day").alias("log_date"), F.min("place").over(later).alias("closed_at"))
        before = F.lit(False)
        for log in LOGS:
            if state[log]:
                last = (state[log] - self.wait - dt.timedelta(microseconds=1)).date() - dt.timedelta(days=1)
                before = before | ((F.col("log") == log) & (F.col("log_date") <= F.lit(last)))
        late = before | (F.col("place") > F.col("closed_at"))
        return rows.join(F.broadcast(closed), ["log", "log_date"], "left").withColumn("late", F.coalesce(late, F.lit(False)))

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state(batch_id - 1)
        rows = self._mark_late(batch, state).persist()
        try:
            calls, activity = (rows.where((F.col("log") == name) & F.col("at").isNotNull()).select(f"{name}.*") for name in LOGS)
            flags = status_flags(self.lookups.system_statuses, self.lookups.campaign_statuses)
            write_batch(
                agent_day_stats(calls, activity, flags).select(*DAY_STATS.fieldNames()), batch_id, self.stats, DAY_STATS, STAT_KEYS,
                group_by="log_date", merge=summed,
            )
            late = rows.where("late")
            for name in LOGS:
                kept = late.where(F.col("log") == name).select(f"{name}.*").write.mode("overwrite")
                kept.option("partitionOverwriteMode", "static").parquet(f"{self.late_rows}/{name}/batch_id={batch_id}")
            tenant = F.coalesce(F.col("call_log.call_center"), F.col("agent_log.call_center")).alias("call_center")
            counts = late.groupBy(tenant, "log_date").agg(
                F.count_if(F.col("log") == "call_log").alias("late_calls"), F.count_if(F.col("log") == "agent_log").alias("late_activity")
            )
            write_batch(counts, batch_id, self.counts, LATE_COUNTS, HISTORY_PARTITIONS, merge=summed)
            newest, seen = rows.agg(
                F.struct(*[F.max(F.when(F.col("log") == name, F.col("at"))).alias(name) for name in LOGS]), F.collect_set("log_date")
            ).first()
        finally:
            rows.unpersist()
        for name in LOGS:
            state[name] = max(filter(None, (state[name], newest[name])), default=None)
        state["seen"] = sorted({*state["seen"], *seen})
        loaded = set(state["loaded"])
        both = min(state[name] or dt.datetime.min for name in LOGS)
        due = {
            d for d in state["seen"] if d not in loaded and both > dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1) + self.wait
        }
        restated = read_batch(self.spark, self.counts, batch_id, LATE_COUNTS).where(F.col("log_date").isin(sorted(loaded)))
        self._write_history(due, restated if loaded & set(seen) else None)
        self._save(batch_id, state | {"loaded": loaded | due})

    def _write_history(self, days: set[dt.date], restated: DataFrame | None) -> None:
        """Write the given days of all active tenants, and the tenant-days that late rows added to."""
        written = set(days)
        wanted = F.col("log_date").isin(sorted(days)) if days else F.lit(False)
        if restated is not None:
            written |= {r.log_date for r in restated.select("log_date").distinct().collect()}
        if not written:
            return
        stats = latest_per_key(
            self.spark, self.stats, DAY_STATS, STAT_KEYS, F.col("log_date").isin(sorted(written)), merge=summed
        )
        if restated is not None:
            marks = restated.select(*HISTORY_PARTITIONS, F.lit(True).alias("restated"))
            stats = stats.join(marks, HISTORY_PARTITIONS, "left").where(wanted | F.col("restated"))
        rows = assemble(stats, accounts(self.lookups.dialer_users)).select(*SCORECARD_COLUMNS)
        replace_history(rows.join(active_tenant_names(self.registry), "call_center", "left_semi"), self.history_path)


def late_rows(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The late rows of one log that a load under ``target`` kept aside, in full."""
    path = f"{target.rstrip('/')}/late_rows/{log}"
    return spark.read.schema(schemas.RAW_TABLES[log]).option("basePath", path).parquet(path)
