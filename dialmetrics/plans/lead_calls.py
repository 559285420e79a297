"""What led to a booking, and how many calls it takes to reach a lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.operators.metrics import TIME_COLUMNS
from dialmetrics.operators.statuses import human_answered_codes, sale_statuses, status_semi_join


def booking_source_calls(
    agent_log: DataFrame, call_log: DataFrame, system_statuses: DataFrame, campaign_statuses: DataFrame
) -> DataFrame:
    """Every booking with the last call to its lead up to the end of the agent's work cycle.

    A booking is an activity row with a time whose status is a sale; repeated
    rows are one booking. Missing and negative times of the cycle count as 0.
    Of calls at the same moment, the one with the highest ``uniqueid``, then
    user, counts. Bookings without a lead, or without a call to it, have no
    source. Both logs are sorted together once, lead by lead and day by day;
    after that a lead-day is one row, so even a number called all year is
    spread over many tasks.
    """
    seconds = sum((F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("long") for c in TIME_COLUMNS), F.lit(0))
    booked = status_semi_join(
        agent_log.where(F.col("event_time").isNotNull()), sale_statuses(system_statuses, campaign_statuses)
    )
    booked_at = F.col("event_time") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    bookings = booked.select("call_center", "agent_log_id", F.col("user").alias("agent_id"), "lead_id", booked_at.alias("at")).distinct()
    call = F.struct(F.col("call_date").alias("called_at"), "uniqueid", F.col("user").alias("call_agent_id"))
    calls = call_log.where(F.col("lead_id").isNotNull() & F.col("call_date").isNotNull()).select(
        "call_center", "lead_id", F.col("call_date").alias("at"), call.alias("call")
    )
    # a booking without a lead is a group of its own
    events = bookings.withColumn("alone", F.when(F.col("lead_id").isNull(), F.col("agent_log_id"))).unionByName(
        calls, allowMissingColumns=True
    ).withColumn("day", F.to_date("at"))
    is_booking = F.col("agent_log_id").isNotNull()
    lead = ["call_center", "lead_id", "alone"]
    day = Window.partitionBy(*lead, "day").orderBy("at", is_booking)
    events = events.withColumn("same_day", F.max("call").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    last = events.where(~is_booking).groupBy(*lead, "day").agg(F.max("call").alias("call"))
    by_day = events.where(is_booking).drop("call").unionByName(last, allowMissingColumns=True)
    earlier = Window.partitionBy(*lead).orderBy("day", ~is_booking).rowsBetween(Window.unboundedPreceding, 0)
    source = F.coalesce("same_day", F.max("call").over(earlier))
    return by_day.withColumn("source", source).where(is_booking).select(
        "call_center", "agent_log_id", "agent_id", "lead_id", F.col("at").alias("booked_at"), "source.*"
    )


def answer_chance_by_attempt(call_log: DataFrame, system_statuses: DataFrame) -> DataFrame:
    """Per tenant and attempt, the share of leads that a person has answered by then.

    This is a product-limit estimate: a lead that was never reached counts in
    every attempt it got and in none after. Repeated rows are one call. Calls
    up to a lead's first answered one are counted rather than numbered, so a
    lead with very many calls is reduced in parts.
    """
    lead = ["call_center", "lead_id"]
    calls = call_log.where(F.col("lead_id").isNotNull() & F.col("call_date").isNotNull()).distinct()
    codes = human_answered_codes(system_statuses).withColumn("answered", F.lit(True))
    placed = calls.join(codes, ["call_center", "status"], "left").select(
        *lead, F.struct("call_date", "uniqueid", "status").alias("place"), F.coalesce("answered", F.lit(False)).alias("answered")
    )
    reached = placed.where("answered").groupBy(*lead).agg(F.min("place").alias("reached_at"))
    before = F.count_if(F.col("reached_at").isNull() | (F.col("place") < F.col("reached_at")))
    leads = placed.join(reached, lead, "left").groupBy(*lead).agg(
        before.alias("unanswered"), F.bool_or("answered").alias("reached")
    )
    last = leads.groupBy("call_center", (F.col("unanswered") + F.col("reached").cast("int")).alias("last")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("reached").alias("reached")
    )
    # few rows are left: one per tenant and number of attempts that some lead got
    up, down = (Window.partitionBy("call_center").orderBy(o) for o in (F.asc("last"), F.desc("last")))
    last = last.withColumn("leads_tried", F.sum("leads").over(down)).withColumn("first", F.coalesce(F.lag("last").over(up), F.lit(0)) + 1)
    steps = last.select("call_center", "last", "reached", "leads_tried", F.explode(F.sequence("first", "last")).alias("attempt"))
    answered = F.when(F.col("attempt") == F.col("last"), F.col("reached")).otherwise(F.lit(0)).cast("long")
    so_far = Window.partitionBy("call_center").orderBy("attempt")
    return steps.withColumn("leads_answered", answered).select(
        "call_center", "attempt", "leads_tried", "leads_answered",
        (1 - F.product(1 - F.col("leads_answered") / F.col("leads_tried")).over(so_far)).alias("reached_share"),
    )
