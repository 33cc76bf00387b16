"""Where visitors go next: steps from page to page within visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import pct

START, EXIT = "(start)", "(exit)"


def visit_steps(events: DataFrame, gap_minutes: int = 30, slice_minutes: int = 10) -> DataFrame:
    """Every step of ``stg_events``: ``from_page``, ``to_page`` and whole ``seconds`` between them.

    More than ``gap_minutes`` without an event end a session's visit.  A visit
    begins with a step from '(start)' and ends with one to '(exit)'; these take no
    time.  Events without a session are left out.

    A session is cut into slices of time, each ordered in a task of its own, and
    the last event of a slice then leads to the first of the next one.  So a
    session that never ends, such as a crawler's, does not end up in one task.
    """
    event = F.struct("event_ts", "event_id", "event_type")
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_ts"))
    visited = (events.where(F.col("session_id").isNotNull())
               .select("session_id", F.floor(minute / slice_minutes).alias("slice"), event.alias("at")))
    inside = Window.partitionBy("session_id", "slice").orderBy("at.event_ts", "at.event_id")
    within = visited.withColumn("next", F.lead("at").over(inside)).where(F.col("next").isNotNull()).select("at", "next")

    along = Window.partitionBy("session_id").orderBy("slice")
    slices = (visited.groupBy("session_id", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .withColumn("next", F.lead("first").over(along)).withColumn("opens", F.row_number().over(along) == 1))
    nothing = F.lit(None).cast(visited.schema["at"].dataType)
    ends = F.when(F.col("opens"), F.array(F.struct(nothing.alias("at"), F.col("first").alias("next")),
                                          F.struct(F.col("last").alias("at"), "next"))).otherwise(
        F.array(F.struct(F.col("last").alias("at"), "next")))
    links = within.unionByName(slices.select(F.inline(ends)))

    def step(start: Column, end: Column, seconds: Column) -> Column:
        return F.struct(start.alias("from_page"), end.alias("to_page"), seconds.cast("bigint").alias("seconds"))

    here, there, never = F.col("at.event_type"), F.col("next.event_type"), F.lit(None)
    paused = F.col("next.event_ts") > F.col("at.event_ts") + F.make_dt_interval(mins=F.lit(gap_minutes))
    steps = (F.when(F.col("at").isNull(), F.array(step(F.lit(START), there, never)))
             .when(F.col("next").isNull(), F.array(step(here, F.lit(EXIT), never)))
             .when(paused, F.array(step(here, F.lit(EXIT), never), step(F.lit(START), there, never)))
             .otherwise(F.array(step(here, there, F.timestamp_diff("SECOND", F.col("at.event_ts"), F.col("next.event_ts"))))))
    return links.select(F.inline(steps))


def page_flow(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Steps from each kind of page to the next, their share of the page's steps and their median time.

    A step lasts ``gap_minutes`` at most, so equal times are counted first and
    only their counts are put in order.
    """
    pair = Window.partitionBy("from_page", "to_page")
    counted = (visit_steps(events, gap_minutes).groupBy("from_page", "to_page", "seconds").agg(F.count(F.lit(1)).alias("_times"))
               .withColumn("_steps", F.sum("_times").over(pair))
               .withColumn("_upto", F.sum("_times").over(pair.orderBy("seconds"))))
    median = F.min(F.when(2 * F.col("_upto") >= F.col("_steps"), F.col("seconds")))
    flows = counted.groupBy("from_page", "to_page").agg(F.max("_steps").alias("steps"), median.alias("median_seconds"))
    share = pct(F.col("steps"), F.sum("steps").over(Window.partitionBy("from_page")), 1)
    return flows.select("from_page", "to_page", "steps", share.alias("pct_of_from_page"), "median_seconds")
