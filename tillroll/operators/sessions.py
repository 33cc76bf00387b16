"""Sessions rebuilt from event times with an inactivity gap.

Each signed-in visitor's events are ordered by (time, event id); a new session
starts whenever the gap since the visitor's previous event exceeds the limit.
One visitor can produce a large share of all events, so events are put in order
day by day: the event before a day's first one is the last of the visitor's day
before, and session numbers add the sessions that began on earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.operators.staging import as_of_filter
from tillroll.session import materialize

SESSION_COLUMNS = ["user_id", "session_number", "session_start", "session_end", "event_count",
                   "supplied_session_ids", "converted"]


def number_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``session_number`` to events with ``user_id``, ``created_at`` and ``id``."""
    daily = events.withColumn("_day", F.to_date("created_at"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("created_at", "id")
    days = Window.partitionBy("user_id").orderBy("_day")
    edges = (daily.groupBy("user_id", "_day").agg(F.max("created_at").alias("_last"))
             .select(F.col("user_id").alias("_u"), F.col("_day").alias("_d"), F.lag("_last").over(days).alias("_edge")))
    previous = F.coalesce(F.lag("created_at").over(in_day), F.col("_edge"))
    apart = F.timestamp_diff("MICROSECOND", previous, F.col("created_at")) > gap_minutes * 60_000_000
    started = (daily.join(edges, F.col("user_id").eqNullSafe(F.col("_u")) & F.col("_day").eqNullSafe(F.col("_d"))).drop("_u", "_d")
               .withColumn("_start", F.coalesce(apart, F.lit(True)).cast("int"))
               .withColumn("_local", F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0))))
    before = (started.groupBy("user_id", "_day").agg(F.sum("_start").alias("_starts"))
              .select(F.col("user_id").alias("_u"), F.col("_day").alias("_d"), F.coalesce(
                  F.sum("_starts").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    return (started.join(before, F.col("user_id").eqNullSafe(F.col("_u")) & F.col("_day").eqNullSafe(F.col("_d")))
            .withColumn("session_number", (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_u", "_d", "_day", "_edge", "_start", "_local", "_before"))


def sessionize_inactivity(web_events: DataFrame, cfg: AsOf = DEFAULT_AS_OF, gap_minutes: int = 30) -> DataFrame:
    """Signed-in visitors' sessions from a 30-minute inactivity gap, against the supplied ids.

    The events are read and de-duplicated once, as putting them in order takes several passes.
    """
    events = materialize(as_of_filter(web_events, "created_at", cfg).where(F.col("user_id").isNotNull())
                         .select("id", "user_id", "created_at", "session_id", "event_type").dropDuplicates(["id"]))
    numbered = number_sessions(events, gap_minutes)
    per_supplied = numbered.groupBy("user_id", "session_number", "session_id").agg(
        F.min("created_at").alias("_s"), F.max("created_at").alias("_e"), F.count(F.lit(1)).alias("_n"),
        F.bool_or(F.col("event_type") == "purchase").alias("_p"))
    return per_supplied.groupBy("user_id", "session_number").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"),
        F.sum("_n").cast("bigint").alias("event_count"),
        F.count("session_id").cast("bigint").alias("supplied_session_ids"),
        F.coalesce(F.bool_or("_p"), F.lit(False)).alias("converted"),
    )
