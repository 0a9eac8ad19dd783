"""Activity sessions of users over a stream of events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.session import work_dir
from starforge.sources.warehouse import TableStore
from starforge.streaming.sales import table_stream

EVENTS_SCHEMA = "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string"


def user_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions of each user: first and last event, distinct events and distinct purchases.

    A pause of ``pause_minutes`` or more starts a new session.  Events without
    a user or a time are left out.
    """
    # Spark joins events that are exactly one gap apart, so the gap is a microsecond shorter.
    gap = f"{pause_minutes * 60 * 1_000_000 - 1} microseconds"
    bought = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    return (events.where("user_id is not null and ts is not null")
            .groupBy("user_id", F.session_window("ts", gap))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.size(F.collect_set("event_id")).cast("bigint").alias("event_count"),
                 F.size(F.collect_set(bought)).cast("bigint").alias("purchases"))
            .drop("session_window"))


def user_sessions_stream(events: DataFrame, store: TableStore, checkpoint: str,
                         table=("gold", "user_sessions"), available_now: bool = True) -> StreamingQuery:
    """Keep a table of sessions up to date as events arrive.

    An event may come at any time and join two sessions, so no watermark ends
    a session.  Each micro-batch publishes the table as a new version;
    repeating one after a restart gives the same table.
    """
    writer = (user_sessions(events).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda sessions, _: store.write(sessions, *table)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all events of ``source_dir`` into a new table of sessions."""
    base = work_dir(spark, "stream-user-sessions")
    store = TableStore(spark, os.path.join(base, "warehouse"), keep_own_versions=2)
    events = table_stream(spark, source_dir, "events", EVENTS_SCHEMA)
    user_sessions_stream(events, store, os.path.join(base, "checkpoint")).awaitTermination()
    return store.table("gold", "user_sessions")


# Reference SQL (DuckDB dialect).
USER_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS earlier FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE earlier IS NULL OR ts >= earlier + INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""
