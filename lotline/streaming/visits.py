"""Visits of each user, kept current while events arrive in any order.

A visit is a longest run of one user's events with less than 30 minutes from
each to the next. Nothing is kept in the running query: each micro-batch reads
only those stored visits that its events may extend or join, so an ended visit
costs nothing until a late event reaches it.

Events of one user in the same half hour always belong together. So a batch is
first reduced to one span for each user and half hour; even a user with a
third of all events has at most 48 spans a day to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lotline.streaming.jobs import file_stream
from lotline.streaming.sinks import batch_path, read_latest_rows, start_foreach_batch, write_batch

GAP = "30 minutes"


def half_hour(ts: str) -> Column:
    return F.window(ts, GAP).getField("start")


def _reach(df: DataFrame, first: str, last: str) -> tuple[Column, Column]:
    """From a day before the earliest ``first`` to a day after the latest ``last``, as constants that file scans can use."""
    kind, day = df.schema[first].dataType, F.expr("INTERVAL 1 DAY")
    return tuple(F.lit(at).cast(kind) for at in df.agg((F.min(first) - day).cast("string"), (F.max(last) + day).cast("string")).first())


def joined_spans(spans: DataFrame) -> DataFrame:
    """The visits that ``spans`` (``user_id``, ``started_at``, ``ended_at``, ``stored``) form, if any part of them is new.

    ``parts`` holds the start and end of the stored visits that each contains.
    """
    in_order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") - until >= F.expr(f"INTERVAL {GAP}"), F.lit(True))
    number = F.sum(F.col("begins").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    part = F.when(F.col("stored"), F.struct("started_at", "ended_at"))
    return (spans.withColumn("begins", begins).withColumn("visit", number).groupBy("user_id", "visit")
            .agg(F.collect_list(part).alias("parts"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.every("stored").alias("unchanged"))
            .filter(~F.col("unchanged")).drop("visit", "unchanged"))


def add_events(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store a batch's events and write the visits that they change; a replayed batch replaces its own files.

    A stored visit that now starts earlier, or became part of another, is
    written again as dropped.
    """
    spark, events_dir, visits_dir = batch.sparkSession, f"{out_dir}/events", f"{out_dir}/visits"
    write_batch(batch.distinct(), events_dir, batch_id)
    new = spark.read.parquet(batch_path(events_dir, batch_id))
    spans = (new.groupBy("user_id", half_hour("ts").alias("slot"))
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at")).drop("slot").withColumn("stored", F.lit(False)))
    if batch_id:
        low, high = _reach(new, "ts", "ts")
        near = (F.col("batch_id") < batch_id) & (F.col("ended_at") > low) & (F.col("started_at") < high)
        stored = read_latest_rows(spark, visits_dir, ["user_id", "started_at"], where=near).filter(~F.col("dropped"))
        stored = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
        spans = spans.union(stored.select("user_id", "started_at", "ended_at", F.lit(True)))
    changed = joined_spans(spans).persist()
    try:
        low, high = _reach(changed, "started_at", "ended_at")
        events = spark.read.parquet(events_dir).filter((F.col("batch_id") <= batch_id) & (F.col("ts") > low) & (F.col("ts") < high))
        slots = (changed.withColumn("slot", half_hour("started_at"))
                 .select("user_id", "started_at", "ended_at", F.explode(F.sequence("slot", "ended_at", F.expr(f"INTERVAL {GAP}"))).alias("slot")))
        visits = (events.withColumn("slot", half_hour("ts")).join(slots, ["user_id", "slot"])
                  .groupBy("user_id", "started_at", "ended_at").agg(F.count_distinct("event_id").alias("events")))
        dropped = (changed.select("user_id", F.col("started_at").alias("now"), F.explode("parts").alias("part"))
                   .filter("part.started_at != now").select("user_id", "part.*", F.lit(0).cast("long").alias("events")))
        write_batch(visits.withColumn("dropped", F.lit(False)).union(dropped.withColumn("dropped", F.lit(True))), visits_dir, batch_id)
    finally:
        changed.unpersist()


def start_user_visits(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the visits table in ``out_dir`` current as files of events (``user_id``, ``ts``, ``event_id``) arrive.

    Events without a user or a time belong to no visit. Late and repeated
    events give what one pass over all events would give.
    """
    events = file_stream(spark, source_dir, schema, max_files_per_trigger).select("user_id", "ts", "event_id").dropna(subset=["user_id", "ts"])
    return start_foreach_batch(events, lambda batch, batch_id: add_events(batch, out_dir, batch_id), checkpoint, available_now=available_now)


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each visit: ``user_id``, ``started_at``, ``ended_at`` and its number of different ``events``."""
    return (read_latest_rows(spark, f"{out_dir}/visits", ["user_id", "started_at"]).filter(~F.col("dropped"))
            .select("user_id", "started_at", "ended_at", "events"))
