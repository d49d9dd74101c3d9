"""Streaming jobs over the landing feed of 2-gram count lines and over book text.

The feed is delivered at least once: an event may land again, with the same
``event_id``, ``sent_at`` and ``line``, at any later time. Every job reads the
landing folder as a stream, file by file in arrival order, and keeps an event
table: each micro-batch adds one row for each event in it, under the batch's
number and the day the event was sent. All deliveries of an event carry the same
``sent_at``, so a batch finds out which of its events are new by reading only the
days that it holds. Nothing expires, so an event counts once however late it or its
redeliveries land, and the memory of a running query does not grow.

What a batch writes replaces what an earlier attempt at the same batch left, and
reads only batches before it. So a replay after a failure changes nothing.

The running word count keeps its totals as an updatable table instead: each batch
writes the rows it changed, and the current table is the latest row for each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordbond.operators import counts as C
from wordbond.operators import records as P
from wordbond.operators import text as T
from wordbond.sources.tables import folder_exists

FEED_SCHEMA = "event_id bigint, sent_at timestamp, arrived_at timestamp, line string"
BOOK_SCHEMA = "line_id bigint, book_id bigint, line_no int, pub_year int, value string"
EVENT_SCHEMA = (
    "event_id bigint, sent_at timestamp, line string, first_arrived_at timestamp, deliveries bigint, batch bigint, day date"
)
COUNT_SCHEMA = "decade int, w1 string, w2 string, ngram string, c12 bigint, batch bigint"
ACTIVITY_SCHEMA = "slot bigint, first timestamp, last timestamp, events bigint, batch bigint"
REJECTED_SCHEMA = "event_id bigint, line string, reason string, batch bigint"


def read_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """The Parquet files of a landing folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _changes_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/changes"


def _checkpoint(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_checkpoint"


def _write_changes(out_dir: str):
    changes = _changes_dir(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    return write


def start_updates(
    df: DataFrame, out_dir: str, name: str, checkpoint: str | None = None, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query whose changed rows go to ``out_dir/changes``."""
    w = (
        df.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint or _checkpoint(out_dir))
        .foreachBatch(_write_changes(out_dir))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "0 seconds")
    return w.start()


def read_updates(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The current result table: for each key, its row from the latest batch.

    One aggregate per key, combined partially on each task. When no batch has
    changed anything yet, the table is empty (with ``schema``, if given).
    """
    if schema is not None and not folder_exists(spark, _changes_dir(out_dir)):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(_changes_dir(out_dir))
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches saved under ``path``; none yet gives an empty table."""
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def batch_events(batch: DataFrame) -> DataFrame:
    """One row for each event of a batch, with its first arrival and number of deliveries there."""
    return batch.groupBy("event_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("line").alias("line"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def start_events(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    on_new: Callable[[DataFrame, int], None] | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start adding the feed to the event table ``out_dir/events``.

    ``on_new`` gets the events of each batch that no earlier batch held, as
    ``line_id`` (the event's id), ``line`` and ``sent_at``, and the batch's number. With
    ``available_now`` the query ends when all that has landed is processed.
    """
    path = f"{out_dir.rstrip('/')}/events"

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / F.lit(86400)).cast("int"))
        own = f"{path}/batch={number}"
        batch_events(batch).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(own)
        if on_new is None:
            return
        saved = _read_batches(session, path, EVENT_SCHEMA)
        events = saved.where(F.col("batch") == number)
        days = [r["day"] for r in events.select("day").distinct().collect()]
        earlier = saved.where((F.col("batch") < number) & F.col("day").isin(days)).select("event_id")
        new = events.join(earlier, "event_id", "left_anti")
        on_new(new.select(F.col("event_id").alias("line_id"), "line", "sent_at"), number)

    writer = (
        read_stream(spark, landing_dir, FEED_SCHEMA)
        .writeStream.option("checkpointLocation", checkpoint or _checkpoint(out_dir))
        .foreachBatch(add)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")).start()


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """``event_id, sent_at, first_arrived_at, line, deliveries`` of every event so far."""
    saved = _read_batches(spark, f"{out_dir.rstrip('/')}/events", EVENT_SCHEMA)
    return saved.groupBy("event_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.min("line").alias("line"),
        F.sum("deliveries").alias("deliveries"),
    )


def run_event_table(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Stream what has landed into the event table and return it."""
    start_events(spark, landing_dir, out_dir).awaitTermination()
    return read_events(spark, out_dir)


def run_bigram_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the running decade counts of the feed's 2-grams, each event counted once.

    Each batch saves the counts that its new events add; the table is their sum.
    """

    def count(new: DataFrame, number: int) -> None:
        counts = C.bigram_counts(P.bigram_records(new))
        counts.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/counts/batch={number}")

    return start_events(spark, landing_dir, out_dir, count, checkpoint, available_now)


def read_bigram_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``decade, ngram, w1, w2, c12`` so far."""
    saved = _read_batches(spark, f"{out_dir.rstrip('/')}/counts", COUNT_SCHEMA)
    return saved.groupBy("decade", "ngram", "w1", "w2").agg(F.sum("c12").alias("c12"))


def run_quarantine(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Stream events whose line fails to parse into ``out_dir/quarantine``, each once; return the table."""
    path = f"{out_dir.rstrip('/')}/quarantine"

    def reject(new: DataFrame, number: int) -> None:
        rejected = P.rejected_lines(new).select(F.col("line_id").alias("event_id"), "line", "reason")
        rejected.write.mode("overwrite").parquet(f"{path}/batch={number}")

    start_events(spark, landing_dir, out_dir, reject).awaitTermination()
    return _read_batches(spark, path, REJECTED_SCHEMA).drop("batch")


def activity(events: DataFrame, silence_seconds: int) -> DataFrame:
    """``slot, first, last, events``: the first and last event sent in each slot of ``silence_seconds``, and their number.

    Between two events of one slot there is never a longer silence, so these rows are
    all that a search for silences needs. Events without ``sent_at`` are left out.
    """
    slot = F.floor(F.unix_micros("sent_at") / F.lit(silence_seconds * 1_000_000)).cast("long").alias("slot")
    return events.where(F.col("sent_at").isNotNull()).groupBy(slot).agg(
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.count(F.lit(1)).alias("events")
    )


def outages(slots: DataFrame, silence_seconds: int) -> DataFrame:
    """``outage_start, outage_end, seconds, events_before``: the silences of more than ``silence_seconds``.

    ``slots`` may hold several rows of :func:`activity` for one slot, from different
    batches. They are put in order in one task: a year has 53 thousand slots of ten
    minutes, however many events it has.
    """
    merged = slots.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
    in_order = Window.orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    after = merged.withColumn("silence", silence).withColumn("long", F.coalesce(F.col("silence") > silence_seconds * 1_000_000, F.lit(False)))
    periods = after.withColumn("period", F.count(F.when(F.col("long"), 1)).over(in_order))
    active = periods.groupBy("period").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events_before"))
    ended = active.withColumn("outage_end", F.lead("first").over(Window.orderBy("period"))).where(F.col("outage_end").isNotNull())
    seconds = (F.unix_micros("outage_end") - F.unix_micros("last")) / F.lit(1_000_000.0)
    return ended.select(F.col("last").alias("outage_start"), "outage_end", seconds.alias("seconds"), "events_before")


def run_outages(spark: SparkSession, landing_dir: str, out_dir: str, silence_seconds: int = 600) -> DataFrame:
    """Stream what has landed and return the outages of the feed's source.

    Each batch saves the activity that its new events add, so a late event counts
    at the time it was sent and shortens, splits or removes a silence found before.
    """
    path = f"{out_dir.rstrip('/')}/activity"

    def note(new: DataFrame, number: int) -> None:
        activity(new, silence_seconds).write.mode("overwrite").parquet(f"{path}/batch={number}")

    start_events(spark, landing_dir, out_dir, note).awaitTermination()
    return outages(_read_batches(spark, path, ACTIVITY_SCHEMA), silence_seconds)


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running ``word, total`` over arriving text lines."""
    return T.word_count(lines)


def hourly_events(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per one-hour window of ``sent_at``: events, deliveries and events that landed late."""
    lag = F.unix_micros("first_arrived_at") - F.unix_micros("sent_at")
    return (
        events.groupBy(F.window("sent_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("deliveries").alias("deliveries"),
            F.count(F.when(lag > late_after_seconds * 1_000_000, 1)).alias("late_events"),
        )
    )


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``sent_at``: events and the median and 99th percentile of delivery lag (s)."""
    lag = (F.unix_micros("first_arrived_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    # The UTC day, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / F.lit(86400)).cast("int"))
    return (
        events.groupBy(utc_day.alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("day", "events", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p99"))
    )


def run_word_count(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Stream book lines to completion and return the running word totals."""
    stream = word_count_stream(read_stream(spark, landing_dir, BOOK_SCHEMA))
    start_updates(stream, out_dir, "book_word_count").awaitTermination()
    return read_updates(spark, out_dir, ["word"], stream.schema)
