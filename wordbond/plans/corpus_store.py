"""A stored line table that grows by merging feed events into it, idempotently.

The table (Parquet, ``source, id, line``) holds corpus lines (``source =
corpus``, ``id = line_id``) and feed events (``source = feed``, ``id =
event_id``). Lines are stored unparsed, bad ones too. A merge appends only
the distinct events whose id the table does not hold yet, so running it again
with the same feed appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.session import checkpoint_dir

CORPUS = "corpus"
FEED = "feed"


def create_store(lines: DataFrame, path: str) -> None:
    """Start a store from corpus lines (``line_id, line``); refuses an existing folder."""
    lines.select(F.lit(CORPUS).alias("source"), F.col("line_id").alias("id"), "line").write.mode(
        "errorifexists"
    ).parquet(path)


def new_events(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct feed events whose id is not yet in the store.

    Events repeat with equal lines, so one row per ``event_id`` is kept; the
    anti-join is a shuffle join unless adaptive execution measures one side
    small enough to broadcast.
    """
    known = store.where(F.col("source") == FEED).select("id")
    events = feed.groupBy(F.col("event_id").alias("id")).agg(F.min("line").alias("line"))
    return events.join(known, "id", "left_anti").select(F.lit(FEED).alias("source"), "id", "line")


def merge_feed(spark: SparkSession, path: str, feed: DataFrame) -> int:
    """Append the new events of ``feed`` to the store at ``path``; return how many were added."""
    fresh = new_events(spark.read.parquet(path), feed)
    checkpoint_dir(spark)
    staged = fresh.checkpoint(eager=True)
    added = staged.count()
    if added:
        staged.write.mode("append").parquet(path)
    return added


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
