"""Parquet tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENGLISH_LINES = "eng_bigram_lines"
HEBREW_LINES = "heb_bigram_lines"
BOOK_LINES = "book_lines"
BIGRAM_FEED = "bigram_feed"
PAIR_JUDGMENTS = "pair_judgments"

LINE_TABLES = {"en": ENGLISH_LINES, "he": HEBREW_LINES}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def spread(df: DataFrame, max_splits: int = 64) -> DataFrame:
    """Spread a small scan that arrived in fewer splits than the cluster has cores.

    A small file stored as a single row group would otherwise be parsed by
    one task. Only scans of fewer than ``max_splits`` splits are spread (at
    most that many file splits of raw input are shuffled); a large corpus,
    read in many splits, is returned as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(parallelism, max_splits):
        return df.repartition(min(parallelism, max_splits))
    return df
