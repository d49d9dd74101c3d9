"""Text and SequenceFile corpora, saved stages and tab-separated output.

Saved stages are UTF-8 lines of tab-separated fields with no header and no
quoting; a rolled-up (NULL) field is written as a single space. Text is read
with the line-oriented text source and split on tabs, never with the CSV
reader, so a double quote is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Field layout of each saved stage: name and type, in file order.
STAGE_LAYOUTS = {
    "counts": [("decade", "int"), ("word", "string"), ("ngram", "string"), ("total", "bigint")],
    "enriched": [("decade", "int"), ("ngram", "string"), ("word", "string"), ("c12", "bigint"), ("c", "bigint"), ("n", "bigint")],
    "scores": [("decade", "int"), ("ngram", "string"), ("score", "double")],
    "top": [("decade", "int"), ("ngram", "string"), ("score", "double")],
    "word_counts": [("word", "string"), ("total", "bigint")],
}

ROLLED_UP = " "


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: every line of every file under ``path``."""
    return spark.read.text(path)


def read_sequence_lines(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` of SequenceFiles holding (integer key, text line) records.

    The key may be an ``IntWritable`` or a ``LongWritable``; the file header says which.

    SequenceFiles have no DataFrame reader. The records become rows inside the JVM,
    without a Python process.
    """
    records = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    schema = StructType([StructField("key", LongType()), StructField("value", StringType())])
    rows = spark._jsparkSession.applySchemaToPythonRDD(records._to_java_object_rdd().rdd(), schema.json())
    return DataFrame(rows, spark)


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(ROLLED_UP))


def to_tsv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``value`` line per row: the columns as text joined by tabs, NULL as a space."""
    return df.select(F.concat_ws("\t", *[_as_text(F.col(c)) for c in columns]).alias("value"))


def write_tsv(
    df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite", compression: str = "none"
) -> None:
    """Write tab-separated lines. ``mode="errorifexists"`` refuses to replace earlier output."""
    to_tsv_lines(df, columns or df.columns).write.mode(mode).text(path, compression=compression)


def parse_tsv(lines: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of tab-separated lines; lines with too few fields are skipped.

    A field holding a single space is a rolled-up field and reads as NULL.
    The fields come out of a one-row ``explode`` per line: filters on them are
    not copied below it, where each would split the line again.
    """
    fields = lines.select(F.explode(F.array(F.split("value", "\t", -1))).alias("_f"))
    cols = []
    for i, (name, typ) in enumerate(layout):
        raw = F.nullif(F.get("_f", i), F.lit(ROLLED_UP))
        cols.append((raw if typ == "string" else raw.try_cast(typ)).alias(name))
    return fields.where(F.size("_f") >= len(layout)).select(*cols)


def read_tsv(spark: SparkSession, path: str, layout: list[tuple[str, str]]) -> DataFrame:
    # Only a line feed ends a saved row: a word may hold a carriage return.
    return parse_tsv(spark.read.text(path, lineSep="\n"), layout)


def read_stage(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """A saved stage (``counts``, ``enriched``, ``scores`` or ``top``) by its tab layout."""
    return read_tsv(spark, path, STAGE_LAYOUTS[stage])


def write_by_decade(sorted_df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows under one folder per decade, keeping the order they are sorted in.

    ``sorted_df`` must be range-partitioned and sorted with ``decade`` first
    (as :func:`wordbond.operators.ranking.add_positions` returns it). Each
    task then writes its contiguous slice, and file names carry the task number,
    so the files of a decade folder, read by that number, hold its rows in
    order. A decade may span several files but never several folders.
    """
    sorted_df.write.mode(mode).partitionBy("decade").parquet(path)


def read_by_decade(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by :func:`write_by_decade`, with the number of their file and their row in it.

    Files are told apart by task number, since names sort otherwise from the
    100,000th task on.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
