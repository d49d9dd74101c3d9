"""From raw count lines to typed records, and the lines that fail to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions import lines as L


def _parsed(lines: DataFrame, line_col: str, id_col: str | None) -> DataFrame:
    """Lines with their fields, typed year and count, n-gram words and reject reason.

    The parsed values come out of a one-row ``inline`` per line. Filters on
    them cannot be pushed below a generator, so the optimizer does not copy
    the split-and-cast expressions into every predicate: each line is split
    once.
    """
    keep = [F.col(line_col).alias("line")]
    if id_col is not None:
        keep.insert(0, F.col(id_col).alias("line_id"))
    fields = lines.select(*keep, L.line_fields(line_col).alias("_f"))
    typed = fields.select(
        *[c for c in ("line_id", "line") if c in fields.columns],
        F.size("_f").alias("_nf"),
        L.field(F.col("_f"), 0).alias("_ngram"),
        L.year_of(L.field(F.col("_f"), 1)).alias("year"),
        L.count_of(L.field(F.col("_f"), 2)).alias("match_count"),
        L.ngram_words(L.field(F.col("_f"), 0)).alias("_w"),
    )
    cols = [c for c in typed.columns]
    row = F.struct(*[F.col(c) for c in cols if c not in ("line_id", "line")],
                   L.reject_reason(F.col("_nf"), F.col("year"), F.col("match_count"), F.col("_w")).alias("reason"))
    return typed.select(*[c for c in ("line_id", "line") if c in cols], F.inline(F.array(row)))


def _strict(p: DataFrame) -> DataFrame:
    """Fail the job on a line with enough fields whose year or count is not a number."""
    bad = (F.col("_nf") >= 4) & (F.col("year").isNull() | F.col("match_count").isNull())
    failure = F.raise_error(F.concat(F.lit("unparsable year or count in line: "), F.col("line")))
    return p.withColumn("_check", F.when(bad, failure)).where(F.col("_check").isNull()).drop("_check")


def parse_records(
    lines: DataFrame, line_col: str = "line", id_col: str | None = "line_id", strict: bool = False
) -> DataFrame:
    """Lines with at least four fields, a numeric year and count; n-grams of any shape.

    Returns ``line_id, ngram, year, match_count`` (``line_id`` only when
    ``id_col`` is given). Lines with fewer than four fields are skipped; with
    ``strict``, a line with enough fields but a year or count that is not a
    number fails the job instead of being skipped.
    """
    p = _parsed(lines, line_col, id_col)
    if strict:
        p = _strict(p)
    ok = (F.col("_nf") >= 4) & F.col("year").isNotNull() & F.col("match_count").isNotNull()
    out = [F.col("_ngram").alias("ngram"), "year", "match_count"]
    if id_col is not None:
        out.insert(0, "line_id")
    return p.where(ok).select(*out)


def bigram_records(
    lines: DataFrame, line_col: str = "line", id_col: str | None = "line_id", strict: bool = False
) -> DataFrame:
    """Well-formed two-word records with their decade.

    Returns ``line_id, decade, year, w1, w2, ngram, match_count``; ``ngram`` is
    rebuilt from the two words, so a trailing space in the input is gone.
    With ``strict``, a non-numeric year or count fails the job (see
    :func:`parse_records`).
    """
    p = _parsed(lines, line_col, id_col)
    if strict:
        p = _strict(p)
    p = p.where(F.col("reason").isNull())
    w1 = F.get(F.col("_w"), 0)
    w2 = F.get(F.col("_w"), 1)
    out = [
        L.decade_of(F.col("year")).alias("decade"),
        "year",
        w1.alias("w1"),
        w2.alias("w2"),
        F.concat_ws(" ", w1, w2).alias("ngram"),
        "match_count",
    ]
    if id_col is not None:
        out.insert(0, "line_id")
    return p.select(*out)


def rejected_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Every line the record parser rejects, unchanged, with the first check it fails.

    Together with :func:`bigram_records` this covers every input line exactly once.
    """
    p = _parsed(lines, line_col, id_col)
    return p.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def repeated_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Line values found on two or more rows, compared byte for byte.

    A sign of input loaded twice. The aggregate is partial (map-side), so even
    a line repeated on a third of all rows costs one counter per task.
    """
    return (
        lines.groupBy(F.col(line_col).alias("line"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def typed_records(counts: DataFrame) -> DataFrame:
    """Records of ``ngram, year, match_count`` rows whose n-gram is two words.

    The same n-gram rule as for count lines: trailing spaces removed, then
    exactly two non-empty words split by a single space. Returns
    ``decade, year, w1, w2, ngram, match_count``.
    """
    words = L.ngram_words(F.col("ngram"))
    parsed = counts.select("year", "match_count", F.inline(F.array(F.struct(words.alias("_w")))))
    kept = parsed.where(F.col("year").isNotNull() & F.col("match_count").isNotNull() & L.is_two_words(F.col("_w")))
    w1, w2 = F.get(F.col("_w"), 0), F.get(F.col("_w"), 1)
    return kept.select(
        L.decade_of(F.col("year")).alias("decade"), "year", w1.alias("w1"), w2.alias("w2"),
        F.concat_ws(" ", w1, w2).alias("ngram"), F.col("match_count").cast("bigint").alias("match_count"),
    )
