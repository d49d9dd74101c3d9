"""Parsing rules for raw 2-gram count lines and for free text.

A count line is ``ngram \\t year \\t match_count \\t ...``. Trailing empty
fields are ignored (as a line-oriented splitter that drops trailing empty
strings would), fields after the third are never read, and a line is a
well-formed record when the year is ASCII digits, the count is ASCII digits
with an optional minus that fits in 64 bits, and the n-gram (after removing
trailing spaces) is two non-empty words split by a single space.

Everything here is a JVM-side column expression, so parsing runs inside
whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line is rejected, in the order the checks run; the first failing
# check names the line's reason.
TOO_FEW_FIELDS = "too_few_fields"
BAD_YEAR = "bad_year"
BAD_COUNT = "bad_count"
NOT_BIGRAM = "not_bigram"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_YEAR, BAD_COUNT, NOT_BIGRAM)

# Token separators of the word count: space, tab, LF, CR and form feed.
# Vertical tab and no-break space are token characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(line: Column | str) -> Column:
    """Tab-separated fields with trailing empty fields removed."""
    c = _col(line)
    trimmed = F.when(c.endswith("\t"), F.regexp_replace(c, r"\t+\z", "")).otherwise(c)
    return F.split(trimmed, "\t", -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based), or NULL past the end."""
    return F.get(fields, i)


def year_of(year_text: Column) -> Column:
    """Year as INT when the text is ASCII digits that fit, else NULL."""
    return F.when(year_text.rlike(r"^[0-9]+\z"), year_text.try_cast("int"))


def count_of(count_text: Column) -> Column:
    """Count as BIGINT when the text is an optionally signed ASCII integer that fits, else NULL."""
    return F.when(count_text.rlike(r"^-?[0-9]+\z"), count_text.try_cast("bigint"))


def ngram_words(ngram_text: Column) -> Column:
    """The n-gram split on single spaces after trailing spaces are removed."""
    return F.split(F.rtrim(ngram_text), " ", -1)


def is_two_words(words: Column) -> Column:
    return (F.size(words) == 2) & (F.get(words, 0) != "") & (F.get(words, 1) != "")


def decade_of(year: Column) -> Column:
    """The decade of a non-negative year: 1999 -> 1990, 987 -> 980."""
    return year - F.pmod(year, F.lit(10))


def reject_reason(field_count: Column, year: Column, count: Column, words: Column) -> Column:
    """First failing check of a parsed line, or NULL for a well-formed record."""
    return (
        F.when(field_count < 4, F.lit(TOO_FEW_FIELDS))
        .when(year.isNull(), F.lit(BAD_YEAR))
        .when(count.isNull(), F.lit(BAD_COUNT))
        .when(~is_two_words(words), F.lit(NOT_BIGRAM))
    )


def tokens(text: Column | str) -> Column:
    """Tokens of a text in order, keeping case and punctuation."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
