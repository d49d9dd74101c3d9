"""Stop lists: English (319 words) and Hebrew (150 entries).

The lists are kept as UTF-8 data files beside this module, one entry per line,
in their original order. Matching is exact and case-sensitive: ``The`` and
``the,`` are not stop words, a prefixed or pointed Hebrew form is a different
word from its bare form.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

_HERE = Path(__file__).resolve().parent

# Accepted language names and the list each one selects.
LANGUAGES = {"en": "en", "eng": "en", "he": "he", "heb": "he"}


def canonical_language(lang: str) -> str:
    try:
        return LANGUAGES[lang]
    except KeyError:
        raise ValueError(f"unknown language {lang!r}; use one of {sorted(LANGUAGES)}") from None


@lru_cache(maxsize=None)
def stop_words(lang: str) -> tuple[str, ...]:
    """The stop list of a language, in file order."""
    code = canonical_language(lang)
    text = (_HERE / f"stopwords_{code}.txt").read_text(encoding="utf-8")
    return tuple(line for line in text.split("\n") if line != "")


def is_stop_word(col: Column | str, lang: str) -> Column:
    """True when the word is on the list. Catalyst turns the list into a hash set (InSet)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(stop_words(lang)))


def is_content_word(col: Column | str, lang: str) -> Column:
    return ~is_stop_word(col, lang)
