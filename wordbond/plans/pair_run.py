"""The flagship plan: a corpus of count lines in, the best pairs of each decade out.

:class:`CollocationRun` builds every stage lazily from one line table, so a
query that needs several stages (counts, totals, scores) gets them from one
logical plan and Catalyst can share scans and exchanges between branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.stopwords import canonical_language
from wordbond.session import materialize
from wordbond.operators import counts as C
from wordbond.operators import ranking as R
from wordbond.operators import records as P
from wordbond.operators import scoring as M

DEFAULT_TOP = 100


class CollocationRun:
    """All stages of a collocation run over one table of raw count lines.

    ``lines`` has a string column ``line`` and, optionally, ``line_id``.
    Alternatively ``records`` gives typed records (``decade, w1, w2,
    match_count``), as :func:`wordbond.operators.records.typed_records`
    builds them from n-gram counts of another source.

    With ``materialize`` (the default), the bigram table and the word totals
    are written once to the shared checkpoint folder the first time a stage
    needs them: pairs, rankings and reports then read those tables instead of
    scanning and parsing the whole corpus again for each branch of the plan.
    """

    def __init__(
        self,
        lines: DataFrame | None = None,
        lang: str = "en",
        k: int = DEFAULT_TOP,
        method: str = "dunning",
        materialize: bool = True,
        rows_per_task: int = C.ROWS_PER_JOIN_TASK,
        records: DataFrame | None = None,
    ):
        if (lines is None) == (records is None):
            raise ValueError("give either raw lines or typed records")
        self.lines = lines
        self._records = records
        self.rows_per_task = rows_per_task
        self.materialize = materialize
        self.lang = canonical_language(lang)
        self.k = k
        self.method = method
        self._id_col = "line_id" if lines is not None and "line_id" in lines.columns else None

    @cached_property
    def records(self) -> DataFrame:
        if self._records is not None:
            return self._records
        return P.bigram_records(self.lines, id_col=self._id_col)

    @cached_property
    def bigrams(self) -> DataFrame:
        if self.materialize:
            return materialize(C.bigram_counts(self.records, with_records=True), "bigrams")
        return C.bigram_counts(self.records)

    def records_per_decade(self) -> DataFrame:
        """``decade, records, match_sum``; read from the saved bigram table when there is one."""
        if "records" in self.bigrams.columns:
            return self.bigrams.groupBy("decade").agg(
                F.sum("records").alias("records"), F.sum("c12").alias("match_sum")
            )
        return self.records.groupBy("decade").agg(
            F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("match_sum")
        )

    @cached_property
    def fanout(self) -> DataFrame:
        """Word totals with each word's bigram count; saved too, since four branches read it."""
        totals = C.word_fanout(self.bigrams, self.lang)
        return materialize(totals, "word-totals") if self.materialize else totals

    @cached_property
    def word_totals(self) -> DataFrame:
        if self.materialize:
            return self.fanout.select("decade", "word", "c")
        return C.word_totals(self.bigrams, self.lang)

    @cached_property
    def decade_totals(self) -> DataFrame:
        return C.decade_totals(self.word_totals)

    @cached_property
    def pairs(self) -> DataFrame:
        return C.pair_counts(
            self.bigrams, self.word_totals, self.decade_totals, self.lang,
            fanout=self.fanout, rows_per_task=self.rows_per_task,
        )

    def with_saved_pairs(self) -> CollocationRun:
        """This run with its pair table saved, for jobs that read pairs, scores or ranks more than once."""
        self.pairs = materialize(self.pairs, "pairs")
        return self

    @cached_property
    def rollup(self) -> DataFrame:
        return C.count_rollup(self.bigrams, self.lang)

    @cached_property
    def enriched(self) -> DataFrame:
        return C.enriched_from_rollup(self.rollup)

    def scores(self, method: str | None = None) -> DataFrame:
        return M.score_pairs(self.pairs, method or self.method)

    def top(self, method: str | None = None, k: int | None = None) -> DataFrame:
        return R.top_per_decade(self.scores(method), k or self.k)

    def stage_row_counts(self) -> DataFrame:
        """Rows leaving each step, like the counters a batch run reports."""

        def rows(name: str, df: DataFrame) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

        parts = [rows("lines", self.lines)] if self.lines is not None else []
        if "records" in self.bigrams.columns:
            # Read from the saved bigram table: no second parse of the corpus.
            recs = self.bigrams.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("row_count"))
            parts.append(recs.select(F.lit("records").alias("stage"), "row_count"))
        else:
            parts.append(rows("records", self.records))
        parts += [
            rows("bigrams", self.bigrams),
            rows("word_totals", self.word_totals),
            rows("decades", self.decade_totals),
            rows("pairs", self.pairs),
            rows("scores", self.scores()),
            rows("top", self.top()),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def top_pairs(lines: DataFrame, lang: str = "en", k: int = DEFAULT_TOP, method: str = "dunning") -> DataFrame:
    """``decade, ngram, score, rank``: the ``k`` strongest word pairs of each decade."""
    return CollocationRun(lines, lang, k, method).top()
