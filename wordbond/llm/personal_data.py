"""Find personal data in texts with candidate rules and boosted trees, in DataFrame functions only.

Four formats are certain: e-mail addresses, dotted IP addresses, card numbers
that pass the Luhn check, and international phone numbers. Beside them, looser
rules propose candidates of the same kinds: national phone numbers, addresses
with a spelled-out "at", dotted card numbers and the like. Boosted trees score a
candidate by its shape (digits, separators, groups, check digit) and by what stands
around it. They are trained on labelled samples of personal data and of ordinary
numbers and words that look like it, so what they add doesn't depend on the certain
formats or on the other documents. All features are small whole numbers, so the samples
are counted by feature values. For each kind the threshold is the lowest score at which
the counted precision is high enough. A fitted model is a column expression.

A null text counts as empty. Repeated rows give repeated results. Positions are
code points from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.llm.columns import let, running

KINDS = ("email", "ip", "card", "phone")

# A run of characters is entered only at its start or where the last match ended:
# the same matches, without trying a long run once for each of its characters.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_AT = r"[(\[{](?i:at)[)\]}]"
_DOT = r"(?:\.|\x20?[(\[{](?i:dot)[)\]}]\x20?)"
CANDIDATES = {
    "email": rf"(?:\G|(?<![\p{{L}}\p{{N}}._%+-]))[\p{{L}}\p{{N}}._%+-]++(?:@|\x20?{_AT}\x20?)[\p{{L}}\p{{N}}-]++(?:{_DOT}[\p{{L}}\p{{N}}-]++)*+",
    "ip": r"(?:\G|(?<![0-9.]))[0-9]++(?:(?:\.|\[\.\]|\(\.\))[0-9]++){3,}+",
    "card": r"[0-9](?:[\x20./_-]?[0-9]){11,}+",
    "phone": r"[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){8,}+",
}
PRECISION = 0.98

# No match of any rule is without one of these, and most texts are.
_SIGNS = rf"[0-9@]|{_AT}"


def _places(value: Column, before: Column, after: Column, end: Column) -> Column:
    start = (end - F.length(value)).cast("int")
    return F.struct(start.alias("start"), end.cast("int").alias("end"), value.alias("value"), before.alias("before"), after.alias("after"))


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value, before, after`` of each match of ``pattern``.

    Places come from the lengths of the matches and of the text between them, so that no
    match looks for its place in the text. ``before`` holds up to 12 characters since the start
    of the match before, ``after`` the next character.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")

    def placed(x: Column) -> Column:
        values, gaps = x["values"], x["gaps"]
        lengths = F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v))
        earlier = lambda i: F.concat(F.when(i > 0, F.right(F.get(values, i - 1), F.lit(12))).otherwise(""), F.get(gaps, i))
        later = lambda i: F.concat(F.left(F.get(gaps, i + 1), F.lit(1)), F.coalesce(F.left(F.get(values, i + 1), F.lit(1)), F.lit("")))
        place = lambda v, i, ends: _places(v, F.right(earlier(i), F.lit(12)), F.left(later(i), F.lit(1)), F.get(ends, i))
        return let(running(lengths, lambda a, b: a + b), lambda ends: F.transform(values, lambda v, i: place(v, i, ends)))

    both = F.struct(found.alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), let(both, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit fits: from the right, every second digit is doubled and its digits are added."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    add = lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v)
    return F.aggregate(F.transform(values, add), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$")


def certain_spans(text: Column) -> dict[str, Column]:
    """For each kind the spans of the certain formats, leftmost first and without overlap."""
    digit_count = lambda s: F.length(_digits(s["value"]))
    card = F.filter(matches(text, _CARD), lambda s: digit_count(s).between(12, 19))
    return {
        "email": matches(text, _EMAIL),
        "ip": F.filter(matches(text, _IP), lambda s: _is_ip(s["value"])),
        "card": F.filter(card, lambda s: passes_luhn(_digits(s["value"]))),
        "phone": F.filter(matches(text, _PHONE), lambda s: digit_count(s).between(9, 15)),
    }


FEATURES = ("kind", "digits", "groups", "separators", "brackets", "before", "after", "letters", "first", "last", "lead", "valid", "date", "cue")
_DATE = r"(?<![0-9])(?:(?:1[89]|20)[0-9]{2}([./-]?)[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:1[89]|20)[0-9]{2})(?![0-9])"
_CUE = r"(?i)(?:phone|tel|fon|call|dial|fax|mobile?|cell|m[oó]vil)[^0-9]{0,4}$"


def _character_class(c: Column) -> Column:
    """0 nothing or white space, 1 punctuation, 2 digit, 3 letter or anything else."""
    return F.when(c.rlike(r"^\s*$"), 0).when(c.rlike(r"^[.,;:!?'\"()]"), 1).when(c.rlike("^[0-9]"), 2).otherwise(3)


def _features(kind: int, span: Column) -> Column:
    """Small whole numbers that describe a candidate and its surroundings."""
    value, limited = span["value"], lambda n, most: F.least(n, F.lit(most))
    group = lambda pattern: limited(F.length(F.regexp_extract(value, pattern, 1)), 9)
    valid = {"card": passes_luhn(_digits(value)), "ip": _is_ip(F.regexp_replace(value, r"[\[\]()]", ""))}.get(KINDS[kind], F.lit(False))
    values = {
        "kind": F.lit(kind),
        "digits": limited(F.length(_digits(value)), 20),
        "groups": limited(F.length(F.regexp_replace(value, r"[0-9]++|[^\x20./_-]", "")), 5),
        "separators": reduce(lambda a, b: a + b, (F.when(value.contains(c), 2**i).otherwise(0) for i, c in enumerate(" -./"))),
        "brackets": F.when(value.contains("("), 1).otherwise(0),
        "before": _character_class(F.right(span["before"], F.lit(1))),
        "after": _character_class(span["after"]),
        "letters": F.when(value.rlike(rf"{_DOT}\p{{L}}{{2,}}$"), 2).when(value.rlike(r"\p{L}"), 1).otherwise(0),
        "first": group("^[^0-9]*([0-9]+)"),
        "last": group("([0-9]+)$"),
        "lead": F.when(value.rlike("^[+(]"), 2).when(value.startswith("0"), 1).otherwise(0),
        "valid": F.when(valid, 1).otherwise(0),
        "date": F.when(value.rlike(_DATE), 1).otherwise(0),
        "cue": F.when(span["before"].rlike(_CUE), 1).otherwise(0),
    }
    return F.struct(*[values[name].cast("int").alias(name) for name in FEATURES])


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that none of ``others`` overlaps. ``spans`` lie in order and apart from each other.

    Both are sorted together, a span by its end and another by its start. A span is
    overlapped if the furthest end among the others before it lies behind its start.
    """

    def free(x: Column) -> Column:
        entry = lambda at, other, end: F.struct(at.alias("at"), F.lit(other).alias("other"), end.alias("end"))
        own = F.transform(x["spans"], lambda s: entry(s["end"], False, F.lit(0)))
        entries = F.array_sort(F.concat(own, F.transform(x["others"], lambda o: entry(o["start"], True, o["end"]))))
        return let(entries, lambda e: let(reaches(e), lambda r: F.filter(x["spans"], lambda s, i: F.get(r, i) <= s["start"])))

    def reaches(entries: Column) -> Column:
        furthest = running(F.transform(entries, lambda e: e["end"]), F.greatest)
        return F.filter(furthest, lambda _, i: ~F.get(entries, i)["other"])

    both = F.struct(spans.alias("spans"), others.alias("others"))
    return F.when(F.size(others) > 0, let(both, free)).otherwise(spans)


@dataclass(frozen=True)
class Tree:
    """Leaf values, or a test of one feature with what follows if it is at most ``cut`` or above."""

    value: float = 0.0
    feature: int | None = None
    cut: int = 0
    low: Tree | None = None
    high: Tree | None = None

    def column(self, features: Column) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        test = features[FEATURES[self.feature]] <= self.cut
        return F.when(test, self.low.column(features)).otherwise(self.high.column(features))

    def values(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.cut, self.low.values(x), self.high.values(x))


def _grow(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int) -> Tree:
    """One regression tree by second-order gain; a row of ``x`` stands for all candidates with its features."""
    score = lambda g, h: g * g / (h + 1.0)
    best, total = (1e-6, 0, 0), score(gradient.sum(), curvature.sum())
    for feature in range(x.shape[1]) if depth else ():
        for cut in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= cut
            gain = score(gradient[low].sum(), curvature[low].sum()) + score(gradient[~low].sum(), curvature[~low].sum()) - total
            best = max(best, (gain, feature, int(cut)))
    if best[0] <= 1e-6:
        return Tree(value=float(0.3 * gradient.sum() / (curvature.sum() + 1.0)))
    low = x[:, best[1]] <= best[2]
    branches = [_grow(x[part], gradient[part], curvature[part], depth - 1) for part in (low, ~low)]
    return Tree(0.0, best[1], best[2], *branches)


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees, and for each kind the score from which on a candidate is reported."""

    trees: list[Tree] = field(default_factory=list)
    thresholds: tuple[float, ...] = (float("inf"),) * len(KINDS)

    def score(self, features: Column) -> Column:
        return reduce(lambda a, b: a + b, (t.column(features) for t in self.trees), F.lit(0.0))


def boosted_trees(x: np.ndarray, right: np.ndarray, wrong: np.ndarray, rounds: int = 25, depth: int = 3) -> PersonalDataModel:
    """Gradient boosting of log loss over feature rows with their numbers of right and wrong candidates."""
    total, trees = np.zeros(len(x)), []
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, right - (right + wrong) * p, (right + wrong) * p * (1 - p), depth))
        total += trees[-1].values(x)
    thresholds = []
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[:, 0] == kind) if len(x) else np.array([], int)
        falling = own[np.argsort(-total[own], kind="stable")]
        precise = np.cumsum(right[falling]) >= PRECISION * np.cumsum((right + wrong)[falling])
        last = np.append(total[falling][1:] < total[falling][:-1], True)[: len(falling)]  # equal scores stand or fall together
        good = np.flatnonzero(precise & last)
        thresholds.append(float(total[falling[good[-1]]]) - 1e-9 if len(good) else float("inf"))
    return PersonalDataModel(trees, tuple(thresholds))


# Invented values; "#" stands for any digit, and "*" for the digit that makes a card number valid.
_SAMPLES = {
    "email": (
        "name (at) example.com", "first.last(at)example.org", "info [at] mail.example.net", "a_b{AT}example.de", "jana@bücher.de",
        "name (at) example (dot) com", "office[at]example[dot]co[dot]uk", "user##(AT)mail#.example.com", "x.y@example(dot)org",
    ),
    "ip": ("1#[.]2#[.]1##[.]#", "1##[.]1##[.]#[.]1#", "10(.)#(.)#(.)1##", "1##[.]#.#.##"),
    "card": ("4###.####.####.###*", "5###/####/####/###*", "4###_####_####_###*", "37##.######.####*", "6###.####-####.###*"),
    "phone": (
        "(###) ###-####", "(###)###-####", "(###) ### ####", "(###) ###.####", "###-###-####", "###.###.####", "### ###-####", "### ### ####",
        "1-###-###-####", "1 (###) ###-####", "(0##) ########", "(0##) #### ####", "0## #### ####", "0#### ######", "0### #######", "0###/#######",
        "0##-#######", "0## ### ## ##", "0# ## ## ## ##", "0#.##.##.##.##", "0#-##-##-##-##", "0### ### ####", "0###-###-###", "00## ### #######",
        "tel. ##########", "phone: ### ### ###", "call ##########", "Tel: 0##########", "mobile ### ## ## ##", "fax ###-######",
    ),
    "": (
        "name@host", "lunch (at) noon", "root@server#", "price (at) 10.30", "ab@cd-##", "open [at] 9", "4 @home", "all (at) once",
        "3##.4##.5##.6##", "2##.9##.1.1", "7##[.]8##[.]1[.]2", "999.#.#.#",
        "################", "#### #### #### ####", "####.####.####.####", "####_####_####_####", "############", "####################", "##/##/####/####/##",
        "#########", "##########", "###########", "#############", "##############", "0############", "#.##########", "0.##########", "##.#########",
        "20##-01-1# 12:30", "20##-0#-2# 0#:##", "0#.0#.20## 1#:##", "1#/0#/20## 0#", "20##01## ######", "19##-12-31 ####", "1#.12.19## - 2#.12.19##",
        "19## 19## 20##", "19##-19## 20##", "19##/20## 20##/20##", "#### #### ####", "## ## ## ## ##", "# # # # # # # # # #", "1, 2 3 4 5 6 7 8 9 10 11",
        "### ### ###", "# ### ### ###", "###.###.###", "#.###.###.###", "## ### ### ###", "978-#-##-######-#", "978-#-####-####-#", "###-##-#### ##",
        "####-####-####", "#####-#####", "##### #####", "####.#### ##.##", "#.#.#.#.#.#.#.#.#", "##.##.##.##.##.##.##",
        "no. AB###-###-####", "ref X0###-#######", "item_###-###-####", "id=##########", "$###.###.####",
    ),
}
_AROUND = (("", ""), ("the ", " and"), ("here ", ". Then"), ("or: ", ", or"), ('"', '"'), ("it, ", "%%"))


def labelled_samples() -> list[tuple[str, str]]:
    """``kind, text`` of texts with one piece of personal data, or with none for an empty kind."""
    rng, samples = np.random.default_rng(5), []
    for kind, forms in _SAMPLES.items():
        for form, (before, after), _ in product(forms, _AROUND, range(4)):
            value = form.replace("#", str(rng.integers(1, 10)), 1)  # a leading zero means a phone number
            value = "".join(str(rng.integers(10)) if c == "#" else c for c in value)
            if "*" in value:
                doubled = [int(c) for c in reversed(value) if c.isdigit()]
                total = sum(d if i % 2 else 2 * d - 9 * (d > 4) for i, d in enumerate(doubled))
                value = value.replace("*", str(-total % 10))
            samples.append((kind, before + value + after))
    return samples


def fit_personal_data(docs: DataFrame, samples: list[tuple[str, str]] | None = None) -> PersonalDataModel:
    """Train on ``samples``, by default :func:`labelled_samples`, in the session of ``docs``.

    A candidate is right if its text is labelled with its kind. Candidates that a
    certain match of their kind overlaps are left out, as they are never scored.
    """
    lines = "\n".join(f"{kind}\t{text}" for kind, text in (labelled_samples() if samples is None else samples))
    line = docs.sparkSession.range(0, 1, 1, 1).select(F.explode(F.split(F.lit(lines), "\n")).alias("line"))
    rows = line.select(F.substring_index("line", "\t", 1).alias("label"), F.expr("substr(line, instr(line, '\t') + 1)").alias("text"))
    text = F.col("text")
    certain = certain_spans(text)

    def described(i: int, kind: str) -> Column:
        free = _apart(matches(text, CANDIDATES[kind]), F.col(kind))
        return F.transform(free, lambda s: F.struct(_features(i, s).alias("x"), (F.col("label") == kind).alias("right")))

    examples = F.concat(*[described(i, kind) for i, kind in enumerate(KINDS)])
    found = rows.select("label", "text", *[certain[k].alias(k) for k in KINDS]).select(F.explode(examples).alias("c"))
    counts = found.groupBy("c.x").agg(F.count_if("c.right").alias("right"), F.count_if(~F.col("c.right")).alias("wrong"))
    cells = sorted(counts.select("x.*", "right", "wrong").collect())  # one row for each set of small features
    table = np.array([tuple(r) for r in cells], float).reshape(-1, len(FEATURES) + 2)
    return boosted_trees(table[:, :-2], table[:, -2], table[:, -1])


def _named(spans: Column, kind: int) -> Column:
    """``start, kind, end``: sorts by start, then kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def with_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with ``certain`` and ``spans``: arrays of ``start, kind, end`` in order, kinds numbered as in ``KINDS``.

    ``spans`` holds the certain formats and the candidates that the model adds
    where no certain span lies. Columns of those names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    certain = certain_spans(text)
    order = F.array_sort(F.concat(*[_named(certain[k], i) for i, k in enumerate(KINDS)]))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    found = docs.withColumn("certain", F.when(text.rlike(_SIGNS), order).otherwise(none))

    def sure(i: int, kind: str) -> Column:
        free = _apart(matches(text, CANDIDATES[kind]), F.col("certain"))
        # Features are computed once for a candidate, not once for each test of a tree.
        described = F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _features(i, s).alias("x")))
        return _named(F.filter(described, lambda s: model.score(s["x"]) >= model.thresholds[i]), i)

    added = [sure(i, kind) for i, kind in enumerate(KINDS) if model.thresholds[i] < float("inf")]
    every = F.array_sort(F.concat("certain", *added))
    return found.withColumn("spans", F.when(text.rlike(_SIGNS), every).otherwise(none))


_PART = 256  # characters


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first names the place."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def replaced(x: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """The text from ``start`` to ``end``, looked up in its parts."""
            first = F.floor(start / _PART).cast("int")
            parts = F.slice(x["parts"], first + 1, F.floor(end / _PART).cast("int") - first + 1)
            return F.substring(F.array_join(parts, ""), (start % _PART) + 1, end - start)

        def piece(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(x["ends"], i - 1)).otherwise(0)
            return F.when(s["start"] >= done, F.concat(between(done, s["start"]), names[s["kind"]])).otherwise("")

        rest = between(F.element_at(x["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(F.struct(parts.alias("parts"), ends.alias("ends")), replaced)).otherwise(text)
