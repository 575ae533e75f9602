"""Quality rules as a short-circuit cascade, all in built-in expressions.

A document is kept if no rule rejects it, so the order of the rules changes the time but
not the verdict.  Each rule is timed on a sample, and the rules with the most rejections
for their cost come first; a document that fails one is not tested by those behind it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside functions over arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a run of ``window`` words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        # Equal runs become neighbours; their places, in order, tell how many words they cover.
        places = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (F.get(s, k - 1)["h"] == x["h"]))
        ordered = F.sort_array(F.transform(let(places, twice), lambda x: x["i"]))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        step = lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(i - done["last"], F.lit(window))).alias("n"))
        return F.aggregate(ordered, start, step, lambda done: done["n"])

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))
        some = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
        return F.when(F.size(w) > window, some).otherwise(0)

    return let(words, count)


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; all are 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": let(filled, F.size),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_capitals": F.regexp_count(text, F.lit(r"[A-Z]")),
        "n_repeat_words": repeated_words(words(text)),
    }


#: A document fails a rule if its condition holds.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}


def order_rules(documents: DataFrame, text: str = "text", rules: dict[str, str] | None = None,
                sample_rows: int = 1000, seed: int = 3) -> list[str]:
    """The names of the rules, those with the most rejections per second of a sample first.

    The sample has about ``sample_rows`` documents; it sets the order only.
    """
    rules = {**BASE_RULES, **RULES} if rules is None else rules
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.select(F.col(text).alias("_text")).sample(share, seed).persist()
    n = max(1, sample.count())
    value = {}
    for name, condition in rules.items():
        used = {k: v for k, v in measures(F.col("_text")).items() if k in condition}
        began = time.perf_counter()
        rejected = sample.select(*(v.alias(k) for k, v in used.items())).agg(F.count_if(F.expr(condition))).first()[0]
        value[name] = rejected / n / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -value[name])


def apply_rules(documents: DataFrame, order: list[str], text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to documents, replacing columns of these names."""
    rules = {**BASE_RULES, **RULES}
    measured = documents.withColumns({k: v.cast("long") for k, v in measures(F.col(text)).items()})
    verdict = None
    for name in order:
        failed = F.expr(rules[name])
        verdict = F.when(failed, False) if verdict is None else verdict.when(failed, False)
    return measured.withColumns({
        "base_failed": F.expr(" OR ".join(f"({c})" for c in BASE_RULES.values())), "kept": verdict.otherwise(True)})
