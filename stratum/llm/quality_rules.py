"""Heuristic quality rules in the order that rejects most for the least work.

A rule is a test on a document's text.  Each rule's cost and the share of documents that it
rejects are measured on a sample; the rules then run in order of rejection per cost, and a
document that fails one is not put to the rest.  The order changes the work, never the
verdict.  All tests are Spark expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
SPACE, SYMBOL = "[ \\t\\n\\x0B\\f\\r]", "[#*$%&|<>]"
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, working out ``value`` only once."""
    return F.transform(F.array(value), use)[0]


def count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def characters_in_words(text: Column) -> Column:
    return F.char_length(text) - count(text, SPACE)


def words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(found: Column) -> Column:
    """Words that lie in a window of eight words which occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def equal_to_next(s: Column) -> Column:
            same = lambda x, i, step: F.coalesce(F.get(s, i + step)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))

        def length(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(let(placed, equal_to_next), length)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(found) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, WINDOW)))
    return F.when(F.size(found) > WINDOW, let(hashes, covered)).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            characters_in_words(text).cast("long").alias("word_chars"),
            count(text, SYMBOL).cast("long").alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
        ),
    )


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for a text to be rejected; null counts as passed."""

    name: str
    fails: Callable[[Column], Column]


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


#: Few words, or much of the text said twice.
BASE_RULES = (
    Rule("few words", lambda t: F.size(words(t)) < 20),
    Rule("repeated passages", lambda t: let(words(t), lambda w: 100 * repeated_words(w) > 30 * F.size(w))),
)
#: Signs of lists, tables, markup and shouting instead of prose.
RULES = (
    Rule("symbols", lambda t: share(count(t, SYMBOL), characters_in_words(t)) > 0.06),
    Rule("repeated lines", lambda t: share(duplicate_lines(t), count(t, "\n")) > 0.5),
    Rule("long words", lambda t: share(characters_in_words(t), count(t, f"{SPACE}+")) > 30),
    Rule("capitals", lambda t: share(count(t, "[A-Z]{2}"), F.char_length(t)) > 0.2),
    Rule("figures", lambda t: share(count(t, "[0-9]"), characters_in_words(t)) > 0.5),
)


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """Order ``rules`` by the share of a sample that each rejects, over the time it takes.

    About ``sample_rows`` texts are drawn from all over ``docs``.  The order changes the time a verdict takes, never the verdict.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).sample(share, seed=1), "rule-sample")
    timed = lambda column: (time.perf_counter(), sample.agg(F.count_if(column)).first()[0], time.perf_counter())
    timed(F.lit(True))
    start, rows, end = timed(F.char_length("text") >= 0)
    idle = end - start
    value = {}
    for rule in rules:
        start, rejected, end = timed(rule.fails(F.col("text")))
        value[rule.name] = (rejected + 1) / (rows + 2) / max(end - start - idle, 1e-3)
    return sorted(rules, key=lambda rule: -value[rule.name])


def passes(text: Column, ordered: Sequence[Rule]) -> Column:
    """Whether a text passes every rule; the first that it fails ends the test."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rule.fails(text), False).otherwise(verdict)
    return verdict
