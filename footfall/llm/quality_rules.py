"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a text.

The rules are timed and counted on a sample, and then ordered by rejections per second. The order
decides what a verdict costs and never what it is. Built-in functions do all the work, row by row
and without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import CONTROL_WHITESPACE, let, null_as_empty, split_words
from footfall.session import cached

# A rule that is too quick to time counts as taking this share of a plain pass over the sample.
MIN_RULE_COST = 0.02


def _count_matches(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    """The lines that have a word."""
    spaces = F.lit(" " + CONTROL_WHITESPACE)
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, spaces) != "")


def _count_repeated_words(all_words: Column, width: int = 3) -> Column:
    """How many words lie in a window that occurs twice. Sorting makes equal windows neighbours."""
    count = F.size(all_words) - width + 1
    starts = F.sequence(F.lit(0), count - 1)
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(" ", *(all_words[start + i] for i in range(width))),
    )

    def covered(ordered: Column) -> Column:
        def places(rank: Column) -> Column:
            return F.sequence(
                ordered[rank]["start"], ordered[rank]["start"] + width - 1
            )

        ranks = F.sequence(F.lit(1), count - 1)
        again = F.filter(
            ranks, lambda i: ordered[i]["window"] == ordered[i - 1]["window"]
        )
        both = F.transform(again, lambda i: F.concat(places(i - 1), places(i)))
        return F.size(F.array_distinct(F.flatten(both)))

    numbered = F.arrays_zip(windows, starts).cast(
        "array<struct<window:string,start:int>>"
    )
    return F.when(count > 1, let(F.sort_array(numbered), covered)).otherwise(0)


@dataclass(frozen=True)
class TextMetrics:
    """Expressions that describe a text. Each is computed only where a rule asks for it."""

    n_chars: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_capitals: Column
    n_exclamations: Column
    n_lines: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, column: Column | str = "text") -> TextMetrics:
        """The measures of a text column. All are 0 for null, and characters are code points."""
        text = null_as_empty(column)
        repeats = let(
            _non_blank_lines(text),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )
        return cls(
            n_chars=F.length(text).cast("long"),
            n_words=F.size(split_words(text)).cast("long"),
            word_chars=F.length(F.concat_ws("", split_words(text))).cast("long"),
            n_symbols=_count_matches(text, "[#*$%&|<>]"),
            n_capitals=_count_matches(text, r"\p{Lu}"),
            n_exclamations=_count_matches(text, "!"),
            n_lines=F.size(_non_blank_lines(text)).cast("long"),
            n_dup_lines=repeats.cast("long"),
            n_repeat_words=let(split_words(text), _count_repeated_words).cast("long"),
        )

    def added_to(self, docs: DataFrame, *names: str) -> tuple[DataFrame, TextMetrics]:
        """``docs`` with some measures (by default all) as columns, and measures that read those."""
        names = names or tuple(field.name for field in fields(self))
        measured = docs.withColumns({name: getattr(self, name) for name in names})
        return measured, replace(self, **{name: F.col(name) for name in names})


Rule = Callable[[TextMetrics], Column]

# What each rule rejects. Limits are wide, so that only text that is plainly not prose goes.
RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "many_symbols": lambda m: 100 * m.n_symbols > 3 * m.n_chars,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 40 * m.n_chars,
    "many_exclamations": lambda m: 100 * m.n_exclamations > 5 * m.n_chars,
    "odd_word_length": lambda m: ~let(
        F.try_divide(m.word_chars, m.n_words), lambda mean: mean.between(2, 20)
    ),
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's ``seconds`` on the sample, and the share it rejects of the rows that reach it."""

    rule: str
    seconds: float
    rejection: float


def order_rules(
    seconds: Mapping[str, float], outcomes: Mapping[frozenset, int]
) -> list[RuleEstimate]:
    """Take again and again the rule with the most rejections per second among the rows left.

    ``outcomes`` counts the rows by the set of rules that reject them, so a rule gets no credit
    for rows that an earlier one has removed. Ties go to the cheaper rule, then by name.
    """
    order, unplaced = [], dict(seconds)
    while unplaced:
        rows = max(sum(outcomes.values()), 1)
        estimates = (
            RuleEstimate(
                rule,
                cost,
                sum(n for failed, n in outcomes.items() if rule in failed) / rows,
            )
            for rule, cost in unplaced.items()
        )
        best = min(
            estimates, key=lambda e: (-e.rejection / e.seconds, e.seconds, e.rule)
        )
        order.append(best)
        del unplaced[best.rule]
        outcomes = {
            failed: n for failed, n in outcomes.items() if best.rule not in failed
        }
    return order


def estimate_rules(
    docs: DataFrame, tests: Mapping[str, Column], sample_rows: int = 4000
) -> list[RuleEstimate]:
    """Time and count the ``tests`` on about ``sample_rows`` rows, and put them in order."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    # A few large tasks, so that the rules and not the start of tasks make up the time.
    with cached(docs.sample(share, seed=0).repartition(4)) as sample:

        def seconds(test: Column) -> float:
            counting = sample.agg(F.count_if(test))
            start = time.perf_counter()
            counting.collect()
            return time.perf_counter() - start

        failed = F.array(*(F.when(test, name) for name, test in tests.items()))
        counted = (
            sample.select(failed.alias("failed")).groupBy("failed").count().collect()
        )
        plain = min(seconds(F.lit(False)) for _ in range(2))
        costs = {
            name: max(seconds(test) - plain, plain * MIN_RULE_COST)
            for name, test in tests.items()
        }
    return order_rules(
        costs, {frozenset(names) - {None}: rows for names, rows in counted}
    )


def cascade_rules(tests: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The name of the first test in ``order`` that holds. Later tests are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        verdict = verdict.when(tests[name], name)
    return verdict


def rejection_reason(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    stored: TextMetrics | None = None,
    sample_rows: int = 4000,
) -> Column:
    """A column for ``docs``: the rule that rejects the row, or null if it passes them all.

    Where several rules would reject a row, which one is named depends on the measured order. A
    rule that gives null passes the row. A report that shows some measures anyway passes them as
    ``stored``, and the cascade then reads them in place of computing them again.
    """

    def tests(measures: TextMetrics) -> dict[str, Column]:
        return {name: rule(measures) for name, rule in rules.items()}

    of_text = TextMetrics.of("text")
    order = [step.rule for step in estimate_rules(docs, tests(of_text), sample_rows)]
    return cascade_rules(tests(stored or of_text), order)


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 4000
) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns unchanged.

    Each row is judged alone on its whole text, so repeated rows share their fate and other
    columns may hold anything. Null and empty texts are too short. No rows give no rows.
    """
    return docs.where(rejection_reason(docs, rules, sample_rows=sample_rows).isNull())
