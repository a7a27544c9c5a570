"""Heuristic quality rules, run as a short-circuit cascade ordered by rejections per unit cost.

Every rule is a row-level Spark SQL expression, so applying the rules requires no shuffle.
A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lagwise.llm.corpus import let, select_texts
from lagwise.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 1000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MIN_COST_SECONDS = 1e-3


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects`` is a predicate on ``text`` and the :func:`measure` columns; null counts as false."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its runtime on the sample and its rejection rate among the rows that reach it."""

    rule: QualityRule
    seconds: float
    rejection: float


def default_rules() -> list[QualityRule]:
    """Return language-agnostic rules that reject leftover markup, all-caps text, lists, boilerplate and non-words."""
    n_words = col("n_words")
    word_chars = col("word_chars")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern)).cast("long")

    n_lines = count_matches(r"(?md)^[^\S\n]*+\S")
    return [
        QualityRule(
            "word_length", (word_chars < 2 * n_words) | (word_chars > 15 * n_words)
        ),
        QualityRule("symbols", 4 * col("n_symbols") > n_words),
        QualityRule(
            "repeated_lines",
            (col("n_dup_lines") > 2) & (2 * col("n_dup_lines") > n_lines),
        ),
        QualityRule("shouting", 2 * count_matches(r"\p{Lu}{2,}+\S*+") > n_words),
        QualityRule(
            "letterless_words",
            10 * count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)") > 4 * n_words,
        ),
        QualityRule(
            "bullet_lines",
            let(
                count_matches(r"(?md)^[^\S\n]*+[-*•] "),
                lambda count: (count > 2) & (count > 0.9 * n_lines),
            ),
        ),
        QualityRule(
            "cut_off_lines",
            let(
                count_matches(r"(?m)(?:\.\.\.|…)$"),
                lambda count: (count > 2) & (count > 0.3 * n_lines),
            ),
        ),
        QualityRule("placeholder_text", col("text").rlike("(?i)lorem ipsum")),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the base quality metrics and the ``base_failed`` flag for each document.

    ``word_chars`` counts the code points in words, and ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    nonblank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    # Use a generator to evaluate the metrics once; Spark would copy a plain expression into every filter on them.
    metric_cols = inline(
        array(let(regexp_extract_all("text", lit(_WORD_PATTERN), 0), compute_metrics))
    )
    doc_metrics = select_texts(docs).select("*", metric_cols)
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return doc_metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams. Prefilter by hash, which sorts faster, then compare the text."""

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos

    def resolve_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(concat_ws(" ", *trigram_at(pos)).alias("gram"), pos.alias("at"))

    hashed = transform(sequence(lit(0), size(words) - 3), pack_hash_and_position)
    candidates = transform(
        _find_duplicate_entries(hashed, lambda entry: shiftright(entry, 32)),
        resolve_trigram,
    )
    starts = _find_duplicate_entries(candidates, lambda entry: entry["gram"])["at"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. Entries with equal keys must be adjacent when sorted."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, index - 1))) | (
                key(entry) == key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Profile each rule on about ``sample_rows`` documents and order the rules by rejections per second."""
    if not rules:
        return []
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    doc_metrics = measure(select_texts(docs).sample(fraction, seed=0))
    sample = materialize(doc_metrics.repartition(1)).filter(~col("base_failed"))
    rejection_flags = array(*(coalesce(rule.rejects, lit(False)) for rule in rules))
    outcome_counts = {
        tuple(flags): count
        for flags, count in sample.groupBy(rejection_flags).count().collect()
    }
    overhead = min(_time_condition(sample, col("text") == "") for _ in range(2))
    seconds = [
        max(_MIN_COST_SECONDS, _time_condition(sample, rule.rejects) - overhead)
        for rule in rules
    ]
    return order_rules(rules, seconds, outcome_counts)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start_time = time.perf_counter()
    sample.select(octet_length("text"), condition).write.format("noop").mode(
        "overwrite"
    ).save()
    return time.perf_counter() - start_time


def order_rules(
    rules: Sequence[QualityRule],
    seconds: Sequence[float],
    outcome_counts: Mapping[tuple, int],
) -> list[CascadeStep]:
    """Greedily order rules by remaining rows rejected per second, breaking ties by lowest cost.

    ``outcome_counts`` maps each combination of rejection flags to its row count in the sample, so a rule gets
    no credit for rows already rejected by an earlier rule.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {
            i: sum(count for flags, count in outcome_counts.items() if flags[i])
            for i in remaining
        }
        best = max(
            remaining, key=lambda i: (rejection_counts[i] / seconds[i], -seconds[i])
        )
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                rejection_counts[best] / max(1, sum(outcome_counts.values())),
            )
        )
        outcome_counts = {
            flags: count for flags, count in outcome_counts.items() if not flags[best]
        }
        remaining.remove(best)
    return steps


def apply_cascade(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the :func:`measure` columns plus ``rejected_by`` and ``kept``, stopping at each row's first rejection."""
    reason = when(col("base_failed"), "base")
    for step in cascade:
        reason = reason.when(step.rule.rejects, step.rule.name)
    return (
        measure(docs)
        .withColumn("rejected_by", reason)
        .withColumn("kept", col("rejected_by").isNull())
    )


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Plan a cascade on a sample of ``docs`` and apply it to the full dataset.

    The sample only determines rule order, and therefore which rule ``rejected_by`` reports when several
    reject a row. It does not affect ``kept``.

    Null or empty texts have no words and fail the base check; long texts are not truncated. Rows are
    evaluated independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    return apply_cascade(
        docs,
        plan_cascade(docs, default_rules() if rules is None else rules, sample_rows),
    )
