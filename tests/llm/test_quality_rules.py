import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col, lit, raise_error, repeat, sha2, when

from lagwise.llm import queries
from lagwise.llm.quality_rules import (
    QualityRule,
    CascadeStep,
    apply_cascade,
    default_rules,
    evaluate_quality_rules,
    measure,
    order_rules,
    plan_cascade,
)
from lagwise.sources.tables import read_table
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_stats(doc_id, text):
    tokens = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(tokens, tokens[1:], tokens[2:]))
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, tokens)),
        sum(map("#*$%&|<>".__contains__, text)),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        doc_id,
        len(tokens),
        *counts,
        len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(11)
    parts = ["a", "b", "é#", "🙂", " ", " ", " ", "\n", "\r\n", "\x0b"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randint(0, 300))))
        for n in range(200)
    ]
    assert collect_sorted_tuples(
        measure(make_documents_df(spark, rows)).drop("text")
    ) == sort_rows(brute_force_quality_stats(*row) for row in rows)


def test_each_rule_rejects_violating_text_and_accepts_prose(spark):
    rng = random.Random(12)
    texts_by_rule = {
        None: generate_prose(rng, 200),
        "base": generate_prose(rng, 49),
        "word_length": " ".join(word * 9 for word in words(rng, 80)),
        "symbols": " ".join(f"{word}##" for word in words(rng, 80)),
        "repeated_lines": " ".join(words(rng, 120))
        + "".join(f"\nhome\n{word}\nhome\nmenu" for word in words(rng, 9)),
        "shouting": generate_prose(rng, 80).upper(),
        "letterless_words": " ".join(map(str, range(100, 200))),
        "bullet_lines": "\n".join(f"- {' '.join(words(rng, 8))}" for _ in range(12)),
        "cut_off_lines": "\n".join(f"{' '.join(words(rng, 8))}..." for _ in range(12)),
        "placeholder_text": f"Lorem ipsum {generate_prose(rng, 80)}",
    }
    expected = [
        (doc_id, name, name is None) for doc_id, name in enumerate(texts_by_rule)
    ]
    assert texts_by_rule.keys() >= {rule.name for rule in default_rules()}
    assert collect_sorted_tuples(
        evaluate_quality_rules(make_documents_df(spark, texts_by_rule.values())),
        "doc_id",
        "rejected_by",
        "kept",
    ) == sort_rows(expected)


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("dear", "cheap", "overlapping", "idle")
    ]
    pattern_counts = {(1, 1, 1, 0): 40, (1, 0, 0, 0): 30, (0, 0, 0, 0): 30}
    steps = order_rules(rules, [10.0, 1.0, 2.0, 0.5], pattern_counts)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.4),
        ("dear", 0.5),
        ("idle", 0),
        ("overlapping", 0),
    ]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    rng = random.Random(13)
    docs = make_documents_df(spark, [generate_prose(rng, 60) for _ in range(40)])
    has_odd_id = col("doc_id") % 2 == 1
    slow_rule = QualityRule(
        "slow", (sha2(repeat("text", 20_000), 512) != "") & has_odd_id
    )
    first_step, *_ = plan_cascade(
        docs,
        [
            slow_rule,
            QualityRule("never", lit(None).cast("boolean")),
            QualityRule("quick", has_odd_id),
        ],
    )
    assert (first_step.rule.name, first_step.rejection) == ("quick", 0.5)


def test_cascade_short_circuits_on_rejected_rows(spark):
    docs = make_documents_df(
        spark, [generate_prose(random.Random(n), 60) for n in range(6)]
    )
    has_odd_id = col("doc_id") % 2 == 1
    raising_rule = QualityRule(
        "trap", when(has_odd_id, raise_error("evaluated")).otherwise(False)
    )
    result = apply_cascade(
        docs,
        [
            CascadeStep(QualityRule("odd", has_odd_id), 0, 0),
            CascadeStep(raising_rule, 0, 0),
        ],
    )
    assert collect_sorted_tuples(result, "doc_id", "kept") == [
        (n, n % 2 == 0) for n in range(6)
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = make_edge_case_rows()
    assert collect_sorted_tuples(
        evaluate_quality_rules(make_documents_df(spark, rows)), "doc_id", "kept"
    ) == sort_rows((i, i == rows[-3][0]) for i, _ in rows)
    assert evaluate_quality_rules(make_documents_df(spark, [])).count() == 0


def test_rule_verdicts_match_quality_labels(
    spark, small_tables, small_documents, capsys
):
    result = queries.rule_verdicts(spark, small_tables)
    assert collect_sorted_tuples(result.drop("kept")) == sort_rows(
        brute_force_quality_stats(*row) for row in small_documents
    )
    labelled_df = result.where("not base_failed").join(
        read_table(spark, small_tables, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
