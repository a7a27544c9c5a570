import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagwise.llm import queries, trigrams
from lagwise.llm.secret_scan import DEFAULT_RULES, SecretRule, redact, scan
from lagwise.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    make_documents_df,
)

# Fake credentials, for testing only.
SECRETS = {
    "assign": "API_key': \"abc+/_.=-1",
    "access": "AKIA" + "Z9" * 8,
    "hex": "0a" * 12,
    "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0-z" * 4,
    "google": "AIza" + "y" * 35,
    "stripe": "sk_live_" + "q" * 16,
    "jwt": ".".join(["eyJmadeupmade"] * 3),
}
REFERENCE_BASE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
REFERENCE_RULES = [
    *REFERENCE_BASE_RULES,
    *((rule.kind, rule.pattern, 0, 1) for rule in DEFAULT_RULES[3:]),
]


def brute_force_scan(text, rules=REFERENCE_RULES):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df):
    return sort_rows((row.doc_id, list(map(tuple, row.spans))) for row in df.collect())


def holds(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


def make_random_rows():
    rng = random.Random(14)
    parts = [
        *SECRETS.values(),
        "token=",
        "ToKeN : abc",
        "to\u212aen=abcdef",
        "AKIA1",
        "ab12",
        "🙂",
        "\ufeff",
        " ",
        "\n",
    ]
    parts += ["https://me:madeup@example.org"]
    return [
        (
            rng.randrange(-(2**40), 2**40),
            "".join(rng.choices(parts, k=rng.randint(0, 9))),
        )
        for _ in range(150)
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    extra_patterns = [
        "ab(cd|e)?f+g{2,5}h*i",
        "(?i)x[yz][0-3]w|vu.ts",
        r"^ab\b[^c]def(?=g)gh",
        "a(bc)*de|(fg){2}",
        "é(abc)+é",
    ]
    pattern = data.draw(
        st.sampled_from(
            [rule.pattern for rule in DEFAULT_RULES[:2] + DEFAULT_RULES[4:8]]
            + extra_patterns
        )
    )
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert holds(build_trigram_query(pattern), text.lower())


def test_query_extracts_required_trigrams_or_falls_back_to_match_all():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert not holds(
        build_trigram_query(DEFAULT_RULES[0].pattern),
        "a passport, a secretion's word".replace("cre", "-"),
    )
    for pattern in [
        "[0-9a-f]{24,}",
        "abc|d",
        "(abc)?",
        r"\p{Lu}abc",
        "[a[bcd]]xyz",
        "[a-z&&[^b]]cd",
        r"\Qabc\E",
    ]:
        assert build_trigram_query(pattern) == MATCH_ALL


def test_index_search_intersects_posting_lists(spark):
    index = trigrams.build_index(
        make_documents_df(
            spark,
            [(0, "AKIA"), (1, "aki"), (63, "kia aki"), (-1, "makia"), (70, "kia")],
        )
    )
    assert collect_sorted_tuples(
        trigrams.search(index, [build_trigram_query("AKIA")])
    ) == [(-1, [-(2**63)]), (0, [1 - 2**63])]


def test_spans_match_brute_force_on_random_and_edge_case_rows(spark):
    rows = [
        *make_random_rows(),
        *make_edge_case_rows(),
        (None, SECRETS["access"]),
        (4, SECRETS["hex"]),
        (77, f"{'f' * 24}é" * 5000),
    ]
    expected = sort_rows((doc_id, brute_force_scan(text)) for doc_id, text in set(rows))
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert collect_spans(scan(make_documents_df(spark, rows + rows[:30]))) == expected


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    docs = make_documents_df(spark, ["key 123", "key 456"])
    stale_index = trigrams.build_index(make_documents_df(spark, ["key", "other"]))
    rules = [SecretRule("word", "key"), SecretRule("number", r"\d+")]
    assert collect_spans(scan(docs, rules, stale_index)) == [
        (0, [("word", 0, 3), ("number", 4, 7)]),
        (1, [("number", 4, 7)]),
    ]
    assert collect_spans(scan(docs, rules[1:])) == [
        (0, [("number", 4, 7)]),
        (1, [("number", 4, 7)]),
    ]


def test_redaction_replaces_matched_spans_and_preserves_other_data(spark):
    def brute_force_redact(text):
        parts, last_end = [], 0
        for _, start, end in brute_force_scan(text):
            parts += [text[last_end:start], "[X]"] if start >= last_end else []
            last_end = max(last_end, end)
        return text and "".join(parts) + text[last_end:]

    rows = [
        *make_random_rows(),
        *make_edge_case_rows(),
        (None, SECRETS["access"]),
        (4, SECRETS["hex"]),
        (4, SECRETS["hex"]),
    ]
    docs = make_documents_df(spark, rows)
    result = redact(docs, marker="[X]")
    assert result.dtypes == docs.dtypes
    assert collect_sorted_tuples(result, "doc_id", "text", "spans") == sort_rows(
        (i, brute_force_redact(text), "extra") for i, text in rows
    )


def test_handles_empty_table(spark):
    assert (
        scan(make_documents_df(spark, [])).count()
        == redact(make_documents_df(spark, [])).count()
        == 0
    )


@pytest.mark.parametrize("made_up", [False, True])
def test_secret_findings_match_brute_force(
    spark, small_tables, small_documents, tmp_path, capsys, made_up
):
    rows, data_dir = (
        (make_random_rows(), str(tmp_path))
        if made_up
        else (small_documents, small_tables)
    )
    if made_up:
        make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    def build_expected_row(doc_id, text):
        base_spans, all_spans = brute_force_scan(
            text, REFERENCE_BASE_RULES
        ), brute_force_scan(text)
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        base_spans, all_spans = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in (base_spans, all_spans)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    findings = queries.secret_findings(spark, data_dir)
    assert collect_sorted_tuples(findings) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    findings.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
