import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagwise.llm import decontamination, queries
from lagwise.llm.decontamination import (
    TilingConfig,
    summarize_contamination,
    decontaminate,
    find_leaks,
)
from lagwise.llm.tiling import greedy_string_tiling
from lagwise.sources.tables import read_table
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
    words,
)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(map(str, pattern)), list(map(str, text)), []
    while pattern and text:
        starts = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        matches = [
            (i, j, len(commonprefix([pattern[i:], text[j:]]))) for i, j in starts
        ]
        i, j, length = longest = max(matches, key=lambda match: match[2])
        if length < min_match:
            break
        pattern[i : i + length], text[j : j + length] = ["<"] * length, [">"] * length
        tiles.append(longest)
    return tiles


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


@pytest.mark.parametrize("crowded", [False, True])
def test_find_leaks_matches_all_pairs_tiling(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr("lagwise.llm.decontamination.FILTER_WORDS", 1)
        monkeypatch.setattr("lagwise.llm.decontamination.STOCK_ITEMS", 1)
        monkeypatch.setattr("lagwise.llm.corpus.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(15)
    docs, items = (
        [rng.choices("abcd", k=rng.randint(0, max_len)) for _ in range(n)]
        for n, max_len in ((40, 50), (12, 16))
    )
    tilings = [
        (d, i, item, brute_force_tiles(item, doc, 3))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    ]
    coverage_rows = [
        (d, i, sum(tile[2] for tile in tiles) / len(item), sorted(tiles))
        for d, i, item, tiles in tilings
        if item
    ]
    benchmark = make_documents_df(spark, map(" ".join, items), key="item_id")
    leaks = find_leaks(
        make_documents_df(spark, map(" ".join, docs)), benchmark, TilingConfig(3, 0.6)
    ).collect()
    actual = sort_rows((*row[:3], list(map(tuple, row.tiles))) for row in leaks)
    assert len(actual) > 20 and actual == sort_rows(
        row for row in coverage_rows if row[2] >= 0.6
    )


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    rng = random.Random(16)
    item = words(rng, 40)
    chunks = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    docs = [
        f"{generate_prose(rng, 50)} {' '.join(item)} {generate_prose(rng, 50)}",
        " ".join(f"{chunk} {generate_prose(rng, 6)}" for chunk in reversed(chunks)),
        "“" + ",\u00a0\n".join(item).upper() + "”",
        " ".join(item[:20]),
        " ".join(item[:19]),
        f"{chunks[0]}. " * 30,
        generate_prose(rng, 300),
    ]
    benchmark = make_documents_df(
        spark, [(9, " ".join(item)), (8, " ".join(item))], key="item_id"
    )
    expected = [
        (n, True, 2, 8, coverage) for n, coverage in enumerate([1.0, 1.0, 1.0, 0.5])
    ]
    expected += [(n, False, 0, None, None) for n in (4, 5, 6)]
    assert (
        collect_sorted_tuples(
            summarize_contamination(make_documents_df(spark, docs), benchmark)
        )
        == expected
    )
    clean_df = decontaminate(make_documents_df(spark, docs), benchmark)
    assert collect_sorted_tuples(clean_df, "doc_id", "seeds") == [
        (n, "extra") for n in (4, 5, 6)
    ]


def test_boilerplate_is_excluded_from_join_keys_but_counts_toward_coverage(spark):
    rng = random.Random(17)
    boilerplate = "which of the following statements is most likely true"
    suffixes = [words(rng, 17) for _ in range(30)]
    benchmark = make_documents_df(
        spark, [" ".join([boilerplate, *suffix]) for suffix in suffixes], key="item_id"
    )
    join_seeds = decontamination._select_join_seeds(
        decontamination._prepare_benchmark_items(benchmark, 4), TilingConfig()
    )
    assert join_seeds.groupBy("seed").count().filter("count > 8").isEmpty()

    unique_ngram = " ".join(suffixes[7][5:9])
    docs = [
        f"{unique_ngram}. {generate_prose(rng, 9)} {boilerplate}",
        unique_ngram,
        *(f"{generate_prose(rng, 20)} {boilerplate}" for _ in range(20)),
    ]
    assert collect_sorted_tuples(
        find_leaks(make_documents_df(spark, docs), benchmark),
        "doc_id",
        "item_id",
        "coverage",
    ) == [(0, 7, 0.5)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    rows = [*make_edge_case_rows(), (40, "la " * 20_000)]
    benchmark = make_documents_df(
        spark, [*rows, (None, rows[9][1]), (41, "la " * 50)], key="item_id"
    )
    expected = [(doc_id, doc_id) for doc_id in (5, 6, 7, 8, 9, 12, 40)] + [
        (9, None),
        (40, 41),
    ]
    assert collect_sorted_tuples(
        find_leaks(make_documents_df(spark, rows), benchmark), "doc_id", "item_id"
    ) == sort_rows(expected)


def test_handles_empty_tables(spark):
    docs = make_documents_df(spark, ["a b c d e"])
    items = make_documents_df(spark, ["a b c d e"], key="item_id")
    assert summarize_contamination(docs.limit(0), items).count() == 0
    assert collect_sorted_tuples(summarize_contamination(docs, items.limit(0))) == [
        (0, False, 0, None, None)
    ]


def test_flags_only_documents_containing_benchmark_items(
    spark, small_tables, small_documents
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, small_tables, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in small_documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    contamination_df = queries.benchmark_contamination(spark, small_tables)
    assert collect_sorted_tuples(
        contamination_df, "doc_id", "contaminated"
    ) == sort_rows(expected)
