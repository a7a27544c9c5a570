import hashlib
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagwise.llm import bwt, queries
from lagwise.llm.substring_dedup import deduplicate_substrings
from lagwise.llm.task_files import TaskFolder
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
)


def brute_force_dedup(rows, window):
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if removed
        ]
        deduplicated = bytes(
            byte for byte, removed in zip(data, duplicate_mask) if not removed
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated


def check(spark, rows, window=50, **options):
    result = deduplicate_substrings(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))
    return actual


def collection_of(strings):
    width = max(map(len, strings)) + 1
    return bwt.StringCollection(
        np.array(
            [list(text[::-1].ljust(width, b"\xff")) for text in strings], np.uint8
        ).T
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0é", max_size=9).map(str.encode), min_size=1, max_size=8),
        min_size=1,
        max_size=3,
    )
)
def test_bwt_and_lcp_array_match_naive_suffix_sort(tmp_path_factory, groups):
    tmp_dir = tmp_path_factory.mktemp("rounds")
    collections = list(map(collection_of, groups))
    for records, collection, strings in zip(
        bwt.build_bwt(collections, TaskFolder(str(tmp_dir))), collections, groups
    ):
        suffixes = sorted(
            (text[pos:], i, pos)
            for i, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        assert (records & 0xFF).tolist() == [
            strings[i][pos - 1] if pos else bwt.END_MARKER for _, i, pos in suffixes
        ]
        expected_lcp = [
            len(commonprefix([left[0], right[0]])) for left, right in pairwise(suffixes)
        ]
        assert bwt.extract_lcp_array(records).tolist() == [0, *expected_lcp]
        for length, (string_ids, ranks) in enumerate(collection.suffix_ranks(records)):
            assert [(len(suffixes[rank][0]), suffixes[rank][1]) for rank in ranks] == [
                (length, i) for i in string_ids
            ]
    assert not list(tmp_dir.iterdir())


@pytest.mark.parametrize("options", [{}, {"block_bytes": 2000, "hot_pieces": 3}])
def test_shared_passages_and_duplicate_documents_match_brute_force(spark, options):
    rng = random.Random(1)
    passages = [generate_prose(rng, size) for size in (6, 8, 9, 30, 80)]
    texts = [
        " ".join(
            [
                generate_prose(rng, rng.randint(1, 30)),
                *rng.sample(passages, 2),
                generate_prose(rng, 4),
            ]
        )
        for _ in range(80)
    ]
    texts += [texts[3]] * 40 + [
        "x" * 49,
        "x" * 50,
        "x" * 300,
        "y" + "x" * 120,
        "xy" * 200,
        "yx" * 90,
    ]
    actual = check(
        spark,
        list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts)),
        **options,
    )
    assert (
        sum(len(deduplicated) < n_bytes for _, n_bytes, _, deduplicated in actual) > 100
    )


@pytest.mark.parametrize("window", [8, 13, 31, 120])
def test_small_alphabet_matches_brute_force_across_window_sizes(spark, window):
    rng = random.Random(window)
    fragments = ["a" * (window // 4), "ab" * (window // 8), "b"]
    check(
        spark,
        [
            (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
            for doc_id in range(60)
        ],
        window,
    )


def test_matches_require_full_window_within_one_document(spark):
    text = generate_prose(random.Random(2), 60).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:49]),
        (2, text[49:98]),
        (3, text[:98]),
        (4, text[:50]),
        (5, text[100:160] * 2),
    ]
    assert [doc_id for doc_id, _, removed, _ in check(spark, rows) if removed] == [4]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    check(
        spark,
        [
            *rows,
            (50, rows[-3][1][1000:90_000]),
            (51, "q" * 70),
            (51, "q" * 71),
            (52, "q" * 60),
        ],
    )


def test_handles_empty_table_and_rejects_invalid_window(spark):
    assert check(spark, []) == []
    with pytest.raises(ValueError, match="window"):
        deduplicate_substrings(make_documents_df(spark, []), window=4)


def test_repeated_passages_report_matches_brute_force(
    spark, small_tables, small_documents
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(removed),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, removed, deduplicated in brute_force_dedup(
            small_documents, 50
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, small_tables)
    ) == sort_rows(expected)
