import hashlib
import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lagwise.llm import bpe, perfect_hash, queries
from lagwise.llm.arrays import split_batches_by_bytes
from lagwise.llm.segments import SegmentEncoder, TokenizerFile, supports_segmentation
from lagwise.llm.token_counts import count_tokens
from lagwise.llm.token_store import TokenStore
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
)

FRAGMENTS = [*"ab Z9.,!'\n\t\réΣ漢🙂́  \x1cᄀ", "  ", "'s", "<|endoftext|>"]


def reference_token_ids(tokenizer: TokenizerFile, texts) -> list[list[int]]:
    reference = Tokenizer.from_str(tokenizer.text)
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_edge_case_texts(count=3000):
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_segment_encoding_matches_reference_on_cache_overflow(request, name):
    tokenizer = request.getfixturevalue(name)
    texts = generate_edge_case_texts()
    reference = Tokenizer.from_str(tokenizer.text)
    encoder = SegmentEncoder(
        lambda batch: [reference.encode(text).ids for text in batch],
        cut=True,
        cache_bytes=90_000,
    )
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.ids(pa.array(texts)[start : start + 500])
        actual += [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]
    assert supports_segmentation(tokenizer.config()) and actual == reference_token_ids(
        tokenizer, texts
    )


def test_batches_are_balanced_by_bytes():
    batch = pa.record_batch({"text": ["x" * 10] * 30 + ["y" * 500, "", "z"]})
    assert [
        len(chunk) for chunk in split_batches_by_bytes([batch, batch[:0]], 100)
    ] == [10, 10, 10, 1, 2]


@pytest.mark.parametrize("add_prefix_space", [None, False, True])
def test_token_counts_match_reference_on_edge_cases(
    spark, word_tokenizer, byte_tokenizer, add_prefix_space
):
    config = byte_tokenizer.config()
    rows = make_edge_case_rows()
    config["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
    tokenizer = (
        word_tokenizer
        if add_prefix_space is None
        else TokenizerFile(json.dumps(config))
    )
    ids = reference_token_ids(tokenizer, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert collect_sorted_tuples(
        count_tokens(make_documents_df(spark, rows), tokenizer, batch_bytes=64)
    ) == sort_rows(expected)


def test_bpe_merges_match_reference(byte_tokenizer):
    rng = random.Random(8)
    codec = bpe.Codec(byte_tokenizer.config())
    texts = generate_edge_case_texts() + [
        "".join(rng.choices("aaet=-", k=rng.randint(1, 600))) for _ in range(200)
    ]
    texts += ["a" * 1001, "=" * 777, "".join(rng.choices("etaoinshr", k=20_000))]
    assert codec.encode(pa.array(texts))[1].to_pylist() == list(
        map(packed, reference_token_ids(byte_tokenizer, texts))
    )
    for _ in range(200):
        tokens = rng.choices(range(64, 70), k=rng.randint(1, 60))
        assert codec.merges.by_rank_array(list(tokens)) == codec.merges.by_heap(
            list(tokens)
        )


def test_bpe_matches_reference_and_round_trips_on_edge_cases(spark, byte_tokenizer):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(make_documents_df(spark, rows), byte_tokenizer)
    ids = reference_token_ids(byte_tokenizer, [t for _, t in rows])
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, len(tokens), packed(tokens)) for (doc_id, _), tokens in zip(rows, ids)
    )
    assert collect_sorted_tuples(bpe.decode(encoded_df, byte_tokenizer)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_tokenizer):
    rng = random.Random(9)
    reference = Tokenizer.from_str(byte_tokenizer.text)
    sequences = [
        rng.choices([*range(94, 256), 50256, 60_000, 2**32 - 1], k=8)
        for _ in range(200)
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(map(packed, sequences)), (-1, None)], "doc_id long, ids binary"
    )
    expected = [
        *enumerate(
            reference.decode(ids, skip_special_tokens=False) for ids in sequences
        ),
        (-1, ""),
    ]
    assert collect_sorted_tuples(bpe.decode(encoded_df, byte_tokenizer)) == sort_rows(
        expected
    )


def test_bpe_rejects_non_byte_level_tokenizers(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), word_tokenizer)


@pytest.mark.parametrize("count", [0, 1, 2, 33, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).permutation(count).astype(np.uint64)
    levels, words = perfect_hash.build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys, levels, words.take)) == list(range(count))
    assert words.nbytes <= count + 64


def test_token_store_round_trips_edge_cases_by_key_and_in_order(
    spark, word_tokenizer, tmp_path
):
    rng = random.Random(10)
    store_path = str(tmp_path / "token store")
    rows = [
        *make_edge_case_rows(),
        (4, "b"),
        *((rng.randrange(-(2**63), 2**63), generate_prose(rng, 9)) for _ in range(150)),
    ]
    texts = dict(
        sorted(
            ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
            reverse=True,
        )
    )
    tokens_by_doc = dict(
        sorted(
            zip(
                texts,
                (
                    [*tokens, 2]
                    for tokens in reference_token_ids(word_tokenizer, texts.values())
                ),
            )
        )
    )
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), packed(tokens))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]

    TokenStore.write(
        make_documents_df(spark, rows),
        store_path,
        word_tokenizer,
        end_id=2,
        bucket_keys=20,
    )
    (tmp_path / "token store" / "shard-000000-of-a-lost-attempt.bin").write_bytes(
        b"junk"
    )
    store = TokenStore.open(spark, store_path)
    assert collect_sorted_tuples(
        store.fetch(make_documents_df(spark, [*rows, (999, "absent")]))
    ) == sort_rows(expected)
    assert collect_sorted_tuples(
        store.fetch(make_documents_df(spark, [(row[0], "") for row in expected[::3]]))
    ) == sort_rows(expected[::3])
    assert all(
        store.get(doc_id).tolist() == tokens for doc_id, tokens in tokens_by_doc.items()
    )
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1300))
    shard_bytes = b"".join(
        (tmp_path / "token store" / name).read_bytes()
        for name, _ in store.manifest.shards
        if name
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for tokens in tokens_by_doc.values() for token in tokens
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            make_documents_df(spark, rows), store_path, word_tokenizer, end_id=2
        )


def test_token_store_widens_dtype_for_large_ids(spark, word_tokenizer, tmp_path):
    assert TokenStore.write(
        make_documents_df(spark, [""]), str(tmp_path), word_tokenizer, 70_000
    ).get(0).tolist() == [70_000]


def test_empty_tables(spark, word_tokenizer, byte_tokenizer, tmp_path):
    empty_df = make_documents_df(spark, [])
    store = TokenStore.write(empty_df, str(tmp_path), word_tokenizer, end_id=2)
    assert (
        store.get(1) is None
        and store.fetch(make_documents_df(spark, ["a"])).count() == 0
    )
    assert (
        count_tokens(empty_df, word_tokenizer).count()
        == bpe.round_trip(empty_df, byte_tokenizer).count()
        == 0
    )


def test_token_queries_match_reference_on_documents_table(
    spark, small_tables, small_documents, word_tokenizer, byte_tokenizer
):
    doc_ids, texts = zip(*sorted(small_documents))
    word_ids = reference_token_ids(word_tokenizer, texts)
    byte_ids = reference_token_ids(byte_tokenizer, texts)
    expected_counts = [
        (i, len(text.encode()), len(tokens), len(tokens) > 2048)
        for i, text, tokens in zip(doc_ids, texts, word_ids)
    ]
    assert collect_sorted_tuples(
        queries.token_counts(spark, small_tables)
    ) == sort_rows(expected_counts)
    expected_digests = [
        (
            i,
            len(tokens),
            hashlib.sha256(packed(tokens)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for i, text, tokens in zip(doc_ids, texts, byte_ids)
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, small_tables)
    ) == sort_rows(expected_digests)
    offsets = accumulate((len(tokens) + 1 for tokens in word_ids), initial=0)
    expected_entries = [
        (i, offset, len(tokens) + 1, zlib.crc32(packed([*tokens, 2])))
        for i, offset, tokens in zip(doc_ids, offsets, word_ids)
    ]
    assert collect_sorted_tuples(
        queries.stored_tokens(spark, small_tables)
    ) == sort_rows(expected_entries)
