"""Benchmark contamination detection using greedy string tiling, which also detects reordered passages.

1. A seed is an n-gram of ``min_match`` words, and every tile consists of seeds. Benchmark seeds populate a
   fixed-size Bloom filter; one pass over the documents keeps only the words covered by seeds that pass it.
2. The remaining seeds are joined with the benchmark's. The item words covered by matching seeds give an upper
   bound on coverage, and pairs that cannot reach the threshold are pruned. Frequent seeds, shared by many
   items, are assumed to match and are not used as join keys, so boilerplate such as "which of the following is"
   does not pair a document with every question.
3. The remaining candidate pairs are tiled (:mod:`tiling`).

Neither table is collected to the driver, and full texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from lagwise.llm.arrays import (
    arrow_schema,
    map_text_batches,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
)
from lagwise.llm.corpus import (
    broadcast_if_small,
    select_texts_with_id,
    sanitized_text,
    exclude_documents,
)
from lagwise.llm.tiling import greedy_string_tiling
from lagwise.llm.words import LETTER_OR_DIGIT, rolling_hashes, word_hashes
from lagwise.session import shuffle_partition_count
from lagwise.sources.storage import materialize

# Bloom filter size in 64-bit words; each seed sets three bits in one word. Above roughly ten million
# seeds the false positive rate grows, which increases runtime but does not affect results.
FILTER_WORDS = 1 << 20
_BIT_SHIFTS = (46, 52, 58)
# Seeds that occur in more than this many items are considered frequent. The value does not affect results.
STOCK_ITEMS = 8


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least ``min_match`` words must cover at least ``min_coverage`` of an item."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each benchmark item found in a document.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
    Each tile has an ``item_start``, ``doc_start`` and ``length``, measured in words.

    Texts that are null, empty or shorter than ``min_match`` words never match; long texts are not truncated.
    In both inputs, identical rows are deduplicated and rows that share only an id are tiled separately.
    Documents with a null id are dropped, while items with a null id are reported with a null ``item_id``.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    items = materialize(_prepare_benchmark_items(benchmark, config.min_match))
    excerpts = materialize(
        _extract_candidate_excerpts(
            docs, _build_seed_bloom_filter(items), config.min_match
        )
    )
    join_seeds = broadcast_if_small(
        materialize(_select_join_seeds(items, config)), 96 + 4 * size("under")
    )

    seed_matches = excerpts.select("excerpt", explode("seeds").alias("seed")).join(
        join_seeds, "seed"
    )
    max_covered_words = col("n_granted") + size(
        array_distinct(flatten(collect_list("under")))
    )
    pairs = seed_matches.groupBy("excerpt", "item", "n_words", "n_granted").agg(
        max_covered_words.alias("reach")
    )
    pairs = pairs.filter(col("reach") / col("n_words") >= config.min_coverage).select(
        "excerpt", "item"
    )

    patterns = items.select("item", "item_id", "pattern")
    pairs = pairs.join(excerpts.drop("seeds"), "excerpt")
    pairs = pairs.join(broadcast_if_small(patterns, 64 + F.length("pattern")), "item")
    return _tile_candidate_pairs(
        pairs.repartition(
            shuffle_partition_count(docs.sparkSession), "excerpt", "item"
        ),
        config,
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the top ``item_id`` and its ``coverage`` for each distinct ``doc_id``.

    Coverage ties are broken by the smallest ``item_id``. The last two columns are null for uncontaminated documents.
    """
    best_match = min_by(
        struct("item_id", "coverage"), struct(-col("coverage"), "item_id")
    )
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), best_match.alias("best"))
    )
    return (
        select_texts_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop all rows of ``docs`` whose ``doc_id`` is contaminated by a benchmark item."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return word_hashes(pc.utf8_lower(cleaned_texts), LETTER_OR_DIGIT)


def _to_seed_list_array(seeds: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), seeds.view(np.int64))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate benchmark rows, add the surrogate key ``item``, and compute word hashes and seeds."""

    def extract_features(batch: pa.Array) -> list:
        words, offsets = _hash_normalized_words(batch)
        seed_counts = np.maximum(np.diff(offsets) - min_match + 1, 0)
        seeds = mix64(rolling_hashes(words, min_match))[
            concat_ranges(offsets[:-1], seed_counts)
        ]
        return [
            np.diff(offsets),
            pack(words, offsets),
            _to_seed_list_array(seeds, lengths_to_offsets(seed_counts)),
        ]

    deduped_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    keyed_df = deduped_df.withColumn("item", xxhash64("item_id", "text"))
    return map_text_batches(
        keyed_df, extract_features, "n_words long, pattern binary, seeds array<long>"
    )


def _select_join_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Select the ``seed`` join keys for each ``item``.

    Each item has ``n_granted`` words from frequent seeds that are assumed to match, chosen most frequent first
    and capped below the coverage threshold. A document containing the item must therefore share a seed that
    covers one of the remaining words. ``under`` lists the positions of the remaining words each seed covers.
    """
    seed_counts = (
        items.select(explode(array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    frequent_seeds = broadcast_if_small(
        materialize(seed_counts.filter(col("count") > STOCK_ITEMS)), 32
    )
    seeds = items.select(
        "item", "n_words", posexplode("seeds").alias("start", "seed")
    ).join(frequent_seeds, "seed", "left")
    words = (
        seeds.withColumn(
            "word", explode(sequence("start", col("start") + config.min_match - 1))
        )
        .groupBy("item", "n_words", "word")
        .agg(F.max("count").alias("n_holders"), collect_set("seed").alias("seeds"))
    )
    item_window = Window.partitionBy("item")
    cumulative_coverage = row_number().over(
        item_window.orderBy(desc_nulls_last("n_holders"), "word")
    ) / col("n_words")
    words = words.withColumn(
        "granted", isnotnull("n_holders") & (cumulative_coverage < config.min_coverage)
    )
    remaining_words = words.withColumn(
        "n_granted", count_if("granted").over(item_window)
    ).filter(~col("granted"))
    by_seed = remaining_words.withColumn("seed", explode("seeds")).groupBy(
        "seed", "item", "n_words", "n_granted"
    )
    return by_seed.agg(collect_list("word").alias("under"))


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    item_seeds = items.select(explode("seeds").alias("seed"))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_masks = (
        item_seeds.groupBy(col("seed").bitwiseAND(FILTER_WORDS - 1))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return the matching seeds, covered words and word positions for each document with a Bloom filter hit."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batch: pa.Array) -> list:
        words, offsets = _hash_normalized_words(batch)
        seeds = mix64(rolling_hashes(words, min_match))
        bits = broadcast_filter.value[seeds.view(np.int64) & (FILTER_WORDS - 1)]
        starts = np.flatnonzero(bits)
        for shift in _BIT_SHIFTS:
            starts = starts[(bits[starts] >> ((seeds[starts] >> shift) & 63)) & 1 == 1]
        starts = starts[
            starts + min_match <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        covered_indices = np.unique(starts[:, None] + np.arange(min_match))
        excerpt_offsets = np.searchsorted(covered_indices, offsets)
        positions = (
            covered_indices - np.repeat(offsets[:-1], np.diff(excerpt_offsets))
        ).astype(np.uint32)
        candidate_seeds = _to_seed_list_array(
            seeds[starts], np.searchsorted(starts, offsets)
        )
        return [
            candidate_seeds,
            pack(words[covered_indices], excerpt_offsets),
            pack(positions, excerpt_offsets),
        ]

    excerpts = map_text_batches(
        select_texts_with_id(docs),
        extract_excerpts,
        "seeds array<long>, words binary, positions binary",
    )
    columns = {
        "excerpt": xxhash64("doc_id", "words", "positions"),
        "seeds": array_distinct("seeds"),
    }
    return excerpts.filter(size("seeds") > 0).withColumns(columns).distinct()


def _tile_candidate_pairs(pairs: DataFrame, config: TilingConfig) -> DataFrame:
    tile_type = "struct<item_start: int, doc_start: long, length: int>"
    schema_ddl = f"doc_id long, item_id long, coverage double, tiles array<{tile_type}>"
    schema = arrow_schema(pairs, schema_ddl)

    def find_batch_leaks(batch: pa.RecordBatch) -> Iterator[dict]:
        for pair in batch.to_pylist():
            pattern = np.frombuffer(pair["pattern"], np.uint64)
            words = np.frombuffer(pair["words"], np.uint64)
            positions = np.frombuffer(pair["positions"], np.uint32)
            # Insert a sentinel token wherever words were filtered out so that no tile spans a gap.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles = greedy_string_tiling(
                pattern, np.insert(words, gaps, 0), config.min_match
            )
            coverage, positions = sum(tile.length for tile in tiles) / len(
                pattern
            ), np.insert(positions, gaps, 0)
            if coverage >= config.min_coverage:
                doc_tiles = [
                    (item_start, int(positions[excerpt_start]), length)
                    for item_start, excerpt_start, length in sorted(tiles)
                ]
                yield {**pair, "coverage": coverage, "tiles": doc_tiles}

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(find_batch_leaks(batch)), schema)

    return pairs.mapInArrow(process_partition, schema_ddl)
