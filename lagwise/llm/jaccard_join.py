"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Compute PartEnum signatures (:mod:`partenum`) and count them over the corpus (:mod:`census`). Prefix
   filtering keeps just enough of each document's rarest shared signatures to find every match. Most keep none.
2. Group signatures by the document they first occur in, so a cluster of duplicates is shuffled to
   roughly one task instead of one per signature.
3. In each task, compare documents that share a signature and are not yet connected, and emit a spanning forest.
4. Salt groups that are too large for one task into chunks, replicating the most typical document (the anchor)
   to each. Only members left outside the anchor's component are then compared with all chunks.
5. Merge the forests into connected components (:mod:`components`).

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lagwise.llm.arrays import (
    arrow_schema,
    lengths_to_offsets,
    pack,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    unpack,
)
from lagwise.llm.census import BLOCK_BYTES, DocumentBlocks, KeyCounts
from lagwise.llm.components import find_connected_components
from lagwise.llm.corpus import broadcast_if_small, exclude_documents
from lagwise.llm.partenum import Signatures, SimilarityConfig
from lagwise.session import shuffle_partition_count
from lagwise.sources.storage import materialize

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256
_PROBES_SCHEMA = """
    doc_id long, n_shingles long, oddness double, text string, probes array<struct<group: long, signatures: binary>>"""


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable through similar documents.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with too few words for a full shingle
    is treated as a single shingle. ``block_bytes`` and ``chunk_bytes`` limit the work per task and do not
    affect the result.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Rows with the same
    id each get a result and form one node with their combined edges; rows with a null id are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    compute_signatures = partial(Signatures.of, similarity=similarity)
    doc_probes = materialize(
        DocumentBlocks.of(docs, block_bytes).with_counts(
            compute_signatures, _select_probe_signatures, _PROBES_SCHEMA, origins=True
        )
    )
    candidates = doc_probes.select("doc_id", "oddness", "text", inline("probes"))
    roots = _cluster_candidates(candidates, similarity, chunk_bytes)
    clustered = doc_probes.join(
        broadcast_if_small(roots, 64), col("doc_id") == col("node"), "left"
    )
    return clustered.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with the smallest id in their component and rows with a null id."""
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, similarity).filter(
            col("doc_id") != col("component_id")
        ),
    )


def _select_probe_signatures(
    block: pa.Table, signatures: Signatures, counts: KeyCounts
) -> list:
    """Select the signatures each row uses as join keys, by group. Text is set to null for rows with none.

    ``oddness`` is the mean inverse frequency of all the row's signatures.
    """
    selected = signatures.rarest_shared(counts.total)
    selected = selected[
        np.lexsort((counts.origin[selected], signatures.rows[selected]))
    ]
    rows = signatures.rows[selected]
    groups = counts.origin[selected]
    run_starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(groups))
    packed = pack(
        signatures.keys[selected].astype(np.uint32),
        np.append(run_starts, len(selected)),
    )
    probe_offsets = np.searchsorted(rows[run_starts], np.arange(len(block) + 1)).astype(
        np.int32
    )
    entries = pa.StructArray.from_arrays(
        [groups[run_starts], packed], ["group", "signatures"]
    )
    probes = pa.ListArray.from_arrays(probe_offsets, entries)
    n_signatures = np.maximum(np.bincount(signatures.rows, minlength=len(block)), 1)
    mean_rarity = (
        np.bincount(signatures.rows, 1 / counts.total, len(block)) / n_signatures
    )
    return [
        block["doc_id"],
        signatures.sizes,
        mean_rarity,
        pc.if_else(np.diff(probe_offsets) > 0, block["text"], None),
        probes,
    ]


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    """Return ``node`` and ``root`` for every document except the one with the smallest id in each component."""
    required_chunks = ceil(F.sum(octet_length("text") + _ROW_BYTES) / chunk_bytes)
    anchor = min_by("doc_id", struct("oddness", "doc_id"))
    group_stats = candidates.groupBy("group").agg(
        least(required_chunks, count("*")).alias("n_chunks"), anchor.alias("anchor")
    )
    skewed_groups = broadcast_if_small(
        materialize(group_stats.filter(col("n_chunks") > 1)), 64
    )

    def salt(n_buckets: Column) -> Column:
        return pmod(xxhash64("doc_id"), n_buckets)

    def all_salts(n_buckets: Column) -> Column:
        return sequence(lit(0).cast("long"), n_buckets - 1)

    n_chunks = coalesce("n_chunks", lit(1))
    chunk_ids = when(col("doc_id") == col("anchor"), all_salts(n_chunks)).otherwise(
        array(salt(n_chunks))
    )
    salted = candidates.join(skewed_groups, "group", "left").withColumns(
        {"chunk": explode(chunk_ids), "known": col("doc_id")}
    )
    roots = find_connected_components(
        _find_edges_within_groups(salted, ["group", "chunk"], similarity)
    )
    if skewed_groups.isEmpty():
        return roots

    def with_component(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        joined = df.join(root_lookup, col(id_col) == col("node"), "left")
        return joined.withColumn(output_col, coalesce("root", id_col)).drop(
            "node", "root"
        )

    root_lookup = broadcast_if_small(roots, 64)
    skewed_rows = with_component(
        with_component(candidates.join(skewed_groups, "group"), "anchor", "core"),
        "doc_id",
        "known",
    )
    is_unmatched = col("known") != col("core")
    bundle_counts = (
        skewed_rows.filter(is_unmatched)
        .groupBy("group")
        .agg(least(required_chunks, count("*")).alias("n_bundles"))
    )
    skewed_rows = skewed_rows.join(
        broadcast_if_small(materialize(bundle_counts), 64), "group"
    )
    replicated_members = skewed_rows.withColumns(
        {"chunk": salt(n_chunks), "bundle": explode(all_salts(col("n_bundles")))}
    )
    replicated_unmatched = skewed_rows.filter(is_unmatched).withColumns(
        {"chunk": explode(all_salts(n_chunks)), "bundle": salt(col("n_bundles"))}
    )
    extra_edges = materialize(
        _find_edges_within_groups(
            replicated_members.unionByName(replicated_unmatched),
            ["group", "chunk", "bundle"],
            similarity,
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_connected_components(roots.unionByName(extra_edges))
    )


def _find_edges_within_groups(
    df: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Group rows by ``keys`` and return edges between the ``known`` components of similar rows in each group."""
    edge_ddl = "node long, root long"
    schema = arrow_schema(df, edge_ddl)
    repartitioned = df.select(*keys, "known", "text", "signatures").repartition(
        shuffle_partition_count(df.sparkSession), *keys
    )

    def find_edges(group: pa.Table) -> pa.Table:
        return pa.table(_find_spanning_edges(group, similarity), schema=schema)

    return repartitioned.groupBy(*keys).applyInArrow(find_edges, edge_ddl)


def _find_spanning_edges(group: pa.Table, similarity: SimilarityConfig) -> list:
    """Merge the components of similar rows that share a signature, and return edges to the smallest merged id."""
    initial_components = group["known"].to_numpy()
    if initial_components.min() == initial_components.max():
        return [[], []]
    hashes, offsets = similarity.shingle_sets(group["text"])
    _, shingle_ids, shingle_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)
    max_overlap = row_sums(shingle_counts[shingle_ids] > 1, offsets)
    keys, key_offsets = unpack(group["signatures"], np.uint32)
    _, signature_ids, posting_lengths = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    postings = offsets_to_row_indices(key_offsets)[np.argsort(signature_ids)]
    posting_offsets = lengths_to_offsets(posting_lengths)

    components = initial_components.copy()
    shingle_mask = np.zeros(len(shingle_counts), bool)
    # Process rows with the fewest unshared shingles first, since they tend to match the most rows.
    pending = np.ones(len(group), bool)
    for row in np.argsort(sizes - max_overlap, kind="stable"):
        pending[row] = False
        is_candidate = similarity.holds(
            np.minimum(max_overlap, max_overlap[row]), sizes, sizes[row]
        )
        is_candidate &= pending & (components != components[row])
        if not is_candidate.any():
            continue
        row_signatures = signature_ids[key_offsets[row] : key_offsets[row + 1]]
        candidates = postings[
            concat_ranges(
                posting_offsets[row_signatures], posting_lengths[row_signatures]
            )
        ]
        candidates = np.unique(candidates[is_candidate[candidates]])
        shingle_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        overlap = row_sums(
            shingle_mask[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        shingle_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = False
        to_merge = np.append(
            components[
                candidates[similarity.holds(overlap, sizes[candidates], sizes[row])]
            ],
            components[row],
        )
        components[np.isin(components, to_merge)] = to_merge.min()
    changed = components != initial_components
    return [initial_components[changed], components[changed]]
