"""A trigram inverted index and Boolean trigram queries for prefiltering regex searches.

Every match of a regex satisfies its trigram query. The index is built on lowercased text and queries use only
ASCII trigrams, so one index supports both case-sensitive and case-insensitive patterns. Indexing and searching
use only built-in Spark SQL functions.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
)

from lagwise.llm.corpus import select_texts_with_id

_MAX_EXACT_STRINGS = 16
_BLOCK_BITS = 6


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every text matching ``pattern`` must satisfy.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses regex syntax that differs between
    Java and Python.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    nested_class = re.search(r"\[[^\]]*\[", re.sub(r"\\.", "", pattern))
    if (
        nested_class
        or r"\v" in pattern
        or r"\0" in pattern
        or re.search(r"\(\?[a-z]*x", pattern)
    ):
        return MATCH_ALL
    return _as_query(_analyze_concatenation(parsed))


def _all_of(terms: Iterable) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_concatenation(nodes: Iterable) -> set[str] | TrigramQuery:
    """Return the exact strings a concatenation can match if there are few, otherwise the AND of its parts' queries."""
    conjuncts, exact_strings = [], {""}
    for result in (_analyze_node(*node) for node in nodes):
        if isinstance(result, TrigramQuery):
            conjuncts, exact_strings = [*conjuncts, _as_query(exact_strings), result], {
                ""
            }
        elif len(exact_strings) * len(result) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, _as_query(exact_strings)], result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _all_of([*conjuncts, _as_query(exact_strings)]) if conjuncts else exact_strings
    )


def _analyze_node(opcode, value) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return {chr(value).lower()} if value < 0x80 else MATCH_ALL
        case syntax.RANGE if value[1] - value[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_concatenation(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_concatenation(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats:
                return _as_query(
                    _analyze_concatenation(list(body) * min(min_repeats, 3))
                )
            return (
                _analyze_alternation([{""}, _analyze_concatenation(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(branches: list) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(merged := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of(map(_as_query, branches))


def posting_block(doc_id: Column) -> Column:
    """Return the posting list block that a document belongs to.

    Posting lists are split into blocks of 64 ids so that a frequent trigram does not become a hot key.
    """
    return shiftright(doc_id, _BLOCK_BITS)


def posting_bit(doc_id: Column) -> Column:
    """Return the bit mask for a document within its block's postings."""
    bit_index = doc_id.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Return ``trigram``, ``block`` and ``postings``, a bitset of the block's documents that contain the trigram.

    If ``vocabulary`` is None, every three-byte sequence is indexed, so the index can be reused for any pattern.
    """
    lowercased = select_texts_with_id(docs).select(
        "doc_id", lower("text").cast("binary").alias("bytes")
    )
    starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    trigrams = lowercased.select("*", explode_outer(starts).alias("start")).select(
        "doc_id", substring("bytes", col("start"), 3).cast("string").alias("trigram")
    )
    if vocabulary is not None:
        trigrams = trigrams.filter(col("trigram").isin(sorted(vocabulary)))
    doc_id = col("doc_id")
    return trigrams.groupBy("trigram", posting_block(doc_id).alias("block")).agg(
        bit_or(posting_bit(doc_id)).alias("postings")
    )


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return ``block`` and ``candidates`` (one bitset per query) for each block that matches at least one query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings_map = map_from_entries(collect_list(struct("trigram", "postings")))
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings_map.alias("postings"))
    )

    def evaluate_term(term: TrigramQuery | str) -> Column:
        if isinstance(term, str):
            return coalesce(try_element_at("postings", lit(term)), lit(0))
        combine = Column.bitwiseAND if term.needs_all else Column.bitwiseOR
        return reduce(combine, map(evaluate_term, term.terms))

    candidates = blocks.select(
        "block",
        array(*map(evaluate_term, queries)).cast("array<long>").alias("candidates"),
    )
    return candidates.filter(exists("candidates", lambda bits: bits != 0))
