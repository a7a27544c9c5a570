"""Credential detection and redaction, using a trigram index to prefilter the documents for each rule.

Data is processed only with Spark SQL functions. Offsets are zero-based code point positions with exclusive ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lagwise.llm import trigrams
from lagwise.llm.corpus import broadcast_if_small, let, select_texts, sanitized_text
from lagwise.sources.storage import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule for leftmost, non-overlapping ``pattern`` matches with at least ``min_length`` characters in ``group``.

    The reported span covers the full match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)"),
)


def scan(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan ``docs`` for secrets and return ``doc_id``, ``text_hash`` and ``spans``.

    Spans are ``(kind, start, end)`` structs, sorted by start offset and then by position in ``rules``.

    A rule scans only the documents whose postings satisfy its trigram query, or all documents if it has no
    required trigrams. ``index`` may be a persisted :func:`trigrams.build_index` result for the same documents.
    By default, an index is built for only the trigrams in ``rules``.

    Null or empty texts have no spans, and long texts are scanned in full. Rows are deduplicated by id and
    text. Rows with a null id cannot be indexed, so every rule scans them. Other columns are ignored, and
    empty input returns no rows.
    """
    texts_df, conditions = _prefilter_candidates(docs, rules, index)
    rule_matches = [
        when(cond, _matches(rule, i))
        for i, (rule, cond) in enumerate(zip(rules, conditions))
    ]
    all_matches = flatten(array_compact(array(*rule_matches)))
    key_cols = ["doc_id", "text_hash"]
    matches_df = texts_df.select(
        "doc_id", xxhash64("text").alias("text_hash"), all_matches.alias("found")
    )
    exploded_df = (
        matches_df.select(*key_cols, inline_outer("found"))
        .repartition(*key_cols)
        .distinct()
    )

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*key_cols, "rule").orderBy("number")
    )
    span = struct((col("end") - col("length")).alias("start"), "rule", "end")
    sorted_spans = sort_array(collect_list(when(col("accepted"), span)))
    kinds = lit([rule.kind for rule in rules])

    def add_kind(match: Column) -> Column:
        return struct(
            kinds[match["rule"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        )

    return (
        exploded_df.withColumn("end", end)
        .groupBy(*key_cols)
        .agg(transform(sorted_spans, add_kind).alias("spans"))
    )


def _prefilter_candidates(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, list[Column]]:
    """Return the texts joined to the index search results, and a candidate-row predicate for each rule."""
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != trigrams.MATCH_ALL]
    if index is None:
        index = trigrams.build_index(
            docs, set().union(*(query.trigrams() for query in selective_queries))
        )
    hits_df = broadcast_if_small(
        materialize(trigrams.search(index, selective_queries)),
        8 * (len(selective_queries) + 4),
    )
    doc_id = col("doc_id")

    def is_candidate(query: trigrams.TrigramQuery) -> Column:
        if query == trigrams.MATCH_ALL:
            return lit(True)
        bitmap = col("candidates")[selective_queries.index(query)]
        return doc_id.isNull() | (bitmap.bitwiseAND(trigrams.posting_bit(doc_id)) != 0)

    texts_df = (
        select_texts(docs)
        .withColumn("block", trigrams.posting_block(doc_id))
        .join(hits_df, "block", "left")
    )
    return texts_df, [is_candidate(query) for query in queries]


def _matches(rule: SecretRule, rule_index: int) -> Column:
    """Return each match in ``text`` with its length and preceding gap length, whose running sum gives offsets."""
    pattern = lit(rule.pattern)

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("number"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["value"]) >= rule.min_length).alias("accepted"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(full_matches))
        values = (
            regexp_extract_all("text", pattern, rule.group)
            if rule.group
            else full_matches
        )
        parts = arrays_zip(gaps, full_matches, values).cast(
            "array<struct<gap:string,whole:string,value:string>>"
        )
        return when(size(full_matches) > 0, transform(parts, build_match_struct))

    return let(regexp_extract_all("text", pattern, 0), build_match_array)


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``docs`` with ``marker``, using a single marker for overlapping secrets.

    All rows and columns are preserved, and texts without secrets, including nulls, are unchanged. If ``docs``
    has ``length_column``, it is updated to the new character count for redacted rows.
    """
    secrets_df = materialize(scan(docs, rules).filter(size("spans") > 0))
    secrets_df = broadcast_if_small(secrets_df, 64 * (size("spans") + 1))
    rows_df = docs.select(
        struct("*").alias("row"),
        col("doc_id").alias("id"),
        sanitized_text().alias("text"),
    )
    join_condition = col("id").eqNullSafe(col("doc_id")) & (
        xxhash64("text") == col("text_hash")
    )

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_column not in docs.columns:
            return row
        return row.withField(
            length_column, length(text).cast(docs.schema[length_column].dataType)
        )

    redacted_row = let(_replace_spans(col("text"), col("spans"), marker), with_text)
    output_row = when(col("spans").isNull(), col("row")).otherwise(redacted_row)
    return (
        rows_df.join(secrets_df, join_condition, "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace ``spans`` with ``marker``, keeping the text between the n-th smallest end and the next start.

    The text is encoded as fixed-width UTF-32 so that each substring is cheap to extract.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gap_ends = array_append(spans["start"], length(text).cast("long"))

    def extract_gaps(utf32_text: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            gap_bytes = substring(
                utf32_text,
                (4 * start + 1).cast("int"),
                (4 * (stop - start)).cast("int"),
            )
            # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text itself.
            return when(
                start <= stop,
                decode(concat(lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32"),
            )

        return zip_with(gap_starts, gap_ends, slice_text)

    return concat_ws(marker, let(encode(text, "UTF-32"), extract_gaps))
