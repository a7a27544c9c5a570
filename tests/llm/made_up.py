"""Small test datasets for the corpus operators. All prose, insults and credentials in these tests are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va xe zi ño ré".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  two   spaces\tand\r\n\nbreaks \n end ",
    "\ufeffnaïve cafe\u0301 ΟΔΟΣ İstanbul ß 漢字かな 🙂🙂 \u0301x",
    "a\u00a0  b \u00a0c \u2003 d\u3000e\u0085f\x1cg\x0bh\x00i",
    "one <|endoftext|> two  <|endoftext|><|startoftext|>three <|ENDOFTEXT|>",
    "we'll 's  'd 12345 3.14 x1 -7",
    "ab" * 3000,
    " " * 700 + "x",
]

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = "block bucket words spans score label kept n_words n_tokens ids row id text_hash group seeds".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=n_words)
    return (
        "".join(
            word + sep for word, sep in zip(words(rng, n_words), separators)
        ).rstrip(" ,.\n")
        + "."
    )


def make_documents_df(spark, rows, n_partitions: int = 3, key: str = "doc_id"):
    """Build a DataFrame from (id, text) tuples or auto-numbered texts, adding columns whose names may collide."""
    pairs = [
        row if isinstance(row, tuple) else (row_id, row)
        for row_id, row in enumerate(rows)
    ]
    columns = {
        key: pa.array([row_id for row_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{
            name: pa.array(["extra"] * len(pairs), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long text, a duplicate row and a row with a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(0), long_text_words)])
    )
    return [*rows, rows[5], (None, "no id here")]


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
