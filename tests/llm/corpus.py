"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from stockwright.session import create_small_dataframe

SYLLABLES = "ka lo mi ne su ta ri po de vu an el or is um tra ble sto gan fer".split()
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "key size shard slot byte_offset documents partition first copies target source_size weight "
    "due kept reason n_words secrets score lang_pred n_tokens leaks digest spans removed "
    "ids decoded runs collapsed n_dropped "
    "kept_bytes id node component keep_one row col count _ odd.name `ticked`"
).split()


def generate_prose(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words that compress about as well as natural text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + [",", "."])
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Replace, delete or insert words at random positions in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(1000)}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [new_word], [], [words[pos], new_word]]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. A plain list of texts is numbered from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, and duplicate texts, ids and rows."""
    duplicate_row = (6, generate_prose("twice", 60), "aa", "web", 1)
    return [
        (1, None, "aa", "web", None),
        (2, "", "aa", "web", 0),
        (3, " \t\r\n\x0b\x0c", None, "", 6),
        (4, generate_prose("long", 120_000), "aa", "books", 1),
        (5, generate_prose("tie", 50), None, None, None),
        duplicate_row,
        duplicate_row,
        (7, generate_prose("first of a kind", 50), "aa", "web", 1),
        (7, generate_prose("second of a kind", 50), "aa", None, 1),
        (8, generate_prose("tie", 50), "aa", "books", 1),
        (9, "\0é\U0001f527  ", "aa", "web", 5),
        (None, generate_prose("no id", 50), "aa", "web", 1),
        (None, None, None, None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows plus each conflicting column, set to its own name."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    df = create_small_dataframe(
        spark, make_edge_case_rows(), DOCUMENT_SCHEMA
    ).repartition(2, "doc_id")
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, [], DOCUMENT_SCHEMA)


def collect_and_check_annotated_rows(result_df: DataFrame, *added_columns: str) -> list:
    """Collect an operator's output for ``make_edge_case_documents``, asserting that the input
    rows are preserved and that only ``added_columns`` were added or overwritten."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in added_columns
    ]
    base_columns = [column.split()[0] for column in DOCUMENT_SCHEMA.split(", ")]
    assert result_df.columns == [
        *base_columns,
        *passthrough_columns,
        "tags",
        *added_columns,
    ]
    rows = result_df.collect()
    assert sorted((row[:5] for row in rows), key=repr) == sorted(
        make_edge_case_rows(), key=repr
    )
    assert all(row[name] == name for row in rows for name in passthrough_columns)
    return rows
