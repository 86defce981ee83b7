"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "node",
        "copies",
        "copy",
        "size",
        "spans",
        "words",
        "word",
        "start",
        "block",
    ),
    *(
        "score",
        "Shard",
        "slot",
        "n_words",
        "label",
        "part",
        "first",
        "_place",
        "a.b",
        "c`d e",
    ),
)

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank, long and unusual texts, and duplicate IDs and rows."""
    duplicate_row = (9001, random_text(1, 60), "en", "a")
    return [
        duplicate_row,
        duplicate_row,
        (9001, random_text(2, 50), "en", "a"),
        (None, random_text(3, 40), "en", "b"),
        (None, random_text(4, 45), None, None),
        (None, None, None, None),
        (9002, None, "de", "a"),
        (9003, "", "fr", "empty"),
        (9004, " \t\r\n\x0b\x0c ", "en", "Z"),
        (9005, "One", "en", "é"),
        (9006, "  TWO Words\n", None, "\U0001f600"),
        (9007, "ÉCOLE école İ a b c \x1c\x00 東京 \U0001f600", "fr", "￮"),
        (9008, "12 345 !!! ... ×", "en", None),
        (-9009, random_text(5, 30_000), "en", "long"),
        (2**62, "x" * 20_000, "en", "long"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    docs = spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def min_id_per_component(
    num_nodes: int, edges: list[tuple[int, int]], ids: list
) -> list:
    """Return the minimum non-null ID in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
