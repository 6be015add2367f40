"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df
from tests.comparing import collect_tuples, sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "1234 ... !!",
    "İSTANBUL ΟΔΟΣ é 😀 漢字 x",
    "x" * 200_000,
    "a b " * 40_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "count",
    "label",
    "score",
    "line",
    "removed",
    "fingerprint",
    "leader",
    "leaks",
    "a.b",
)


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(enumerate(texts))


def make_documents_with_ids(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return make_df("doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> str:
    """Generate text from random words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(df))
