"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key home spans start end length offset pool found member bands lang_pred score kept "
    "n_words item_id item_ids counted payload node space count"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal ones, then repartition."""
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    ).repartition(3)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, with conflicting columns added."""
    return with_conflicting_columns(make_df("doc_id bigint, text string", rows))


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> Rows:
    """Return rows with nulls, empty and long texts, duplicate rows and ids, and multibyte text."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f "),
        (None, random_text("no id", 60)),
        (None, None),
        (904, random_text("twice", 50)),
        (904, random_text("twice", 50)),
        (904, random_text("same id", 50)),
        (905, random_text("long", 70_000)),
        (906, "Ünï cödé 漢字 🙂 é \x00 it's <|endoftext|>!"),
    ]


def stored(data_dir: str, table_name: str, columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns.split())
    return list(zip(*table.to_pydict().values()))
