"""Sample data for the tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yescast.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é ß İ K 😀 a b c\x85d \x00 e\x1cf",
    "...!?",
    "x" * 3000,
]

_FUNCTION_WORDS = "the of and to in is that for".split()


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences that mix random pseudowords with English function words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(
            rng.choice("bdfglmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(_FUNCTION_WORDS) if i % 3 == 1 else pseudoword
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some that collide with operators' internal columns, each set to its own name."""
    names = (*names, "row", "value", "found", "count", "place", "words", "_key", "a.b")
    return df.withColumns({name: F.lit(name) for name in names})


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
