"""Small corpus builders and pure-Python text helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word insertions, substitutions or deletions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type > 0)] = [f"e{rng.randrange(4)}"] * (
            edit_type < 2
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2).cache()


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
