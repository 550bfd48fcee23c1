"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def prose(seed: object, n_words: int = 80) -> str:
    """Generate random text with punctuation and line breaks. Each seed gives a distinct word sequence."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x1c\x85\xa0 no break\ufeff",
    "İstanbul \u212aELVIN ÉCOLE école ß",
    "😀 漢字かな 👩\u200d👩\u200d👧 e\u0301 " * 30,
    "it's we'll they're ''s   \n\n  x'",
    "a" * 700,
    "ab " * 300,
    "same line\nsame line\r\nsame line\n\n \n \n",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source DataFrame of texts with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (`doc_id`, `text`, `source`) tuples."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def by_id(result: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by `doc_id`, nulls last."""
    return result.toArrow().sort_by("doc_id").to_pylist()
