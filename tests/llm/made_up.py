"""Helpers for building test corpus DataFrames. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "1234 ?!",
    "One",
    "two WORDS",
    "nul\x00 and\x0bvertical\x1ftab\x85next\xa0line\u2028end",
    "İstanbul ΟΔΥΣΣΕΥΣ Kelvin ſ e\u0301 ǅ 漢字かな 👩\u200d👩\u200d👧 \U0010ffff",
    "x" * 5000,
]

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ed", "st", "wh", "ble"],
    "bb": ["sch", "ung", "keit", "ö", "ver", "zu", "ß", "ein"],
    "cc": ["жи", "ны", "ов", "ка", "ст", "ло"],
}


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a `documents` DataFrame, using each text's index as its `doc_id`."""
    rows = [
        (i, text, "aa", "site", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "id", "odd.name")})


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_dicts(df)}
