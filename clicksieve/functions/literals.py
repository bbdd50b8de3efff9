"""Embed small lists of settings as query plan literals, avoiding joins and Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def explode_literals(rows: Iterable[Sequence[object]], schema: str) -> Column:
    """Return a generator that repeats each input row per entry in `rows`, adding its columns."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return F.inline(F.from_json(F.lit(rows_json), ArrayType(struct)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal `rows`."""
    return spark.range(1, numPartitions=1).select(explode_literals(rows, schema))
