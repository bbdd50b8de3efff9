"""Read the tables stored in a data folder.

Each table is `<name>.parquet`: a single file, or a folder of files with any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.folders import Folder
from clicksieve.operators.events import filter_complete
from clicksieve.schemas import SCHEMAS
from clicksieve.sources.watching import file_stream_reader


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table, selecting only the columns in its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def read_events(
    spark: SparkSession, data_dir: str, name: str = "ad_events"
) -> DataFrame:
    """Read an events table, dropping incomplete rows."""
    return filter_complete(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream. All existing rows arrive in the first micro-batch."""
    schema = StructType.fromDDL(SCHEMAS[name])
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return file_stream_reader(spark).schema(schema).parquet(path).select(*schema.names)
