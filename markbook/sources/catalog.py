"""Read input tables from a folder that stores each as `<name>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from markbook.schemas import INPUT_TABLE_SCHEMAS, UPSERT_KEYS
from markbook.sources.feeds import FolderFeed
from markbook.sources.tables import KeyedTable, is_keyed_table


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the input table `name` from `path`, which holds plain Parquet or a keyed table maintained by a job."""
    if name in UPSERT_KEYS and is_keyed_table(spark, path):
        return KeyedTable(
            spark, path, INPUT_TABLE_SCHEMAS[name], UPSERT_KEYS[name]
        ).read()
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, f"{folder}/{name}.parquet", name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def open_feed(spark: SparkSession, folder: str, name: str) -> FolderFeed:
    """Open a message table as a feed that streaming jobs can consume."""
    return FolderFeed(spark, f"{folder}/{name}.parquet")
