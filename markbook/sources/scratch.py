"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from markbook.sources.tables import parquet_writer


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without, and gets a new one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="markbook-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared scratch directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_flags(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, bool]]:
    """Checkpoint `rows` and, in the same pass, flag which of the named `conditions` match at least one row."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *_build_flag_aggregates(conditions))
    )
    return checkpointed_df, {
        name: bool(matched) for name, matched in observation.get.items()
    }


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike a checkpoint, this provides size statistics and predicate pushdown."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def set_aside(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize_as_parquet`, but delete the files on exit. Uses far less storage than a checkpoint."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    parquet_writer(rows).save(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def set_aside_noting(
    rows: DataFrame, purpose: str, **conditions: str
) -> Iterator[tuple[DataFrame, dict[str, bool]]]:
    """Temporarily materialize `rows` and, in the same pass, flag which `conditions` match at least one row."""
    observation = Observation()
    with set_aside(
        rows.observe(observation, *_build_flag_aggregates(conditions)), purpose
    ) as materialized_df:
        yield materialized_df, {
            name: bool(matched) for name, matched in observation.get.items()
        }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _build_flag_aggregates(conditions: dict[str, str]) -> list[Column]:
    return [
        expr(f"any({predicate}) as {name}") for name, predicate in conditions.items()
    ]
