"""Shared test helpers for building small tables and comparing results regardless of row order."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markbook.plans import sql
from markbook.schemas import INPUT_TABLE_SCHEMAS, MESSAGES_SCHEMA

BASE_TIMESTAMP = datetime(2024, 10, 1, 9, tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from rows. Decimals may be given as numbers or strings, and dates as ISO strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def coerce(value, field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if pa.types.is_date(field.type) and isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: coerce(value, field)
            for value, field in zip(row, arrow_schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_table(data_dir: Path, name: str, rows) -> None:
    pq.write_table(
        make_arrow_table(INPUT_TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals and dates to strings to keep expected values readable."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [
        tuple(str(v) if isinstance(v, Decimal | date) else v for v in record.values())
        for record in records
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_tick_message(
    seq: int,
    ticker: str,
    price,
    day: str,
    exchange: str | None = "EXA",
    minute: float = 0,
):
    payload = json.dumps(
        {"TICK": ticker, "PRICE": price, "DATE": day, "EXCHANGE": exchange}
    )
    return seq, payload, BASE_TIMESTAMP + timedelta(minutes=minute)


def make_valuation_message(
    seq: int, investor: str, portfolio: str, day: str, value, change=0, change_pct=0
):
    body = {
        "investor_id": investor,
        "portfolio_id": portfolio,
        "date": day,
        "value": value,
    }
    return (
        seq,
        json.dumps({**body, "change": change, "change_pct": change_pct}),
        BASE_TIMESTAMP,
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("set timezone = 'UTC'")
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Only floating-point columns get a rounding tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    scalar_cols = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in sorted(scalar_cols, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            name not in scalar_cols or actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if name in float_cols:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    actual_value == expected_value
                ), f"{actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir) -> None:
    expected = (
        connect_duckdb(data_dir).sql(sql.load_statement(query_name)).to_arrow_table()
    )
    assert expected.num_rows, "the tables give this query nothing to find"
    assert_same_rows(df.toArrow(), expected)


def send(feed_dir: Path, messages) -> None:
    """Append messages to a folder feed as a single Parquet file."""
    feed_dir.mkdir(exist_ok=True)
    table = (
        messages
        if isinstance(messages, pa.Table)
        else make_arrow_table(MESSAGES_SCHEMA, messages)
    )
    pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir())):04d}.parquet")


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0


@contextmanager
def measured(**settings: str) -> Iterator[ExecutionMetrics]:
    """Measure the block's Spark jobs under temporary `spark.sql` settings. The metrics are populated on exit."""
    spark = SparkSession.active()
    metrics = ExecutionMetrics()
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    original_settings = {name: spark.conf.get(f"spark.sql.{name}") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield metrics
    finally:
        for name, value in original_settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.collected_bytes += stage.resultSize()
