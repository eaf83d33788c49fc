"""Test helpers for building small DataFrames and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.dataset import TABLE_SCHEMAS

NO_BROADCAST_CONF = {
    "spark.footfall.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(schema: StructType, values: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, values: Iterable[Sequence]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, values), schema)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(to_tuples(df.select(*columns or "*").toArrow()), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if Path(path := f"{data_dir}/{name}.parquet").exists():
                connection.read_parquet(path).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error in doubles."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    if pa.float64() not in actual.schema.types:
        actual_rows = Counter(to_tuples(actual))
        expected_rows = Counter(to_tuples(expected))
        assert (
            list(actual_rows - expected_rows)[:3],
            list(expected_rows - actual_rows)[:3],
        ) == ([], [])
        return
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_row


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class JobMetrics:
    """Metrics for the Spark jobs run in a ``measured`` block. ``rows_read`` includes checkpoint reads."""

    n_jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_in_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Record a Spark event log during the block and aggregate its job metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    log_name = uuid4().hex
    log_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / log_name, encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            metrics.n_jobs += event["Event"] == "SparkListenerJobStart"
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_in_task = max(
                    metrics.most_rows_in_task, shuffle_rows_read
                )
