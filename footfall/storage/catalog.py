"""Register warehouse tables in the Spark catalog so other sessions can query them with SQL."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import aggregate, get_rows_per_task
from footfall.schemas import DIMENSIONS, FACT_TABLE
from footfall.storage import files
from footfall.storage.warehouse import Warehouse

TABLE_NAMES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Register the five tables as ``<database>.fact_events`` and so on, without copying data.

    These are external tables over the warehouse directories, so they pick up later loads. As with
    any table, a session that has already read one needs ``REFRESH TABLE`` to see new rows.
    Existing external tables with the same names are replaced. Managed tables raise an error, since
    dropping them would delete their files. With a non-persistent catalog, call this once per
    application.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a warehouse's name may only hold letters, digits and _, got {database!r}"
        )
    warehouse.read_complete()
    spark = warehouse.spark
    tables = warehouse.tables()
    db_location = files.qualify_path(spark, f"{warehouse.root}/other_tables")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(db_location)}"
    )

    qualified_names = {table: f"`{database}`.{table}" for table in TABLE_NAMES}
    for existing_name in filter(spark.catalog.tableExists, qualified_names.values()):
        if spark.catalog.getTable(existing_name).tableType != "EXTERNAL":
            raise ValueError(f"{existing_name} exists and is not an external table")
    for table, qualified_name in qualified_names.items():
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        location = files.qualify_path(spark, tables[table].path)
        spark.catalog.createTable(
            qualified_name,
            location,
            "parquet",
            tables[table].schema,
            recursiveFileLookup="true",
        )


def _find_high_cardinality_columns(df: DataFrame) -> dict[str, int]:
    """Return the approximate distinct counts that exceed the per-task row limit, by column."""
    limit = get_rows_per_task(df.sparkSession)
    if df.count() <= limit:
        return {}
    estimates = df.agg(
        *(F.approx_count_distinct(name, 0.2) for name in df.columns)
    ).first()
    return {name: n for name, n in zip(df.columns, estimates) if n > limit}


def profile_tables(spark: SparkSession, database: str) -> DataFrame:
    """Profile each column of a registered warehouse: type and row, null and exact distinct counts.

    Low-cardinality columns share one scan. High-cardinality columns are aggregated separately.
    """

    def profile_table(table: str) -> DataFrame:
        df = spark.table(f"`{database}`.{table}")
        dtypes = dict(df.dtypes)
        high_cardinality = _find_high_cardinality_columns(df)

        def build_stats(
            column: str, n_rows: Column, n_null: Column, n_distinct: Column
        ) -> Column:
            return F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(dtypes[column]).alias("data_type"),
                n_rows.alias("n_rows"),
                n_null.alias("n_null"),
                n_distinct.alias("n_distinct"),
            )

        def profile_column(column: str) -> DataFrame:
            counts_df = aggregate(
                df, [column], high_cardinality[column], F.count("*").alias("_n")
            )
            n_null = F.sum(F.when(F.isnull(column), F.col("_n")).otherwise(0))
            return counts_df.agg(
                F.array(build_stats(column, F.sum("_n"), n_null, F.count(column)))
            )

        stats_exprs = [
            build_stats(
                column,
                F.count("*"),
                F.count_if(F.isnull(column)),
                F.count_distinct(column),
            )
            for column in dtypes
            if column not in high_cardinality
        ]
        profiles = [
            *map(profile_column, high_cardinality),
            *([df.agg(F.array(*stats_exprs))] if stats_exprs else []),
        ]
        return (
            reduce(DataFrame.union, profiles)
            .toDF("columns")
            .select(F.inline("columns"))
        )

    return reduce(DataFrame.unionByName, map(profile_table, TABLE_NAMES))
