"""The standard report: events per country, and events by user type."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.users import user_type
from footfall.operators.concurrency import map_concurrently
from footfall.schemas import LOCATION_DIM, LONG, TEXT, USER_DIM, Dimension, build_schema
from footfall.storage.warehouse import StarSchema

ROW_NUMBER_HEADING = "Row Num #"
PER_COUNTRY = "Events Per Country"
BY_USER_TYPE = "Events by User Type"

_LABEL_COLUMNS = {PER_COUNTRY: "country", BY_USER_TYPE: "user_type"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _ranked(counts_df: DataFrame, label_name: str, label: Column) -> DataFrame:
    """Sum ``count`` by label and add a zero-based row number, ordered by descending total.

    The unpartitioned window only processes one row per country or user type.
    """
    totals = counts_df.groupBy(label.alias(label_name)).agg(
        F.sum("count").alias("nevents")
    )
    row_number = F.row_number().over(
        Window.orderBy(F.desc("nevents"), F.asc_nulls_first(label_name))
    )
    return totals.withColumn("row_num", row_number.cast(LONG) - 1)


def count_by_country(cleaned: DataFrame) -> DataFrame:
    """Count cleaned events by country, returning ``(country, nevents, row_num)``."""
    return _ranked(cleaned.withColumn("count", F.lit(1)), "country", F.col("country"))


def count_by_user_type(cleaned: DataFrame) -> DataFrame:
    """Count cleaned events by user type, returning ``(user_type, nevents, row_num)``."""
    return _ranked(cleaned.withColumn("count", F.lit(1)), "user_type", user_type())


def _count_facts_per_member(star: StarSchema, dimension: Dimension) -> DataFrame:
    """Count facts per dimension member, aggregating before the join to avoid skew from hot keys."""
    counts_df = star.facts.groupBy(dimension.fact_key).count()
    return counts_df.join(star.members(dimension), dimension.fact_key, "left")


def report_sheets(star: StarSchema) -> dict[str, DataFrame]:
    """Return both report sheets, keyed by title. Facts with orphan keys are still counted."""
    return {
        PER_COUNTRY: _ranked(
            _count_facts_per_member(star, LOCATION_DIM), "country", F.col("country")
        ),
        BY_USER_TYPE: _ranked(
            _count_facts_per_member(star, USER_DIM), "user_type", user_type()
        ),
    }


def _sheet_path(report_path: str, title: str) -> str:
    return f"{report_path}/{title.lower().replace(' ', '_')}"


def write_report(
    star: StarSchema, report_path: str, file_format: str = "parquet"
) -> str:
    """Write one dataset per sheet, overwriting any existing report, and return the report path."""
    sheets = report_sheets(star)
    options = _FORMAT_OPTIONS[file_format]

    def write_sheet(title: str) -> None:
        row_number = F.col("row_num").alias(ROW_NUMBER_HEADING)
        sheet = sheets[title].select(row_number, _LABEL_COLUMNS[title], "nevents")
        sheet.write.save(
            _sheet_path(report_path, title), file_format, "overwrite", **options
        )

    map_concurrently(star.facts.sparkSession, list(sheets), write_sheet)
    return report_path


def read_report(
    spark: SparkSession, report_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a saved report into a single DataFrame of ``(title, row_num, label, nevents)``."""
    # Override nullValue: by default, the CSV reader treats a quoted empty label as null.
    sheets = []
    options = {**_FORMAT_OPTIONS[file_format], "nullValue": "\0"}
    for title, label_name in _LABEL_COLUMNS.items():
        schema = build_schema(
            **{ROW_NUMBER_HEADING: LONG, label_name: TEXT, "nevents": LONG}
        )
        sheet = spark.read.load(
            _sheet_path(report_path, title), file_format, schema, **options
        )
        sheets.append(
            sheet.select(F.lit(title), "*").toDF("title", "row_num", "label", "nevents")
        )
    return reduce(DataFrame.unionByName, sheets)
