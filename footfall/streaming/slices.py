"""Streaming metrics per five-minute slice. The state store holds rows per slice, not per event."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.etl.countries import country_aliases, with_country
from footfall.etl.landing import parse_feed, valid_lines
from footfall.functions.periods import slice_end, slice_start, format_timeperiod
from footfall.schemas import LONG, TIMESTAMP_NTZ, TEXT, build_schema
from footfall.storage.changelog import ChangeLog
from footfall.streaming.job import AggregateJob

COUNTRY_SLICES_SCHEMA = build_schema(
    slice_start=TIMESTAMP_NTZ, country=TEXT, nevents=LONG
)
LATE_SLICES_SCHEMA = build_schema(
    slice_start=TIMESTAMP_NTZ,
    timeperiod=TEXT,
    n_lines=LONG,
    n_late=LONG,
    refetch_after=TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class CountCountrySlices(AggregateJob):
    """Counts events per slice and country. Late events are counted in their event-time slice."""

    countries: DataFrame

    @property
    def table(self) -> ChangeLog:
        path = f"{self.root}/country_slices"
        return ChangeLog(
            self.spark, path, COUNTRY_SLICES_SCHEMA, ["slice_start", "country"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_country(stream_df, country_aliases(self.countries))
            .groupBy(slice_start(F.col("time")).alias("slice_start"), "country")
            .agg(F.count("*").alias("nevents"))
        )


@dataclass(frozen=True)
class WatchLateSlices(AggregateJob):
    """Tracks slices with feed lines that arrived after the slice ended and so missed its poll."""

    @property
    def table(self) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.root}/late_slices", LATE_SLICES_SCHEMA, ["slice_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        start = F.col("slice_start")
        return (
            valid_lines(parse_feed(stream_df))
            .withColumn("slice_start", slice_start(F.col("time")))
            .groupBy(start)
            .agg(
                format_timeperiod(start, slice_end(start)).alias("timeperiod"),
                F.count("*").alias("n_lines"),
                F.count_if(F.col("received_at") > slice_end(start)).alias("n_late"),
                F.max("received_at").alias("refetch_after"),
            )
            .filter("n_late > 0")
        )
