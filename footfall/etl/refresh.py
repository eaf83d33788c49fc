"""Run the full pipeline in one application, from the source table or events API to the report."""

import logging
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.etl import cleaning, extract, polling, report, slices, star
from footfall.functions.periods import ALL_TIME, Period
from footfall.quality.polling import find_coverage_gaps
from footfall.sources.events_api import Transport, fetch_responses
from footfall.storage import files
from footfall.storage.stages import STAGES, StageStore
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The methods of Refresh that make up a run, in execution order.
STEPS = (
    "empty_raw",
    "stage_source",
    "clean",
    "reset_warehouse",
    "load_dimensions",
    "load_facts",
    "write_report",
)


@dataclass(frozen=True)
class Refresh:
    """A full refresh of the stages, warehouse and report under ``root``.

    Each step reads only persisted data and fully overwrites its own output, so any step can run
    independently and an interrupted step is safe to rerun.
    """

    spark: SparkSession
    root: str
    source: DataFrame
    countries: DataFrame
    period: Period = ALL_TIME
    grain: str = "day"

    @property
    def stages(self) -> StageStore:
        """The store for the raw and preprocess stages."""
        return StageStore(self.spark, f"{self.root}/stages", self.grain)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that stores the star schema."""
        return Warehouse(self.spark, f"{self.root}/warehouse")

    @property
    def report_location(self) -> str:
        """The output path of the report."""
        return f"{self.root}/report"

    def run(self, *, resume: bool = False, until: str = STEPS[-1]) -> None:
        """Run the steps up to and including ``until``, stopping at the first failure.

        With ``resume``, the steps that the last run recorded as finished are skipped, so use the
        same source and period as that run.
        """
        requested_steps = STEPS[: STEPS.index(until) + 1]
        finished = self.finished_steps() if resume else []
        self._record(finished)
        for step in requested_steps[len(finished) :]:
            log.info("refresh of %s: %s", self.root, step)
            getattr(self, step)()
            finished.append(step)
            self._record(finished)

    def finished_steps(self) -> list[str]:
        """Return the steps recorded as finished. A truncated entry counts as unfinished."""
        recorded = files.read_text(self.spark, f"{self.root}/_finished_steps").split()
        return [
            step for step, entry in zip(STEPS, recorded, strict=False) if step == entry
        ]

    def row_counts(self) -> DataFrame:
        """Return ``(dataset, n_rows)`` for each dataset written by a finished refresh."""
        datasets = {name: self.stages.stage(name).read() for name in STAGES}
        datasets |= {
            name: table.read() for name, table in self.warehouse.tables().items()
        }
        datasets["report"] = report.read_report(self.spark, self.report_location)
        counts = (
            df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
            for name, df in datasets.items()
        )
        return reduce(DataFrame.unionByName, counts)

    def empty_raw(self) -> None:
        """Truncate the raw stage to remove batches from earlier runs."""
        self.stages.truncate("raw")

    def stage_source(self) -> None:
        """Load the source into the raw stage in five-minute batches."""
        slices.backfill(self.source, self.stages, self.period)

    def clean(self) -> None:
        """Clean the raw stage into the preprocess stage."""
        cleaning.clean_store(self.stages, self.countries)
        self.__dict__.pop("_star_load", None)

    def reset_warehouse(self) -> None:
        """Recreate the warehouse tables, and block reports until the facts are loaded."""
        self.warehouse.reset(loading=True)

    def load_dimensions(self) -> None:
        """Validate and write the four dimensions."""
        self._star_load.load_dimensions()

    def load_facts(self) -> None:
        """Validate and write the facts."""
        self._star_load.load_facts()

    def write_report(self) -> None:
        """Write the report from the stored tables."""
        report.write_report(self.warehouse.read_complete(), self.report_location)

    @cached_property
    def _star_load(self) -> star.StarLoad:
        """The loader, cached so both load steps share one scan of the current preprocess stage."""
        return star.StarLoad(
            self.stages.preprocess.read(), self.countries, self.warehouse
        )

    def _record(self, finished: list[str]) -> None:
        files.write_text(
            self.spark, f"{self.root}/_finished_steps", "\n".join(finished)
        )


@dataclass(frozen=True)
class ApiRefresh(Refresh):
    """A refresh whose ``source`` holds events API responses.

    With a ``transport``, it holds planned requests instead, which are sent in the staging step.
    Failed fetches, skipped envelopes and coverage gaps are stored alongside the stages. With
    ``strict``, a coverage gap fails the run before the warehouse is modified.
    """

    strict: bool = False
    transport: Transport | None = None

    def stage_source(self) -> None:
        """Extract the responses into the raw stage, replacing any output from earlier attempts."""
        stages = self.stages
        for table in (stages.raw, stages.fetch_problems):
            if table.parts():
                table.truncate()
        if self.transport:
            fetches = extract.stage_responses(
                fetch_responses(self.source, self.transport), stages
            )
        else:
            fetches = extract.stage_responses(self.source, stages, self.period)
        stages.fetch_gaps.overwrite(find_coverage_gaps(fetches))
        if self.strict:
            polling.require_no_gaps(stages.fetch_gaps.read())
