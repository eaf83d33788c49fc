"""Stateful streaming jobs per visitor. All events, including bots', are pre-aggregated before updating state."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.analytics.journeys import SESSION_GAP_MINUTES, assign_session_numbers
from footfall.etl.visitors import visitor_profiles
from footfall.functions.moments import floor_minutes, minutes, moment, seconds_between
from footfall.functions.text import null_to_blank
from footfall.functions.users import UNAUTHENTICATED, user_id, user_type
from footfall.operators.lineage import materialize
from footfall.operators.spines import get_column_bounds
from footfall.operators.workers import add_library_to_worker_path
from footfall.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    TIMESTAMP_NTZ,
    TEXT,
    VISITOR,
    build_schema,
)
from footfall.storage import files
from footfall.storage.changelog import ChangeLog
from footfall.streaming.job import AggregateJob, StreamJob

IDENTITIES_SCHEMA = build_schema(
    unique_visitor_id=TEXT,
    first_user_id=TEXT,
    latest_user_id=TEXT,
    has_conflict=BOOLEAN,
    browser=TEXT,
    os=TEXT,
    last_seen=TIMESTAMP_NTZ,
)
_PARTIAL_COUNTS_SCHEMA = build_schema(
    unique_visitor_id=TEXT,
    user_id=TEXT,
    user_type=TEXT,
    n_rows=LONG,
    first=LONG,
    last=LONG,
)
USER_TYPES_SCHEMA = build_schema(user_type=TEXT, nevents=LONG)
SESSIONS_SCHEMA = build_schema(
    unique_visitor_id=TEXT,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    nevents=LONG,
)


@dataclass(frozen=True)
class TrackIdentities(AggregateJob):
    """Tracks each visitor's first user, latest user and first device. Visitor state never expires."""

    @property
    def table(self) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.root}/identities", IDENTITIES_SCHEMA, [VISITOR]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        column_mapping = {"first_browser": "browser", "first_os": "os"}
        return (
            visitor_profiles(stream_df)
            .withColumnsRenamed(column_mapping)
            .select(IDENTITIES_SCHEMA.names)
        )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each task's events before the shuffle, like Spark's map-side partial aggregation."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            _PARTIAL_COUNTS_SCHEMA.names[:3], use_threads=False
        )
        partial_counts = grouped.aggregate(
            [([], "count_all"), ("time", "min"), ("time", "max")]
        )
        yield from partial_counts.rename_columns(
            _PARTIAL_COUNTS_SCHEMA.names
        ).to_batches()


def _count_retained_rows(user_stats: dict[str, tuple]) -> tuple[str, int]:
    """Return the user type and count of the rows that cleaning would retain for a visitor."""
    identified_users = {user: stats for user, stats in user_stats.items() if user}
    _, n_anonymous, _, last_anonymous_time = user_stats.get(
        "", (UNAUTHENTICATED, 0, 0, -math.inf)
    )
    if not identified_users:
        return UNAUTHENTICATED, n_anonymous
    _, first_user = min(
        (first_time, user) for user, (_, _, first_time, _) in identified_users.items()
    )
    last_seen = [
        (last_time, user) for user, (*_, last_time) in identified_users.items()
    ]
    _, latest_user = max(*last_seen, (last_anonymous_time, first_user))
    type_name, n_rows, *_ = identified_users[latest_user]
    return type_name, n_rows + n_anonymous * (latest_user == first_user)


def _update_visitor_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge partial counts into group state and emit deltas that replace the visitors' previous counts."""
    visitors = json.loads(state.get[0]) if state.exists else {}
    previous_counts = {}
    for pdf in arrivals:
        for (
            visitor,
            user,
            type_name,
            n_rows,
            first_time,
            last_time,
            _,
        ) in pdf.to_numpy().tolist():
            visitor_key = f"={visitor}" if isinstance(visitor, str) else ""
            user_stats = visitors.setdefault(visitor_key, {})
            if visitor_key not in previous_counts:
                previous_counts[visitor_key] = _count_retained_rows(user_stats)
            _, n_stored, stored_first, stored_last = user_stats.get(
                user, (type_name, 0, first_time, last_time)
            )
            user_stats[user] = (
                type_name,
                n_stored + n_rows,
                min(stored_first, first_time),
                max(stored_last, last_time),
            )
    state.update((json.dumps(visitors, separators=(",", ":")),))

    deltas = Counter()
    for visitor_key, (previous_type, n_previous) in previous_counts.items():
        type_name, n_rows = _count_retained_rows(visitors[visitor_key])
        deltas[previous_type] -= n_previous
        deltas[type_name] += n_rows
    yield pd.DataFrame(list(deltas.items()), columns=USER_TYPES_SCHEMA.names)


@dataclass(frozen=True)
class ReportUserTypes(StreamJob):
    """Maintains event counts by user type, reclassifying earlier events when a visitor logs in.

    Spark's state store holds each visitor's per-user counts, which determine that visitor's
    contribution to the report. A micro-batch updates only the visitors it contains: it retracts
    their previous contributions and adds their new ones.

    A Python call costs far more than processing one visitor's counts, so visitors are hashed into
    ``n_groups`` state groups. Aim for on the order of a hundred visitors per group. The value is
    persisted on the first run, and later changes to it are ignored.
    """

    n_groups: int = 4096

    def _group(self) -> Column:
        metadata_path = f"{self.root}/_user_type_groups"
        if not (n_groups := files.read_text(self.spark, metadata_path)):
            files.write_text(self.spark, metadata_path, n_groups := str(self.n_groups))
        return F.pmod(F.xxhash64(VISITOR), F.lit(int(n_groups)))

    @property
    def report(self) -> ChangeLog:
        """Change log with a snapshot of the report after each micro-batch."""
        return ChangeLog(
            self.spark, f"{self.root}/user_types", USER_TYPES_SCHEMA, ["user_type"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        add_library_to_worker_path()
        micros = seconds_between(moment(datetime.min), F.col("time")) * 1_000_000
        events_df = stream_df.select(
            VISITOR, null_to_blank(user_id()), user_type(user_id()), micros.cast(LONG)
        ).toDF(*_PARTIAL_COUNTS_SCHEMA.names[:3], "time")
        counts_df = events_df.mapInArrow(
            _preaggregate_batches, _PARTIAL_COUNTS_SCHEMA
        ).withColumn("group", self._group())
        return counts_df.groupBy("group").applyInPandasWithState(
            _update_visitor_state,
            USER_TYPES_SCHEMA,
            "tallies string",
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        by_type = self.report.read(epoch).unionByName(batch_df).groupBy("user_type")
        self.report.commit(epoch, by_type.agg(F.sum("nevents").alias("nevents")))

    def result(self) -> DataFrame:
        return self.report.read().where("nevents > 0")


def _merge_intervals(intervals_df: DataFrame, group_col: str) -> DataFrame:
    merged_df = intervals_df.groupBy(VISITOR, group_col).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("nevents").alias("nevents"),
    )
    return merged_df.drop(group_col)


@dataclass(frozen=True)
class TrackSessions(StreamJob):
    """Maintains visitor sessions, allowing late events to extend or merge them.

    ``session_window`` only emits sessions closed by the watermark and drops late events. This job
    instead aggregates each micro-batch into half-hour intervals and merges them with the same
    visitors' stored sessions.
    """

    @property
    def table(self) -> ChangeLog:
        """Change log of all sessions, including open ones, sorted by ``end_date`` for Parquet file skipping."""
        path = f"{self.root}/sessions"
        schema = build_schema(SESSIONS_SCHEMA, end_date=DATE)
        return ChangeLog(
            self.spark, path, schema, [VISITOR, "start_time"], sorted_by="end_date"
        )

    def within_reach(self, intervals_df: DataFrame, epoch: int) -> DataFrame:
        """Read the stored sessions of the intervals' visitors, pruning end dates too old to merge."""
        cutoff = moment(get_column_bounds(intervals_df, "start_time")[0]) - minutes(
            SESSION_GAP_MINUTES
        )
        is_recent = F.col("end_date") >= cutoff.cast(DATE)
        return self.table.read(
            epoch, intervals_df.select(VISITOR).distinct(), is_recent
        ).drop("end_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_bucket = floor_minutes(F.col("time"), SESSION_GAP_MINUTES)
        return stream_df.select(VISITOR, "time", "time", F.lit(1), time_bucket).toDF(
            *SESSIONS_SCHEMA.names, "slot"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        intervals_df = materialize(_merge_intervals(batch_df, "slot"))
        existing_df = materialize(self.within_reach(intervals_df, epoch))
        sessionized_df = assign_session_numbers(existing_df.unionByName(intervals_df))
        merged_df = materialize(_merge_intervals(sessionized_df, "session_number"))
        upserts_df = merged_df.join(existing_df, SESSIONS_SCHEMA.names, "left_anti")
        deletes_df = existing_df.join(merged_df, list(self.table.key), "left_anti")
        end_date = F.col("end_time").cast(DATE)
        change_dfs = (
            df.withColumn("end_date", end_date) for df in (upserts_df, deletes_df)
        )
        self.table.commit(epoch, *change_dfs)

    def result(self) -> DataFrame:
        return self.table.read().drop("end_date")
