"""Poll the events API, ``GET /v1/events/?timeperiod=start::end``, from the executors."""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import schemas
from footfall.functions.periods import (
    SLICE,
    SLICE_MINUTES,
    Period,
    slice_end,
    format_timeperiod,
)
from footfall.operators.lineage import materialize
from footfall.operators.spines import time_spine
from footfall.operators.workers import add_library_to_worker_path
from footfall.storage.table import conform_to_schema

EVENTS_ROUTE = "/v1/events/"
TIMEOUT_SECONDS = 60

# Fetches a URL and returns its HTTP status and body; both are None if there was no response.
Transport = Callable[[str], tuple[int | None, str | None]]

_ATTEMPTS_SCHEMA = schemas.build_schema(schemas.RESPONSES, attempt=schemas.INTEGER)


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. This is the default transport."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def build_endpoint_table(spark: SparkSession, endpoints: Sequence[str]) -> DataFrame:
    """Return ``(endpoint, endpoint_id)`` for each distinct base URL.

    An endpoint's id is a hash of its URL, so polling one never overwrites the batches of another.
    """
    urls = F.explode(F.lit(sorted({endpoint.rstrip("/") for endpoint in endpoints})))
    endpoints_df = spark.range(0, 1, numPartitions=1).select(urls.alias("endpoint"))
    return endpoints_df.withColumn("endpoint_id", F.xxhash64("endpoint"))


def plan_requests(
    spark: SparkSession, endpoints: Sequence[str], period: Period
) -> DataFrame:
    """Plan a request per endpoint and midnight-aligned five-minute slice overlapping the period."""
    period = period.in_whole_slices()
    start = F.col("start")
    urls = F.explode(F.lit(sorted({endpoint.rstrip("/") for endpoint in endpoints})))
    return (
        time_spine(spark, period.start, period.end - SLICE, SLICE_MINUTES, "start")
        .select(format_timeperiod(start, slice_end(start)), urls)
        .toDF("timeperiod", "endpoint")
        .withColumn("endpoint_id", F.xxhash64("endpoint"))
    )


def _is_complete_json_object(body: str | None) -> bool:
    """Return whether the body is a valid JSON object, not an error page or truncated response."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(body or "", parse_int=str, parse_constant=reject_constant), dict
        )
    except (ValueError, RecursionError):
        return False


def fetch_responses(
    requests: DataFrame,
    transport: Transport = http_get,
    max_attempts: int = 3,
    pause_seconds: float = 1.0,
    max_connections: int | None = None,
) -> DataFrame:
    """Send the planned requests and return one row per attempt, as input for ``extract_batches``.

    Each request is retried with exponential backoff until it returns status 200 and a complete
    body, or reaches ``max_attempts``. At most ``max_connections`` requests run concurrently. The
    responses are checkpointed, so rereading the result never calls the API again.
    """

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        query = urlencode({"timeperiod": request["timeperiod"]})
        for attempt in range(max_attempts):
            sleep(pause_seconds * (2**attempt - 1))
            now = datetime.now(UTC).replace(tzinfo=None)
            status, body = transport(f"{request['endpoint']}{EVENTS_ROUTE}?{query}")
            yield {
                **request,
                "attempt": attempt,
                "fetched_at": now,
                "status": status,
                "body": body,
            }
            if status == 200 and _is_complete_json_object(body):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(_ATTEMPTS_SCHEMA)
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(fetch_with_retries(request)), arrow_schema
                )

    add_library_to_worker_path()
    n_partitions = (
        max_connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    attempts = (
        requests.select("endpoint_id", "endpoint", "timeperiod")
        .repartition(n_partitions, "endpoint_id", "timeperiod")
        .sortWithinPartitions("endpoint_id", "timeperiod")
        .mapInArrow(fetch_partition, _ATTEMPTS_SCHEMA)
        .withColumn(
            "fetch_id", F.xxhash64("endpoint_id", "timeperiod", "attempt", "fetched_at")
        )
    )
    return materialize(conform_to_schema(attempts, schemas.RESPONSES))
