"""Schemas for every table that the jobs read or write."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INTEGER = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the columns of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


VISITOR = "unique_visitor_id"
EVENT_KEY = ("event", "time", VISITOR)
EVENT_DETAILS = ("ha_user_id", "browser", "os", "country_code")
BATCH_KEY = ("endpoint_id", "batch_id")
FACT_KEY = ("event", "event_date_key", VISITOR)

# Placeholder for a country, continent or period that cannot be resolved.
UNKNOWN = "Unknown"

# Maximum string length, in code points, that consumers of the warehouse expect in each column.
DECLARED_LENGTHS = {
    "event": 36,
    VISITOR: 64,
    "ha_user_id": 36,
    "browser": 128,
    "os": 64,
    "country_code": 256,
    "country": 256,
}

_EVENT_BASE = build_schema(
    event=TEXT,
    time=TIMESTAMP_NTZ,
    unique_visitor_id=TEXT,
    ha_user_id=TEXT,
    browser=TEXT,
    os=TEXT,
)
EVENTS = build_schema(_EVENT_BASE, country_code=TEXT)
BATCHED_EVENTS = build_schema(EVENTS, batch_id=TEXT)
RAW_STAGE = build_schema(build_schema(endpoint_id=LONG, batch_id=TEXT), EVENTS)
CLEAN_EVENTS = build_schema(_EVENT_BASE, country=TEXT)
TRACKED_EVENTS = build_schema(EVENTS, listing_id=LONG)
REVIEWS = build_schema(
    review_id=LONG, unique_visitor_id=TEXT, reviewed_at=TIMESTAMP_NTZ, verdict=TEXT
)
VISITOR_COUNTS = build_schema(
    unique_visitor_id=TEXT,
    batch_day=TEXT,
    date=DATE,
    ha_user_id=TEXT,
    browser=TEXT,
    os=TEXT,
    n_rows=LONG,
    first_time=TIMESTAMP_NTZ,
    last_time=TIMESTAMP_NTZ,
)

FEED = build_schema(line_id=LONG, received_at=TIMESTAMP_NTZ, payload=TEXT)
REJECTED_LINES = build_schema(
    line_id=LONG, reason=TEXT, kept_line_id=LONG, payload=TEXT
)
REQUESTS = build_schema(request_id=LONG, event_name=TEXT, timeperiod=TEXT)

_FETCH = build_schema(
    fetch_id=LONG,
    endpoint_id=LONG,
    timeperiod=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    status=INTEGER,
)
RESPONSES = build_schema(_FETCH, body=TEXT)
FETCH_ERRORS = build_schema(_FETCH, failure=TEXT, n_skipped=INTEGER)
FETCH_LEDGER = build_schema(
    endpoint_id=LONG, batch_id=TEXT, fetched_at=TIMESTAMP_NTZ, fetch_id=LONG
)
FETCH_GAPS = build_schema(
    endpoint_id=LONG,
    gap_start=TIMESTAMP_NTZ,
    gap_end=TIMESTAMP_NTZ,
    timeperiod=TEXT,
    n_failed=LONG,
)
PLANNED_SLICES = build_schema(
    endpoint_id=LONG, slice_start=TIMESTAMP_NTZ, batch_id=TEXT, reason=TEXT
)
POLLED_SLICES_SCHEMA = build_schema(PLANNED_SLICES, n_rows=LONG)

COUNTRIES_SCHEMA = build_schema(
    alpha_2=TEXT,
    alpha_3=TEXT,
    numeric_code=TEXT,
    country=TEXT,
    official_name=TEXT,
    common_name=TEXT,
    continent=TEXT,
)

FACT_TABLE = "fact_events"
FACTS_SCHEMA = build_schema(
    event=TEXT,
    event_date_key=LONG,
    unique_visitor_id=TEXT,
    ha_user_key=LONG,
    location_key=LONG,
    device_key=LONG,
)

WIDE_FACTS_SCHEMA = build_schema(
    event=TEXT,
    event_date_key=LONG,
    unique_visitor_id=TEXT,
    time=TIMESTAMP_NTZ,
    date=DATE,
    day=TEXT,
    month=TEXT,
    quarter=TEXT,
    year=INTEGER,
    is_holiday=BOOLEAN,
    ha_user_id=TEXT,
    user_type=TEXT,
    browser=TEXT,
    os=TEXT,
    device_type=TEXT,
    country=TEXT,
    continent=TEXT,
    official_country_name=TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the fact table's foreign key to its ``id``.

    An event may lack an ``optional`` dimension: an empty natural key then gives a null foreign key.
    """

    table: str
    fact_key: str
    natural_key: tuple[str, ...]
    schema: StructType
    optional: bool = False

    @property
    def key_schema(self) -> StructType:
        """The schema of the id and natural key, from which all other columns can be derived."""
        return StructType([self.schema[name] for name in ("id", *self.natural_key)])


DEVICE_DIM = Dimension(
    "device_details",
    fact_key="device_key",
    natural_key=("browser", "os"),
    schema=build_schema(id=LONG, browser=TEXT, os=TEXT, device_type=TEXT),
    optional=True,
)
LOCATION_DIM = Dimension(
    "locations",
    fact_key="location_key",
    natural_key=("country",),
    schema=build_schema(
        id=LONG, country=TEXT, continent=TEXT, official_country_name=TEXT
    ),
)
USER_DIM = Dimension(
    "users",
    fact_key="ha_user_key",
    natural_key=("ha_user_id",),
    schema=build_schema(id=LONG, ha_user_id=TEXT),
    optional=True,
)
TIME_DIM = Dimension(
    "event_date",
    fact_key="event_date_key",
    natural_key=("time",),
    schema=build_schema(
        id=LONG,
        time=TIMESTAMP_NTZ,
        date=DATE,
        month=TEXT,
        is_holiday=BOOLEAN,
        year=INTEGER,
        quarter=TEXT,
        day=TEXT,
    ),
)

# Smallest first, so that joins which need no shuffle come before those that may.
DIMENSIONS = (DEVICE_DIM, LOCATION_DIM, USER_DIM, TIME_DIM)
SURROGATE_KEYS = tuple(name for name in FACTS_SCHEMA.names if name.endswith("_key"))
OPTIONAL_KEYS = tuple(
    dimension.fact_key for dimension in DIMENSIONS if dimension.optional
)
