"""Generate a small edge-case dataset. All data, including the malformed JSON, is synthetic.

Values are sampled from small pools so that ties, duplicates and conflicts are common. One visitor
accounts for most rows, which is enough skew for the jobs to treat it as a hot key.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from footfall.analytics.journeys import BOOKING_STEPS
from footfall.sources.dataset import TABLE_SCHEMAS
from tests.golden_day import make_envelope
from tests.helpers import make_arrow_table

EVENT_NAMES = [*BOOKING_STEPS, "Search", "", 'say "hi"\t', "é" * 37]
VISITOR_IDS = ["A", "a", "", " ", "7", "u7", "\uff21", "\U0001d4b3", "x" * 65]
VISITOR_IDS += [f"v{n}" for n in range(60)]
ANONYMOUS_USER_IDS = [None, None, None, "", " ", "guest"]
EDGE_CASE_USER_IDS = [
    "0",
    "000",
    "007",
    "7",
    "u_7",
    "-12.5",
    "٣",
    "0٣",
    "\U0001d7d7",
    "9" * 40,
]
BROWSERS = [None, "", "\t", "\u00a0", "Lumen", "lumen ", "MOBILE Lumen", "b" * 129]
OPERATING_SYSTEMS = [
    None,
    "",
    "\u3000",
    "Windows 11",
    " ANDROID\n",
    "Android 12",
    "Pomelo",
]
COUNTRY_CODES = [
    None,
    "",
    "NA",
    "na",
    " NA",
    "52",
    "052",
    "ÅLANDIA",
    "ålandia",
    "Twin",
    "all",
    "XX",
    "zz",
]

COUNTRIES = [
    ("NA", "NAV", "052", "Navia", "Republic of Navia", "Twin", "Africa"),
    ("AX", "ALL", "248", "Ålandia", None, "Twin", None),
    ("ZZ", "ZZZ", "999", "Zed, O'Isles", "zz", None, "Africa"),
    ("QQ", "QQQ", "001", "Nobody's", None, None, "Asia"),
]

# Cover an observed holiday, the start and end of a day, and New York's spring-forward DST gap.
ANCHOR_TIMES = [
    datetime(2021, 12, 31, 23, 0),
    datetime(2022, 1, 17, 0, 0),
    datetime(2022, 1, 17, 23, 30),
    datetime(2022, 3, 13, 1, 30),
]


def _generate_timestamp(
    rng: Random, anchors: list[datetime] = ANCHOR_TIMES
) -> datetime:
    """Return a random timestamp on, just after or just before a five-minute slice boundary."""
    offset_micros = rng.choice([0, 0, 0, 1, 500_000, 299_999_999])
    return rng.choice(anchors) + timedelta(
        minutes=5 * rng.randrange(20), microseconds=offset_micros
    )


def _generate_event(rng: Random, anchors: list[datetime] = ANCHOR_TIMES) -> tuple:
    visitor_index = int(rng.triangular(0, len(VISITOR_IDS), 0))
    user_ids = [
        EDGE_CASE_USER_IDS,
        [str(100 + visitor_index), f"id-{103 + visitor_index}"],
        [],
    ][visitor_index % 3]
    country_codes = (
        COUNTRY_CODES if visitor_index < 20 or visitor_index % 3 != 1 else [None, "XX"]
    )
    device = rng.choice(BROWSERS), rng.choice(OPERATING_SYSTEMS)
    key = (
        rng.choice(EVENT_NAMES),
        _generate_timestamp(rng, anchors),
        VISITOR_IDS[visitor_index],
    )
    return (
        *key,
        rng.choice(ANONYMOUS_USER_IDS + user_ids * 2),
        *device,
        rng.choice(country_codes),
    )


def _generate_events(rng: Random, anchors: list[datetime]) -> list[tuple]:
    events = [_generate_event(rng, anchors) for _ in range(700)]
    for _ in range(4000):
        name, time, _, *attributes = _generate_event(rng, anchors)
        time += timedelta(seconds=30 * rng.randrange(10))
        events.append((name, time, "robot", *attributes))
    return events


def _deduplicate_by_key(rows: list[tuple]) -> list[tuple]:
    return list({row[:3]: row for row in rows}.values())


def _make_fuzzed_envelope(rng: Random, event: tuple) -> object:
    """Return the event's envelope or, 35% of the time, an invalid or unexpected variant."""
    envelope = make_envelope(event)
    properties = envelope["properties"]
    overrides = [
        {"time": "2022-02-30 00:00:00"},
        {"time": "2022-01-17T00:00:00"},
        {"time": "2022-01-17 24:00:00"},
        {"time": "2022-01-17 00:00:00.1234567"},
        {"time": "2022-01-17 00:00:00\n"},
        {"time": "2022-01-17 00:00:00.0"},
        {"time": None},
        {"time": 1642377600},
        {"unique_visitor_id": None},
        {"ha_user_id": 7, "browser": True, "os": {"name": ["a"]}},
        {"Browser": "other", "a.b": "12", "": [1], "screen": {"os": "nested"}},
    ]
    variants = [
        {**envelope, "properties": {**properties, **override}} for override in overrides
    ]
    non_object_values = (None, 3, [properties], json.dumps(properties))
    variants += [{**envelope, "properties": value} for value in non_object_values]
    variants += [
        {"Event": "search", "properties": properties},
        {**envelope, "event": 12},
    ]
    variants += [{}, [envelope], 5, None]
    return rng.choice(variants) if rng.random() < 0.35 else envelope


def _serialize_with_corruption(rng: Random, document: object) -> str | None:
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        text[:-1],
        f"{text} x",
        text * 2,
        f"{text},{text}",
        text.replace('"', "'"),
    ]
    return rng.choice(malformed) if rng.random() < 0.12 else text


def _generate_feed(rng: Random, raw_events: list[tuple]) -> list[tuple]:
    events = [_generate_event(rng) for _ in range(120)] + raw_events[:60]
    lines = []
    for line_id in rng.sample(range(-50, 5000), 500):
        event = rng.choice(events)
        if rng.random() < 0.3:
            event = event[:3] + _generate_event(rng)[3:]
        received_at = event[1] + timedelta(minutes=rng.choice([-1, 0, 5, 5, 3000]))
        lines.append(
            (
                line_id,
                received_at,
                _serialize_with_corruption(rng, _make_fuzzed_envelope(rng, event)),
            )
        )
    return lines


def _generate_responses(rng: Random) -> list[tuple]:
    responses = []
    for fetch_id in rng.sample(range(1000), 160):
        start = ANCHOR_TIMES[-1] + timedelta(minutes=5 * rng.randrange(16))
        end = start + timedelta(minutes=rng.choice([5, 5, 5, 5, 5, 5, 15, 0, -5]))
        timeperiod = rng.choice(
            [f"{start}::{end}"] * 12 + ["", f"{start}", f"{start}::{end}.5"]
        )
        data = [
            _make_fuzzed_envelope(rng, _generate_event(rng))
            for _ in range(rng.randrange(4))
        ]
        document = rng.choice(
            [{"data": data * 2}] * 6 + [{}, {"data": {"event": "x"}}, data]
        )
        endpoint = rng.choice([1, 1, 1, 2, 3])
        status = 500 if endpoint == 3 else rng.choice([200, 200, 200, 503, None])
        fetched_at = ANCHOR_TIMES[-1] + timedelta(hours=rng.randrange(3))
        responses.append(
            (
                fetch_id,
                endpoint,
                timeperiod,
                fetched_at,
                status,
                _serialize_with_corruption(rng, document),
            )
        )
    return responses


def _generate_requests(rng: Random) -> list[tuple]:
    edge_case_periods = [
        None,
        "",
        "::",
        "2022-1-17 0:0:0::2022-3-13 2:5:0",
        "0001-01-01 00:00:00::9999-12-31 23:59:59",
        "2022-01-17 00:00:00:::2022-01-18 00:00:00",
        "2022-01-17 00:00:00::2022-01-18 00:00:00::",
        "2022-01-17 00:00:00::2022-01-17 23:59:60",
        "2022-02-29 00:00:00::2022-03-01 00:00:00",
        "2022-01-17::2022-01-18",
    ]
    bounds = [_generate_timestamp(rng).replace(microsecond=0) for _ in range(40)]
    periods = edge_case_periods * 3 + [
        "{}::{}".format(*rng.choices(bounds, k=2)) for _ in range(200)
    ]
    return [
        (n, rng.choice([None, "never", *EVENT_NAMES]), period)
        for n, period in enumerate(periods)
    ]


def _generate_warehouse(
    rng: Random, staged_events: list[tuple]
) -> dict[str, list[tuple]]:
    times = [event[1] for event in staged_events[:150]] + [
        datetime(2021, 6, 18),
        datetime(2021, 7, 5, 12),
    ]
    devices = [
        (browser or "", os_name or "")
        for browser in BROWSERS[:-1]
        for os_name in OPERATING_SYSTEMS
    ]
    users = ["0", "000", "7", "007", "٣", "9" * 40, "104", ""]
    locations = ["Navia", "Ålandia", "Unknown", "Formerly"]

    def sample_foreign_key(members: list, *null_keys: None) -> int | None:
        return rng.choice([*range(len(members) + 2), *null_keys])

    facts = [
        (event[0], time_key, event[2])
        for time_key, event in enumerate(staged_events[:40])
    ]
    facts += [
        (rng.choice(EVENT_NAMES), sample_foreign_key(times), rng.choice(VISITOR_IDS))
        for _ in range(900)
    ]
    facts += [(f"burst_{n}", 3, "robot") for n in range(3000)]
    facts_with_keys = [
        (
            *fact,
            sample_foreign_key(users, *[None] * 9),
            sample_foreign_key(locations),
            sample_foreign_key(devices, None),
        )
        for fact in facts
    ]
    return {
        "wh_facts": _deduplicate_by_key(facts_with_keys),
        "wh_times": list(enumerate(times)),
        "wh_devices": [
            (device_key, *device) for device_key, device in enumerate(devices)
        ],
        "wh_users": list(enumerate(users)),
        "wh_locations": list(enumerate(locations)),
    }


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    events = _generate_events(rng, ANCHOR_TIMES)
    events += [event[:3] + _generate_event(rng)[3:] for event in events[:100]] + events[
        :200
    ]
    raw_events = _deduplicate_by_key(
        [event for event in events[:300] if event[1] >= ANCHOR_TIMES[1]]
        + _generate_events(rng, ANCHOR_TIMES[1:])
    )
    batches = [
        "20220117T000000_20220117T000500",
        "20220117T000000_20220117T010000",
        "",
        "a/b=c",
    ]
    tables = {
        "raw_stage": [
            (
                *event[:3],
                *(value or "" for value in event[3:6]),
                event[6],
                rng.choice(batches),
            )
            for event in events
        ],
        "raw_events": raw_events,
        "event_feed": _generate_feed(rng, raw_events),
        "api_responses": _generate_responses(rng),
        "api_requests": _generate_requests(rng),
        "countries": COUNTRIES,
        **_generate_warehouse(rng, events),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
