"""Golden dataset of nine synthetic events with hand-computed expected pipeline outputs."""

import json
from datetime import datetime

from footfall.functions.envelopes import PROPERTIES


def make_timestamp(time_of_day: str, day: int = 22) -> datetime:
    return datetime.fromisoformat(f"2020-10-{day} {time_of_day}")


def make_envelope(event: tuple) -> dict:
    """Convert a seven-column event row to its API payload."""
    name, time, *other_fields = event
    return {
        "event": name,
        "properties": dict(zip(PROPERTIES, (str(time), *other_fields), strict=True)),
    }


def make_response_body(*events: tuple) -> str:
    return json.dumps({"data": [make_envelope(event) for event in events]})


COUNTRIES = [
    (
        "US",
        "USA",
        "840",
        "United States",
        "United States of America",
        None,
        "North America",
    ),
    ("NL", "NLD", "528", "Netherlands", "Kingdom of the Netherlands", None, "Europe"),
    ("DE", "DEU", "276", "Germany", "Federal Republic of Germany", None, "Europe"),
    (
        "BR",
        "BRA",
        "076",
        "Brazil",
        "Federative Republic of Brazil",
        None,
        "South America",
    ),
    ("NA", "NAM", "516", "Namibia", "Republic of Namibia", None, "Africa"),
    ("AQ", "ATA", "010", "Antarctica", None, None, None),
]

EVENTS = [
    ("view", make_timestamp("00:00:00"), "A", None, "Chrome", "Windows", "US"),
    ("login", make_timestamp("00:05:00"), "A", "u_101", None, None, "United States"),
    ("view", make_timestamp("00:07:00"), "B", "101", "Mobile Safari", "iOS", "nl"),
    ("login", make_timestamp("00:11:00"), "C", "201", "Chrome", "Android", "DE"),
    ("login", make_timestamp("00:12:00"), "C", "202", "Chrome", "Android", "DEU"),
    ("view", make_timestamp("00:11:30"), "C", None, "Chrome", "Android", "Germany"),
    ("view", make_timestamp("00:16:00"), "D", "guest", None, None, "BR"),
    ("view", make_timestamp("00:17:00"), "E", "0", "Mobile Safari", "Windows", "US"),
    ("view", make_timestamp("00:17:00"), "F", "a007b9", "Safari", "iOS", "NL"),
]

EXPECTED_CLEANED_EVENTS = [
    (
        "login",
        make_timestamp("00:05:00"),
        "A",
        "101",
        "Chrome",
        "Windows",
        "United States",
    ),
    ("login", make_timestamp("00:12:00"), "C", "202", "Chrome", "Android", "Germany"),
    (
        "view",
        make_timestamp("00:00:00"),
        "A",
        "101",
        "Chrome",
        "Windows",
        "United States",
    ),
    (
        "view",
        make_timestamp("00:07:00"),
        "B",
        "101",
        "Mobile Safari",
        "iOS",
        "Netherlands",
    ),
    ("view", make_timestamp("00:16:00"), "D", "", "", "", "Brazil"),
    (
        "view",
        make_timestamp("00:17:00"),
        "E",
        "0",
        "Mobile Safari",
        "Windows",
        "United States",
    ),
    ("view", make_timestamp("00:17:00"), "F", "007", "Safari", "iOS", "Netherlands"),
]

EXPECTED_REPORT = [
    ("Events Per Country", 0, "United States", 3),
    ("Events Per Country", 1, "Netherlands", 2),
    ("Events Per Country", 2, "Brazil", 1),
    ("Events Per Country", 3, "Germany", 1),
    ("Events by User Type", 0, "Authenticated", 5),
    ("Events by User Type", 1, "Unauthenticated", 2),
]
