"""Edge-case inputs shared by all corpus operator tests."""

import re
import zlib

import numpy as np
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"

# Synthetic test data, as is all deliberately malformed text in these tests.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO\tthree",
    "12345 67.8 — !!!",
    "it's we'LL x'd'd '  's\n\nnext \n \u00a0a\u2003 b\u0085\x1c c\0d",
    "İstanbul ÉCOLE straße 日本語のテキスト 👩\u200d👩\u200d👧 e\u0301",
    "a <|endoftext|> b",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "x" * 30_000,
    " ".join(f"word{n * n % 9973}" for n in range(30_000)),
]

# Short strings drawn from characters that text-splitting rules treat differently.
EDGE_CASE_TEXT_STRATEGY = st.text("aAst're1. \n\t\r!#é日\u00a0 \x1f", max_size=40)

deterministic_settings = settings(
    max_examples=150,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

_INTERNAL_COLUMN_NAMES = """best block cell component_id copy count fingerprint first_slot good lot n ngram
    place quality rank row score segment start stream tile turn _salt"""


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*_INTERNAL_COLUMN_NAMES.split(), "a.b"]}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))
