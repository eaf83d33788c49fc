"""Integrity constraints for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from footfall.operators.constraints import (
    Rules,
    count_violations,
    find_null_rows,
    find_orphan_rows,
    find_overlong_rows,
    find_duplicate_keys,
)
from footfall.schemas import (
    DECLARED_LENGTHS,
    FACT_KEY,
    FACT_TABLE,
    OPTIONAL_KEYS,
    Dimension,
)
from footfall.storage.warehouse import StarSchema


def dimension_rules(members: DataFrame, dimension: Dimension, n_rows: int = 0) -> Rules:
    """Build not-null, primary key and natural key rules. ``n_rows``, if known, sizes the tasks."""
    return {
        (dimension.table, "not_null"): find_null_rows(members, members.columns),
        (dimension.table, "primary_key"): find_duplicate_keys(members, ["id"], n_rows),
        (dimension.table, "natural_key"): find_duplicate_keys(
            members, dimension.natural_key, n_rows
        ),
    }


def fact_rules(star: StarSchema, row_counts: Mapping[str, int] | None = None) -> Rules:
    """Build the fact table's not-null, primary key and foreign key rules.

    ``row_counts`` maps table names to their row counts, where known.
    """
    row_counts = row_counts or {}
    n_facts = row_counts.get(FACT_TABLE, 0)
    required_columns = [
        name for name in star.facts.columns if name not in OPTIONAL_KEYS
    ]
    rules = {
        (FACT_TABLE, "not_null"): find_null_rows(star.facts, required_columns),
        (FACT_TABLE, "primary_key"): find_duplicate_keys(star.facts, FACT_KEY, n_facts),
    }
    for dimension, members in star.dimensions.items():
        key = dimension.fact_key
        n_members = row_counts.get(dimension.table, 0)
        rules[FACT_TABLE, f"fk_{key}"] = find_orphan_rows(
            star.facts, key, members, n_members
        )
    return rules


def length_rules(star: StarSchema) -> Rules:
    """Build maximum length rules. Loads don't enforce these: they never truncate or reject text."""
    tables = {FACT_TABLE: star.facts}
    tables |= {
        dimension.table: members for dimension, members in star.dimensions.items()
    }
    rules = {}
    for table, df in tables.items():
        lengths = {
            name: limit
            for name, limit in DECLARED_LENGTHS.items()
            if name in df.columns
        }
        if lengths:
            rules[table, "length"] = find_overlong_rows(df, lengths)
    return rules


def audit_star(star: StarSchema, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Return ``(table_name, rule, violations)`` per rule, with tables renamed by ``aliases``."""
    row_counts = {
        dimension.table: members.count()
        for dimension, members in star.dimensions.items()
    }
    row_counts[FACT_TABLE] = star.facts.count()
    rules = {**fact_rules(star, row_counts), **length_rules(star)}
    for dimension, members in star.dimensions.items():
        rules |= dimension_rules(members, dimension, row_counts[dimension.table])
    aliases = aliases or {}
    return count_violations(
        {
            (aliases.get(table, table), rule): rows
            for (table, rule), rows in rules.items()
        }
    )
