"""Key constraints and violation reports for the warehouse tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from marketloom.functions.dates import leading_day
from marketloom.functions.symbols import file_ticker
from marketloom.operators.integrity import (
    ForeignKey,
    UniqueKey,
    key_violations,
    offending_keys,
    orphan_keys,
)
from marketloom.sources.catalog import (
    CONCEPTS,
    ENTITIES,
    FILINGS,
    NUMERIC_FACTS,
    PRICES,
    RAW_BARS,
    STAR_SCHEMA,
    TEXT_FACTS,
    UNITS,
    TableSpec,
)
from marketloom.sources.warehouse import Report, Warehouse

# (child, parent) table pairs for each foreign key. The join key is the parent's primary key.
RELATIONS = (
    (FILINGS, ENTITIES),
    (NUMERIC_FACTS, FILINGS),
    (NUMERIC_FACTS, CONCEPTS),
    (NUMERIC_FACTS, UNITS),
    (TEXT_FACTS, FILINGS),
    (TEXT_FACTS, CONCEPTS),
)


def get_unique_keys(
    warehouse: Warehouse, tables: Iterable[TableSpec]
) -> list[UniqueKey]:
    """Return each table's primary key, plus the unique ``unit_key`` constraint for the units table."""
    keys = []
    for spec in tables:
        df = warehouse.read(spec)
        keys.append(UniqueKey(spec.name, df, spec.key))
        if spec is UNITS:
            keys.append(UniqueKey(spec.name, df, ("unit_key",)))
    return keys


def get_raw_bar_key(raw_bars: DataFrame) -> UniqueKey:
    """Return the price table's primary key constraint, applied to the raw bars across all files."""
    keys_df = raw_bars.select(
        file_ticker(col("file_name")).alias("ticker"),
        leading_day(col("date")).alias("dt"),
    )
    return UniqueKey(RAW_BARS.name, keys_df, PRICES.key)


def get_foreign_keys(warehouse: Warehouse) -> list[ForeignKey]:
    """Return the star schema's foreign keys, skipping the optional text facts table if it is missing."""
    return [
        ForeignKey(
            child.name,
            warehouse.read(child),
            child.key[0],
            parent.key[0],
            warehouse.read(parent),
        )
        for child, parent in RELATIONS
        if child is not TEXT_FACTS or warehouse.has(child)
    ]


def check_unique_keys(keys: Sequence[UniqueKey], warehouse: Warehouse) -> DataFrame:
    """Write a report of violating key values and their counts, and return totals per constraint."""
    return key_violations(
        keys, warehouse.write_report("offending_keys", offending_keys(keys)).rows
    )


def check_star_schema(warehouse: Warehouse) -> Report:
    """Report all null, duplicate and orphaned keys in the star schema."""
    unique_key_violations = offending_keys(
        get_unique_keys(warehouse, STAR_SCHEMA)
    ).select(
        concat_ws(".", "table_name", "key_name").alias("relation"),
        "key_value",
        "occurrences",
        "status",
    )
    orphans = orphan_keys(get_foreign_keys(warehouse)).select(
        "relation",
        col("missing_key").alias("key_value"),
        "child_key",
        lit("orphan").alias("status"),
    )
    return warehouse.write_report(
        "key_breaches",
        unique_key_violations.unionByName(orphans, allowMissingColumns=True),
    )
