"""Expose warehouse tables as SQL views."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from marketloom.operators.mart import mart_quarterly
from marketloom.sources.catalog import (
    CONCEPTS,
    ENTITIES,
    FILINGS,
    MART,
    NUMERIC_FACTS,
    STORED_TABLES,
    TableSpec,
)
from marketloom.sources.warehouse import Warehouse


def register_views(
    warehouse: Warehouse, tables: Iterable[TableSpec] = STORED_TABLES
) -> list[str]:
    """Register temp views over the current snapshot of each existing table and return the view names.

    Equality filters on ticker, company or date prune partitions automatically. For range queries, the
    ``<name>_partitioned`` view also exposes the ``year`` and ``bucket`` partition columns, where present.
    If the mart has not been materialized, its view is computed from the star schema.
    """
    views = {}
    for spec in tables:
        if warehouse.has(spec):
            df = warehouse.table(spec).scan_for_sql()
            views[spec.name], views[f"{spec.name}_partitioned"] = (
                df.select(*spec.schema.names),
                df,
            )
        elif spec is MART and all(
            map(warehouse.has, (NUMERIC_FACTS, FILINGS, ENTITIES, CONCEPTS))
        ):
            views[spec.name] = mart_quarterly(warehouse.star())
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Iterable[TableSpec] = STORED_TABLES,
) -> DataFrame:
    """Run SQL against warehouse tables. ``parameters`` are bound to ``:name`` markers, never interpolated."""
    # Opening a table triggers a file listing, so register only the tables the statement mentions.
    register_views(
        warehouse, [spec for spec in tables if spec.name in statement.lower()]
    )
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
