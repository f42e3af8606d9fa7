"""Helpers for building test data."""

import json
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.sources.catalog import PRICES


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 6 January 2025."""
    return date(2025, 1, 6) + timedelta(offset)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on 18 November 2025."""
    return datetime(2025, 11, 18, tzinfo=timezone.utc) + timedelta(hours=hours)


def arrow_table(spec, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def frame(spark, spec, rows):
    return spark.createDataFrame(arrow_table(spec, rows))


def series(ticker: str, days=None, **column_values) -> list[dict]:
    """Build one ticker's bars from a list of values per column. Dates are consecutive unless ``days`` is given."""
    rows = [dict(zip(column_values, row)) for row in zip(*column_values.values())]
    return [
        {"ticker": ticker, "dt": day(offset), **row}
        for offset, row in zip(days or range(len(rows)), rows)
    ]


def prices(spark, *histories):
    return frame(spark, PRICES, [bar for history in histories for bar in history])


def raw_bar(
    file_name: str, hours: float, date_text, close=1.0, volume=100, **overrides
) -> dict:
    price_fields = dict.fromkeys(["open", "high", "low", "close", "adjclose"], close)
    return {
        "file_name": file_name,
        "landed_at": timestamp_at(hours),
        "date": date_text,
        **price_fields,
        "volume": volume,
        **overrides,
    }


def write_price_file(path, rows=1, row_group_size=None, **overrides):
    """Write a vendor Parquet file with ``rows`` copies of one bar. Set a column to ``...`` to omit it."""
    bar = {
        "date": "2025-11-17",
        "open": 1.0,
        "high": 2.0,
        "low": 0.5,
        "close": 1.5,
        "adjClose": 1.25,
        "volume": 2**33,
    }
    columns = {
        name: [value] * rows
        for name, value in (bar | overrides).items()
        if value is not ...
    }
    pq.write_table(pa.table(columns), path, row_group_size=row_group_size)


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def response(response_id: int, ticker: str, body, status=200, hours=None) -> tuple:
    return (
        response_id,
        ticker,
        status,
        _serialize_body(body),
        timestamp_at(response_id if hours is None else hours),
    )


def document(doc_id: int, body, hours=None) -> tuple:
    return (
        doc_id,
        timestamp_at(doc_id if hours is None else hours),
        _serialize_body(body),
    )


def fact(accn="A-1", val=1, end="2025-06-30", **overrides) -> dict:
    return {
        "accn": accn,
        "val": val,
        "end": end,
        "fy": 2025,
        "fp": "Q2",
        "form": "10-Q",
        **overrides,
    }


def company(cik, name="Acme", **concepts) -> dict:
    """Build a document body from a list of facts per concept, all in the ``us-gaap`` taxonomy and in USD."""
    gaap_facts = {
        concept: {"label": concept, "units": {"USD": facts}}
        for concept, facts in concepts.items()
    }
    return {"cik": cik, "entityName": name, "facts": {"us-gaap": gaap_facts}}
