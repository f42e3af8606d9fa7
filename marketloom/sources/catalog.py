"""Table definitions: schemas, keys and partition layouts."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A read-only input dataset in the landing zone."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table maintained by the library.

    Rows are partitioned by a hash of ``bucket_by`` and by year, taken from the ``year_of`` date column or a
    ``year`` column. Each file is sorted by ``order`` (the key by default) so Parquet statistics enable data
    skipping. ``provenance`` defines lineage columns, stored with the data, that identify each row's source delivery.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    bucket_by: str | None = None
    year_of: str | None = None
    order: tuple[str, ...] = ()
    provenance: StructType = field(default_factory=StructType)

    @property
    def partition_columns(self) -> list[str]:
        return (
            ["year", "bucket"]
            if self.year_of or "year" in self.schema.names
            else ["bucket"]
        )

    @property
    def key_decides_partition(self) -> bool:
        """Whether rows with the same key are guaranteed to be in the same partition."""
        return "year" not in self.schema.names and {self.bucket_by, self.year_of} <= {
            None,
            *self.key,
        }


_RESPONSE_SCHEMA = columns(
    response_id=BIGINT, ticker=STRING, status=INT, body=STRING, fetched_at=TIMESTAMP
)
_VENDOR_BAR_TYPES = dict(
    date=STRING,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    adjclose=DOUBLE,
    volume=BIGINT,
    divcash=DOUBLE,
)
_DOCUMENT_LINEAGE_COLUMNS = columns(fetched_at=TIMESTAMP, doc_id=BIGINT)

LISTINGS = Feed(
    "listings", columns(list_file=STRING, symbol=STRING, security_name=STRING)
)
PRICE_RESPONSES = Feed("price_responses", _RESPONSE_SCHEMA)
PROFILE_RESPONSES = Feed("profile_responses", _RESPONSE_SCHEMA)
RAW_BARS = Feed(
    "raw_bars", columns(file_name=STRING, landed_at=TIMESTAMP, **_VENDOR_BAR_TYPES)
)
CIK_MAP = Feed("cik_map", columns(ticker=STRING, cik=STRING))
COMPANY_FACTS = Feed(
    "company_facts", columns(doc_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
)

PRICES = TableSpec(
    "fact_price_daily",
    columns(
        ticker=STRING,
        dt=DATE,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        adj_close=DOUBLE,
        volume=BIGINT,
    ),
    key=("ticker", "dt"),
    bucket_by="ticker",
    year_of="dt",
    provenance=columns(landed_at=TIMESTAMP),
)
PRICE_HISTORIES = TableSpec(
    "raw_price_history",
    columns(
        ticker=STRING, landed_at=TIMESTAMP, **_VENDOR_BAR_TYPES, other_fields=STRING
    ),
    key=("ticker",),
    bucket_by="ticker",
    order=("ticker", "date"),
)
PROFILES = TableSpec(
    "company_profile",
    columns(
        ticker=STRING, name=STRING, market_cap=DOUBLE, body=STRING, fetched_at=TIMESTAMP
    ),
    key=("ticker",),
    bucket_by="ticker",
    provenance=columns(response_id=BIGINT),
)
ENTITIES = TableSpec(
    "dim_entity",
    columns(cik=BIGINT, ticker=STRING, entity_name=STRING, industry=STRING),
    key=("cik",),
    bucket_by="cik",
    provenance=_DOCUMENT_LINEAGE_COLUMNS,
)
FILINGS = TableSpec(
    "dim_filing",
    columns(
        accn=STRING,
        cik=BIGINT,
        form=STRING,
        fp=STRING,
        fy=INT,
        filed_date=DATE,
        period_end=DATE,
        frame=STRING,
    ),
    key=("accn",),
    bucket_by="cik",
    provenance=_DOCUMENT_LINEAGE_COLUMNS,
    order=("cik", "filed_date"),
)
CONCEPTS = TableSpec(
    "dim_concept",
    columns(
        concept_id=BIGINT, ns=STRING, name=STRING, label=STRING, description=STRING
    ),
    key=("concept_id",),
)
UNITS = TableSpec(
    "dim_unit",
    columns(unit_id=BIGINT, unit_key=STRING, detail=STRING),
    key=("unit_id",),
)
NUMERIC_FACTS = TableSpec(
    "fact_numeric",
    columns(
        fact_id=BIGINT,
        cik=BIGINT,
        accn=STRING,
        concept_id=BIGINT,
        unit_id=BIGINT,
        period_start=DATE,
        period_end=DATE,
        frame=STRING,
        value=DOUBLE,
        decimals=INT,
        created_at=TIMESTAMP,
    ),
    key=("fact_id",),
    bucket_by="cik",
    year_of="period_end",
    provenance=_DOCUMENT_LINEAGE_COLUMNS,
    order=("cik", "concept_id", "period_end"),
)
TEXT_FACTS = TableSpec(
    "fact_text",
    columns(
        fact_id=BIGINT, cik=BIGINT, accn=STRING, concept_id=BIGINT, value_text=STRING
    ),
    key=("fact_id",),
    bucket_by="cik",
    provenance=_DOCUMENT_LINEAGE_COLUMNS,
)
FILING_ARCHIVE = TableSpec(
    "raw_filing",
    columns(
        doc_id=BIGINT,
        cik=BIGINT,
        year=INT,
        accn=STRING,
        fact_count=BIGINT,
        facts_json=STRING,
    ),
    key=("doc_id", "accn"),
    order=("cik", "accn"),
)
MART = TableSpec(
    "mart_quarterly",
    columns(
        cik=BIGINT,
        ticker=STRING,
        fy=INT,
        fp=STRING,
        period_end=DATE,
        shares_out=DOUBLE,
        eps_diluted=DOUBLE,
        revenue=DOUBLE,
        net_income=DOUBLE,
    ),
    key=("cik", "fy", "fp", "period_end"),
    bucket_by="cik",
)

STAR_SCHEMA = (ENTITIES, FILINGS, CONCEPTS, UNITS, NUMERIC_FACTS, TEXT_FACTS)
LOADED_TABLES = (PRICES, PRICE_HISTORIES, PROFILES, *STAR_SCHEMA, FILING_ARCHIVE)
STORED_TABLES = (*LOADED_TABLES, MART)
