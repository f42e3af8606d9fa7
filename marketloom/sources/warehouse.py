"""A warehouse directory containing tables, job reports and streaming checkpoints."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.json_values import allow_duplicate_keys
from marketloom.operators.mart import StarSchema
from marketloom.sources import storage
from marketloom.sources.catalog import (
    CONCEPTS,
    ENTITIES,
    FILINGS,
    LOADED_TABLES,
    NUMERIC_FACTS,
    PRICES,
    Feed,
    TableSpec,
)
from marketloom.sources.tables import ParquetTable
from marketloom.sources.versions import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A job's processing report: the persisted report rows and their counts by ``status``."""

    rows: DataFrame
    totals: dict[str, int]


class Warehouse:
    """Tables under a common root, each stored as a Parquet file or directory named ``<name>.parquet``.

    A table that has not been written yet falls back to the one in ``seed``, which is never modified. New
    tables use ``buckets`` hash buckets; by default, the count is derived from the size of their first input.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: "Warehouse | None" = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seed = seed
        self._buckets = buckets

    def path(self, spec: Feed | TableSpec) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{spec.name}.parquet"

    def has(self, spec: Feed | TableSpec) -> bool:
        """Return whether a table exists in this warehouse or its seed."""
        return storage.exists(self.spark, self.path(spec)) or self._is_seeded(spec)

    def read(self, spec: Feed | TableSpec, missing_ok: bool = False) -> DataFrame:
        """Read a table's declared columns. A missing table raises an error, or reads as empty with ``missing_ok``."""
        if not self._found(spec, missing_ok):
            return storage.empty_dataframe(self.spark, spec.schema)
        if isinstance(spec, TableSpec):
            return self.table(spec).read()
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def prices(self) -> DataFrame:
        """Read the price table with ``year`` and ``bucket`` so lookups and screens can prune partitions."""
        self._found(PRICES, missing_ok=False)
        return self.table(PRICES).scan().drop(*PRICES.provenance.names)

    def star(self) -> StarSchema:
        """Read the star schema tables for analysis."""
        return StarSchema(
            *[self.read(spec) for spec in (NUMERIC_FACTS, FILINGS, ENTITIES, CONCEPTS)]
        )

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read a landed feed as a stream. The source is append-only: existing files must not be modified."""
        reader = self.spark.readStream.schema(feed.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the newest, such as restored files.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob so the path can be either a single file or a directory.
        return reader.parquet(f"{self.root}/{{{feed.name}.parquet}}")

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return a writable handle to a table."""
        # A micro-batch has its own session, but is parsed in this one during the merge.
        allow_duplicate_keys(self.spark)
        seed = self._seed.table(spec).scan() if self._is_seeded(spec) else None
        return ParquetTable(self.spark, spec, self.path(spec), seed, self._buckets)

    def create_tables(
        self, specs: Iterable[TableSpec] = LOADED_TABLES
    ) -> dict[str, list[tuple[str, str]]]:
        """Create any missing tables and return each table's column names and types."""
        schemas = {}
        for spec in specs:
            table = self.table(spec)
            table.create()
            schemas[spec.name] = table.read().dtypes
        return schemas

    def working_copy(self) -> "Warehouse":
        """Return a new warehouse in shared storage, seeded from this one."""
        return Warehouse(
            self.spark,
            storage.new_folder_path(self.spark),
            seed=self,
            buckets=self._buckets,
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced table directories. They are safe to delete only when no job or query is running."""
        tables = [
            name
            for name in storage.list_names(self.spark, self.root)
            if name.endswith(".parquet")
        ]
        snapshots = [
            Snapshot.latest(self.spark, f"{self.root}/{name}")
            for name in sorted(tables)
        ]
        return [path for snapshot in snapshots for path in snapshot.superseded_paths()]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables whose state it tracks."""
        return f"{self.root}/checkpoints/{stream_name}"

    def write_report(
        self, name: str, df: DataFrame, run_id: str | None = None
    ) -> Report:
        """Write ``df`` to ``reports/<name>`` and log status counts. Reusing a ``run_id`` supersedes prior attempts."""
        attempt_id = storage.generate_unique_name()
        report_path = f"{self.root}/reports/{name}/run={run_id or attempt_id}/attempt={attempt_id}"
        df.write.parquet(report_path)
        report_df = self.spark.read.schema(df.schema).parquet(report_path)
        status_counts = dict(sorted(report_df.groupBy("status").count().collect()))
        log.info("%s: %s", name, status_counts or "nothing to report")
        return Report(report_df, status_counts)

    def read_report(self, name: str) -> DataFrame:
        """Read a report across all runs, keeping only the latest attempt for each value of the ``run`` column."""
        attempts_df = self.spark.read.parquet(f"{self.root}/reports/{name}")
        latest_attempts_df = attempts_df.groupBy("run").agg(
            F.max("attempt").alias("attempt")
        )
        return attempts_df.join(
            latest_attempts_df, ["run", "attempt"], "left_semi"
        ).drop("attempt")

    def read_attempts(self, name: str, run_id: str) -> DataFrame:
        """Read the report rows from every attempt of a single run."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}/run={run_id}").drop(
            "attempt"
        )

    def _is_seeded(self, spec: Feed | TableSpec) -> bool:
        return (
            isinstance(spec, TableSpec)
            and self._seed is not None
            and self._seed.has(spec)
        )

    def _found(self, spec: Feed | TableSpec, missing_ok: bool) -> bool:
        exists = self.has(spec)
        if not (exists or missing_ok):
            raise FileNotFoundError(f"There is no table {spec.name} in {self.root}.")
        return exists
