"""Merge operations for partitioned Parquet tables, which do not support ``MERGE INTO``.

Tables are partitioned by a hash bucket of the ticker or company and, for dated rows, by year. A merge
appends new keys and rewrites only the directories that contain changed rows. Merges are atomic and
snapshot-isolated: a DataFrame read before a merge continues to return the old rows.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    year,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from marketloom.functions.keys import hash_bucket
from marketloom.operators import merge
from marketloom.sources import storage
from marketloom.sources.catalog import TableSpec
from marketloom.sources.versions import VERSION, Snapshot, new_version_name

# Input bytes per bucket, used to choose the default bucket count for a new table.
BYTES_PER_BUCKET = 64 << 20
MAX_BUCKETS = 1024
# Once a partition has this many directories, a merge also compacts the appended ones to limit streaming small files.
CROWDED_PARTITION = 32
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A single-writer Parquet table defined by ``spec`` and stored at ``path``.

    Until the first write, reads return the rows of ``seed``, if given. The first write merges directly from
    the seed, so migrating an existing table takes one pass instead of a copy and a rewrite. It also fixes
    the number of ``buckets``. Externally written plain Parquet at ``path`` is read-only, but can be used
    as the seed of another table.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        seed: DataFrame | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path.rstrip("/")
        self._seed = seed
        self._buckets = buckets

    def read(self) -> DataFrame:
        """Read the table with only its declared columns."""
        return self.scan().select(*self.spec.schema.names)

    def scan(self) -> DataFrame:
        """Read the table with its provenance and partition columns, allowing partition pruning."""
        return self._rows(Snapshot.latest(self.spark, self.path))

    def scan_for_sql(self) -> DataFrame:
        """Read the table with its partition columns and predicates relating them to their source columns.

        The predicates hold for every row, but let Spark infer which bucket to read from a filter like ``ticker = 'A'``.
        """
        spec = self.spec
        snapshot = Snapshot.latest(self.spark, self.path)
        rows = self._rows(snapshot).drop(*spec.provenance.names)
        if snapshot.folders and spec.bucket_by:
            rows = rows.filter(
                col("bucket") == hash_bucket(col(spec.bucket_by), snapshot.buckets)
            )
        if snapshot.folders and spec.year_of:
            rows = rows.filter(col("year").eqNullSafe(year(spec.year_of)))
        return rows

    def read_for(self, keys_df: DataFrame, since: Column | None = None) -> DataFrame:
        """Read the rows for the tickers or companies in ``keys_df``, scanning only their buckets.

        ``since`` gives a start date for each row of ``keys_df``. Years before a bucket's earliest date are pruned.
        """
        snapshot = Snapshot.latest(self.spark, self.path)
        bucket_key = self.spec.bucket_by
        min_year = F.min(lit(0) if since is None else year(since))
        bucket_years = dict(
            keys_df.groupBy(hash_bucket(col(bucket_key), snapshot.buckets))
            .agg(min_year)
            .collect()
        )
        rows = self._rows(snapshot).filter(col("bucket").isin(list(bucket_years)))
        if since is not None:
            min_years = lit(
                [bucket_years.get(bucket, 0) for bucket in range(snapshot.buckets)]
            )
            rows = rows.filter(col("year") >= min_years[col("bucket")])
        return rows.join(
            keys_df.select(bucket_key).distinct(), bucket_key, "left_semi"
        ).select(*self.spec.schema.names)

    def is_written(self) -> bool:
        """Return whether the table has at least one commit."""
        return Snapshot.latest(self.spark, self.path).number > 0

    def create(self) -> None:
        """Create the table, empty or from its seed, if it does not exist."""
        if self._foreign_entry() is None and not (base := self._begin()).number:
            self._write(base, self._rows(base))

    def upsert(
        self, rows: DataFrame, newest_by: Sequence[str] = (), ignore: Sequence[str] = ()
    ) -> None:
        """Update or insert ``rows``, which must be unique by key.

        Rows older than the existing row according to the ``newest_by`` columns are skipped, as are
        rows that match the existing row on all but the ``ignore`` columns.
        """
        base, key = self._begin(rows), self.spec.key
        rows = self._conform(rows, base)
        if not base.number:
            self._write(base, merge.upsert(self._rows(base), rows, key, newest_by))
            return
        compare_columns = [
            name for name in self.spec.schema.names if name not in (*ignore, *newest_by)
        ]
        with storage.scratch_folder(self.spark) as scratch:
            rows = storage.materialize(rows, scratch)
            existing_df = self._rows(self._nearby(base, rows))
            changes_df = merge.filter_changed_rows(
                existing_df, rows, key, [*compare_columns, *newest_by], newest_by
            )
            changes_df = storage.materialize(changes_df, scratch)
            if not changes_df.isEmpty():
                self._replace(
                    base,
                    self._nearby(base, changes_df),
                    changes_df.select(*key),
                    changes_df,
                )

    def replace_groups(self, rows: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Replace all data for the tickers or companies in ``keys_df`` (default: those in ``rows``) with ``rows``."""
        base = self._begin_seeded(rows)
        keys_df = (
            (rows if keys_df is None else keys_df)
            .select(self.spec.bucket_by)
            .distinct()
        )
        rows = self._conform(rows, base)
        if not base.number:
            self._write(base, rows)
            return
        buckets = (
            keys_df.select(hash_bucket(col(self.spec.bucket_by), base.buckets))
            .distinct()
            .collect()
        )
        suffixes = tuple(f"/bucket={bucket}" for (bucket,) in buckets)
        self._replace(
            base,
            replace(
                base, folders=[path for path in base.folders if path.endswith(suffixes)]
            ),
            keys_df,
            rows,
        )

    def insert_if_absent(self, rows: DataFrame) -> None:
        """Append only rows with new keys. Existing rows are neither updated nor rewritten."""
        base = self._begin_seeded(rows)
        new_rows = merge.null_safe_anti_join(
            self._conform(rows, base), self._rows(base), self.spec.key
        )
        self._write(base, new_rows, keep=base.folders)

    def replace_all(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``, rewriting only the partitions that changed."""
        base = self._begin(rows)
        rows = self._conform(rows, base)
        if not base.number:
            self._write(base, rows)
            return
        with storage.scratch_folder(self.spark) as scratch:
            rows, existing_df = storage.materialize(rows, scratch), self._rows(base)
            changed_partitions = self._partitions_of(
                rows.exceptAll(existing_df).unionByName(existing_df.exceptAll(rows))
            )
            self._replace_partitions(
                base,
                rows.filter(self._partition_name().isin(changed_partitions)),
                changed_partitions,
            )

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        base = Snapshot.latest(self.spark, self.path)
        fragmented = {
            partition
            for partition, folder_count in Counter(base.partitions).items()
            if folder_count > 1
        }
        self._replace_partitions(base, self._rows(base.within(fragmented)), fragmented)

    def _begin(self, rows: DataFrame | None = None) -> Snapshot:
        base = Snapshot.latest(self.spark, self.path)
        if base.number:
            return base
        if self._foreign_entry() is not None:
            raise ValueError(
                f"{self.path} was written by another program; use it as the seed of a new table."
            )
        if self._buckets or not self.spec.bucket_by:
            return replace(base, buckets=self._buckets or 1)
        input_bytes = sum(
            storage.estimate_input_bytes(source)
            for source in (rows, self._seed)
            if source is not None
        )
        return replace(
            base, buckets=min(input_bytes // BYTES_PER_BUCKET + 1, MAX_BUCKETS)
        )

    def _begin_seeded(self, rows: DataFrame) -> Snapshot:
        if self._seed is not None:
            self.create()
        return self._begin(rows)

    def _foreign_entry(self) -> str | None:
        names = storage.list_names(self.spark, self.path)
        return next(
            (name for name in names if not name.startswith(("_", ".", f"{VERSION}="))),
            None,
        )

    def _layout(self) -> StructType:
        partition_columns = self.spec.partition_columns
        fields = [
            field
            for field in (*self.spec.schema, *self.spec.provenance)
            if field.name not in partition_columns
        ]
        return StructType(
            [*fields, *[StructField(name, IntegerType()) for name in partition_columns]]
        )

    def _versioned_rows(self, snapshot: Snapshot) -> DataFrame:
        return (
            self.spark.read.schema(self._layout())
            .option("basePath", self.path)
            .parquet(*snapshot.paths)
        )

    def _rows(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.folders:
            return (
                self._versioned_rows(snapshot)
                .drop(VERSION)
                .withMetadata("bucket", {"buckets": snapshot.buckets})
            )
        if not snapshot.number:
            if entry := self._foreign_entry():
                rows = self.spark.read.schema(self._layout()).parquet(self.path)
                return self._conform(rows, snapshot, has_year=entry.startswith("year="))
            if self._seed is not None:
                return self._conform(
                    self._seed, snapshot, has_year="year" in self._seed.columns
                )
        return storage.empty_dataframe(self.spark, self._layout())

    def _conform(
        self, rows: DataFrame, snapshot: Snapshot, has_year: bool = False
    ) -> DataFrame:
        spec = self.spec
        new_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in spec.provenance
            if field.name not in rows.columns
        }
        new_columns["bucket"] = (
            hash_bucket(col(spec.bucket_by), snapshot.buckets)
            if spec.bucket_by
            else lit(0)
        )
        if spec.year_of and not has_year:
            new_columns["year"] = year(spec.year_of)
        return rows.withColumns(new_columns).select(*self._layout().names)

    def _partition_name(self) -> Column:
        """Return an expression for a row's partition path, such as ``year=2025/bucket=3``."""
        parts = [
            concat(
                lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in self.spec.partition_columns
        ]
        return concat_ws("/", *parts)

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the partition paths of ``rows``. The result is bounded by years times buckets, not by row count."""
        partitions = rows.select(*self.spec.partition_columns).distinct()
        return {row[0] for row in partitions.select(self._partition_name()).collect()}

    def _nearby(self, base: Snapshot, rows: DataFrame) -> Snapshot:
        """Prune the snapshot to the directories that may contain the keys in ``rows``."""
        return (
            base.within(self._partitions_of(rows))
            if self.spec.key_decides_partition
            else base
        )

    def _replace(
        self, base: Snapshot, candidates: Snapshot, keys_df: DataFrame, rows: DataFrame
    ) -> None:
        """Replace the existing rows matching ``keys_df`` with ``rows``. All matches must be in ``candidates``."""
        to_rewrite = set(candidates.appended_folders(CROWDED_PARTITION))
        if candidates.folders:
            matched_df = self._versioned_rows(candidates).join(
                keys_df, keys_df.columns, "left_semi"
            )
            folders_df = matched_df.select(
                VERSION, *self.spec.partition_columns
            ).distinct()
            paths_df = folders_df.select(
                format_string(f"{VERSION}=%s/%s", VERSION, self._partition_name())
            )
            to_rewrite |= {path for (path,) in paths_df.collect()}
        unmatched_df = merge.null_safe_anti_join(
            self._rows(replace(base, folders=sorted(to_rewrite))),
            keys_df,
            keys_df.columns,
        )
        self._write(
            base,
            unmatched_df.unionByName(rows),
            keep=[folder for folder in base.folders if folder not in to_rewrite],
        )

    def _replace_partitions(
        self, base: Snapshot, rows: DataFrame, partitions: set[str]
    ) -> None:
        if partitions:
            self._write(
                base, rows, keep=base.within(set(base.partitions) - partitions).folders
            )

    def _write(self, base: Snapshot, rows: DataFrame, keep: Sequence[str] = ()) -> None:
        """Write ``rows`` as a new version and commit it along with the existing directories in ``keep``."""
        version = new_version_name()
        partition_columns = self.spec.partition_columns
        # Unlike repartition, rebalance splits a skewed partition across tasks according to its size.
        rebalanced_df = rows.hint("rebalance", *partition_columns)
        sorted_df = rebalanced_df.sortWithinPartitions(
            *partition_columns, *(self.spec.order or self.spec.key)
        )
        sorted_df.write.partitionBy(*partition_columns).parquet(
            f"{self.path}/{version}"
        )
        folders = [*keep, *base.partition_folders(version)]
        if folders != base.folders or not base.number:
            base.commit(folders)
