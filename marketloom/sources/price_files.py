"""Read and write directories of per-ticker Parquet files, including externally written ones.

These files have inconsistent column types, and some are corrupt. Spark's reader either fails the whole scan
or silently skips files, and it reads missing columns as nulls. Instead, each task here opens its files
with Arrow, casts them to a common schema and records failures as error rows.
"""

import io
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.symbols import PRICE_FILE_SUFFIX, file_ticker
from marketloom.operators.raw_bars import (
    FILE_KEY_COLUMNS,
    get_accepted_bars,
    conform_bars,
    load_report,
)
from marketloom.sources import storage

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 128 * 1024 * 1024
NAMES_PER_BATCH = 100_000
# Subdirectory where replaced files are archived, grouped by run.
REPLACED_DIR = "_replaced"

FILE_FIELDS = [
    pa.field("file_name", pa.string()),
    pa.field("landed_at", pa.timestamp("us", "UTC")),
]
REQUIRED_FIELDS = [
    pa.field("date", pa.string()),
    *[
        pa.field(name, pa.float64())
        for name in ("open", "high", "low", "close", "adjclose")
    ],
    pa.field("volume", pa.int64()),
]
SCAN_SCHEMA = pa.schema(
    [*FILE_FIELDS, *REQUIRED_FIELDS, ("fault", pa.string()), ("cause", pa.string())]
)
LISTING_SCHEMA = pa.schema(
    [*FILE_FIELDS, pa.field("path", pa.string()), pa.field("size", pa.int64())]
)


@dataclass(frozen=True)
class PriceFolder:
    """Result of a directory scan: the ``files`` listing and the ``raw_bars`` to load.

    An unreadable file produces a raw bar with a ``fault`` and a null date, so the loader rejects the file.
    """

    files: DataFrame
    raw_bars: DataFrame

    def bars(self) -> DataFrame:
        """Return the bars from accepted files, conformed to the price table schema."""
        return get_accepted_bars(self.raw_bars).drop("landed_at")

    def faults(self) -> DataFrame:
        """Return each failed file's ``fault`` (``unreadable`` or ``missing_column``) and ``cause`` message."""
        errors_by_file = self.raw_bars.where(col("fault").isNotNull()).groupBy(
            "file_name"
        )
        return errors_by_file.agg(
            F.min(struct("fault", "cause")).alias("first")
        ).select("file_name", "first.*")

    def load_report(self) -> DataFrame:
        """Return the load status of every file, including empty ones, with ``fault`` and ``cause`` if rejected."""
        counts = load_report(self.raw_bars.where(col("fault").isNull())).select(
            "file_name", "row_count", "bad_rows"
        )
        has_bad_dates = col("bad_rows") > 0
        fault = coalesce("fault", when(has_bad_dates, "bad_date"))
        cause = coalesce(
            "cause",
            when(
                has_bad_dates,
                format_string("Rows without a valid date: %d", "bad_rows"),
            ),
        )
        return (
            self.files.join(counts, "file_name", "left")
            .join(self.faults(), "file_name", "left")
            .fillna({"row_count": 0, "bad_rows": 0})
            .select(
                *FILE_KEY_COLUMNS,
                file_ticker(col("file_name")).alias("ticker"),
                "row_count",
                "bad_rows",
                when(fault.isNull(), "loaded").otherwise("rejected").alias("status"),
                fault.alias("fault"),
                cause.alias("cause"),
            )
        )

    def report(self) -> DataFrame:
        """Return each file's status (``loaded`` or ``rejected``), with summary statistics for loaded files."""
        file_stats = (
            conform_bars(self.raw_bars)
            .groupBy("file_name")
            .agg(
                bool_or(col("dt").isNull()).alias("rejected"),
                count("*").alias("row_count"),
                F.max("dt").alias("latest_date"),
                F.max("close").alias("max_close"),
                F.max("volume").alias("max_volume"),
            )
        )
        is_loaded = ~col("rejected")
        stat_columns = ("row_count", "latest_date", "max_close", "max_volume")
        return (
            self.files.join(file_stats, "file_name", "left")
            .fillna({"rejected": False, "row_count": 0})
            .select(
                "file_name",
                file_ticker(col("file_name")).alias("ticker"),
                when(is_loaded, "loaded").otherwise("rejected").alias("status"),
                *[when(is_loaded, col(name)).alias(name) for name in stat_columns],
            )
        )


class FetchError(Exception):
    """A file system read failed. This does not indicate a corrupt file, so the task fails and is retried."""


def list_price_files(
    spark: SparkSession, folder: str, scratch: str | None = None
) -> DataFrame:
    """List the name, modification time, path and size of price files directly in ``folder``, without opening them.

    File names are sent to tasks in batches, and the tasks write the listing to shared storage.
    """
    (file_system, path), schema = arrow_location(spark, folder), from_arrow_schema(
        LISTING_SCHEMA
    )
    names = (
        name
        for name in storage.list_names(spark, folder)
        if name.endswith(PRICE_FILE_SUFFIX)
    )
    listing_path = storage.new_folder_path(spark, scratch)
    while batch := list(islice(names, NAMES_PER_BATCH)):
        paths = spark.createDataFrame(
            pa.table({"path": [f"{path}/{name}" for name in batch]})
        )
        paths.mapInArrow(
            lambda batches: _fetch_file_metadata(file_system, batches), schema
        ).write.mode("append").parquet(listing_path)
    if not storage.exists(spark, listing_path):
        return storage.empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(listing_path)


def scan_raw_prices(
    spark: SparkSession,
    folder: str,
    scratch: str | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> PriceFolder:
    """Read the price files directly in ``folder`` once and materialize them in shared storage.

    A missing directory is treated as empty. Files larger than ``bytes_per_task`` are split across tasks by row group.
    """
    (file_system, _), files = arrow_location(spark, folder), list_price_files(
        spark, folder, scratch
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / bytes_per_task)
    )
    raw_bars = (
        files.withColumn("pieces", floor(col("size") / bytes_per_task) + 1)
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .repartition(num_partitions, "file_name", "piece")
        .mapInArrow(
            lambda batches: _read_splits(file_system, batches),
            from_arrow_schema(SCAN_SCHEMA),
        )
    )
    return PriceFolder(files, storage.materialize(raw_bars, scratch))


def write_price_files(rows: DataFrame, folder: str) -> None:
    """Write one file per ``file_name`` to ``folder``, moving each into place only once it is complete.

    An existing file with the same name is archived under ``REPLACED_DIR`` until it is manually removed.
    """
    spark = rows.sparkSession
    (file_system, path), run_id = (
        arrow_location(spark, folder),
        storage.generate_unique_name(),
    )
    file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = f"{run_id}-{TaskContext.get().taskAttemptId()}"
        for name, file_batches in group_batches_by_file(batches):
            temp_path = f"{path}/.{attempt_id}.draft"
            target_path = f"{path}/{name}"
            first_batch = next(file_batches)
            with pq.ParquetWriter(
                temp_path, first_batch.schema, filesystem=file_system
            ) as writer:
                writer.write_batch(first_batch)
                for batch in file_batches:
                    writer.write_batch(batch)
            if file_system.get_file_info(target_path).is_file:
                file_system.create_dir(f"{path}/{REPLACED_DIR}/{attempt_id}")
                file_system.move(
                    target_path, f"{path}/{REPLACED_DIR}/{attempt_id}/{name}"
                )
            file_system.move(temp_path, target_path)
            yield pa.record_batch({"file_name": [name]})

    partitioned_df = rows.repartition("file_name").sortWithinPartitions(
        "file_name", "date"
    )
    partitioned_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def group_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by ``file_name`` into ``(name, batches)`` pairs, dropping that column."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in zip([0, *run_ends], run_ends)
            )

    for name, file_batches in groupby(
        split_batches(), lambda batch: batch["file_name"][0].as_py()
    ):
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} can't be the name of a file.")
        yield name, (batch.drop_columns("file_name") for batch in file_batches)


def arrow_location(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        storage.qualify_path(spark, folder).replace("s3a://", "s3://", 1)
    )


def _fetch_file_metadata(
    file_system: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [
            {
                "file_name": entry.base_name,
                "landed_at": entry.mtime,
                "path": entry.path,
                "size": entry.size,
            }
            for entry in file_system.get_file_info(batch["path"].to_pylist())
            if entry.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, LISTING_SCHEMA)


class _FetchErrorWrapper(io.RawIOBase):
    """File wrapper that re-raises read errors as ``FetchError``, since Arrow also uses ``OSError`` for corrupt data."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self.seek, self.tell = source.seek, source.tell

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except (pa.ArrowException, OSError) as error:
            raise FetchError(error) from error


def _read_splits(
    file_system: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch.to_pylist():
            with file_system.open_input_file(piece["path"]) as source:
                try:
                    yield from _read_split(
                        pq.ParquetFile(_FetchErrorWrapper(source), pre_buffer=False),
                        piece,
                    )
                except MemoryError:
                    raise
                except (pa.ArrowException, OSError, ValueError) as error:
                    yield _build_error_batch(piece, "unreadable", str(error))


def _read_split(file: pq.ParquetFile, piece: dict) -> Iterator[pa.RecordBatch]:
    source_names = {name.lower(): name for name in file.schema_arrow.names}
    if missing := [
        field.name for field in REQUIRED_FIELDS if field.name not in source_names
    ]:
        yield _build_error_batch(
            piece, "missing_column", f"Missing columns: {', '.join(missing)}"
        )
        return
    required_columns = [source_names[field.name] for field in REQUIRED_FIELDS]
    for row_group in range(piece["piece"], file.num_row_groups, piece["pieces"]):
        for batch in file.iter_batches(
            row_groups=[row_group], columns=required_columns, use_threads=False
        ):
            values = {
                field.name: _cast(batch[source_names[field.name]], field.type)
                for field in REQUIRED_FIELDS
            }
            yield _build_scan_batch(piece, len(batch), values)


def _cast(values: pa.Array, to: pa.DataType) -> pa.Array:
    if pa.types.is_floating(values.type):
        # pandas writes missing numbers as NaN and upcasts integer columns that contain them to float.
        values = pc.if_else(pc.is_finite(values), values, None)
        values = pc.round(values) if pa.types.is_integer(to) else values
    return values.cast(to)


def _build_error_batch(piece: dict, fault: str, cause: str) -> pa.RecordBatch:
    return _build_scan_batch(
        piece, 1, {"fault": pa.array([fault]), "cause": pa.array([cause])}
    )


def _build_scan_batch(
    piece: dict, length: int, values: dict[str, pa.Array]
) -> pa.RecordBatch:
    """Build a ``SCAN_SCHEMA`` batch from the file metadata and ``values``, filling other columns with nulls."""
    values = values | {
        field.name: pa.repeat(pa.scalar(piece[field.name], field.type), length)
        for field in FILE_FIELDS
    }
    arrays = [
        values[field.name] if field.name in values else pa.nulls(length, field.type)
        for field in SCAN_SCHEMA
    ]
    return pa.record_batch(arrays, schema=SCAN_SCHEMA)
