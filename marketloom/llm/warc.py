"""Write pages to web archives (WARC 1.1, ISO 28500) and read archives of any size in parallel.

An archive has no index, and a payload may contain bytes that look like a record, so a task cannot tell where the
first record of its split begins. Instead, tasks report every candidate record with the offset at which its
successor would begin, and pointer jumping from the start of each file identifies the real record boundaries.

Files are uncompressed or contain one gzip member per record. Tasks open them through Arrow's filesystem API.
"""

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    nullif,
    regexp_extract,
    replace,
    sequence,
    sha1,
    when,
)

from marketloom.sources import storage

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 3,
    crawled_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response and
    the others become revisits that refer to it. All other pages are responses, including those with a null id and
    duplicates of a response's row. A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``.
    Files are uncompressed if ``gzip_level`` is None. Each partition is written to one file, which is committed only
    once complete, so task retries do not create duplicates.
    """
    spark = pages.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    large_captures = captures.filter(F.length("payload") >= min_revisit_bytes)
    originals = large_captures.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    folder = storage.qualify_path(spark, path)
    with storage.scratch_folder(spark) as scratch:
        originals = storage.materialize(
            originals.filter(col("copies") > 1).drop("copies"), scratch
        )
        record = _build_record(crawled_at or datetime.now(timezone.utc))
        records = captures.join(originals, "digest", "left").select(
            record.alias("record")
        )
        written = records.mapInArrow(
            lambda batches: _write_file(batches, folder, gzip_level), "file string"
        )
        written.write.format("noop").mode("append").save()
    storage.create_text_file(spark, f"{path}/_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per record, regardless of ``split_bytes``.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_digest``, the
    full ``warc_header`` and ``http_header``, and the ``payload``. Missing fields are null. Empty files and
    directories yield no rows. A corrupt or truncated file fails the read with an error that reports the offset.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = listing.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("file"), "length"
    )
    splits_per_file = ceil(col("length") / split_bytes)
    num_splits, max_splits = (
        count or 1
        for count in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    num_tasks = min(
        num_splits,
        max(spark.sparkContext.defaultParallelism, num_splits // SPLITS_PER_TASK),
    )

    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select(
        "file", "length", explode(starts).alias("offset")
    ).repartition(num_tasks)
    candidates = splits.mapInArrow(
        lambda batches: _find_candidates(batches, split_bytes),
        "file string, offset long, jump long",
    )
    with storage.scratch_folder(spark) as scratch:
        entries = _find_split_entry_offsets(
            files, storage.materialize(candidates, scratch), max_splits, scratch
        )
        entries = storage.materialize(
            entries.join(files, "file").select("file", "length", "offset")
        )
    records = entries.repartition(num_tasks).mapInArrow(
        lambda batches: _read_records(batches, split_bytes),
        "file string, offset long, warc_header string, http_header string, payload binary",
    )
    header = col("warc_header")
    return records.select(
        "file",
        "offset",
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Record-ID").alias("record_id"),
        header_field(header, "WARC-Target-URI").alias("url"),
        header_field(header, "WARC-Refers-To").alias("refers_to"),
        header_field(header, "WARC-Payload-Digest").alias("payload_digest"),
        "warc_header",
        "http_header",
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit in ``read_warc`` output with its response's ``payload``, or null if the response is missing."""
    records = storage.materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.select(col("record_id").alias("refers_to"), "payload")
    # A frequently revisited response is a hot key. Spark splits it when joining a stored table, but not an aggregate.
    referenced = responses.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    ).distinct()
    return non_revisits.unionByName(
        revisits.drop("payload").join(
            storage.materialize(referenced), "refers_to", "left"
        )
    )


def header_field(header: Column, name: str) -> Column:
    """Extract a field's value from a WARC or HTTP header, or null if it is missing."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_warc``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_record(crawled_at: datetime) -> Column:
    def format_field(name: str, *parts: Column) -> Column:
        return concat(lit(f"{name}: "), *parts)

    def format_header(*lines: Column) -> Column:
        return concat_ws("\r\n", *lines, lit("\r\n")).cast("binary")

    def format_record_id(page_id_col: str) -> Column:
        return format_string("<urn:page:%s:%s>", page_id_col, "digest")

    is_revisit = col("page_id") < col("original")
    http_header = format_header(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"),
        format_field("Content-Length", F.length("payload")),
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_header = format_header(
        lit("WARC/1.1"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", format_record_id("page_id")),
        format_field(
            "WARC-Date",
            lit(f"{crawled_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        ),
        format_field("WARC-Target-URI", coalesce(url, lit("about:blank"))),
        format_field("WARC-Payload-Digest", lit("sha1:"), col("digest")),
        when(is_revisit, format_field("WARC-Profile", lit(REVISIT_PROFILE))),
        when(is_revisit, format_field("WARC-Refers-To", format_record_id("original"))),
        format_field("Content-Type", lit("application/http; msgtype=response")),
        format_field("Content-Length", F.length(block)),
    )
    return concat(warc_header, block, lit(_BLANK_LINE))


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int, scratch: str
) -> DataFrame:
    """Find the offset of the first record in each split by pointer jumping from the start of each file.

    Each iteration marks the targets of the nodes reached so far and doubles all pointers, so the number of
    iterations is logarithmic in the number of splits in the largest file.
    """
    node_key = ["file", "offset"]
    targets = candidates.select("file", col("jump").alias("offset")).dropna()
    nodes = (
        targets.union(files.select("file", lit(0)))
        .distinct()
        .join(candidates, node_key, "left")
    )
    nodes = nodes.withColumn("reached", col("offset") == 0)
    for _ in range((max_splits - 1).bit_length()):
        nodes = storage.materialize(nodes, scratch)
        marked = nodes.filter("reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("marked")
        )
        next_jumps = nodes.select(
            "file", col("offset").alias("jump"), col("jump").alias("onward")
        )
        is_reached = col("reached") | col("marked").isNotNull()
        joined = nodes.join(marked, node_key, "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        nodes = joined.select(
            *node_key, col("onward").alias("jump"), is_reached.alias("reached")
        )
    return nodes.filter("reached").select(*node_key)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    task = TaskContext.get()
    file_system, root = _resolve_uri(folder)
    name = f"pages-{task.partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
    temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
    file_system.create_dir(root)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in chain([first], records):
            if gzip_level is not None:
                compressor = zlib.compressobj(gzip_level, wbits=_GZIP_FORMAT)
                record = compressor.compress(record) + compressor.flush()
            stream.write(record)
    file_system.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"file": [name]})


def _find_candidates(
    splits: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's ``jump``: its first successor past the split, or null if its chain ends earlier."""
    for file, stream, length, start in _open_streams(splits):
        magic, end = (
            _GZIP_MAGIC if file.endswith(".gz") else _WARC_MAGIC
        ), start + split_bytes
        content, successors = stream.read(split_bytes + len(magic) - 1), {}
        for offset in (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        ):
            stream.seek(offset)
            if _read_record(stream, file, length, with_block=False):
                successors[offset] = stream.tell()
        jumps = {}
        for offset, successor in reversed(successors.items()):
            jumps[offset] = (
                successor if end <= successor < length else jumps.get(successor)
            )
        if jumps:
            columns = [
                [file] * len(jumps),
                list(jumps),
                pa.array(list(jumps.values()), pa.int64()),
            ]
            yield pa.record_batch(columns, names=["file", "offset", "jump"])


def _read_records(
    entries: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    names = ["file", "offset", "warc_header", "http_header", "payload"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    for file, stream, length, start in _open_streams(entries):
        rows, end = [], min(start - start % split_bytes + split_bytes, length)
        while (offset := stream.tell()) < end:
            if not (record := _read_record(stream, file, length, with_block=True)):
                raise ValueError(
                    f"{file} is damaged: no whole record begins at byte {offset}."
                )
            (warc_header, payload), http_header = record, None
            if re.search(rb"(?i)\ncontent-type:[ \t]*application/http", warc_header):
                http_header, _, payload = payload.partition(_BLANK_LINE)
                http_header = http_header.decode(errors="replace")
            rows.append(
                (
                    file,
                    offset,
                    warc_header.decode(errors="replace"),
                    http_header,
                    payload,
                )
            )
        yield pa.record_batch(
            [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)],
            names=names,
        )


def _read_record(
    stream: BinaryIO, file: str, length: int, with_block: bool
) -> tuple[bytes, bytes] | None:
    """Read the current record's header and block and advance to the next record, or return None if it is invalid."""
    if not file.endswith(".gz"):
        return _read_uncompressed_record(stream, length, with_block)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    member = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(io.DEFAULT_BUFFER_SIZE)):
            member.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    size = member.tell()
    member.seek(0)
    record = _read_uncompressed_record(member, size, with_block)
    return record if decompressor.eof and member.tell() == size else None


def _read_uncompressed_record(
    stream: BinaryIO, length: int, with_block: bool
) -> tuple[bytes, bytes] | None:
    lines = [stream.read(len(b"WARC/1.1\r\n"))]
    if lines[0] not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    while (line := stream.readline()) != b"\r\n":
        if not line.endswith(b"\r\n") or (b":" not in line and line[0] not in b" \t"):
            return None
        lines.append(line)
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    if not length_match or (block_end := stream.tell() + int(length_match[1])) > length:
        return None
    block = stream.read(int(length_match[1])) if with_block else b""
    stream.seek(block_end)
    return (header, block) if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _open_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO, int, int]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_uri(row["file"])
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as stream:
            stream.seek(row["offset"])
            yield row["file"], stream, row["length"], row["offset"]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))
