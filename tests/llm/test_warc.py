"""Tests for lossless WARC round trips, including payloads that look like records. The corrupt files are synthetic."""

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from marketloom.llm import queries, warc
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read


def record(block: bytes, record_id: str = "inner") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def pages(spark, rows, url="http://example.org/"):
    pages_df = documents(spark, rows, clashing=True).withColumnRenamed(
        "doc_id", "page_id"
    )
    return pages_df.withColumns(
        {"html": col("text"), "url": lit(url).cast("string"), "digest": lit(1)}
    )


def select_payloads(records_df):
    return records_df.select(warc.parse_page_id(col("record_id")), "payload")


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 4001), (0, 50_000), (6, 997)]
)
def test_edge_case_pages_round_trip_losslessly(
    spark, tmp_path, gzip_level, split_bytes
):
    rows = [*EDGE_CASE_ROWS, (-5, "\r\n\r\n" + record(b"fake").decode() * 300)]
    path = str(tmp_path / "année 100%")
    warc.write_warc(
        pages(spark, rows, url=None),
        path,
        min_revisit_bytes=10**9,
        gzip_level=gzip_level,
    )
    expected = [(page_id, (html or "").encode()) for page_id, html in rows]
    assert_rows_equal(
        select_payloads(warc.read_warc(spark, path, split_bytes)), expected
    )


@pytest.mark.parametrize("split_bytes", [7, 100, 10**6])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    # The second block ends with an embedded record that is directly followed by the next real record.
    blocks = [
        record(record(b"deep")) * 3,
        record(b"merging")[:-4],
        b"",
        b"\xff\x00WARC/1.0\r\n",
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record(block, str(i)) for i, block in enumerate(blocks))
    )
    nested = gzip.compress(record(b"zipped"))
    (tmp_path / "stored.warc.gz").write_bytes(
        gzip.compress(record(nested, "outer"), compresslevel=0) * 2
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(record(b"no archive"))
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes).select(
        "record_id", "payload"
    )
    assert_rows_equal(
        records_df,
        [
            *[(str(i), block) for i, block in enumerate(blocks)],
            *[("outer", nested)] * 2,
        ],
    )


@pytest.mark.parametrize("split_bytes", [20, 10**6])
@pytest.mark.parametrize(
    "damage",
    [record(b"cut off")[:-9], b"junk" + record(b"beyond")],
    ids=["cut", "junk"],
)
def test_corrupt_archive_raises(spark, tmp_path, split_bytes, damage):
    (tmp_path / "broken.warc").write_bytes(record(b"sound") + damage)
    with pytest.raises(
        Exception, match=f"no whole record begins at byte {len(record(b'sound'))}"
    ):
        warc.read_warc(spark, str(tmp_path), split_bytes).collect()


def test_deduplicates_only_payloads_of_at_least_1000_bytes(spark, tmp_path):
    large, small = "é" * 500, "é" * 499 + "e"
    pages(spark, [large, small, large, small, large, None]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    types_and_refs = [("revisit", 4), ("response", None)] * 2 + [("response", None)] * 2
    expected = [
        (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            *type_and_ref,
        )
        for page_id, (html, type_and_ref) in enumerate(
            zip([large, small, large, small, large, ""], types_and_refs)
        )
    ]
    assert_rows_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_resolve_revisits_restores_payloads(spark, tmp_path):
    rows = [
        (1, "a" * 1000),
        (2, "a" * 1000),
        (2, "a" * 1000),
        (3, "b"),
        (None, "a" * 1000),
    ]
    warc.write_warc(pages(spark, rows), str(tmp_path / "out"))
    records_df = warc.read_warc(spark, str(tmp_path / "out"))
    assert_rows_equal(
        select_payloads(records_df.filter("record_type = 'revisit'")), [(1, b"")]
    )
    assert_rows_equal(
        select_payloads(warc.resolve_revisits(records_df)),
        [(page_id, html.encode()) for page_id, html in rows],
    )


def test_writes_valid_warc_and_prevents_url_header_injection(spark, tmp_path):
    pages_df = pages(
        spark, ["<p>hi</p>"], url="http://example.org/\r\nWARC-Type: forged"
    )
    warc.write_warc(
        pages_df,
        str(tmp_path / "out"),
        crawled_at=datetime(2025, 1, 2, tzinfo=timezone.utc),
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    header, _, block = gzip.decompress(file.read_bytes()).decode().partition("\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
    assert header.startswith("WARC/1.1\r\n") and block.endswith(
        "\r\n\r\n<p>hi</p>\r\n\r\n"
    )
    assert (fields["WARC-Type"], fields["WARC-Date"]) == (
        "response",
        "2025-01-02T00:00:00Z",
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path / "out"))


def test_task_retry_does_not_duplicate_records(spark, setting, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    pages_df = pages(spark, map(str, range(200)))
    warc.write_warc(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path / "out")
    )
    assert_rows_equal(
        select_payloads(warc.read_warc(spark, str(tmp_path / "out"))),
        [(i, b"%d" % i) for i in range(200)],
    )


def test_empty_input(spark, tmp_path):
    warc.write_warc(pages(spark, []), str(tmp_path / "out"))
    assert_rows_equal(warc.read_warc(spark, str(tmp_path / "out")), [])


def test_sample_pages_round_trip(spark, sample_market):
    pages_pdf = read(sample_market, "pages")
    expected = zip(
        pages_pdf["page_id"],
        [hashlib.sha1(html.encode()).hexdigest() for html in pages_pdf["html"]],
    )
    assert_rows_equal(
        queries.warc_round_trip(spark, sample_market).select(
            "page_id", "payload_digest"
        ),
        expected,
    )
