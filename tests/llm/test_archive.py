"""Tests for WARC records and their content-addressed archive, using synthetic pages and simulated corruption."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_df
from tillhouse.llm.archive import read_archive, write_archive
from tillhouse.llm.queries import read_table
from tillhouse.llm.warc import (
    capture_pages,
    header_field,
    index_pages,
    read_warc,
    write_warc,
)

PAGES_SCHEMA = "page_id long, url string, html string"
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  9\r\n\r\nab\r\n\r\n\xff\x00c\r\n\r\n",
    b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\x89PN\r\n\r\n",
]


def test_max_id_is_response_and_only_large_duplicates_are_revisits(spark):
    large, small = "é" * 500, "e" * 999
    pages = create_df(
        spark,
        [
            (1, "u", large),
            (7, "u", large),
            (2, "u", small),
            (3, "u", small),
            (4, None, None),
        ],
        PAGES_SCHEMA,
    )
    large_digest, small_digest, empty_digest = (
        hashlib.sha1(html.encode()).hexdigest() for html in (large, small, "")
    )
    expected = [
        (1, 1000, large_digest, "revisit", 7),
        (7, 1000, large_digest, "response", None),
        (2, 999, small_digest, "response", None),
        (3, 999, small_digest, "response", None),
        (4, 0, empty_digest, "response", None),
    ]
    assert_same_rows(index_pages(capture_pages(pages)), expected)


@pytest.mark.parametrize("compress", [True, False])
def test_warc_and_archive_round_trip_is_lossless(spark, odd_folder, tmp_path, compress):
    records = capture_pages(read_table(spark, str(odd_folder), "pages"))
    write_warc(records, str(tmp_path / "files"), records_per_file=4, compress=compress)
    write_archive(read_warc(spark, str(tmp_path / "files")), str(tmp_path / "archive"))

    assert_same_rows(read_archive(spark, str(tmp_path / "archive")), records)
    stored_payloads = spark.read.parquet(str(tmp_path / "archive" / "payloads"))
    assert_same_rows(
        stored_payloads.select("payload"), records.select("payload").distinct()
    )


def test_incremental_archive_stores_only_new_payloads(spark, tmp_path):
    def create_crawl_df(*payloads):
        records = [(b"record %d" % i, payload) for i, payload in enumerate(payloads)]
        return create_df(spark, records, "header binary, payload binary")

    *previous_paths, latest_path = (
        str(tmp_path / month) for month in ("may", "june", "july")
    )
    write_archive(create_crawl_df(b"always", b"gone"), previous_paths[0])
    write_archive(create_crawl_df(b"always", b"since june"), previous_paths[1])
    july_df = create_crawl_df(b"always", b"always", b"since june", b"new", b"new", b"")
    write_archive(july_df, latest_path, previous_paths)

    assert_same_rows(
        spark.read.parquet(f"{latest_path}/payloads").select("payload"),
        [(b"new",), (b"",)],
    )
    assert_same_rows(read_archive(spark, latest_path, previous_paths), july_df)
    with pytest.raises(Exception, match="Missing or damaged payload"):
        read_archive(spark, latest_path).collect()


def test_external_warc_records_round_trip_unchanged(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    write_archive(
        read_warc(spark, str(tmp_path / "crawl.warc.gz")), str(tmp_path / "archive")
    )
    records = read_archive(spark, str(tmp_path / "archive"))
    write_warc(
        records.orderBy("header").coalesce(1), str(tmp_path / "again"), compress=False
    )

    expected = [("warcinfo", b"ab\r\n\r\n\xff\x00c"), (None, b"\x89PN")]
    assert_same_rows(records.select(header_field("warc-type"), "payload"), expected)
    assert next((tmp_path / "again").glob("part-*")).read_bytes() == b"".join(
        EXTERNAL_WARC_RECORDS
    )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-6])
    with pytest.raises(Exception, match="cut-off record"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_corrupt_payload_raises(spark, tmp_path):
    write_archive(
        create_df(spark, [(b"header", b"payload")], "header binary, payload binary"),
        f"{tmp_path}/sound",
    )
    spark.read.parquet(f"{tmp_path}/sound/headers").write.parquet(
        f"{tmp_path}/damaged/headers"
    )
    payloads = spark.read.parquet(f"{tmp_path}/sound/payloads").withColumn(
        "payload", F.lit(b"pay1oad")
    )
    payloads.write.parquet(f"{tmp_path}/damaged/payloads")
    with pytest.raises(Exception, match="Missing or damaged payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()
