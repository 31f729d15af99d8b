"""Build, read and write WARC 1.1 (ISO 28500) records as DataFrame rows.

Each record has two binary columns: ``header``, the raw bytes of the WARC header and any HTTP header that follows it,
and ``payload``, the rest of the content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.presence import bitmap_filtered_join
from tillhouse.llm.scratch import persist_to_scratch
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.operators.skew import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = "\r\n\r\n"


def capture_pages(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``), with UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record, and the others become revisit records that refer to it and have no payload.

    Null HTML is treated as empty, and long HTML is not truncated. The header field for a null id or URL is omitted;
    spaces and line breaks in URLs are percent-encoded. Null ids sort first, and all rows tied for the largest id
    become responses. Record ids are deterministic, so duplicate rows produce identical records. Other columns are
    ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumns(
        {"hash": F.xxhash64("payload"), "sha256": F.sha2("payload", 256)}
    )
    df = df.withColumn(
        "record_id",
        _record_id(F.to_json(F.struct("page_id", "url", "sha256", F.lit(captured_at)))),
    )

    payload_groups = df.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "hash", "sha256"
    )
    originals = payload_groups.agg(
        F.max(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("pages"),
    )
    df = bitmap_filtered_join(
        df,
        persist_to_scratch(originals.filter(F.col("pages") > 1), "revisits"),
        ["hash", "sha256"],
        "left",
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _sanitize_url(F.col("url")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    header = F.concat(_build_header("WARC/1.1", fields), http_header)
    return df.select(header.cast("binary").alias("header"), body.alias("payload"))


def header_field(name: str) -> Column:
    """Return the value of a field in a record's WARC header, or null if it is missing."""
    warc_header = F.substring_index(F.col("header").cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the records from ``capture_pages``, computing sizes and digests from the stored payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to`` per record.
    A revisit takes its size, digest and ``refers_to`` page id from the referenced response, or nulls if it is missing.
    """
    entries = records.select(
        header_field("Page-ID").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("original_id"),
    )
    entries = persist_to_scratch(entries, "records")
    responses = entries.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = entries.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "original_id"
    )
    revisits = lookup_join(revisits, originals.distinct(), "original_id", "left")
    index_df = responses.unionByName(revisits, allowMissingColumns=True)
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_warc(
    records: DataFrame, path: str, records_per_file: int = 5000, compress: bool = True
) -> None:
    """Write ``records`` as WARC files to the new directory ``path``, with whole-file gzip if ``compress`` is set."""
    writer = records.select(F.concat("header", "payload").cast("string")).write
    writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip" if compress else "none", lineSep=_BLANK_LINE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path``. A malformed or truncated file fails the job.

    Each task loads a whole file (up to 2 GB on disk) into memory, then decompresses and parses it record by record.
    """

    def parse_files(rows: Rows) -> Rows:
        for file_path, content in rows:
            stream = io.BytesIO(content)
            yield from _parse_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream,
                file_path,
            )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(files, parse_files, "header binary, payload binary")


def _parse_records(
    stream: io.BufferedIOBase, file_path: str
) -> Iterator[tuple[bytes, bytes]]:
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        while (
            not header.endswith(blank_line)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"{file_path} has a malformed or cut-off record: {header[:200]!r}"
            )
        is_http = (
            re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header)
            and blank_line in block
        )
        payload_start = block.index(blank_line) + len(blank_line) if is_http else 0
        yield header + block[:payload_start], block[payload_start:]


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def _record_id(name: Column) -> Column:
    """Return a version 3 UUID URN derived from ``name``."""
    return F.regexp_replace(
        F.md5(name), r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url
