"""A content-addressed archive of WARC records.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads keyed by SHA-256. ``headers``
stores each record's raw header bytes and payload digest. Joining them restores the original records byte for byte.

Archives can be incremental: a later crawl stores only the payloads that are missing from earlier archives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.presence import bitmap_filtered_join, split_by_presence
from tillhouse.llm.scratch import persist_to_scratch, write_table
from tillhouse.operators.skew import lookup_join


def write_archive(
    records_df: DataFrame, path: str, base_paths: Sequence[str] = ()
) -> None:
    """Write ``records_df`` (``header``, ``payload``) to the new directory ``path``. The input is read more than once.

    Only payloads with a duplicate digest are shuffled, after map-side deduplication. Duplicates are compared byte
    for byte, and a digest collision fails the job. Payloads whose digest already exists in an archive in
    ``base_paths`` are skipped; only the digests of those archives are read, and they aren't modified.

    Null payloads are treated as empty. Duplicate records each keep a header row. Empty input gives two empty tables.
    """
    hashed_df = records_df.select(
        "header", F.coalesce("payload", F.lit(b"")).alias("payload")
    )
    hashed_df = hashed_df.withColumn("digest", _payload_digest())
    headers_df = write_table(hashed_df.select("digest", "header"), f"{path}/headers")

    duplicate_hashes_df = (
        headers_df.groupBy(F.xxhash64("digest").alias("hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    payloads_df = hashed_df.select(
        "digest", "payload", F.xxhash64("digest").alias("hash")
    )
    if base_paths:
        base_digests_df = _read_payloads(records_df.sparkSession, base_paths).select(
            "digest", F.xxhash64("digest").alias("hash")
        )
        matched_digests_df = base_digests_df.join(
            headers_df.select("digest").distinct(), "digest", "semi"
        )
        payloads_df = bitmap_filtered_join(
            payloads_df,
            persist_to_scratch(matched_digests_df, "known"),
            ["hash", "digest"],
            "anti",
        ).select(payloads_df.columns)
    duplicates_df, unique_df = split_by_presence(
        payloads_df, duplicate_hashes_df, "hash"
    )
    grouped_df = (
        duplicates_df.drop("hash")
        .distinct()
        .groupBy("digest")
        .agg(F.collect_list("payload").alias("all"))
    )
    verified_payload = _verify_payload(
        F.col("all")[0], F.size("all") == 1, "Different payloads have the digest "
    )
    write_table(
        unique_df.drop("hash").union(grouped_df.select("digest", verified_payload)),
        f"{path}/payloads",
    )


def read_archive(
    spark: SparkSession, path: str, base_paths: Sequence[str] = ()
) -> DataFrame:
    """Read the records archived at ``path``, also looking up payloads in the archives in ``base_paths``.

    Reading a payload that is missing or doesn't match its digest fails the job.
    """
    headers_df = spark.read.schema("digest binary, header binary").parquet(
        f"{path}/headers"
    )
    payloads_df = _read_payloads(spark, [path, *base_paths])
    if base_paths:
        # Deduplicate, because independently written archives may contain the same payload.
        payloads_df = payloads_df.join(
            headers_df.select("digest").distinct(), "digest", "semi"
        ).dropDuplicates(["digest"])
    verified_payload = _verify_payload(
        F.col("payload"),
        _payload_digest() == F.col("digest"),
        "Missing or damaged payload ",
    )
    return lookup_join(headers_df, payloads_df, "digest", "left").select(
        "header", verified_payload.alias("payload")
    )


def _read_payloads(spark: SparkSession, archive_paths: Sequence[str]) -> DataFrame:
    return spark.read.schema("digest binary, payload binary").parquet(
        *(f"{path}/payloads" for path in archive_paths)
    )


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _verify_payload(payload: Column, is_valid: Column, error_prefix: str) -> Column:
    return F.when(is_valid, payload).otherwise(
        F.raise_error(F.concat(F.lit(error_prefix), F.lower(F.hex("digest"))))
    )
