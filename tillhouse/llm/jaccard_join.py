"""Detect near-duplicates with an exact Jaccard join over word shingles, using pigeonhole signatures (see ``segments``).

1. Deduplicate documents with identical shingle sets before the join.
2. Count each segment subset's signature across the corpus. A signature's cost is the number of sets containing it.
3. Bucket each set by its lowest-cost signatures, using as many as the pigeonhole bound requires. All sets rank
   signatures in the same order, so the selected prefixes of any two matching sets share a signature.
4. Verify the candidates in each bucket exactly and compute connected components. In large buckets, signatures are
   reselected from both subsets and one-deletion neighbourhoods (``jaccard_links``, ``segment_index``).
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_by_document_key,
    select_keyed_texts,
    text_bytes,
    anti_join_by_document_key,
)
from tillhouse.llm.jaccard_links import compute_link_counts, find_verified_links
from tillhouse.llm.presence import bitmap_filtered_join
from tillhouse.llm.scratch import ScratchDirectory, persist_to_scratch
from tillhouse.llm.segments import SegmentScheme
from tillhouse.llm.tasks import Rows, map_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join


def find_similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Group similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

    Two documents are linked when the Jaccard similarity of their lowercase shingle sets is at least ``threshold``;
    shingles are compared by 64-bit hashes. ``component_id`` is the smallest id in the row's connected component,
    including its own, and ``component_size`` is the number of rows in that component.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Exact and very close duplicates
    are counted without pairwise comparison; the cost for the remaining texts is their count times the component size.

    A text shorter than a shingle yields one shingle. Null or blank text has no shingles and no links. Texts are never
    truncated. Every row is a separate document, including duplicate rows and ids; rows with a null id link normally
    but never supply the component id. Empty input returns no rows; other columns are ignored.
    """
    groups = _build_groups(
        documents, SegmentScheme.of(shingle_words, threshold), count_links
    )
    count_columns = ["component_size", "n_links"] if count_links else ["component_size"]
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken arbitrarily but deterministically.
    """
    groups = _build_groups(documents, SegmentScheme.of(shingle_words, threshold))
    duplicates = groups.filter(F.col("row") != F.col("leader.row"))
    has_leader_key = F.struct(*KEY_COLUMNS) == F.struct(
        "leader.doc_id", "leader.text_hash"
    )
    duplicate_leader_keys = (
        duplicates.filter(has_leader_key).select(*KEY_COLUMNS, "leader.row").distinct()
    )
    by_leader = join_by_document_key(documents, duplicate_leader_keys, "inner").groupBy(
        "row"
    )
    representatives = by_leader.agg(
        F.min_by("document", F.xxhash64(F.col("document").cast("string"))).alias(
            "document"
        )
    )
    return anti_join_by_document_key(documents, duplicates).union(
        representatives.select("document.*")
    )


def _build_groups(
    documents: DataFrame, scheme: SegmentScheme, count_links: bool = False
) -> DataFrame:
    """Return each ``row`` with its key, ``n_shingles``, ``component_size`` and component representative (``leader``)."""
    with ScratchDirectory(documents.sparkSession, "jaccard") as scratch:
        # Materialise the row ids before use so that task retries can't change them.
        signatures = scratch.step(
            _compute_signatures(select_keyed_texts(documents), scheme).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        duplicates = scratch.step(_find_exact_duplicates(signatures))
        candidates = scratch.step(
            _find_candidates(
                bitmap_filtered_join(signatures, duplicates, ["row"], "anti"), scratch
            )
        )

        candidate_keys = scratch.step(
            signatures.select("row", *KEY_COLUMNS).join(candidates, "row", "semi")
        )
        texts = join_by_document_key(
            documents.select("doc_id", "text"), candidate_keys, "inner"
        ).select("row", "document.text")
        texts = scratch.step(texts.select("row", text_bytes().alias("text")).distinct())

        postings = candidates.select(
            "row", "centrality", F.explode("buckets").alias("signature")
        )
        links = find_verified_links(postings, texts, scheme, scratch).union(duplicates)
        components = connected_components(links, *links.columns).withColumnRenamed(
            "node", "row"
        )
        members = signatures.select("row", *KEY_COLUMNS, "n_shingles").join(
            components, "row", "left"
        )
        groups = _with_representatives(scratch.step(members))
        if count_links:
            canonical_row = F.coalesce("original", "row")
            groups = scratch.step(
                groups.join(duplicates, "row", "left").withColumn(
                    "original", canonical_row
                )
            )
            link_counts = compute_link_counts(
                scratch.step(_select_sets_to_count(groups, candidates)),
                texts,
                scheme,
                scratch,
            )
            groups = lookup_join(
                groups,
                link_counts.withColumnRenamed("row", "original"),
                "original",
                "left",
            )
            groups = groups.withColumn(
                "n_links", F.coalesce("n_links", F.col("component_size") - 1)
            )
        return persist_to_scratch(groups, "groups")


def _compute_signatures(texts: DataFrame, scheme: SegmentScheme) -> DataFrame:
    def hash_partition(rows: Rows) -> Rows:
        for doc_id, text_hash, text in rows:
            shingles = scheme.shingles(text)
            bands = [
                (
                    band,
                    scheme.chances_needed(len(shingles), band),
                    scheme.subset_signatures(shingles, band),
                )
                for band in scheme.bands(len(shingles))
            ]
            yield doc_id, text_hash, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), bands

    bands_schema = "bands array<struct<band: long, needed: int, subsets: array<long>>>"
    return map_rows(
        texts,
        hash_partition,
        f"{KEY_SCHEMA}, n_shingles long, fingerprint binary, {bands_schema}",
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each ``row`` that duplicates a non-empty shingle set to the lowest row id with that set (``original``)."""
    fingerprints = signatures.filter(F.col("n_shingles") > 0).select(
        "fingerprint", "row"
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("row").alias("original"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(
        fingerprints, originals.filter(F.col("rows") > 1), "fingerprint"
    )
    return duplicates.filter(F.col("row") != F.col("original")).select(
        "row", "original"
    )


def _find_candidates(signatures: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``row``, ``centrality`` and assigned ``buckets`` for each set and band in which a match is possible.

    A signature unique to one set counts towards its required signatures at no cost. This prunes most sets.
    """
    subsets = signatures.select("row", F.inline("bands")).select(
        "row", "band", "needed", F.size("subsets").alias("segments"), "subsets"
    )
    subsets = subsets.withColumn("signature", F.explode("subsets")).drop("subsets")
    costs = scratch.step(
        subsets.groupBy("signature")
        .agg(F.count("*").alias("cost"))
        .filter(F.col("cost") > 1)
    )
    by_set = bitmap_filtered_join(subsets, costs, ["signature"]).groupBy(
        "row", "band", "needed", "segments"
    )
    ranked_signatures = by_set.agg(
        F.sort_array(F.collect_list(F.struct("cost", "signature"))).alias("shared"),
        (F.col("needed") - F.col("segments") + F.count("*"))
        .cast("int")
        .alias("missing"),
        (F.sum(F.log("cost").cast("decimal(12,6)")) / F.col("segments"))
        .cast("double")
        .alias("centrality"),
    )
    buckets = F.slice("shared.signature", 1, "missing").alias("buckets")
    return ranked_signatures.filter(F.col("missing") > 0).select(
        "row", "centrality", buckets
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *KEY_COLUMNS, "row")
    linked = members.filter(F.col("component").isNotNull())
    singletons = members.filter(F.col("component").isNull())
    representatives = linked.groupBy("component").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("component_size")
    )
    singletons = singletons.withColumns(
        {"leader": sort_key, "component_size": F.lit(1)}
    )
    return (
        lookup_join(linked, representatives, "component")
        .unionByName(singletons)
        .drop("component")
    )


def _select_sets_to_count(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct set's ``row`` and ``copies``, with its component's most central set as ``pivot``.

    Components with only one or two distinct sets are skipped because they are fully connected.
    """
    by_set = groups.groupBy(
        F.col("leader.row").alias("component"), F.col("original").alias("row")
    )
    centralities = candidates.groupBy("row").agg(
        F.max("centrality").alias("centrality")
    )
    distinct_sets = by_set.agg(F.count("*").alias("copies")).join(centralities, "row")
    pivot = F.max(F.struct("centrality", "row"))["row"].alias("pivot")
    pivots = (
        distinct_sets.groupBy("component")
        .agg(pivot, F.count("*").alias("sets"))
        .filter(F.col("sets") > 2)
    )
    return lookup_join(distinct_sets, pivots, "component").select(
        "pivot", "row", "copies"
    )
