"""Detect business values duplicated across records. Duplicates are reported for review and never merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import materialize
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join


def duplicate_emails(current_customers: DataFrame) -> DataFrame:
    """Return email addresses currently shared by multiple customers."""
    return _find_duplicate_values(current_customers, ["email"], "customer")


def duplicate_skus(silver_products: DataFrame) -> DataFrame:
    """Return SKUs shared by multiple products, with the number of active products for each."""
    active_count = F.count_if(F.col("status") == "Active").alias("active_count")
    return _find_duplicate_values(silver_products, ["sku"], "product", active_count)


def shared_contact_groups(current_customers: DataFrame) -> DataFrame:
    """Return customers linked transitively by shared emails or phone numbers, with their group ID and size.

    Customers sharing a contact are linked to its lowest customer ID rather than pairwise, so a placeholder address
    adds only one link per customer. Only customers whose email and phone are both shared can bridge two such
    clusters, so only they take part in the connected components search.
    """
    contacts = current_customers.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    )
    shared_contacts = _find_duplicate_values(
        contacts, ["kind", "contact"], "customer"
    ).select("kind", "contact", "first_customer_id")
    by_customer = lookup_join(contacts, shared_contacts, ["kind", "contact"]).groupBy(
        "customer_id"
    )
    edges = materialize(
        by_customer.agg(
            F.min("first_customer_id").alias("node"),
            F.max("first_customer_id").alias("other_node"),
        ),
        "contacts",
    )
    labelled = lookup_join(
        edges, connected_components(edges, "node", "other_node"), "node", "left"
    ).select("customer_id", F.coalesce("component", "node").alias("component"))
    groups = labelled.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labelled, groups, "component").drop("component")


def _find_duplicate_values(
    df: DataFrame, key_columns: list[str], entity_name: str, *extra_aggs: Column
) -> DataFrame:
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias(f"{entity_name}_count"),
            *extra_aggs,
            F.min(f"{entity_name}_id").alias(f"first_{entity_name}_id"),
            F.max(f"{entity_name}_id").alias(f"last_{entity_name}_id"),
        )
        .filter(F.col(f"{entity_name}_count") > 1)
    )
