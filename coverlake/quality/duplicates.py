"""Duplicate claim detection and entity resolution for people with multiple customer IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import is_present
from coverlake.operators.components import connected_components
from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import row_numbers
from coverlake.runtime import materialize
from coverlake.schemas import LINEAGE, LOAD_ORDER

# An SSN or email shared by more customers than this is treated as a placeholder value.
MAX_CUSTOMERS_PER_IDENTIFIER = 20


def number_claim_occurrences(claims: DataFrame) -> DataFrame:
    """Assign each cleaned claim row an ``occurrence`` number per claim ID, in load order.

    Unlike the silver layer's ``is_duplicate``, this also flags duplicates within a single load.
    Rows without an ID are treated as unique.
    """
    numbered_df = row_numbers(
        claims.select("claim_id", *LINEAGE), ["claim_id", *LOAD_ORDER], "position"
    )
    duplicate_ids = (
        numbered_df.filter(is_present(F.col("claim_id")))
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("versions"),
            F.min("position").alias("first_position"),
            F.min("_loaded_at").alias("first_load"),
        )
        .filter("versions > 1")
    )
    occurrence = F.zeroifnull(F.col("position") - F.col("first_position")) + 1
    return lookup_join(numbered_df, duplicate_ids, "claim_id").select(
        "claim_id",
        occurrence.alias("occurrence"),
        (occurrence > 1).alias("is_duplicate"),
        F.coalesce("first_load", "_loaded_at").alias("first_loaded_at"),
        *LINEAGE,
    )


def group_linked_customers(
    policies: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Group customers in silver policy rows that are transitively linked by shared identifiers.

    Identifiers are valid SSNs and emails, including those in historical versions. Returns one row
    per customer, with the group's smallest ID as ``group_id`` and the ``group_size``.
    """
    identifiers = F.array(
        F.when(F.col("is_ssn_valid"), F.col("ssn")),
        F.when(F.col("is_email_valid"), F.col("email")),
    )
    customer_identifiers = materialize(
        policies.filter(is_present(F.col("customer_id")))
        .select("customer_id", F.explode(identifiers).alias("identifier"))
        .distinct()
    )
    shared_identifiers = (
        customer_identifiers.groupBy("identifier")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("neighbour"))
        .filter(F.col("holders").between(2, max_customers))
    )
    # Linking to the smallest customer ID per identifier avoids generating all pairwise edges.
    edges = lookup_join(
        customer_identifiers, shared_identifiers, "identifier", "inner"
    ).withColumnRenamed("customer_id", "node")
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_customers = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    customers = customer_identifiers.select("customer_id").distinct()
    return customers.join(linked_customers, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
