"""Entity resolution: find duplicate customers and customers linked by shared contact details."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    greatest,
    least,
    lit,
)

from tellerlake.functions.money import is_high_value
from tellerlake.functions.text import digits_only, trim_lower
from tellerlake.operators.graph import connected_components, find_nearest_seeds
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.similarity import find_fuzzy_matches
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.schemas import CUSTOMERS
from tellerlake.sources.scratch import materialize

# Placeholder entered when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Contacts shared by more customers than this are treated as placeholders and excluded from linking.
PLACEHOLDER_CUSTOMER_THRESHOLD = 20


def find_duplicate_candidates(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and a name edit distance of at most two."""
    first_name = trim_lower("first_name")
    last_name = trim_lower("last_name")
    normalized = materialize(
        get_latest_records(
            customers, CUSTOMERS, ["first_name", "last_name", "date_of_birth"]
        )
        .filter(
            (first_name != "")
            & (last_name != "")
            & (col("date_of_birth") != PLACEHOLDER_BIRTH_DATE)
        )
        .select(
            "customer_id",
            "date_of_birth",
            concat(first_name, lit(" "), last_name).alias("name"),
        )
    )
    duplicate_names = materialize(
        normalized.groupBy("date_of_birth", col("name").alias("other"))
        .count()
        .filter("count > 1")
    )
    exact_matches = duplicate_names.selectExpr(
        "date_of_birth", "other AS name", "other", "0 AS distance"
    )
    name_pairs = find_fuzzy_matches(normalized, "date_of_birth", "name").unionByName(
        exact_matches
    )
    left_matches = name_pairs.join(
        normalized.toDF("one", "date_of_birth", "name"), ["date_of_birth", "name"]
    )
    # Weight each name by its count squared, since join output grows with the number of pairs.
    hot_keys = HotKeys.among(
        duplicate_names, col("count") ** 2, "date_of_birth", "other"
    )
    return (
        salted_join(
            left_matches,
            normalized.toDF("another", "date_of_birth", "other"),
            hot_keys,
            ["one"],
            "inner",
        )
        .filter("distance > 0 OR one < another")
        .select(
            least("one", "another").alias("customer_id"),
            greatest("one", "another").alias("other_customer_id"),
            "date_of_birth",
            col("distance").alias("name_distance"),
        )
    )


def find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per customer (``node``) and email or phone they have ever shared (``group``)."""
    contacts = create_map(
        lit("email"), trim_lower("email"), lit("phone"), digits_only("phone")
    )
    customer_contacts = (
        customers.select("customer_id", explode(contacts).alias("kind", "contact"))
        .filter("contact != ''")
        .select(
            col("customer_id").alias("node"),
            concat_ws(":", "kind", "contact").alias("group"),
        )
        .distinct()
    )
    contact_counts = customer_contacts.groupBy("group").count()
    shared_contacts = materialize(
        contact_counts.filter(
            col("count").between(2, PLACEHOLDER_CUSTOMER_THRESHOLD)
        ).select("group")
    )
    return customer_contacts.join(shared_contacts, "group", "semi")


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster all customers by shared contacts, adding the cluster id (lowest customer id) and size."""
    components = connected_components(
        find_shared_contacts(customers)
    ).withColumnRenamed("node", "customer_id")
    return (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def compute_link_distance(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Count shared-contact hops from each customer to the nearest one with a high-value transaction."""
    high_value_customers = fact.filter(is_high_value()).select("customer_id").distinct()
    seeds = high_value_customers.join(
        customers.select("customer_id").distinct(), "customer_id"
    ).toDF("node")
    nearest_seeds = find_nearest_seeds(find_shared_contacts(customers), seeds)
    return nearest_seeds.toDF("customer_id", "hops", "nearest_flagged_id")
