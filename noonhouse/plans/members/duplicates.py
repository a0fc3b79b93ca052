"""Duplicate client detection using source merges, shared contact details and similar names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from noonhouse.functions.text import (
    normalize_email,
    normalize_text,
    empty_to_null,
    normalize_phone,
)
from noonhouse.operators.graphs import connected_components, find_roots
from noonhouse.operators.joins import lookup
from noonhouse.operators.similarity import find_similar_pairs
from noonhouse.plans.inputs import read_clients
from noonhouse.sources.scratch import checkpointed

# A value shared by more clients than this is treated as a placeholder and ignored for matching.
PLACEHOLDER_CLIENT_THRESHOLD = 20
# Maximum edit distance at which two names count as variants of the same name.
MAX_NAME_EDITS = 2


def resolve_client_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each client's merge chain to the surviving account, flagging chains that hit a cycle.

    Self-references and references to unknown client ids are ignored.
    """
    clients = checkpointed(read_clients(spark, source_dir, "merged_into"))
    edges = clients.selectExpr("client_id AS node", "merged_into AS target")
    known_ids = clients.selectExpr("client_id AS target")
    roots = find_roots(
        lookup(edges.where("node <> target"), known_ids, "target", "left_semi")
    )
    return clients.join(roots, expr("client_id = node"), "left").selectExpr(
        "client_id",
        "if(node IS NULL, client_id, root) AS survivor_id",
        "int(if(node IS NULL, 0, hops)) AS hops",
        "node IS NOT NULL AND root IS NULL AS in_cycle",
    )


def find_shared_contacts(clients: DataFrame) -> DataFrame:
    """Return the ``client_ids`` sharing each standardised email or phone, excluding placeholders.

    Clients are counted before ids are collected, so no array exceeds the placeholder threshold.
    """
    contacts = clients.unpivot(
        "client_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    shared_contacts = contacts.groupBy("kind", "contact").count()
    shared_contacts = shared_contacts.where(
        f"count BETWEEN 2 AND {PLACEHOLDER_CLIENT_THRESHOLD}"
    )
    return (
        lookup(contacts, shared_contacts, ["kind", "contact"], "left_semi")
        .groupBy("kind", "contact")
        .agg(expr("sort_array(collect_list(client_id)) AS client_ids"))
    )


def group_duplicate_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group clients into connected components linked by a shared email or phone."""
    clients = checkpointed(
        read_clients(spark, source_dir, "email", "phone").withColumns(
            {"email": normalize_email("email"), "phone": normalize_phone("phone")}
        )
    )
    links = find_shared_contacts(clients).selectExpr("client_ids AS nodes")
    components = checkpointed(
        connected_components(links).withColumnRenamed("node", "client_id")
    )
    groups = components.groupBy("component").agg(
        F.min("client_id").alias("group_id"), count("*").alias("group_size")
    )
    return clients.join(
        lookup(components, groups, "component"), "client_id", "left"
    ).selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_similar_names(clients: DataFrame) -> DataFrame:
    """Return client pairs with the same postal code and similar names, given standardised input."""
    blocked_names = clients.selectExpr(
        "client_id AS id", "postal_code AS block", "client_name AS text"
    )
    return find_similar_pairs(blocked_names, MAX_NAME_EDITS).toDF(
        "client_a", "client_b", "distance"
    )


def similar_client_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate registrations by fuzzy matching names within each postal code."""
    fields = ("client_name", "postal_code")
    clients = read_clients(spark, source_dir, *fields)
    return find_similar_names(
        clients.withColumns(
            {field: empty_to_null(normalize_text(field)) for field in fields}
        )
    )
