"""Unsupervised probabilistic record linkage for clients (Fellegi and Sunter, 1969).

Agreement on a field is weighted by how much more often it occurs among matches than non-matches,
so agreement on a frequent value carries little weight. Spark generates the candidate pairs and
counts them by comparison pattern, with value frequencies rounded to powers of four. This keeps the
number of patterns small; expectation-maximisation on their counts gives the m and u probabilities.
"""

from collections.abc import Mapping
from math import comb, log2
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, regexp_replace, struct, to_json

from noonhouse.functions.text import (
    normalize_email,
    normalize_text,
    empty_to_null,
    normalize_phone,
)
from noonhouse.operators.joins import lookup, union_all
from noonhouse.operators.similarity import find_similar_pairs
from noonhouse.plans.inputs import read_clients
from noonhouse.plans.members.duplicates import MAX_NAME_EDITS
from noonhouse.session import run_concurrently
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import Table, Warehouse

# Comparison levels per field. A field that is null on either side contributes no weight.
COMPARISON_LEVELS = {
    "client_name": ("same", "near", "different"),
    "email": ("same", "different"),
    "phone": ("same", "different"),
    "postal_code": ("same", "different"),
}
FIELDS = tuple(COMPARISON_LEVELS)
# Records that match on any of these blocking keys are candidates.
BLOCKING_KEYS = (
    ("client_name", "postal_code"),
    ("client_name", "email"),
    ("client_name", "phone"),
    ("email", "phone"),
    ("email",),
    ("phone",),
)
# Maximum block size for all-pairs comparison. Larger two-field blocks pair each record with the
# block's first record; larger single-field blocks compare all records with similar names.
MAX_ALL_PAIRS_RECORDS = 20
ITERATIONS = 100

LINK_WEIGHTS = Table(
    "client_link_weights",
    {"release": "bigint", "field": "string", "level": "string", "weight": "double"},
    file_format="json",
)


class FieldComparison(NamedTuple):
    """A pair's comparison level for a field, and roughly how many other records share its value."""

    level: str | None
    others: int


ComparisonPattern = tuple[FieldComparison, ...]


class PopulationStats(NamedTuple):
    """Counts over all clients, used to estimate the prior and the u probabilities.

    ``pairs`` counts all client pairs and ``neighbour_pairs`` the record pairs that share a postal
    code. Per field, ``holders`` counts non-null values and ``twins`` values in exactly two records.
    """

    pairs: float
    holders: Mapping[str, int]
    twins: Mapping[str, int]
    neighbour_pairs: float


class LinkModel(NamedTuple):
    """The prior log2 odds of a match, and the match weight of each field and comparison level.

    The "same" weight assumes that no other record has the value. Each other record with it raises
    the probability of chance agreement by ``dilution`` times the base probability.
    """

    prior: float
    weights: dict[tuple[str, str], float]
    dilution: dict[str, float]

    def probability(self, pattern: ComparisonPattern) -> float:
        """Return the match probability for a comparison pattern."""
        log_odds = self.prior + sum(
            self.weights.get((field, level), 0)
            - log2(1 + other_count * self.dilution[field])
            for field, (level, other_count) in zip(FIELDS, pattern)
        )
        return 1 / (1 + 2**-log_odds)

    def evidence(self) -> str:
        """Return a SQL expression for a pair's match weight, excluding the prior."""
        weight_terms = (
            f"if({f}.level = '{level}', {w!r}D, 0)"
            for (f, level), w in self.weights.items()
        )
        penalty_terms = (
            f"log2(1 + {f}.others * {factor!r}D)" for f, factor in self.dilution.items()
        )
        return f"{' + '.join(weight_terms)} - {' - '.join(penalty_terms)}"


def standardise_clients(clients: DataFrame) -> DataFrame:
    """Standardise each client's fields and assign a canonical ``record_id``.

    Clients that are identical in every field share their lowest client id as ``record_id``. This
    requires a name and at least one contact field; either alone is too weak to deduplicate on.
    """
    collapsed_name = regexp_replace("client_name", r"[\s\p{Z}]+", " ")
    standardised = clients.select(
        "client_id",
        empty_to_null(normalize_text(collapsed_name)).alias("client_name"),
        normalize_email("email").alias("email"),
        normalize_phone("phone").alias("phone"),
        empty_to_null(normalize_text("postal_code")).alias("postal_code"),
    )
    standardised = written(standardised).withColumn("fields", to_json(struct(*FIELDS)))
    record_ids = (
        standardised.where(
            "client_name IS NOT NULL AND coalesce(email, phone, postal_code) IS NOT NULL"
        )
        .groupBy("fields")
        .agg(F.min("client_id").alias("record_id"))
    )
    return written(
        lookup(standardised, record_ids, "fields").selectExpr(
            "client_id", "coalesce(record_id, client_id) AS record_id", *FIELDS
        )
    )


def count_value_frequencies(records: DataFrame) -> DataFrame:
    """Count records per ``field`` and ``value``, keeping values that occur more than once."""
    values = records.unpivot([], list(FIELDS), "field", "value").dropna()
    return written(values.groupBy("field", "value").count().where("count > 1"))


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return record pairs that share a blocking key, or have similar names and share another field.

    In an oversized two-field block, each record is paired with the block's first record. If the
    block shares a name, only that record is compared with similar names, keeping pair count linear.
    """
    key_exprs = ", ".join(
        f"array({', '.join(key_fields)})" for key_fields in BLOCKING_KEYS
    )
    block_entries = records.selectExpr(
        "client_id", f"posexplode(array({key_exprs})) AS (block, key)"
    )
    block_entries = block_entries.where("forall(key, value -> value IS NOT NULL)")
    block_sizes = block_entries.groupBy("block", "key").agg(
        expr("count(*) AS size"), expr("min(client_id) AS first")
    )
    block_members = written(
        lookup(block_entries, block_sizes.where("size > 1"), ["block", "key"], "inner")
    )
    small_block_pairs = (
        block_members.where(f"size <= {MAX_ALL_PAIRS_RECORDS}")
        .groupBy("block", "first")
        .agg(collect_list("client_id").alias("ids"))
        .selectExpr("ids", "explode(ids) AS client_a")
        .selectExpr("client_a", "explode(ids) AS client_b")
        .where("client_a < client_b")
    )
    large_block_pairs = block_members.where(
        f"size > {MAX_ALL_PAIRS_RECORDS} AND size(key) > 1 AND client_id <> first"
    )

    def block_names_by(field: str) -> DataFrame:
        duplicate_names = large_block_pairs.where(
            f"block = {BLOCKING_KEYS.index(('client_name', field))}"
        )
        candidates = records.join(duplicate_names, "client_id", "left_anti")
        if (field,) in BLOCKING_KEYS:
            in_large_block = f"block = {BLOCKING_KEYS.index((field,))} AND size > {MAX_ALL_PAIRS_RECORDS}"
            candidates = candidates.join(
                block_members.where(in_large_block), "client_id", "left_semi"
            )
        return candidates.selectExpr(
            "client_id AS id", f"'{field} ' || {field} AS block", "client_name AS text"
        )

    blocked_names = union_all(map(block_names_by, ("postal_code", "email", "phone")))
    fuzzy_pairs = find_similar_pairs(blocked_names, MAX_NAME_EDITS).drop("distance")
    return (
        small_block_pairs.union(large_block_pairs.select("first", "client_id"))
        .union(fuzzy_pairs)
        .distinct()
    )


def compare_candidates(clients: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Compare every field for the candidate pairs, and for each duplicate and its canonical record."""
    records = clients.where("client_id = record_id")
    pairs = generate_candidate_pairs(records).selectExpr(
        "client_a", "client_b", "client_b AS record_b"
    )
    pairs = pairs.union(
        clients.where("client_id <> record_id").select(
            "record_id", "client_id", "record_id"
        )
    )
    with_counts = records
    for field in FIELDS:
        counts = frequencies.where(f"field = '{field}'")
        with_counts = lookup(
            with_counts,
            counts.selectExpr(f"value AS {field}", f"count AS {field}_count"),
            field,
        )
    pairs = lookup(
        pairs,
        with_counts.selectExpr("client_id AS client_a", "struct(*) AS a"),
        "client_a",
    )
    pairs = lookup(
        pairs, records.selectExpr("client_id AS record_b", "struct(*) AS b"), "record_b"
    )

    def build_comparison_expr(field: str) -> str:
        distance = f"levenshtein(a.{field}, b.{field}, {MAX_NAME_EDITS})"
        near_clause = (
            f"WHEN {distance} > 0 THEN 'near'"
            if "near" in COMPARISON_LEVELS[field]
            else ""
        )
        is_same = f"a.{field} = b.{field}"
        other_count = f"a.{field}_count - if(client_a = record_b, 1, 2)"
        level = f"CASE WHEN {is_same} THEN 'same' {near_clause} WHEN NOT {is_same} THEN 'different' END"
        rounded_count = f"if({is_same} AND {other_count} > 0, bigint(pow(4, rint(log(4, {other_count})))), 0)"
        return f"struct({level} AS level, {rounded_count} AS others) AS {field}"

    return pairs.selectExpr("client_a", "client_b", *map(build_comparison_expr, FIELDS))


def compute_population_stats(
    clients: DataFrame, frequencies: DataFrame
) -> PopulationStats:
    """Compute statistics over all client pairs from value frequencies, avoiding a cross join."""
    client_count, *non_null_counts = clients.selectExpr(
        "count(*)", *(f"count({field})" for field in FIELDS)
    ).first()
    postal_code_pairs, *doubleton_counts = frequencies.selectExpr(
        "sum(count / 2 * (count - 1)) FILTER (WHERE field = 'postal_code')",
        *(f"count_if(field = '{field}' AND count = 2)" for field in FIELDS),
    ).first()
    return PopulationStats(
        comb(client_count, 2),
        dict(zip(FIELDS, non_null_counts)),
        dict(zip(FIELDS, doubleton_counts)),
        postal_code_pairs or 0,
    )


def fit_link_model(
    pattern_counts: Mapping[ComparisonPattern, int], population: PopulationStats
) -> LinkModel:
    """Fit the prior and match weights to the pattern counts by expectation-maximisation.

    Non-candidate pairs are treated as non-matches. A pseudocount of 0.5 is added to every count so
    that no single field is ever conclusive.
    """
    expected_matches = {pattern: count / 2 for pattern, count in pattern_counts.items()}
    for _ in range(ITERATIONS):
        expected_non_matches = {
            pattern: count - expected_matches[pattern]
            for pattern, count in pattern_counts.items()
        }
        weights, dilution = {}, {}
        for index, (field, levels) in enumerate(COMPARISON_LEVELS.items()):
            matches_by_level = {
                level: _count(expected_matches, **{field: level}) for level in levels
            }
            doubleton_matches = sum(
                count
                for pattern, count in expected_matches.items()
                if pattern[index] == ("same", 0)
            )
            chance_agreements = max(population.twins[field] - doubleton_matches, 0)
            non_null_count = population.holders[field]
            u_probs = {
                "same": (chance_agreements + 0.5) / (comb(non_null_count, 2) + 1)
            }
            dilution[field] = 1 / (u_probs["same"] * (non_null_count + 1))
            if "near" in levels:
                # Unrelated clients share postal codes, so use them to estimate chance name similarity.
                near_non_matches = _count(
                    expected_non_matches, postal_code="same", **{field: "near"}
                )
                near_rate = (near_non_matches + 0.5) / (population.neighbour_pairs + 1)
                u_probs["near"] = near_rate * (1 - u_probs["same"])
            u_probs["different"] = 1 - sum(u_probs.values())
            for level in levels:
                m_prob = (matches_by_level[level] + 0.5) / (
                    sum(matches_by_level.values()) + 0.5 * len(levels)
                )
                weights[field, level] = log2(m_prob / u_probs[level])
        total_matches = _count(expected_matches)
        prior = log2((total_matches + 0.5) / (population.pairs - total_matches + 0.5))
        model = LinkModel(prior, weights, dilution)
        expected_matches = {
            pattern: count * model.probability(pattern)
            for pattern, count in pattern_counts.items()
        }
    return model


def _count(pattern_counts: Mapping[ComparisonPattern, float], **levels: str) -> float:
    """Sum the counts of the patterns that have the given level in each given field."""
    required_levels = [(FIELDS.index(field), level) for field, level in levels.items()]
    return sum(
        count
        for pattern, count in pattern_counts.items()
        if all(pattern[index].level == level for index, level in required_levels)
    )


def link_clients_by_likelihood(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save the match weights, then score the candidate pairs.

    ``match_weight`` is a pair's log2 likelihood ratio; ``match_probability`` includes the prior.
    Exact duplicates are paired with their canonical record; only it is compared with other clients.
    """
    clients = standardise_clients(read_clients(spark, source_dir, *FIELDS))
    frequencies = count_value_frequencies(clients.where("client_id = record_id"))
    pairs, population = run_concurrently(
        spark,
        lambda: written(compare_candidates(clients, frequencies)),
        lambda: compute_population_stats(clients, frequencies),
    )
    pattern_counts = {
        tuple(FieldComparison(*comparison) for comparison in comparisons): count
        for *comparisons, count in pairs.groupBy(*FIELDS)
        .count()
        .orderBy(*FIELDS)
        .collect()
    }
    model = fit_link_model(pattern_counts, population)
    with Warehouse(spark, warehouse_dir).draft() as draft:
        weights = {("prior", None): model.prior} | model.weights
        weights |= {
            (field, "dilution"): factor for field, factor in model.dilution.items()
        }
        draft.log(
            LINK_WEIGHTS,
            (
                {
                    "release": draft.number,
                    "field": field,
                    "level": level,
                    "weight": weight,
                }
                for (field, level), weight in weights.items()
            ),
        )
    return pairs.selectExpr(
        "client_a",
        "client_b",
        *(f"{field}.level AS {field}_agreement" for field in FIELDS),
        f"{model.evidence()} AS match_weight",
        f"1 / (1 + pow(2, -(match_weight + {model.prior!r}D))) AS match_probability",
    )
