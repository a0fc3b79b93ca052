"""Tests for joins with null, duplicate and skewed keys."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from noonhouse.operators.joins import (
    MAX_RANGES,
    as_of_join,
    compute_id_ranges,
    in_id_range,
    insert_if_absent,
    lookup,
    optional_lookup,
    where_exists,
    where_not_exists,
)
from noonhouse.session import SKEW_SETTINGS
from tests.builders import make_df
from tests.compare import get_final_plan, collect_sorted_rows


def test_lookup_splits_skewed_partition_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = session.range(20_000).groupBy(expr("id % 5000 AS key")).count()

    def get_aggregation_plan(joined_df) -> str:
        return get_final_plan(joined_df.groupBy("key").agg(F.sum("id"), F.max("count")))

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(lookup(skewed_df, lookup_df, "key"))


def test_lookup_splits_skewed_partition_with_default_skew_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.unset("spark.sql.shuffle.partitions")
    assert not any(session.conf.get(name, None) for name in SKEW_SETTINGS)
    # The hot key's rows (a third of the data) must exceed Spark's 256 MB threshold even compressed.
    payload = "transform(sequence(1, 1000), part -> xxhash64(id, part)) AS payload"
    skewed_df = session.range(0, 108_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", payload
    )
    joined_df = lookup(
        skewed_df, session.range(108_000).toDF("key").withColumn("one", lit(1)), "key"
    )
    assert "skew=true" in get_final_plan(joined_df.selectExpr("max(payload[one])"))


def test_optional_lookup_skips_shuffle_for_null_keys(cluster):
    df = cluster.range(9).selectExpr("id", "if(id % 3 = 0, id, NULL) AS key")
    joined_df = optional_lookup(
        df, make_df(cluster, "key bigint, name string", [(3, "three")]), "key"
    )
    assert collect_sorted_rows(joined_df, "id", "name") == [
        (n, "three" if n == 3 else None) for n in range(9)
    ]
    assert (
        "Exchange"
        not in get_final_plan(joined_df.where("key IS NULL")).split("Initial Plan")[0]
    )


def test_outlier_id_gets_separate_range(spark):
    ids_df = make_df(
        spark, "id bigint", [(7,), *((n,) for n in range(10**9, 10**9 + 50))]
    )
    assert compute_id_ranges(ids_df, "id") == [(7, 7), (10**9, 10**9 + 49)]
    sparse_df = spark.range(-500, 500).selectExpr("id * id * id AS id")
    assert len(compute_id_ranges(sparse_df, "id")) == MAX_RANGES
    assert sparse_df.where(in_id_range(sparse_df, "id")).count() == 1000


def test_existence_filters_do_not_duplicate_rows_or_match_nulls(cluster):
    left_df = make_df(cluster, "key int", [(1,), (2,), (None,)])
    right_df = make_df(cluster, "key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(where_exists(left_df, right_df, "key")) == [(1,)]
    assert collect_sorted_rows(where_not_exists(left_df, right_df, "key")) == [
        (None,),
        (2,),
    ]


def test_lookup_matches_keys_of_different_integer_types(cluster):
    df = make_df(cluster, "key int", [(key,) for key in range(20)])
    lookup_df = make_df(cluster, "key bigint", [(key,) for key in range(20)])
    assert lookup(df, lookup_df, "key", "inner").count() == 20


def test_insert_if_absent_deduplicates_keys_and_is_idempotent(spark):
    ddl = "name string, class int, note string"
    target_df = make_df(spark, ddl, [("a", 1, "kept"), ("b", 2, "kept")])
    incoming_df = make_df(
        spark, ddl, [(name, 1, "new") for name in ("a", "b", "b", "A", None)]
    )
    merged_df = insert_if_absent(target_df, incoming_df, ["name", "class"])
    assert collect_sorted_rows(merged_df) == [
        ("A", 1, "new"),
        ("a", 1, "kept"),
        ("b", 1, "new"),
        ("b", 2, "kept"),
    ]
    assert collect_sorted_rows(
        insert_if_absent(merged_df, incoming_df, ["name", "class"])
    ) == collect_sorted_rows(merged_df)


def test_id_range_covers_bigint_limits_and_matches_nothing_for_empty_input(spark):
    ids_df = make_df(spark, "id bigint", [(-(2**63),), (0,), (2**63 - 1,)])
    assert ids_df.where(in_id_range(ids_df, "id")).count() == 3
    assert ids_df.where(in_id_range(ids_df.limit(0), "id")).count() == 0


@pytest.mark.parametrize("few_versions", [0, 5, 1000])
def test_as_of_join_matches_brute_force_search(cluster, few_versions):
    rng = random.Random(5)
    version_counts = {1: 80, 2: 1, 3: 4}
    versions = [
        (key, ts, rng.choice([None, ts]))
        for key, count in version_counts.items()
        for ts in rng.sample(range(10, 100), count)
    ]
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, 4, None]), rng.randrange(110))
        for row_id in range(400)
    ]

    def get_price_as_of(key, as_of_ts):
        candidates = [
            (ts, price) for k, ts, price in versions if k == key and ts <= as_of_ts
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(cluster, "id int, key int, moment int", rows),
        make_df(cluster, "key int, changed_at int, price int", versions),
        "key",
        "moment",
        "id",
        few_versions,
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, ts, get_price_as_of(key, ts)) for row_id, key, ts in rows
    ]
