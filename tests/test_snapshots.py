"""Check operators on the full snapshots against independently computed row counts."""

from noonhouse.operators.changes import classify_changes
from noonhouse.operators.joins import get_rows_to_insert, where_not_exists
from noonhouse.sources.feeds import CUSTOMER, LINEITEM, PART


def test_classifies_client_changes(spark, typical_dir):
    customers_df = CUSTOMER.read(spark, typical_dir)
    previous_df = customers_df.where("c_custkey % 10 <> 0").selectExpr(
        "c_custkey",
        "if(c_custkey % 13 = 0, NULL, c_acctbal) AS c_acctbal",
        "if(c_custkey % 7 = 0, 'OLD_SEGMENT', c_mktsegment) AS c_mktsegment",
    )
    deleted_df = customers_df.where("c_custkey % 100 = 1").selectExpr(
        "c_custkey + 10000000", "c_acctbal", "c_mktsegment"
    )
    changes_df = classify_changes(
        previous_df.union(deleted_df),
        customers_df,
        "c_custkey",
        previous_df.columns[1:],
    )
    counts = dict(changes_df.groupBy("change_class").count().collect())
    assert counts == {"new": 150, "changed": 282, "same": 1068, "absent": 15}


def test_finds_missing_brand_and_type_pairs(spark, typical_dir):
    pairs_df = PART.read(spark, typical_dir).select("p_brand", "p_type")
    target_df = pairs_df.where("p_type <> 'PROMO'").distinct()
    assert get_rows_to_insert(target_df, pairs_df, pairs_df.columns).count() == 25


def test_finds_orphan_lines(spark, typical_dir):
    parts_df = PART.read(spark, typical_dir).selectExpr("p_partkey AS l_partkey")
    known_parts_df = parts_df.where("l_partkey % 50 <> 0")
    assert (
        where_not_exists(
            LINEITEM.read(spark, typical_dir), known_parts_df, "l_partkey"
        ).count()
        == 1217
    )
