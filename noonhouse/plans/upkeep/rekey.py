"""Repair unknown surrogate keys caused by late-arriving client and product dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from noonhouse.functions.calendar import FIRST_RUN
from noonhouse.operators.dimensions import UNKNOWN_KEY, with_surrogate_key
from noonhouse.operators.gates import require_same_rows
from noonhouse.operators.joins import lookup, union_all
from noonhouse.plans.inputs import read_sales
from noonhouse.plans.refresh.star import FACT_SALES
from noonhouse.plans.upkeep.backfill import (
    assign_member_keys,
    with_key_as_of_load,
    build_unkeyed_fact,
    open_backfill_warehouse,
)
from noonhouse.plans.upkeep.layout import BY_LOAD_MONTH, append_preserving_layout
from noonhouse.sources.warehouse import Warehouse

_HAS_UNKNOWN_KEY = f"client_key = {UNKNOWN_KEY} OR product_key = {UNKNOWN_KEY}"


def repair_unknown_keys(
    warehouse: Warehouse, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve unknown surrogate keys whose dimension members now exist, in a single release.

    Only partitions with a repairable row are rewritten, and only rows with an unknown key are
    joined. Returns one row per repaired ``line_id`` and ``dimension``, with its ``load_run`` and
    new ``member_key``.
    """
    dimensions = {"client": clients, "product": products}

    def find_repairable_rows(fact: DataFrame) -> DataFrame:
        return union_all(
            lookup(
                fact.where(f"{name}_key = {UNKNOWN_KEY}"),
                members,
                f"{name}_id",
                "left_semi",
            )
            for name, members in dimensions.items()
        )

    with warehouse.draft() as draft:
        before = draft.take_out(FACT_SALES, find_repairable_rows)
        repaired = before.where(_HAS_UNKNOWN_KEY)
        for name, members in dimensions.items():
            repaired = _resolve_unknown_key(
                repaired, members, f"{name}_id", f"{name}_key"
            )
        # Shuffle only the rows that had an unknown key; the rest are copied without a shuffle.
        repaired = repaired.hint("rebalance", "load_date")
        merged = before.where(f"NOT ({_HAS_UNKNOWN_KEY})").unionByName(repaired)
        after = append_preserving_layout(draft, merged, gather=False)
        require_same_rows(before, after, ["line_id", "quantity", "net_amount"])
    return _get_changed_keys(before, after)


def _resolve_unknown_key(
    fact: DataFrame, members: DataFrame, id_col: str, key_col: str
) -> DataFrame:
    joined = with_surrogate_key(
        fact.withColumnRenamed(key_col, "old"), members, id_col, key_col
    )
    return joined.withColumn(
        key_col, expr(f"if(old = {UNKNOWN_KEY}, {key_col}, old)")
    ).drop("old")


def _get_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    old_keys = before.where(_HAS_UNKNOWN_KEY).selectExpr(
        "line_id", "client_key AS old_client", "product_key AS old_product"
    )
    return (
        after.join(old_keys, "line_id")
        .selectExpr(
            "line_id",
            "load_run",
            "stack(2, 'client', old_client, client_key, 'product', old_product, product_key)"
            " AS (dimension, old_key, member_key)",
        )
        .where("member_key <> old_key")
        .drop("old_key")
    )


def rekey_unknown_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill sales with keys as of load time, repair unknown keys, and return the repairs."""
    warehouse = open_backfill_warehouse(spark, warehouse_dir)
    with warehouse.draft() as draft:
        clients, products = assign_member_keys(draft, source_dir)
        fact = build_unkeyed_fact(read_sales(spark, source_dir), FIRST_RUN)
        fact = with_key_as_of_load(fact, clients, "client_id", "client_key")
        fact = with_key_as_of_load(fact, products, "product_id", "product_key")
        draft.replace(BY_LOAD_MONTH, fact)
    repairs = repair_unknown_keys(warehouse, clients, products)
    members = union_all(
        table.toDF("member_key", "member_id", "member_run").withColumn(
            "dimension", lit(name)
        )
        for name, table in (("client", clients), ("product", products))
    )
    return lookup(repairs, members, ["dimension", "member_key"]).select(
        "line_id", "dimension", "member_id", "load_run", "member_run"
    )
