"""Backfill dimension members and the fact table in one pass, as if the refresh had run daily."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from noonhouse.functions.calendar import FIRST_RUN, next_run_timestamp
from noonhouse.operators.dimensions import UNKNOWN_KEY, get_new_members
from noonhouse.operators.joins import lookup
from noonhouse.operators.sales import to_fact_rows
from noonhouse.plans.refresh.star import STEP_LOG
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import CLIENT_RECORDS, PRODUCT_RECORDS, Feed
from noonhouse.sources.warehouse import Draft, Table, Warehouse

# Key mapping tables: the surrogate key for each natural key and the run that first loaded it.
CLIENT_MEMBERS = Table(
    "client_members",
    {"client_key": "bigint", "client_id": "bigint", "member_run": "timestamp_ntz"},
)
PRODUCT_MEMBERS = Table(
    "product_members",
    {"product_key": "bigint", "product_id": "bigint", "member_run": "timestamp_ntz"},
)


def open_backfill_warehouse(
    spark: SparkSession, warehouse_dir: str | None
) -> Warehouse:
    """Open a warehouse for a backfill, raising ``ValueError`` if the daily refresh maintains it.

    A backfill assigns its own surrogate keys, which would not match the refresh's dimensions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.release().has(STEP_LOG):
        raise ValueError(
            f"the daily refresh maintains {warehouse.root}; use upkeep or reload on it"
        )
    return warehouse


def assign_member_keys(draft: Draft, source_dir: str) -> list[DataFrame]:
    """Assign surrogate keys to new clients and products, and return both key mapping tables."""

    def assign_keys(table: Table, feed: Feed) -> DataFrame:
        key_col, id_col, _ = table.columns
        records = feed.read(draft.spark, source_dir).where(f"{id_col} IS NOT NULL")
        member_run = next_run_timestamp(F.min("received_at"), FIRST_RUN).alias(
            "member_run"
        )
        members = records.groupBy(id_col).agg(member_run)
        draft.append(
            table, get_new_members(draft.read(table), members, id_col, key_col)
        )
        return draft.read(table)

    return run_concurrently(
        draft.spark,
        lambda: assign_keys(CLIENT_MEMBERS, CLIENT_RECORDS),
        lambda: assign_keys(PRODUCT_MEMBERS, PRODUCT_RECORDS),
    )


def build_unkeyed_fact(
    sales: DataFrame, first_run: datetime | None = None
) -> DataFrame:
    """Build fact rows with unknown surrogate keys and the run that would have loaded each row."""
    fact = to_fact_rows(sales, next_run_timestamp("ready_at", first_run))
    return fact.withColumns(
        {key: lit(UNKNOWN_KEY) for key in ("client_key", "product_key")}
    )


def with_key_as_of_load(
    fact: DataFrame, members: DataFrame, id_col: str, key_col: str
) -> DataFrame:
    """Set the surrogate key where the member existed at ``load_run``; leave other rows as is."""
    joined = lookup(fact, members.withColumnRenamed(key_col, "member_key"), id_col)
    keyed = joined.withColumn(
        key_col, expr(f"if(member_run <= load_run, member_key, {key_col})")
    )
    return keyed.drop("member_key", "member_run")
