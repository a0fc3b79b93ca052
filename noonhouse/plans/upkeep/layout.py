"""Preserve the fact table's partition layout when maintenance jobs rewrite rows."""

from pyspark.sql import DataFrame

from noonhouse.operators.joins import union_all
from noonhouse.plans.refresh.star import FACT_SALES
from noonhouse.sources.warehouse import Draft, parse_partition

# Recent loads are partitioned by day. History is partitioned by load month, or by due month
# if date ranges will be reloaded.
BY_LOAD_MONTH = FACT_SALES.by_month("load_month", "load_date")
BY_DUE_MONTH = FACT_SALES.by_month("due_month", "due_run")


def append_preserving_layout(
    draft: Draft, df: DataFrame, gather: bool = True
) -> DataFrame:
    """Append rows to a daily partition if their load date had one, otherwise to a monthly one."""
    previous_release = draft.warehouse.release(draft.number - 1)
    partitions = [
        parse_partition(folder) for folder in previous_release.folders_of(FACT_SALES)
    ]
    days = [value for column, value in partitions if column == FACT_SALES.partition]
    monthly = (
        BY_DUE_MONTH if BY_DUE_MONTH.partition in dict(partitions) else BY_LOAD_MONTH
    )
    if len(days) == len(partitions):
        return draft.append(FACT_SALES, df, gather)
    if not days:
        return draft.append(monthly, df, gather)
    dates = ", ".join(f"DATE '{day}'" for day in sorted(set(days)))
    targets = (
        (FACT_SALES, f"load_date IN ({dates})"),
        (monthly, f"load_date NOT IN ({dates})"),
    )
    return union_all(
        draft.append(table, df.where(predicate), gather) for table, predicate in targets
    )
