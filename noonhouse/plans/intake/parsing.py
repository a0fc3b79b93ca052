"""Parse raw till lines into typed rows. Malformed lines are quarantined and never fail the job."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, split

from noonhouse.functions.codes import decode_datetime
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import TILL_EXPORTS
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Table, Warehouse

# Header and trailer lines start with '#'. Everything else is data, including null or empty lines.
IS_DATA_LINE = "raw_text IS NULL OR NOT startswith(raw_text, '#')"


class Field(NamedTuple):
    """A data line field, with its validation regex and target data type."""

    name: str
    pattern: str
    data_type: str


# The fields of a data line, in order. They are delimited by ';' and never quoted.
LINE_FIELDS = (
    Field("ticket", "[0-9]{1,18}", "bigint"),
    Field("date_code", "[0-9]{8}", "int"),
    Field("time_code", "[0-9]{1,6}", "int"),
    Field("client_id", "[0-9]{1,18}", "bigint"),
    Field("product_id", "[0-9]{1,18}", "bigint"),
    Field("quantity", "-?[0-9]{1,9}", "int"),
    Field("unit_price", "[0-9]{1,8}([.,][0-9]{1,2})?", "decimal(10,2)"),
)

TILL_SALES = Table(
    "till_sales",
    {
        "export_line_id": "bigint",
        "ticket": "bigint",
        "sold_at": "timestamp_ntz",
        "client_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
    },
)
TILL_QUARANTINE = Table("till_quarantine", {**TILL_EXPORTS.columns, "reason": "string"})


def _parse_field(field: Field) -> Column:
    """Cast a field, or return null if it fails its regex. Spark's casts alone are too lenient."""
    text = f"texts.{field.name}"
    value = f"try_cast(replace({text}, ',', '.') AS {field.data_type})"
    return expr(rf"if({text} RLIKE r'\A{field.pattern}\z', {value}, NULL)")


def parse_till_lines(export_lines: DataFrame) -> DataFrame:
    """Parse each data line into typed fields, adding a rejection ``reason`` if it is invalid."""
    field_exprs = (
        f"trim(get(parts, {i})) AS {field.name}" for i, field in enumerate(LINE_FIELDS)
    )
    parsed = (
        export_lines.where(IS_DATA_LINE)
        .withColumn("parts", split(regexp_replace("raw_text", r"\r\z", ""), ";"))
        .withColumn("texts", expr(f"struct({', '.join(field_exprs)})"))
        .withColumns({field.name: _parse_field(field) for field in LINE_FIELDS})
        .withColumn("sold_at", decode_datetime("date_code", "time_code"))
    )
    reason = expr(f"""CASE
            WHEN parts IS NULL OR size(parts) <> {len(LINE_FIELDS)} THEN 'fields'
            WHEN ticket IS NULL OR product_id IS NULL THEN 'id'
            WHEN client_id IS NULL AND texts.client_id <> '' THEN 'id'
            WHEN sold_at IS NULL THEN 'time'
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'number'
        END""")
    return parsed.withColumn("reason", reason).drop(
        "parts", "texts", "date_code", "time_code"
    )


def stage_till_lines(warehouse: Warehouse, export_lines: DataFrame) -> None:
    """Stage valid lines and quarantine invalid ones in one release, skipping any already loaded."""
    with warehouse.draft() as draft:
        existing_ids = draft.read(TILL_SALES).select("export_line_id")
        existing_ids = existing_ids.union(
            draft.read(TILL_QUARANTINE).select("export_line_id")
        )
        new_lines = export_lines.join(existing_ids, "export_line_id", "left_anti")
        parsed = checkpointed(parse_till_lines(new_lines))
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(TILL_SALES, parsed.where("reason IS NULL")),
            lambda: draft.append(TILL_QUARANTINE, parsed.where("reason IS NOT NULL")),
        )


def ingest_till_exports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all till lines and return each with its parsed values or rejection reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_till_lines(warehouse, TILL_EXPORTS.read(spark, source_dir))
    release = warehouse.release()
    rejected = release.read(TILL_QUARANTINE).select("export_line_id", "reason")
    return rejected.unionByName(release.read(TILL_SALES), allowMissingColumns=True)
