"""Source feeds and their explicit schemas.

A feed is the Parquet file or directory ``<source_dir>/<name>.parquet``. Schemas are never inferred,
so reading triggers no Spark job and type drift fails the load instead of producing unexpected data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Streams split large inputs into micro-batches of this size, each published separately.
MAX_BATCH_BYTES = 256 << 30


@dataclass(frozen=True)
class Schema:
    """A named schema that maps column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


class Feed(Schema):
    """A table delivered by a source system."""

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the entire feed as a batch DataFrame."""
        return spark.read.schema(self.ddl).parquet(f"{source_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream files as they land in ``<landing_dir>/<name>`` or its subdirectories."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.schema(self.ddl).option("maxFileAge", "36500d")
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.parquet(f"{landing_dir}/{self.name}", recursiveFileLookup=True)


CLIENT_RECORDS = Feed(
    "client_records",
    {
        "record_id": "bigint",
        "client_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "removed": "boolean",
        "client_name": "string",
        "segment": "string",
        "nation_id": "bigint",
        "acct_balance": "decimal(12,2)",
        "email": "string",
        "phone": "string",
        "postal_code": "string",
        "merged_into": "bigint",
        "notes": "string",
    },
)
PRODUCT_RECORDS = Feed(
    "product_records",
    {
        "record_id": "bigint",
        "product_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "removed": "boolean",
        "product_name": "string",
        "brand": "string",
        "product_type": "string",
        "pack_size": "int",
        "retail_price": "decimal(10,2)",
        "description": "string",
    },
)
TERRITORIES = Feed(
    "territories",
    {"territory_id": "bigint", "territory_name": "string", "parent_id": "bigint"},
)
ORDER_HEADERS = Feed(
    "order_headers",
    {
        "order_id": "bigint",
        "client_id": "bigint",
        "ordered_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "store_code": "string",
        "channel": "string",
        "payment_code": "int",
        "amount_paid": "decimal(14,2)",
        "order_uid": "string",
        "remark": "string",
    },
)
ORDER_LINES = Feed(
    "order_lines",
    {
        "line_id": "bigint",
        "order_id": "bigint",
        "line_number": "int",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_rate": "decimal(3,2)",
        "ship_date": "int",
        "entered_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "returned": "boolean",
    },
)
LINE_CORRECTIONS = Feed(
    "line_corrections",
    {
        "correction_id": "bigint",
        "line_id": "bigint",
        "issued_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "voided": "boolean",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_rate": "decimal(3,2)",
    },
)
TILL_EXPORTS = Feed(
    "till_exports",
    {
        "export_line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "line_no": "int",
        "raw_text": "string",
    },
)
JOB_CATEGORIES = Feed(
    "job_categories",
    {"category_name": "string", "category_class": "int", "category_type": "int"},
)
JOB_DEFINITIONS = Feed(
    "job_definitions",
    {
        "job_id": "bigint",
        "job_uid": "binary",
        "job_name": "string",
        "enabled": "int",
        "category_name": "string",
        "start_step_id": "int",
        "store_code": "string",
        "description": "string",
    },
)
JOB_STEPS = Feed(
    "job_steps",
    {
        "job_id": "bigint",
        "step_id": "int",
        "step_name": "string",
        "command_text": "string",
        "on_success_action": "int",
        "on_fail_action": "int",
        "retry_attempts": "int",
    },
)
JOB_SCHEDULES = Feed(
    "job_schedules",
    {
        "schedule_id": "bigint",
        "job_id": "bigint",
        "schedule_name": "string",
        "enabled": "int",
        "freq_type": "int",
        "freq_interval": "int",
        "freq_subday_type": "int",
        "freq_subday_interval": "int",
        "active_start_date": "int",
        "active_end_date": "int",
        "active_start_time": "int",
        "active_end_time": "int",
        "schedule_uid": "string",
    },
)
STEP_OUTCOMES = Feed(
    "step_outcomes",
    {
        "outcome_id": "bigint",
        "job_id": "bigint",
        "run_ts": "timestamp_ntz",
        "step_id": "int",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "error_number": "int",
        "return_code": "int",
        "message": "string",
    },
)

# Equivalent feeds from the trial server, where revised jobs are tested before going to production.
TRIAL_JOBS = Feed("trial_jobs", JOB_DEFINITIONS.columns)
TRIAL_STEPS = Feed("trial_steps", JOB_STEPS.columns)
TRIAL_OUTCOMES = Feed("trial_outcomes", STEP_OUTCOMES.columns)

# Full snapshots, for sources without a change feed.
CUSTOMER = Feed(
    "customer",
    {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
)
NATION = Feed(
    "nation", {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"}
)
REGION = Feed("region", {"r_regionkey": "int", "r_name": "string"})
PART = Feed(
    "part",
    {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_retailprice": "double",
    },
)
ORDERS = Feed(
    "orders",
    {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp_ntz"},
)
LINEITEM = Feed(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
    },
)
