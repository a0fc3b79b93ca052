"""Logistic regression model for the probability that an order line is returned."""

import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from noonhouse.functions.calendar import moment
from noonhouse.functions.text import normalize_text
from noonhouse.operators.ordered import running_sum, scan
from noonhouse.plans.inputs import read_products, read_sales, with_labels
from noonhouse.sources.scratch import checkpointed, written
from noonhouse.sources.warehouse import Table, Warehouse

# All features have low cardinality, so the training data aggregates into a small weighted table.
FEATURES = {
    "product_type": "product_type",
    "channel": "channel",
    "in_bulk": "quantity >= 6",
    "log_price": "rint(4 * ln(1 + greatest(unit_price, 0))) / 4",
    "discount": "double(least(greatest(discount_rate, 0), 1))",
}
HASHED_FEATURES = 4096

RETURN_SCORES = Table(
    "return_scores",
    {"line_id": "bigint", "returned": "boolean", "return_probability": "double"},
)
RETURN_MODELS = Table(
    "return_models",
    {"folder": "string", "trained_before": "timestamp_ntz", "area_under_roc": "double"},
    file_format="json",
)


def read_sales_with_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each sale with its label and the features known at the time of sale."""
    products = read_products(spark, source_dir, "product_type")
    sales = with_labels(read_sales(spark, source_dir), products, "product_id")
    return sales.withColumn("channel", normalize_text("channel")).selectExpr(
        "line_id",
        "ordered_at",
        "returned",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def train_return_model(sales: DataFrame) -> PipelineModel:
    """Fit the model to the labelled sales.

    One observation with null features is added per class (Laplace smoothing). This keeps every
    probability strictly between 0 and 1 even if there are no returns yet.
    """
    counts = sales.where("returned IS NOT NULL").groupBy(*FEATURES, "returned").count()
    prior = sales.sparkSession.sql(
        "VALUES (true, 1L), (false, 1L) AS prior(returned, count)"
    )
    observations = counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    observations = observations.sortWithinPartitions(*counts.columns)
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=30, tol=1e-4),
    ]
    labelled = observations.withColumn("label", col("returned").cast("double"))
    return Pipeline(stages=stages).fit(checkpointed(labelled))


def score_returns(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Add each sale's ``return_probability``."""
    probability = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(sales).select(*sales.columns, probability)


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the exact ROC AUC, or None if either class is missing."""
    class_counts = scores.groupBy("return_probability").agg(
        F.expr("count_if(returned) AS back"), F.expr("count_if(NOT returned) AS kept")
    )
    cumulative_counts = scan(
        class_counts, [], ["return_probability"], kept_so_far=running_sum("kept")
    )
    auc_expr = "try_divide(sum(back * (kept_so_far - kept / 2)), double(sum(back)) * sum(kept))"
    return cumulative_counts.selectExpr(auc_expr).first()[0]


def predict_line_returns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2016, 3, 1),
) -> DataFrame:
    """Train on the sales before a cutoff, and score the later ones with the saved model.

    The scores, the model path and the holdout ROC AUC are published in one release.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sales = written(read_sales_with_features(spark, source_dir))
    before_cutoff = col("ordered_at") < moment(cutoff)
    model_dir = f"_models/returns-{uuid.uuid4().hex}"
    train_return_model(sales.where(before_cutoff)).save(f"{warehouse.root}/{model_dir}")
    model = PipelineModel.load(f"{warehouse.root}/{model_dir}")
    with warehouse.draft() as draft:
        scores = draft.replace(
            RETURN_SCORES, score_returns(model, sales.where(~before_cutoff))
        )
        metrics = {"area_under_roc": area_under_roc(scores)}
        draft.log(
            RETURN_MODELS, [{"folder": model_dir, "trained_before": cutoff} | metrics]
        )
    return scores
