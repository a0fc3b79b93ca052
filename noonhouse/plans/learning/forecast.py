"""Forecast daily orders per channel for the coming weeks, to size upcoming loads.

The model multiplies weekday seasonality by a linear trend. The trend is refitted with outlier
14-day windows downweighted, so a holiday peak or a closure does not bias it. All channels are
fitted at once using window functions over one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noonhouse.functions.text import normalize_text
from noonhouse.sources.feeds import ORDER_HEADERS

REFITS = 2

_CHANNEL_WINDOW = "OVER (PARTITION BY channel)"
_WEEKDAY_WINDOW = "OVER (PARTITION BY channel, pmod(day, 7))"
_FORTNIGHT_WINDOW = (
    "OVER (PARTITION BY channel ORDER BY day ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)"
)


def count_daily_orders(headers: DataFrame, first_day: date, days: int) -> DataFrame:
    """Count ``orders`` per channel and ``day``, where ``day`` is the offset from ``first_day``.

    The series covers every day from the table's first order to the end of the forecast. Channels
    with no orders before the forecast are excluded.
    """
    orders = headers.select(
        normalize_text("channel").alias("channel"),
        expr(f"datediff(ordered_at, DATE '{first_day}') AS day"),
    )
    counts = orders.where(f"day < {days}").groupBy("channel", "day").count()
    # A channel's map has at most one entry per calendar day.
    return (
        counts.groupBy("channel")
        .agg(expr("map_from_entries(collect_list((day, count))) AS counts"))
        .where("array_min(map_keys(counts)) < 0")
        .withColumn("earliest", orders.selectExpr("min(day)").scalar())
        .selectExpr("*", f"explode(sequence(earliest, {days - 1})) AS day")
        .selectExpr("channel", "day", "coalesce(counts[day], 0) AS orders")
    )


def fit_forecast(series: DataFrame) -> DataFrame:
    """Fit on rows with ``day < 0`` and add ``baseline`` (the weekday mean) and ``forecast``."""
    fitted = (
        series.selectExpr("*", "if(day < 0, orders, NULL) AS seen")
        .selectExpr("*", f"coalesce(avg(seen) {_WEEKDAY_WINDOW}, 0) AS baseline")
        .selectExpr("*", "if(day < 0, 1D, 0D) AS weight")
    )
    fitted = _fit_trend(fitted)
    for _ in range(REFITS):
        fitted = _fit_trend(_downweight_outliers(fitted))
    return fitted.select(*series.columns, "baseline", "forecast")


def _fit_trend(series: DataFrame) -> DataFrame:
    """Regress orders / baseline on the day using weighted least squares.

    The slope is shrunk towards zero when it is weak relative to the noise in the counts, so a
    low-volume channel falls back to its weekday means.
    """
    columns = [name for name in series.columns if name != "forecast"]
    return (
        series.selectExpr(*columns, "weight * baseline AS mass")
        .selectExpr(
            "*",
            f"day - sum(mass * day) {_CHANNEL_WINDOW} / sum(mass) {_CHANNEL_WINDOW} AS offset",
            f"sum(weight * seen) {_CHANNEL_WINDOW} / sum(mass) {_CHANNEL_WINDOW} AS level",
        )
        .selectExpr(
            "*",
            f"sum(weight * seen * offset) {_CHANNEL_WINDOW} AS lean",
            f"greatest(sum(mass * offset * offset) {_CHANNEL_WINDOW}, 1) AS spread",
        )
        .selectExpr(
            "*", "lean / spread * lean * lean / (lean * lean + spread) AS slope"
        )
        .selectExpr(
            *columns, "baseline * greatest(level + slope * offset, 0) AS forecast"
        )
    )


def _downweight_outliers(fitted: DataFrame) -> DataFrame:
    """Compute Cauchy weights from rolling 14-day residuals, scaled by their median per channel."""
    expected_sql = f"sum(forecast * int(day < 0)) {_FORTNIGHT_WINDOW}"
    residual_sql = f"if(day < 0, abs(sum(seen) {_FORTNIGHT_WINDOW} - {expected_sql}) / sqrt({expected_sql} + 1), NULL)"
    weight_sql = f"coalesce(1 / (1 + pow(miss / (3 * median(miss) {_CHANNEL_WINDOW} + 0.1), 2)), 0)"
    return (
        fitted.withColumn("miss", expr(residual_sql))
        .withColumn("weight", expr(weight_sql))
        .drop("miss")
    )


def forecast_daily_orders(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2016, 6, 1),
    days: int = 28,
) -> DataFrame:
    """Return actual, baseline and forecast daily orders per channel, starting at ``first_day``."""
    series = count_daily_orders(ORDER_HEADERS.read(spark, source_dir), first_day, days)
    return (
        fit_forecast(series)
        .where("day >= 0")
        .selectExpr(
            "channel",
            f"DATE '{first_day}' + day AS sale_date",
            "orders AS actual_orders",
            "baseline AS baseline_orders",
            "forecast AS forecast_orders",
        )
    )
