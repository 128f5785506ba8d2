"""Summary statistics for monitored metrics. "Latest" means most recently appended, regardless of timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import to_utc_date

METRIC_KEY = ["ticker", "name"]


def summarize_metrics(
    points: DataFrame, order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each metric's latest value, min, max, mean, standard deviation and first-to-last trend."""
    has_increased = F.max_by("value", order_col) > F.min_by("value", order_col)
    return points.groupBy(*METRIC_KEY).agg(
        F.count("*").alias("n_points"),
        *extra_aggs,
        _latest_value(order_col),
        *_min_max_mean_aggs(),
        F.stddev_samp("value").alias("std_value"),
        F.when(has_increased, "up").otherwise("down").alias("trend"),
    )


def aggregate_daily_metrics(points: DataFrame) -> DataFrame:
    """Compute the min, max, mean and latest value per metric and day. ``points`` may be a streaming DataFrame."""
    daily_groups = points.groupBy(*METRIC_KEY, to_utc_date("ts").alias("date"))
    return daily_groups.agg(
        F.count("*").alias("n_points"), *_min_max_mean_aggs(), _latest_value("line_seq")
    )


def summarize_metric_store(stored_points: DataFrame) -> DataFrame:
    """Return the number of stored points and their time range per metric."""
    return stored_points.groupBy(*METRIC_KEY).agg(
        F.count("*").alias("n_points"),
        F.count_if(F.size("tags") > 0).alias("tagged_points"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _latest_value(order_col: str) -> Column:
    return F.max_by("value", order_col).alias("latest_value")


def _min_max_mean_aggs() -> list[Column]:
    return [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    ]
