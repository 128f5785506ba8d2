"""Incrementally recompute feature rows that are stale after changes to the daily bars.

Changes are detected by comparing bars with stored features, regardless of which load made them or whether an
earlier run failed partway. Only the time buckets around a ticker's newly written bars are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.catalog import BAR_VALUE_COLUMNS, DAILY_KEY
from candlemill.operators.features import daily_window, expanding_window, with_features
from candlemill.operators.keys import join_lookup
from candlemill.operators.pruning import build_date_filter
from candlemill.session import materialize
from candlemill.settings import FeatureSettings

TIME_BUCKET_DAYS = 64
_TIME_BUCKET_KEY = ["ticker", "stretch"]
_BAR_COLUMNS = [*DAILY_KEY, *BAR_VALUE_COLUMNS]


def recompute_stale_features(
    bars_df: DataFrame,
    stored_df: DataFrame,
    written_df: DataFrame | None,
    settings: FeatureSettings,
) -> DataFrame:
    """Recompute features for new or revised clean bars, and for bars whose lookback window includes one.

    ``written_df`` must include every changed bar; if it is None, all bars are compared. ``action`` is 'inserted' for a
    bar with no feature row in ``stored_df``, otherwise 'updated'.
    """
    union_df = bars_df.select(*_BAR_COLUMNS, F.lit(False).alias("is_stored")).union(
        stored_df.select(*_BAR_COLUMNS, F.lit(True))
    )
    if written_df is not None and written_df.isEmpty():
        union_df = union_df.where(F.lit(False))
    elif written_df is not None:
        buckets_df = materialize(
            _find_affected_buckets(written_df, stored_df, settings.lookback),
            "changed-stretches",
        )
        union_df = union_df.where(
            build_date_filter(_explode_bucket_dates(buckets_df))
        ).withColumn("stretch", _time_bucket())
        union_df = join_lookup(
            union_df, buckets_df, _TIME_BUCKET_KEY, spread_by=["date"]
        ).where("near_change")

    diff_df = _compare_with_stored_bars(union_df).withColumn(
        "row_no", F.row_number().over(daily_window())
    )
    last_changed_row = F.max(F.when(F.col("changed"), F.col("row_no"))).over(
        expanding_window()
    )
    flagged_df = diff_df.withColumn(
        "outdated", F.col("row_no") - last_changed_row <= settings.lookback
    )
    return (
        with_features(flagged_df, settings)
        .where("outdated")
        .select(*_BAR_COLUMNS, *settings.table_columns, "action")
    )


def _time_bucket() -> Column:
    return F.floor(F.unix_date("date") / TIME_BUCKET_DAYS).cast("int").alias("stretch")


def _explode_bucket_dates(buckets_df: DataFrame) -> DataFrame:
    bucket_start = F.date_from_unix_date(F.col("stretch") * TIME_BUCKET_DAYS)
    bucket_dates = F.sequence(
        bucket_start, F.date_add(bucket_start, TIME_BUCKET_DAYS - 1)
    )
    return (
        buckets_df.select("stretch")
        .distinct()
        .select(F.explode(bucket_dates).alias("date"))
    )


def _find_affected_buckets(
    written_df: DataFrame, stored_df: DataFrame, lookback: int
) -> DataFrame:
    """Find the buckets written to, plus enough neighbours to cover ``lookback`` bars on each side. Reads only key columns."""
    keys_df = written_df.select(
        "ticker", _time_bucket(), F.lit(True).alias("is_written")
    )
    keys_df = keys_df.union(stored_df.select("ticker", _time_bucket(), F.lit(False)))
    buckets_df = keys_df.groupBy(*_TIME_BUCKET_KEY).agg(
        F.count_if(~F.col("is_written")).alias("n_bars"),
        F.bool_or("is_written").alias("differs"),
    )
    bucket_window = Window.partitionBy("ticker").orderBy("stretch")
    offsets_df = buckets_df.withColumn("end", F.sum("n_bars").over(bucket_window))
    start = F.col("end") - F.col("n_bars")
    end = F.col("end")
    bars_since_change = start - F.max(F.when(F.col("differs"), end)).over(bucket_window)
    bars_until_change = (
        F.min(F.when(F.col("differs"), start)).over(
            bucket_window.orderBy(F.desc("stretch"))
        )
        - end
    )
    is_near_change = F.least(bars_since_change, bars_until_change) < lookback
    return offsets_df.select(
        *_TIME_BUCKET_KEY, is_near_change.alias("near_change")
    ).where("near_change")


def _compare_with_stored_bars(union_df: DataFrame) -> DataFrame:
    """Flag new or changed bars. Sorting each stored row right after its bar lets the comparison share the window shuffle."""
    bar = F.struct("date", *BAR_VALUE_COLUMNS)
    paired_df = union_df.withColumn(
        "behind", F.lead(bar).over(daily_window().orderBy("date", "is_stored"))
    )
    return paired_df.where(~F.col("is_stored")).select(
        *_BAR_COLUMNS,
        F.when(F.col("behind.date") == F.col("date"), "updated")
        .otherwise("inserted")
        .alias("action"),
        (~bar.eqNullSafe(F.col("behind"))).alias("changed"),
    )
