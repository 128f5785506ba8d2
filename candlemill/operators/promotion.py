"""Champion/challenger promotion of retrained model versions.

Each version is compared with the champion at its training time, so decisions for a ticker and horizon are
sequential. Each iteration folds the earliest versions of every series in a single expression. Later versions that
fail to beat the resulting champion are eliminated, because promotion thresholds only get stricter. Nearly every
series therefore finishes in one iteration, and a series of n versions takes at most n / MAX_FOLDED_VERSIONS.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.forecast_log import SERIES_KEY
from candlemill.operators.frames import union_all
from candlemill.operators.keys import join_lookup
from candlemill.session import materialize
from candlemill.settings import ValidationSettings

# Spark applies per-series limits up to this size within each input partition, before the shuffle.
MAX_FOLDED_VERSIONS = 1000


def decide_promotions(
    versions: DataFrame,
    metrics: DataFrame,
    settings: ValidationSettings,
    batch_size: int = MAX_FOLDED_VERSIONS,
) -> DataFrame:
    """Return each version with its error metrics, promotion ``decision`` and the resulting ``champion_id``."""
    columns = ["version_id", *SERIES_KEY, "trained_at", "mae", "r2"]
    scored = materialize(
        versions.join(metrics, "version_id", "left").select(columns), "scored-versions"
    )
    entry = F.struct("trained_at", "version_id", "mae", "r2")
    challengers = scored.where(F.col("r2").isNotNull()).select(
        *SERIES_KEY, entry.alias("entry")
    )

    # Each promotion must reduce the error by a fixed fraction, so the collected list of champions stays small.
    champion_history = (
        _select_champions(challengers, settings, batch_size)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list("entry").alias("champions"))
    )
    champion = F.array_max(
        F.filter("champions", lambda champion_entry: champion_entry <= entry)
    )
    decision = (
        F.when(F.col("r2").isNull(), "unscored")
        .when(F.col("champion_id") == F.col("version_id"), "promoted")
        .otherwise("rolled_back")
    )
    with_champions = join_lookup(
        scored,
        materialize(champion_history, "champions"),
        SERIES_KEY,
        spread_by=["version_id"],
    )
    with_champions = with_champions.withColumn("champion_id", champion["version_id"])
    return with_champions.select(*columns, decision.alias("decision"), "champion_id")


def outperforms_champion(
    challenger: Column, champion: Column, settings: ValidationSettings
) -> Column:
    """Check whether the challenger beats the champion by the configured thresholds.

    Both are structs of ``mae`` and ``r2``. A comparison with a missing metric evaluates to null.
    """
    meets_mae_threshold = (
        challenger["mae"] <= (1 - settings.min_mae_improvement) * champion["mae"]
    )
    return meets_mae_threshold & (
        challenger["r2"] >= champion["r2"] + settings.min_r2_improvement
    )


def _select_champions(
    challengers: DataFrame, settings: ValidationSettings, batch_size: int
) -> DataFrame:
    """Return the promoted versions, evaluating up to ``batch_size`` remaining challengers per series per iteration."""
    promoted = []
    while not (promoted and challengers.isEmpty()):
        batch_results = materialize(
            _fold_earliest(challengers, settings, batch_size), "promoted"
        )
        promoted.append(
            batch_results.select(*SERIES_KEY, F.explode("champions").alias("entry"))
        )
        current_champions = batch_results.select(
            *SERIES_KEY, "settled", F.element_at("champions", -1).alias("champion")
        )
        with_champion = join_lookup(
            challengers, current_champions, SERIES_KEY, spread_by=["entry"]
        )
        is_eligible = (F.col("entry") > F.col("settled")) & outperforms_champion(
            F.col("entry"), F.col("champion"), settings
        )
        challengers = materialize(
            with_champion.where(is_eligible).select(*SERIES_KEY, "entry"), "contenders"
        )
    return union_all(promoted)


def _fold_earliest(
    challengers: DataFrame, settings: ValidationSettings, batch_size: int
) -> DataFrame:
    """Find the ``champions`` among each series' earliest ``batch_size`` challengers. The first is always promoted."""

    def promote_if_better(champions: Column, challenger: Column) -> Column:
        should_promote = (F.size(champions) == 0) | outperforms_champion(
            challenger, F.try_element_at(champions, F.lit(-1)), settings
        )
        return F.when(should_promote, F.array_append(champions, challenger)).otherwise(
            champions
        )

    row_number = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("entry"))
    earliest = challengers.withColumn("place", row_number).where(
        F.col("place") <= batch_size
    )
    batches = earliest.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list("entry")).alias("queue")
    )
    empty_array = F.array().cast(
        f"array<{challengers.schema['entry'].dataType.simpleString()}>"
    )
    champions = F.aggregate("queue", empty_array, promote_if_better).alias("champions")
    return batches.select(
        *SERIES_KEY, F.element_at("queue", -1).alias("settled"), champions
    )
