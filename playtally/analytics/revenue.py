"""Revenue and monetization metrics. Revenue is the sum of `price_eur`, net of refunds and ignoring `quantity`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lit,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from playtally.analytics.retention import (
    active_column,
    first_session,
    player_retention_activity,
)
from playtally.functions.columns import (
    UNKNOWN,
    all_not_null,
    normalize_country_code,
    total,
)
from playtally.functions.money import cents_to_euros
from playtally.functions.periods import (
    DAY,
    MONTH,
    Grain,
    day_key,
    monday_of_week,
    month_key,
    month_start,
)
from playtally.game import RETENTION_HORIZONS
from playtally.operators.facts import (
    player_activity,
    last_active_day,
    player_days,
    valid_purchases,
    deduplicate_purchases,
)
from playtally.operators.frames import union_by_name
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.scratch import materialize

# Spend segment cutoffs: the top 1 in 500 players are whales, and the top 1 in 50 are whales or dolphins.
PLAYERS_PER_WHALE = 500
PLAYERS_PER_DOLPHIN = 50


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Return `day` and `revenue_eur` for each UTC day with a purchase, sorted by day."""
    priced_purchases = purchases.filter(all_not_null("purchase_time_utc", "price_eur"))
    return (
        deduplicate_purchases(
            priced_purchases, to_date("purchase_time_utc").alias("date"), "price_eur"
        )
        .groupBy("date")
        .agg(cents_to_euros(F.sum("price_eur")).alias("revenue_eur"))
        .select(day_key("date").alias("day"), "revenue_eur")
        .orderBy("day")
    )


def lifetime_spend_cents(purchases: DataFrame) -> DataFrame:
    """Return total spend in `cents` per `player_id`, including purchases with a null timestamp."""
    deduplicated = deduplicate_purchases(purchases, "player_id", "price_eur")
    return deduplicated.groupBy("player_id").agg(total("price_eur").alias("cents"))


def player_spend(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each player's `total_spend_eur`, which is 0 for non-payers."""
    spend = players.join(lifetime_spend_cents(purchases), "player_id", "left")
    return spend.select("player_id", cents_to_euros("cents").alias("total_spend_eur"))


def _aggregate_player_periods(
    sessions: DataFrame, purchases: DataFrame, grain: Grain
) -> DataFrame:
    """Return the `played` and `paid` flags and spend in `cents` per player and period `start`."""
    activity = player_activity(sessions).select(
        "player_id", grain.start("day").alias("start"), lit(True).alias("played")
    )
    sales = valid_purchases(purchases).select(
        "player_id", grain.start("purchase_time_utc").alias("start"), "price_eur"
    )
    return (
        union_by_name([activity, sales])
        .groupBy("player_id", "start")
        .agg(bool_or("played").alias("played"), *_payment_aggregates())
    )


def _payment_aggregates() -> list[Column]:
    return [(F.max("price_eur") > 0).alias("paid"), F.sum("price_eur").alias("cents")]


def monthly_arpu_arppu(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute monthly revenue and its average per active player (ARPU) and per paying player (ARPPU)."""
    monthly_totals = (
        _aggregate_player_periods(sessions, purchases, MONTH)
        .groupBy(month_key("start").alias("month"))
        .agg(
            count_if("played").alias("mau"),
            count_if("paid").alias("payers"),
            cents_to_euros(F.sum("cents")).alias("revenue_eur"),
        )
    )
    return monthly_totals.withColumns(
        {
            "arpu_eur": try_divide("revenue_eur", "mau"),
            "arppu_eur": try_divide("revenue_eur", "payers"),
        }
    )


def kpis_by_country_platform(
    sessions: DataFrame, purchases: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate daily active players, payers and revenue by player country and platform, with subtotals and totals.

    Each player has one country and one platform, so distinct counts are additive and roll up from the finest grain.
    """
    base_kpis = (
        _aggregate_player_periods(sessions, purchases, DAY)
        .join(players, "player_id", "left")
        .groupBy(
            col("start").alias("day"),
            normalize_country_code("country_code").alias("country_code"),
            coalesce("platform", lit(UNKNOWN)).alias("platform"),
        )
        .agg(
            count_if("played").alias("dau"),
            count_if("paid").alias("payers"),
            F.sum("cents").alias("cents"),
        )
    )
    grouping_sets = [
        ["day", "country_code", "platform"],
        ["day", "country_code"],
        ["day", "platform"],
        ["day"],
    ]
    grouping_label = lit(["country_platform", "country", "platform", "total"])[
        grouping_id()
    ]
    return (
        base_kpis.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_label.alias("split"),
            F.sum("dau").alias("dau"),
            F.sum("payers").alias("payers"),
            cents_to_euros(F.sum("cents")).alias("revenue_eur"),
        )
        .fillna("ALL", ["country_code", "platform"])
        .select(
            "day", "split", "country_code", "platform", "dau", "payers", "revenue_eur"
        )
    )


def ltv_cohort_curves(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute cumulative payers and revenue per weekly cohort, for each age that all of its players have reached."""
    player_cohorts = materialize(first_session(sessions)).withColumn(
        "cohort_week", monday_of_week("first_day")
    )
    age_spine = (
        player_cohorts.groupBy("cohort_week")
        .agg(count("*").alias("cohort_size"), F.max("first_day").alias("youngest"))
        .withColumn("oldest_age", datediff(last_active_day(sessions), "youngest"))
        .withColumn("age_days", explode(sequence(lit(0), "oldest_age")))
    )

    first_paid_day = F.min(when(col("paid"), col("day"))).over(
        Window.partitionBy("player_id")
    )
    daily_increments = (
        valid_purchases(purchases)
        .groupBy("player_id", to_date("purchase_time_utc").alias("day"))
        .agg(*_payment_aggregates())
        .join(player_cohorts, "player_id")
        .withColumn("converts", col("day") == first_paid_day)
        .groupBy(
            "cohort_week",
            greatest(datediff("day", "first_day"), lit(0)).alias("age_days"),
        )
        .agg(count_if("converts").alias("new_payers"), F.sum("cents").alias("cents"))
    )

    cumulative_window = Window.partitionBy("cohort_week").orderBy("age_days")
    curves = age_spine.join(
        daily_increments, ["cohort_week", "age_days"], "left"
    ).select(
        "cohort_week",
        "age_days",
        "cohort_size",
        zeroifnull(F.sum("new_payers").over(cumulative_window)).alias("payers"),
        cents_to_euros(F.sum("cents").over(cumulative_window)).alias("revenue_eur"),
    )
    return curves.withColumn("ltv_eur", try_divide("revenue_eur", "cohort_size"))


def acquisition_quality(
    players: DataFrame, sessions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate installs, activations, retained players, payers and revenue per channel and campaign."""
    spend = valid_purchases(purchases).groupBy("player_id").agg(*_payment_aggregates())
    return (
        players.join(
            player_retention_activity(player_days(sessions)), "player_id", "left"
        )
        .join(spend, "player_id", "left")
        .groupBy("acquisition_channel", "acquisition_campaign")
        .agg(
            count("*").alias("installs"),
            count("first_day").alias("activated"),
            *(
                total(name).alias(name)
                for name in map(active_column, RETENTION_HORIZONS)
            ),
            count_if("paid").alias("payers"),
            cents_to_euros(F.sum("cents")).alias("revenue_eur"),
        )
        .withColumn("revenue_per_install", try_divide("revenue_eur", "installs"))
    )


def top_products(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue per month and country of purchase."""
    sales = deduplicate_purchases(
        purchases.filter(all_not_null("product_id", "purchase_time_utc", "price_eur")),
        month_start("purchase_time_utc").alias("start"),
        normalize_country_code("country_code").alias("country_code"),
        "product_id",
        "player_id",
        "price_eur",
    )
    product_revenue = sales.groupBy("start", "country_code", "product_id").agg(
        F.sum("price_eur").alias("cents"),
        count("*").alias("purchase_count"),
        count_distinct("player_id").alias("buyers"),
    )
    # A constant limit on the row number enables window group limit pushdown, so each task shuffles only its top rows.
    rank = row_number().over(
        Window.partitionBy("start", "country_code").orderBy(desc("cents"), "product_id")
    )
    return product_revenue.select(
        month_key("start").alias("month"),
        "country_code",
        rank.alias("place"),
        "product_id",
        cents_to_euros("cents").alias("revenue_eur"),
        "purchase_count",
        "buyers",
    ).filter(col("place") <= top_n)


def spend_segments(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each player's spend, rank, segment and cumulative revenue share up to and including that rank."""
    spend = materialize(
        players.select("player_id").join(
            lifetime_spend_cents(purchases), "player_id", "left"
        )
    )
    payers = spend.filter("cents > 0")
    # All payers share one partition key, which `with_preceding_aggregates` splits like any other skewed key.
    ranked = with_preceding_aggregates(
        payers.selectExpr(
            "player_id", "cents", "cents > 0 AS pays", "-cents AS descending"
        ),
        keys=["pays"],
        order=["descending", "player_id"],
        sums={"payers_above": lit(1), "cents_above": col("cents")},
    )
    payers_above = col("payers_above")
    player_count = spend.agg(count("*")).scalar()
    segment = (
        when(payers_above.isNull(), "nonpayer")
        .when(payers_above * PLAYERS_PER_WHALE < player_count, "whale")
        .when(payers_above * PLAYERS_PER_DOLPHIN < player_count, "dolphin")
        .otherwise("minnow")
    )
    return spend.join(ranked.drop("cents"), "player_id", "left").select(
        "player_id",
        cents_to_euros("cents").alias("total_spend_eur"),
        (payers_above + 1).alias("spend_rank"),
        segment.alias("segment"),
        (expr("cents_above + cents") / payers.agg(F.sum("cents")).scalar()).alias(
            "cumulative_share"
        ),
    )
