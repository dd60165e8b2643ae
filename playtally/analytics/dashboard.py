"""The five published KPI datasets and the chart data derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    inline,
    lit,
    lower,
    row_number,
    when,
)

from playtally.analytics.audience import active_players, add_month_labels
from playtally.analytics.retention import (
    COHORT_KEY,
    active_column,
    cohort_retention,
    player_retention_activity,
)
from playtally.analytics.revenue import daily_revenue
from playtally.functions.columns import record
from playtally.functions.money import cents, cents_to_euros
from playtally.functions.periods import DAY, MONTH, WEEK, month_key
from playtally.game import RETENTION_HORIZONS
from playtally.operators.frames import union_by_name
from playtally.sources.schema import DOUBLE, LONG, TEXT, Table

DAU_DAILY = Table("DAU_daily", {"day": TEXT, "dau": LONG}, primary_key=("day",))
WAU_WEEKLY = Table("WAU_weekly", {"week": TEXT, "wau": LONG}, primary_key=("week",))
MAU_MONTHLY = Table("MAU_monthly", {"month": TEXT, "mau": LONG}, primary_key=("month",))
REVENUE_DAILY = Table(
    "Revenue_daily", {"day": TEXT, "revenue_eur": DOUBLE}, primary_key=("day",)
)
AB_RETENTION = Table(
    "AB_retention",
    {
        **dict.fromkeys(COHORT_KEY, TEXT),
        "cohort_size": LONG,
        **{active_column(horizon): LONG for horizon in RETENTION_HORIZONS},
        **{f"d{horizon}_retention": DOUBLE for horizon in RETENTION_HORIZONS},
    },
    primary_key=COHORT_KEY,
)
KPI_DATASETS = (DAU_DAILY, WAU_WEEKLY, MAU_MONTHLY, REVENUE_DAILY, AB_RETENTION)

# Additional datasets used by the full dashboard.
KPIS_BY_COUNTRY_PLATFORM = Table(
    "KPIs_by_country_platform",
    {"day": "date", "split": TEXT, "country_code": TEXT, "platform": TEXT},
).extended(dau=LONG, payers=LONG, revenue_eur=DOUBLE)
LTV_CURVES = Table("LTV_curves", {"cohort_week": "date", "age_days": "int"}).extended(
    cohort_size=LONG, payers=LONG, revenue_eur=DOUBLE, ltv_eur=DOUBLE
)

# Bar order in the retention chart, from left to right.
CHART_VARIANTS = ("control", "A", "B")

Kpis = Mapping[str, DataFrame]


def compute_kpis(
    daily_sessions: DataFrame, purchases: DataFrame, assignments: DataFrame
) -> Kpis:
    """Return the KPI datasets keyed by name. Four of them read `daily_sessions`, so consider persisting it."""
    return {
        DAU_DAILY.name: active_players(daily_sessions, DAY),
        WAU_WEEKLY.name: active_players(daily_sessions, WEEK),
        MAU_MONTHLY.name: active_players(daily_sessions, MONTH),
        REVENUE_DAILY.name: daily_revenue(purchases),
        AB_RETENTION.name: cohort_retention(
            player_retention_activity(daily_sessions, "sessions"), assignments
        ),
    }


def unpivot_kpis(kpis: Kpis) -> DataFrame:
    """Unpivot all KPI datasets into one long-format table with one row per metric value."""

    def unpivot_dataset(dataset: Table) -> DataFrame:
        *variant_key, period = dataset.primary_key
        metrics = [
            col(name).cast(DOUBLE).alias(name)
            for name in dataset.columns
            if name not in dataset.primary_key
        ]
        id_cols = [
            lit(dataset.name).alias("dataset"),
            *variant_key,
            col(period).alias("period"),
        ]
        return kpis[dataset.name].unpivot(id_cols, metrics, "metric", "value")

    unpivoted = union_by_name(map(unpivot_dataset, KPI_DATASETS)).fillna(
        "", ["experiment_name", "variant"]
    )
    return unpivoted.select(
        "dataset", "experiment_name", "variant", "period", "metric", "value"
    )


def avg_d1_by_variant(
    retention: DataFrame, variants: Sequence[str] = CHART_VARIANTS
) -> DataFrame:
    """Return each variant's unweighted mean cohort D1 retention across all experiments, or null if it has no cohorts.

    Variant names are matched case-insensitively and returned as spelled in `variants`.
    """
    normalized_variant = lower("variant")
    means = (
        record(
            variant=name,
            avg_d1_retention=avg(
                when(normalized_variant == name.lower(), col("d1_retention"))
            ),
        )
        for name in variants
    )
    return retention.agg(array(*means).alias("means")).select(inline("means"))


def dashboard_series(kpis: Kpis, variants: Sequence[str] = CHART_VARIANTS) -> DataFrame:
    """Return one row per bar of the five dashboard charts: `chart`, `position`, `category` and `value`."""

    def to_chart_rows(
        chart: str, df: DataFrame, category_col: str, value_col: str, order_col: str
    ) -> DataFrame:
        return df.select(
            lit(chart).alias("chart"),
            col(order_col).alias("position"),
            col(category_col).alias("category"),
            col(value_col).cast(DOUBLE).alias("value"),
        )

    # Month labels repeat across years, so sort by the month key.
    time_series = union_by_name(
        [
            to_chart_rows("DAU", kpis[DAU_DAILY.name], "day", "dau", order_col="day"),
            to_chart_rows(
                "WAU", kpis[WAU_WEEKLY.name], "week", "wau", order_col="week"
            ),
            to_chart_rows(
                "MAU",
                add_month_labels(kpis[MAU_MONTHLY.name]),
                "month_name",
                "mau",
                order_col="month",
            ),
            to_chart_rows(
                "Revenue per day (EUR)",
                kpis[REVENUE_DAILY.name],
                "day",
                "revenue_eur",
                order_col="day",
            ),
        ]
    ).withColumn(
        "position", row_number().over(Window.partitionBy("chart").orderBy("position"))
    )
    means = avg_d1_by_variant(kpis[AB_RETENTION.name], variants).withColumn(
        "place", array_position(lit(list(variants)), col("variant")).cast("int")
    )
    by_variant = to_chart_rows(
        "Avg D1 retention by variant",
        means,
        "variant",
        "avg_d1_retention",
        order_col="place",
    )
    return time_series.unionByName(by_variant)


def revenue_series(kpis: Kpis) -> DataFrame:
    """Return one row per data point of the monthly revenue charts (total, by country, by platform) and LTV chart."""

    def aggregate_by_month(
        chart: str, daily_df: DataFrame, series: Column
    ) -> DataFrame:
        by_month = daily_df.groupBy(
            lit(chart).alias("chart"),
            series.alias("series"),
            month_key("day").alias("category"),
        )
        return by_month.agg(cents_to_euros(F.sum(cents("revenue_eur"))).alias("value"))

    segment_kpis = kpis[KPIS_BY_COUNTRY_PLATFORM.name]
    revenue = union_by_name(
        [
            aggregate_by_month(
                "Revenue per month", kpis[REVENUE_DAILY.name], lit("ALL")
            ),
            aggregate_by_month(
                "Revenue by country",
                segment_kpis.filter("split = 'country'"),
                col("country_code"),
            ),
            aggregate_by_month(
                "Revenue by platform",
                segment_kpis.filter("split = 'platform'"),
                col("platform"),
            ),
        ]
    ).withColumn(
        "position",
        row_number().over(Window.partitionBy("chart", "series").orderBy("category")),
    )
    ltv_curves = kpis[LTV_CURVES.name].selectExpr(
        "'LTV' AS chart",
        "string(cohort_week) AS series",
        "age_days + 1 AS position",
        "string(age_days) AS category",
        "ltv_eur AS value",
    )
    return ltv_curves.unionByName(revenue)


def monthly_overview(kpis: Kpis) -> DataFrame:
    """Return the month name, MAU, peak DAU and revenue for each month with activity or revenue."""
    month = month_key("day").alias("month")
    metrics = union_by_name(
        [
            kpis[MAU_MONTHLY.name],
            kpis[DAU_DAILY.name].select(month, "dau"),
            kpis[REVENUE_DAILY.name].select(month, cents("revenue_eur").alias("cents")),
        ]
    )
    monthly_metrics = metrics.groupBy("month").agg(
        F.max("mau").alias("mau"),
        F.max("dau").alias("peak_dau"),
        cents_to_euros(F.sum("cents")).alias("revenue_eur"),
    )
    labelled = add_month_labels(monthly_metrics.fillna(0))
    return labelled.select(
        "month", "month_name", "mau", "peak_dau", "revenue_eur"
    ).orderBy("month")
