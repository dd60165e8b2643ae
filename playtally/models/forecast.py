"""Forecasting daily active users (DAU) per country."""

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide, zeroifnull

from playtally.functions.columns import record, explode_records, normalize_country_code
from playtally.game import LAUNCH_DATE, SEASON_DAYS
from playtally.operators.facts import player_days
from playtally.sources.schema import PLAYERS, SESSIONS
from playtally.sources.scratch import materialize
from playtally.sources.tables import load

# Hyperparameters evaluated by backtesting: the recency weighting exponent, the decay time in days of the
# season-launch spike, and the L2 penalty on the day-of-week effects.
_PARAM_GRID = list(product((1, 2, 4), (2, 4, 8), (0.001, 0.1, 1)))
_MIN_HISTORY_DAYS = 7


def dau_by_country(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Compute `dau` per `country_code` and `day`, counting only known players. Days without activity have no row."""
    active_days = player_days(sessions).join(players, "player_id")
    return active_days.groupBy(
        normalize_country_code("country_code").alias("country_code"), "day"
    ).agg(count("*").alias("dau"))


def forecast(daily: DataFrame, first_day: date, days: int) -> DataFrame:
    """Compute `forecast_dau` for `days` days starting at `first_day`, for every country with earlier activity.

    Most countries have too little data to model individually, so this is a top-down forecast: total DAU is forecast
    from the daily totals and allocated by country share. The full history is used, with recent days weighted higher.
    """
    history = daily.filter(col("day") < first_day)
    dau_by_day = dict(history.groupBy("day").sum("dau").collect())
    start = min(dau_by_day, default=first_day - timedelta(days=1))
    total_dau = np.array(
        [
            dau_by_day.get(start + timedelta(days=offset), 0)
            for offset in range((first_day - start).days)
        ],
        float,
    )

    weighted_total = float(total_dau @ np.arange(1, len(total_dau) + 1) ** 2)
    share = try_divide(
        F.sum(col("dau") * (datediff("day", lit(start)) + 1) ** 2), lit(weighted_total)
    )
    forecast_records = (
        record(
            day=first_day + timedelta(days=step),
            forecast_dau=col("share") * predicted_total,
        )
        for step, predicted_total in enumerate(
            forecast_audience(total_dau, start, days).tolist()
        )
    )
    return (
        history.groupBy("country_code")
        .agg(share.alias("share"))
        .select("country_code", explode_records(forecast_records))
    )


def forecast_audience(series: np.ndarray, start: date, days: int) -> np.ndarray:
    """Forecast a daily series beginning on `start`, taking the median over the best hyperparameters in backtests."""
    cutoffs = range(len(series) - days, _MIN_HISTORY_DAYS, -days)

    def backtest_error(params: tuple) -> float:
        log_preds = (
            np.log1p(_extrapolate(series[:cutoff], start, days, *params))
            for cutoff in cutoffs
        )
        return sum(
            np.abs(log_pred - np.log1p(series[cutoff : cutoff + days])).sum() * cutoff
            for log_pred, cutoff in zip(log_preds, cutoffs)
        )

    best_params = (
        sorted(_PARAM_GRID, key=backtest_error)[: len(_PARAM_GRID) // 3]
        if cutoffs
        else _PARAM_GRID
    )
    return np.median(
        [_extrapolate(series, start, days, *params) for params in best_params], axis=0
    )


def _extrapolate(
    series: np.ndarray,
    start: date,
    days: int,
    recency_exponent: float,
    decay_days: float,
    weekday_penalty: float,
) -> np.ndarray:
    """Forecast with a weighted ridge regression of log DAU on log game age, season-launch spike and day of week."""
    day_index = np.arange(len(series) + days)
    season, day_in_season = np.divmod(
        day_index + (start - LAUNCH_DATE).days, SEASON_DAYS
    )
    season_spike = (season > 0) * np.exp(-day_in_season / decay_days)
    features = np.column_stack(
        (
            np.ones(len(day_index)),
            np.log1p(day_index),
            season_spike,
            np.eye(7)[day_index % 7],
        )
    )
    x_train = features[:-days]
    x_future = features[-days:]
    weighted_xt = (
        x_train.T * ((day_index[:-days] + 1) / len(series)) ** recency_exponent
    )
    penalty = np.diag([0, 0.001, 0.001, *[weekday_penalty] * 7])
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + penalty, weighted_xt @ np.log1p(series)
    )
    return np.maximum(np.expm1(x_future @ coefficients), 0)


def forecast_dau(spark: SparkSession, data_dir: str, *, days: int = 14) -> DataFrame:
    """Forecast each country's DAU for the last `days` days from earlier data, and return it alongside the actuals."""
    daily = materialize(dau_by_country(*load(spark, data_dir, SESSIONS, PLAYERS)))
    last_day = daily.agg(F.max("day")).first()[0] or LAUNCH_DATE
    return (
        forecast(daily, last_day - timedelta(days=days - 1), days)
        .join(daily, ["country_code", "day"], "left")
        .select(
            "country_code", "day", zeroifnull("dau").alias("actual_dau"), "forecast_dau"
        )
    )
