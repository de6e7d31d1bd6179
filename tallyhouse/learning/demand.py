"""Forecast daily task counts as a per-solver linear trend multiplied by a shared weekday seasonality factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.session import materialize


def forecast_demand(
    tasks: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return actual, forecast and baseline task counts per solver for ``horizon_days`` days from ``start_date``.

    Trains only on tasks before ``start_date`` and omits solvers that have none. The baseline is the
    solver's daily mean over the training period.
    """
    # ``day`` is the offset from the first forecast date, so training days are negative.
    daily_counts = materialize(
        tasks.groupBy(
            "solver_type",
            F.datediff(utc_date("created_at"), F.lit(start_date)).alias("day"),
        )
        .agg(F.expr("count(*) AS tasks"))
        .filter(f"day < {horizon_days}")
    )
    train_df = daily_counts.filter("day < 0")
    min_day = train_df.selectExpr("coalesce(min(day), 0)").first()[0]
    series = materialize(
        train_df.select("solver_type")
        .distinct()
        .selectExpr(
            "solver_type", f"explode(sequence({min_day}, {horizon_days - 1})) AS day"
        )
        .join(daily_counts, ["solver_type", "day"], "left")
        .selectExpr(
            "solver_type",
            "day",
            "pmod(day, 7) AS weekday",
            "zeroifnull(tasks) AS tasks",
        )
    )
    # Weekdays missing from the training data get a neutral factor of 1.
    with_factors = series.join(
        F.broadcast(_compute_weekday_factors(series)), "weekday", "left"
    ).fillna({"factor": 1.0})
    return (
        with_factors.filter("day >= 0")
        .join(_fit_trends(with_factors), "solver_type")
        .select(
            "solver_type",
            F.date_add(F.lit(start_date), "day").alias("full_date"),
            F.expr("tasks AS actual_tasks"),
            F.expr(
                "factor * greatest(level + slope * (day - mid_day), 0) AS forecast_tasks"
            ),
            "baseline_tasks",
        )
    )


def _compute_weekday_factors(series: DataFrame) -> DataFrame:
    train_df = series.filter("day < 0")
    weekday_means = train_df.groupBy("weekday").agg(F.expr("avg(tasks) AS tasks"))
    return weekday_means.select(
        "weekday",
        F.try_divide("tasks", train_df.selectExpr("avg(tasks)").scalar()).alias(
            "factor"
        ),
    )


def _fit_trends(with_factors: DataFrame) -> DataFrame:
    """Fit a least-squares line to tasks / factor per solver, weighted by factor so low-volume weekdays count less."""
    return (
        with_factors.filter("day < 0")
        .groupBy("solver_type")
        .agg(
            F.expr("sum(tasks) / sum(factor) AS level"),
            F.expr("sum(factor * day) / sum(factor) AS mid_day"),
            F.expr("sum(factor * day * day) / sum(factor) AS day_squared"),
            F.expr("sum(tasks * day) / sum(factor) AS level_by_day"),
            F.expr("avg(tasks) AS baseline_tasks"),
        )
        .selectExpr("*", "day_squared - mid_day * mid_day AS day_variance")
        .selectExpr(
            "*",
            "if(day_variance > 1, (level_by_day - level * mid_day) / day_variance, 0) AS slope",
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of its baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_tasks - actual_tasks)) AS model",
        "sum(abs(baseline_tasks - actual_tasks)) AS baseline",
        "count(*) AS held_out_rows",
    )
