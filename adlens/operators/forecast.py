"""Revenue forecasting with prediction intervals, as aggregates inside Spark.

Model: a linear trend in time with one level per weekday (regression with
weekday dummies and a shared slope; Hyndman and Athanasopoulos, *Forecasting:
Principles and Practice*, 3rd ed., ch. 7). Least squares for that model
reduces to per-weekday counts, means and centred sums of squares, so fitting
is two small aggregations and any number of series (one per channel, say)
fit in the same plan. Series with fewer than two observations on some
weekday fall back to a plain trend; with fewer than three observations the
forecast is the mean and the bounds are infinite.

Interval: ``yhat ± t * s * sqrt(1 + 1/n_w + (t - t_w)^2 / Sxx)`` with the
residual standard error ``s`` on ``n - k - 1`` degrees of freedom and a
Student-t quantile from the Cornish-Fisher expansion of the normal one.
"""

from __future__ import annotations

import datetime as _dt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 14
INTERVAL_WIDTH = 0.90


def _t_quantile(z: float, dof: Column) -> Column:
    """Student-t quantile for normal quantile ``z`` and ``dof`` degrees of freedom.

    Cornish-Fisher expansion to the third term; within 1e-3 of the exact
    quantile from 5 degrees of freedom up, and conservative below.
    """
    v = dof.cast("double")
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    return F.lit(z) + F.lit(g1) / v + F.lit(g2) / (v * v) + F.lit(g3) / (v * v * v)


# Days are counted from a fixed epoch, so no per-series origin needs joining back.
_EPOCH = "2000-01-01"


def forecast(series: DataFrame, time_col: str, value_col: str, end_date,
             keys: list[str] | None = None, interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """Forecast each series (one per distinct ``keys`` value, NULL a value) after its last date.

    Rows run from the day after the series' last observation through
    ``end_date`` (a date, string or Column) inclusive; none when that end is
    not after the last observation. NULL dates and values are ignored.

    Plan: one aggregation per (series, weekday), one per series that also
    collects the at most seven weekday summaries into a map, then one
    ``explode`` of the forecast dates. No join is needed.
    """
    keys = list(keys or [])
    z = NormalDist().inv_cdf(0.5 + interval_width / 2)
    end = end_date if isinstance(end_date, Column) else F.lit(str(end_date)).cast("date")
    epoch = F.lit(_EPOCH).cast("date")
    obs = (series.where(F.col(time_col).isNotNull() & F.col(value_col).isNotNull())
           .select(*keys, F.col(time_col).cast("date").alias("_d"),
                   F.col(value_col).cast("double").alias("_y")))
    obs = obs.select(*keys, "_d", "_y", F.datediff("_d", epoch).cast("double").alias("_t"),
                     F.dayofweek("_d").alias("_w"))

    per_day = (obs.groupBy(*keys, "_w")
               .agg(F.count(F.lit(1)).alias("n_w"), F.avg("_t").alias("t_w"), F.avg("_y").alias("y_w"),
                    F.regr_sxx("_y", "_t").alias("sxx_w"), F.regr_sxy("_y", "_t").alias("sxy_w"),
                    F.regr_syy("_y", "_t").alias("syy_w"),
                    F.min("_d").alias("first_w"), F.max("_d").alias("last_w")))
    n_w, t_w, y_w = F.col("n_w"), F.col("t_w"), F.col("y_w")
    fit = (per_day.groupBy(*keys)
           .agg(F.sum(n_w).alias("n"), F.count(F.lit(1)).alias("k"), F.min(n_w).alias("min_n_w"),
                (F.sum(n_w * t_w) / F.sum(n_w)).alias("t_all"),
                (F.sum(n_w * y_w) / F.sum(n_w)).alias("y_all"),
                F.sum(n_w * t_w * t_w).alias("stt"), F.sum(n_w * t_w * y_w).alias("sty"),
                F.sum(n_w * y_w * y_w).alias("syy_m"),
                F.sum("sxx_w").alias("sxx_wk"), F.sum("sxy_w").alias("sxy_wk"),
                F.sum("syy_w").alias("syy_wk"),
                F.max("last_w").alias("last_date"),
                F.map_from_entries(F.collect_list(F.struct("_w", F.struct("n_w", "t_w", "y_w"))))
                .alias("weekdays")))
    n, t_all, y_all = F.col("n"), F.col("t_all"), F.col("y_all")
    # Pooled within-weekday sums plus the between-weekday part give the plain-trend sums.
    sxx_all = F.col("sxx_wk") + F.col("stt") - n * t_all * t_all
    sxy_all = F.col("sxy_wk") + F.col("sty") - n * t_all * y_all
    syy_all = F.col("syy_wk") + F.col("syy_m") - n * y_all * y_all
    weekly = (F.col("k") == 7) & (F.col("min_n_w") >= 2)
    sxx = F.when(weekly, F.col("sxx_wk")).otherwise(sxx_all)
    sxy = F.when(weekly, F.col("sxy_wk")).otherwise(sxy_all)
    syy = F.when(weekly, F.col("syy_wk")).otherwise(syy_all)
    dof = n - F.when(weekly, F.lit(7)).otherwise(F.lit(1)) - 1
    fit = fit.select(
        *keys, "n", "t_all", "y_all", "last_date", "weekdays", weekly.alias("weekly"),
        sxx.alias("sxx"),
        F.when(sxx > 0, sxy / sxx).otherwise(F.lit(0.0)).alias("slope"),
        dof.alias("dof"),
        F.when(dof > 0, F.greatest(F.lit(0.0), syy - F.when(sxx > 0, sxy * sxy / sxx)
                                   .otherwise(F.lit(0.0))) / dof).alias("s2"))

    horizon = (fit.where(end > F.col("last_date"))
               .select("*", F.explode(F.sequence(F.date_add("last_date", 1), end)).alias("date")))
    day = F.col("weekdays")[F.dayofweek("date")]
    t = F.datediff("date", epoch).cast("double")
    is_weekly = F.col("weekly")
    n_g = F.when(is_weekly, day["n_w"]).otherwise(n)
    t_g = F.when(is_weekly, day["t_w"]).otherwise(t_all)
    y_g = F.when(is_weekly, day["y_w"]).otherwise(y_all)
    slope = F.when(n >= 3, F.col("slope")).otherwise(F.lit(0.0))
    yhat = y_g + slope * (t - t_g)
    se = F.sqrt(F.col("s2") * (F.lit(1.0) + F.lit(1.0) / n_g
                               + F.when(F.col("sxx") > 0, (t - t_g) ** 2 / F.col("sxx"))
                               .otherwise(F.lit(0.0))))
    # one or two points say nothing about the spread, so any value lies within their bounds
    half = (F.when((n >= 3) & F.col("s2").isNotNull(), _t_quantile(z, F.col("dof")) * se)
            .otherwise(F.lit(float("inf"))))
    name = value_col
    return horizon.select(*keys, "date",
                          yhat.alias(f"{name}_forecast"),
                          (yhat - half).alias(f"{name}_lower"),
                          (yhat + half).alias(f"{name}_upper"))


def revenue_forecast(totals: DataFrame, as_of: _dt.date | str | None = None,
                     horizon_days: int = HORIZON_DAYS,
                     interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """Daily revenue forecast through ``as_of`` (default today) plus ``horizon_days``."""
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (forecast(totals, "date", "revenue_usd", F.date_add(ref, horizon_days),
                     interval_width=interval_width)
            .orderBy("date"))


def channel_revenue_forecast(channel_daily: DataFrame, as_of: _dt.date | str | None = None,
                             horizon_days: int = HORIZON_DAYS,
                             interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """The revenue forecast made separately for each channel's series."""
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return forecast(channel_daily, "date", "revenue_usd", F.date_add(ref, horizon_days),
                    keys=["channel"], interval_width=interval_width)


def backtest(series: DataFrame, keys: list[str] | None = None, holdout_days: int = HORIZON_DAYS,
             interval_width: float = INTERVAL_WIDTH, value_col: str = "revenue_usd") -> DataFrame:
    """Hold out each series' last ``holdout_days`` observed days, forecast them from the rest.

    One row per held-out day with the actual and forecast value, the
    interval, absolute and percentage error and whether the interval covered
    the actual; ``mae``, ``mape`` and ``coverage`` summarise each series'
    window. Series hold one row per day, so the per-series windows are small.
    """
    keys = list(keys or [])
    obs = series.where(F.col("date").isNotNull() & F.col(value_col).isNotNull()).select(
        *keys, "date", value_col)
    per_series = Window.partitionBy(*keys)
    ranked = obs.withColumn("_rank", F.row_number().over(per_series.orderBy(F.col("date").desc())))
    train = ranked.where(F.col("_rank") > holdout_days)
    test = ranked.where(F.col("_rank") <= holdout_days)
    end = test.agg(F.max("date")).first()[0] or _dt.date(1970, 1, 1)
    fc = forecast(train, "date", value_col, end, keys=keys, interval_width=interval_width)
    fc = fc.select(*[F.col(k).alias(f"_fc_{k}") for k in keys + ["date"]],
                   *[c for c in fc.columns if c not in keys + ["date"]])
    cond = None
    for k in keys + ["date"]:
        c = F.col(k).eqNullSafe(F.col(f"_fc_{k}"))
        cond = c if cond is None else cond & c
    actual, predicted = F.col(value_col), F.col(f"{value_col}_forecast")
    scored = test.join(fc, cond, "left").select(
        *keys, "date", value_col, f"{value_col}_forecast", f"{value_col}_lower",
        f"{value_col}_upper",
        F.abs(actual - predicted).alias("abs_error"),
        F.when(actual != 0, F.abs(actual - predicted) / F.abs(actual)).alias("pct_error"),
        ((actual >= F.col(f"{value_col}_lower")) & (actual <= F.col(f"{value_col}_upper")))
        .alias("covered"))
    return (scored.withColumn("mae", F.avg("abs_error").over(per_series))
            .withColumn("mape", F.avg("pct_error").over(per_series))
            .withColumn("coverage", F.avg(F.col("covered").cast("double")).over(per_series))
            .orderBy(*keys, "date"))


def forecast_backtest(totals: DataFrame, holdout_days: int = HORIZON_DAYS,
                      interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """Backtest of the total daily revenue forecast over the last ``holdout_days`` days."""
    return backtest(totals, None, holdout_days, interval_width)


def channel_forecast_backtest(channel_daily: DataFrame, holdout_days: int = HORIZON_DAYS,
                              interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """The same backtest for each channel's revenue series (NULL channel its own series)."""
    return backtest(channel_daily, ["channel"], holdout_days, interval_width)
