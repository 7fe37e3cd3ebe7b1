"""Customer value: order revenue of the 30 days after a customer's first week, seen or predicted."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.performance import first_signups

FIRST_WEEK, LAST_DAY = 7, 36
#: Channels with an effect of their own in the model; rarer ones share one.
MOST_CHANNELS = 50


def held_out(user_id: str = "user_id") -> Column:
    """A fifth of all users, by a hash, whom the model never sees."""
    return F.pmod(F.xxhash64(F.col(user_id).cast("long")), F.lit(5)) == 0


def customer_weeks(customers: DataFrame, orders: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per customer: first-week and later revenue, and counts of what is dated up to day 6.

    ``later_usd`` is NULL while day 36 lies ahead of the latest order date. Events and orders are
    reduced to user-days before customers join them.
    """
    signups = first_signups(customers)
    latest = orders.agg(F.max("order_date").alias("latest"))

    def days(rows: DataFrame, date: str, *totals: Column) -> DataFrame:
        return rows.where(F.col("user_id").isNotNull() & F.col(date).isNotNull()).groupBy(
            "user_id", F.col(date).alias("date")).agg(*totals)

    seen = (days(orders, "order_date", F.sum("revenue_usd").alias("revenue_usd"), F.count(F.lit(1)).alias("orders"))
            .unionByName(days(impressions, "event_date", F.count(F.lit(1)).alias("impressions")), allowMissingColumns=True)
            .unionByName(days(clicks, "event_date", F.count(F.lit(1)).alias("clicks")), allowMissingColumns=True))
    day = F.datediff("date", "signup_date")
    week, early, later = day.between(0, FIRST_WEEK - 1), day < FIRST_WEEK, day.between(FIRST_WEEK, LAST_DAY)

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast("double")

    rows = signups.join(seen, "user_id", "left").groupBy("user_id", "signup_date", "channel").agg(
        total("revenue_usd", week).alias("first_week_usd"), total("revenue_usd", later).alias("_later"),
        total("orders", early).alias("early_orders"), total("impressions", early).alias("early_impressions"),
        total("clicks", early).alias("early_clicks"))
    known = F.date_add("signup_date", LAST_DAY) <= latest.scalar()
    return rows.withColumn("later_usd", F.when(known, F.col("_later"))).drop("_later")


def customer_value_forecast(customers: DataFrame, orders: DataFrame, impressions: DataFrame,
                            clicks: DataFrame) -> DataFrame:
    """Predicted revenue of days 7 to 36 for every customer.

    Most customers buy nothing, some a lot: a Tweedie regression with a log link fits such amounts
    and never predicts less than 0. It learns from customers whose 30 days are over, apart from the
    :func:`held_out` ones. Without such customers, or without any revenue, all predictions are 0.

    Customers who agree in all that the model sees are counted once and weighted. Their counts are
    kept while it is fitted, so its many passes never go back to the events.
    """
    rows = customer_weeks(customers, orders, impressions, clicks)
    result = ["user_id", "signup_date", "channel", "first_week_usd", "later_usd"]
    facts = ["first_week_usd", "early_orders", "early_impressions", "early_clicks"]

    def with_predictors(found: DataFrame, common: list[str]) -> DataFrame:
        group = F.when(F.col("channel").isin(common), F.concat(F.lit("="), "channel")).otherwise("other")
        return found.withColumns({f"log_{c}": F.log1p(c) for c in facts} | {
            "bought": (F.col("early_orders") > 0).cast("double"), "clicked": (F.col("early_clicks") > 0).cast("double"),
            "channel_group": group})

    def most_frequent(found: DataFrame, column: str) -> DataFrame:
        return found.groupBy(column).agg(F.sum("customers").alias("n")).orderBy(F.desc("n"), column)

    known = rows.where(F.col("later_usd").isNotNull() & ~held_out()).groupBy("channel", *facts, "later_usd").agg(
        F.count(F.lit(1)).cast("double").alias("customers")).coalesce(
        2 * rows.sparkSession.sparkContext.defaultParallelism).cache()
    try:
        if not (known.agg(F.sum("later_usd")).first()[0] or 0) > 0:
            return rows.select(*result, F.lit(0.0).alias("predicted_usd"))
        common = [r.channel for r in most_frequent(known.where("channel IS NOT NULL"), "channel").limit(MOST_CHANNELS).collect()]
        fitted = with_predictors(known, common)
        groups = [r.channel_group for r in most_frequent(fitted, "channel_group").collect()]
        model = Pipeline(stages=[
            StringIndexerModel.from_labels(groups, inputCol="channel_group", outputCol="channel_number", handleInvalid="keep"),
            OneHotEncoder(inputCol="channel_number", outputCol="channel_flags"),
            VectorAssembler(inputCols=["bought", "clicked", *[f"log_{c}" for c in facts], "channel_flags"], outputCol="predictors"),
            GeneralizedLinearRegression(family="tweedie", variancePower=1.5, linkPower=0.0, regParam=0.001, maxIter=50,
                                        featuresCol="predictors", labelCol="later_usd", predictionCol="predicted",
                                        weightCol="customers"),
        ]).fit(fitted)
    finally:
        known.unpersist()
    # The log link can overflow for amounts far outside the fitted ones.
    return model.transform(with_predictors(rows, common)).select(
        *result, F.least("predicted", F.lit(1e12)).alias("predicted_usd"))
