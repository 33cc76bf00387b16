"""How likely each buyer is to order again within a year."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

YEAR = dt.timedelta(days=365)
#: What the estimate rests on, all as logarithms: orders so far, and days since joining, the first and the last order.
HABITS = ["orders", "days_known", "days_buying", "days_quiet"]

log = logging.getLogger(__name__)


def buyers_at(orders: DataFrame, joined: DataFrame, day: dt.date) -> DataFrame:
    """Each user with an order by ``day``: HABITS as they stood then, and ``bought_again`` within the year after.

    ``orders`` has one row per order (``user_id``, ``ordered_on``), ``joined`` one
    per user (``user_id``, ``joined_on``).  A user whose record is younger than
    ``day``, or missing, counts as known since the first order.
    """
    at = F.lit(day)
    past = F.col("ordered_on") <= at
    bought = orders.where(F.col("ordered_on") <= F.lit(day + YEAR)).groupBy("user_id").agg(
        F.count_if(past).alias("n"), F.min("ordered_on").alias("first"), F.max(F.when(past, F.col("ordered_on"))).alias("last"),
        F.bool_or(~past).alias("bought_again")).where("n > 0")
    known = F.least("first", F.when(F.col("joined_on") <= at, F.col("joined_on")))
    return bought.join(joined, "user_id", "left").select(
        "user_id", "bought_again", F.log("n").alias("orders"),
        *[F.log1p(F.date_diff(at, since)).alias(name) for name, since in zip(HABITS[1:], (known, F.col("first"), F.col("last")), strict=True)])


def repurchase_probability(orders: DataFrame, joined: DataFrame, day: dt.date) -> DataFrame:
    """``buyers_at`` with ``repurchase_probability``, learned from what buyers did in the year up to ``day``.

    One imaginary buyer of each outcome joins those learned from, so that a young
    shop, or one where all or none came back, has an estimate too.  The model is
    applied by its coefficients: a fitted model carries its session along, which
    cannot be sent to tasks once the session has observed a write.
    """
    habits = VectorAssembler(inputCols=HABITS, outputCol="habits")
    past = buyers_at(orders, joined, day - YEAR).select(F.col("bought_again").cast("double").alias("label"), *HABITS)
    imaginary = orders.sparkSession.createDataFrame([(y, *[0.0] * len(HABITS)) for y in (0.0, 1.0)], past.schema)
    learned = materialize(past.unionByName(imaginary))
    model = LogisticRegression(featuresCol="habits", labelCol="label", regParam=1e-3).fit(habits.transform(learned))
    score = reduce(add, (F.col(habit) * float(weight) for habit, weight in zip(HABITS, model.coefficients, strict=True)), F.lit(model.intercept))
    return buyers_at(orders, joined, day).withColumn("repurchase_probability", 1 / (1 + F.exp(-score)))


def repurchase_forecast(lines: DataFrame, users: DataFrame, backtest: dt.date, forecast: dt.date) -> DataFrame:
    """The chance of each buyer to order again within a year after either day.

    ``lines`` are order lines with ``is_cancelled``; ``users`` is the raw table.
    For ``backtest``, ``bought_again`` tells what happened; for ``forecast`` it is
    NULL.  How well the backtest went is logged.
    """
    orders = materialize(lines.where(~F.col("is_cancelled") & F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
                         .groupBy("user_id", "order_id").agg(F.min("order_date").alias("ordered_on")))
    joined = users.groupBy(F.col("id").alias("user_id")).agg(F.min("created_at").cast("date").alias("joined_on"))

    def rows(day: dt.date, outcome) -> DataFrame:
        return repurchase_probability(orders, joined, day).select(
            F.lit(day).alias("as_of_date"), "user_id", "repurchase_probability", outcome.alias("bought_again"))

    tried = materialize(rows(backtest, F.col("bought_again")))
    log.info("repurchase backtest: %s", backtest_quality(tried).first())
    return tried.unionByName(rows(forecast, F.lit(None).cast("boolean")))


def backtest_quality(forecast: DataFrame) -> DataFrame:
    """How well the estimates of the rows with a known outcome did, for each ``as_of_date``.

    ``ranked_right`` is the share of pairs of a buyer who came back and one who did
    not in which the first had the higher probability; ties count half.  It is
    NULL if there are no such pairs.
    """
    scores = (forecast.where(F.col("bought_again").isNotNull()).groupBy("as_of_date", "repurchase_probability")
              .agg(F.count_if("bought_again").alias("again"), F.count_if(~F.col("bought_again")).alias("gone")))
    below = Window.partitionBy("as_of_date").orderBy("repurchase_probability").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("again") * (F.coalesce(F.sum("gone").over(below), F.lit(0)) + F.col("gone") / 2)
    again, buyers = F.sum("again"), F.sum(F.col("again") + F.col("gone"))
    return scores.withColumn("won", won).groupBy("as_of_date").agg(
        buyers.alias("buyers"), (again / buyers).alias("share_bought_again"),
        (F.sum(F.col("repurchase_probability") * (F.col("again") + F.col("gone"))) / buyers).alias("mean_probability"),
        F.try_divide(F.sum("won"), again * F.sum("gone")).alias("ranked_right"))
