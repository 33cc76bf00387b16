"""Active customers of any period, from small weekly summaries.

Weekly counts of customers cannot be added up, as many buy in several weeks.  So
each week's customers are stored as a sketch of fixed size, and sketches merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.dates import quarter_start, week_start
from tillroll.sources.builds import exists

#: 2 to this power is the number of a sketch's registers, a byte each: errors are 0.4 % on average.
REGISTERS = 16
SUMMARY_SCHEMA = "customers binary, week_start date"


def weekly_summaries(items: DataFrame, cfg: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """A sketch of the customers with a net sale for each complete week of the item fact: ``week_start``, ``customers``."""
    week = week_start(F.col("order_date"))
    return (items.where((F.col("is_net_sale") == F.lit(True)) & F.col("user_id").isNotNull()
                        & (F.date_add(week, 6) <= F.lit(cfg.as_of_date)))
            .groupBy(week.alias("week_start")).agg(F.hll_sketch_agg("user_id", F.lit(REGISTERS)).alias("customers")))


def store_new_weeks(summaries: DataFrame, path: str) -> DataFrame:
    """Add the weeks that the table at ``path`` does not hold yet, each in a folder of its own, and return the table.

    Weeks already stored are neither computed again nor touched.
    """
    spark = summaries.sparkSession
    if exists(spark, path):
        stored = stored_weeks(spark, path).agg(F.max("week_start")).first()[0]
        if stored:
            summaries = summaries.where(F.col("week_start") > F.lit(stored))
    summaries.write.mode("append").partitionBy("week_start").parquet(path)
    return stored_weeks(spark, path)


def stored_weeks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def active_customers(weeks: DataFrame) -> DataFrame:
    """Active customers per week, quarter, year and 52 weeks, counted from stored weekly summaries alone.

    A week belongs to the quarter and year of its Monday.  There is one period of
    52 weeks for each week, which it ends with; it starts 51 weeks earlier.
    """
    week = F.col("week_start")
    periods = {"week": week, "quarter": quarter_start(week), "year": F.trunc(week, "year")}
    fixed = [F.struct(F.lit(name).alias("period_type"), start.alias("period_start")) for name, start in periods.items()]
    # This week is part of the periods that start with it or with one of the 51 weeks before it.
    moving = F.transform(F.sequence(F.lit(0), F.lit(51)), lambda back: F.struct(F.lit("52 weeks").alias("period_type"),
                                                                               F.date_sub(week, 7 * back).alias("period_start")))
    counted = (weeks.select("week_start", "customers", F.inline(F.concat(F.array(*fixed), moving)))
               .groupBy("period_type", "period_start")
               .agg(F.count(F.lit(1)).alias("weeks"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
                    F.max("week_start").alias("_last")))
    whole = (F.col("period_type") != "52 weeks") | (F.col("_last") == F.date_add("period_start", 7 * 51))
    return counted.where(whole).drop("_last")
