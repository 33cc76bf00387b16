"""Quarters in which returns, cancellations or delivery times left their usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_AS_OF, AsOf
from tillroll.functions.dates import quarter_start


def quarterly_exceptions(items: DataFrame, products: DataFrame, customers: DataFrame, dcs: DataFrame,
                         cfg: AsOf = DEFAULT_AS_OF, limit: float = 3.0) -> DataFrame:
    """Return rate, cancellation rate and delivery hours per quarter against the four quarters before.

    ``items`` is the item fact; the other tables give a line's category, region
    and centre.  A value is an exception if it is further from the mean of the
    four preceding calendar quarters than ``limit`` standard errors, taking the
    spread of all the company's lines in those quarters.

    Lines are reduced to counts, sums and sums of squares for each quarter,
    category, region and centre in one pass.  These add up, so every cut and
    every moving baseline comes from the small result.
    """
    quarter = quarter_start(F.col("order_date"))
    complete = F.add_months(quarter, 3) <= F.date_add(F.lit(cfg.last_complete_month_end), 1)
    live, hours = F.col("is_cancelled") == F.lit(False), F.col("hours_ship_to_delivery")

    def moments(name: str, scale: int, number, total, squares):
        return F.struct(F.lit(name).alias("measure"), F.lit(scale).alias("scale"), number.cast("decimal(38,0)").alias("number"),
                        total.cast("decimal(38,0)").alias("total"), squares.cast("decimal(38,0)").alias("squares"))

    returned, cancelled = F.count_if(live & F.col("is_returned")), F.count_if("is_cancelled")
    small = (items.where(complete)
             .join(products.select("product_id", "category"), "product_id", "left")
             .join(customers.select("user_id", "region"), "user_id", "left")
             .join(dcs.select("distribution_center_id", "distribution_center_name"), "distribution_center_id", "left")
             .groupBy(quarter.alias("quarter_start"), "category", "region", "distribution_center_name")
             .agg(F.array(moments("return rate", 100, F.count_if(live), returned, returned),
                          moments("cancellation rate", 100, F.count(F.lit(1)), cancelled, cancelled),
                          moments("delivery hours", 1, F.count(hours), F.coalesce(F.sum(hours), F.lit(0)),
                                  F.coalesce(F.sum(hours * hours), F.lit(0)))).alias("measures")))
    cuts = {"company": F.lit("all"), "category": F.col("category"), "region": F.col("region"),
            "distribution center": F.col("distribution_center_name")}
    cut = F.inline(F.array(*[F.struct(F.lit(name).alias("cut"), value.alias("value")) for name, value in cuts.items()]))
    totals = (small.select("quarter_start", "measures", cut).where(F.col("value").isNotNull())
              .select("quarter_start", "cut", "value", F.inline("measures"))
              .groupBy("quarter_start", "cut", "value", "measure", "scale")
              .agg(*[F.sum(column).cast("decimal(38,0)").alias(column) for column in ("number", "total", "squares")])
              .where("number > 0"))

    number = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    before = Window.partitionBy("cut", "value", "measure").orderBy(number).rangeBetween(-4, -1)
    moving = totals.select("*", *[F.coalesce(F.sum(column).over(before), F.lit(0)).cast("double").alias(f"_{column}")
                                  for column in ("number", "total", "squares")])
    spread = F.sqrt(F.col("_number") * F.col("_squares") - F.col("_total") * F.col("_total")) * F.col("scale") / F.col("_number")
    company = (moving.where((F.col("cut") == "company") & (F.col("_number") > 0))
               .select("quarter_start", "measure", spread.alias("_spread")))
    items_now, items_before = F.col("number").cast("double"), F.col("_number")
    compared = (moving.join(F.broadcast(company), ["quarter_start", "measure"], "left")
                .withColumn("current_value", F.col("scale") * F.col("total").cast("double") / items_now)
                .withColumn("baseline", F.try_divide(F.col("scale") * F.col("_total"), items_before))
                .withColumn("control_limit", F.when(items_before > 0, limit * F.col("_spread") * F.sqrt(1 / items_now + F.try_divide(F.lit(1.0), items_before)))))
    return compared.select(
        "quarter_start", "cut", "value", "measure", F.col("number").cast("bigint").alias("items"), "current_value",
        items_before.cast("bigint").alias("baseline_items"), "baseline", "control_limit",
        (F.abs(F.col("current_value") - F.col("baseline")) > F.col("control_limit")).alias("is_exception"))
