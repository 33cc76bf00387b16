"""Products that customers buy together: sets of any size, each shown once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Products of an order that are held against a set's orders in one join key; larger orders are dealt over several.
PART = 500


def _orders() -> list:
    """How many orders a group holds, and a 128-bit mark that only the same orders give."""
    return [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("order_id")).alias("a"),
            F.bit_xor(F.xxhash64(F.lit("b"), "order_id")).alias("b")]


def product_bundles(lines: DataFrame, least_orders: int = 3) -> DataFrame:
    """Every set of two or more products that at least ``least_orders`` orders hold.

    ``lines`` are order lines with ``is_net_sale``.  A set is left out if a larger
    one is held by exactly the same orders, so ten products that always sell
    together are one row, not a thousand.

    A set is found through its orders.  Products that the same orders hold act as
    one.  Each step takes the orders of the sets found last and counts what else is
    in them: what is in all of them belongs to the set, and what is in enough of
    them leads to a smaller group of orders, which is looked at once, however many
    ways lead there.  Products in fewer than ``least_orders`` orders go before
    anything is paired.
    """
    bought = materialize(lines.where(F.col("is_net_sale") & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                         .select("order_id", "product_id").distinct())
    total = bought.select("order_id").distinct().count()
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders")).where(F.col("product_orders") >= least_orders)
    often = bought.join(sold, "product_id")
    shared = often.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    often = materialize(often.join(shared, "order_id"))

    group = F.struct("n", "a", "b")
    alike = materialize(often.groupBy("product_id", "product_orders").agg(*_orders()).where(F.col("n") >= least_orders)
                        .select("product_id", "product_orders", group.alias("item")))
    parts = F.ceil(F.col("size") / PART).cast("int")
    baskets = materialize(often.join(alike.select("product_id", "item"), "product_id")
                          .select("order_id", "item", parts.alias("parts")).distinct()
                          .withColumn("part", F.pmod(F.hash("item"), "parts")))

    found = baskets.select(F.col("item").alias("group"), "order_id", "parts")
    seen = materialize(found.select("group").distinct())
    members = []
    while not found.isEmpty():
        asked = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        held = asked.join(baskets, ["order_id", "part"])
        counts = materialize(held.groupBy("group", "item").agg(*_orders()).where(F.col("n") >= least_orders))
        members.append(counts.where("n = group.n").select("group", "item"))
        smaller = (counts.where("n < group.n").groupBy(group.alias("next")).agg(F.min(F.struct("group", "item")).alias("from"))
                   .join(seen.withColumnRenamed("group", "next"), "next", "left_anti").select("next", "from.*"))
        found = materialize(held.join(smaller, ["group", "item"]).select(F.col("next").alias("group"), "order_id", "parts"))
        seen = materialize(seen.unionByName(found.select("group").distinct()))

    inside = members[0] if members else seen.select("group", F.col("group").alias("item"))
    for more in members[1:]:
        inside = inside.unionByName(more)
    products = F.array_sort(F.collect_list(F.struct("product_id", "product_orders")))
    sets = inside.join(alike, "item").groupBy("group").agg(products.alias("products")).where(F.size("products") > 1)
    expected = F.aggregate("products", F.lit(float(total)), lambda so_far, p: so_far * p["product_orders"] / F.lit(float(total)))
    return sets.select(F.array_join(F.col("products.product_id").cast("array<string>"), ",").alias("product_ids"),
                       F.size("products").cast("bigint").alias("product_count"), F.col("group.n").alias("orders_with_all"),
                       F.lit(total).cast("bigint").alias("total_orders"), expected.alias("expected_if_unrelated"))
