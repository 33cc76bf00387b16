"""Market basket analysis at category grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import dsum, pct, ratio_round, rnd


def basket_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Category pairs bought in the same order, with support, confidence and lift.

    Each order's distinct categories are collected (at most one per category,
    so bounded by the catalogue) and pairs are formed inside that set; nothing
    is self-joined across orders.
    """
    net = (items.where((F.col("is_net_sale") == F.lit(True)) & F.col("order_id").isNotNull())
           .select("order_id", "product_id"))
    cats = net.join(products.select("product_id", "category"), "product_id").select("order_id", "category").distinct()
    baskets = cats.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("_cats"))
    total = baskets.agg(F.count(F.lit(1)).alias("total_orders"))
    singles = cats.groupBy("category").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = (baskets.where(F.size("_cats") > 1)
             .select(F.explode(F.expr(
                 "flatten(transform(sequence(1, size(_cats) - 1), i -> "
                 "transform(slice(_cats, i + 1, size(_cats) - i), b -> named_struct('a', _cats[i - 1], 'b', b))))"
             )).alias("_p"))
             .groupBy(F.col("_p.a").alias("category_a"), F.col("_p.b").alias("category_b"))
             .agg(F.count(F.lit(1)).alias("orders_with_both")))
    a = singles.select(F.col("category").alias("category_a"), F.col("_orders").alias("orders_with_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("_orders").alias("orders_with_b"))
    joined = pairs.join(a, "category_a").join(b, "category_b").crossJoin(F.broadcast(total))
    both, na, nb, n = (F.col("orders_with_both"), F.col("orders_with_a"), F.col("orders_with_b"),
                       F.col("total_orders"))
    product = na.cast("decimal(18,0)") * nb.cast("decimal(18,0)")
    return joined.select(
        "category_a", "category_b",
        both.cast("bigint").alias("orders_with_both"),
        na.cast("bigint").alias("orders_with_a"),
        nb.cast("bigint").alias("orders_with_b"),
        n.cast("bigint").alias("total_orders"),
        pct(both, n, 3).alias("support_pct"),
        pct(both, na, 2).alias("confidence_a_to_b_pct"),
        ratio_round(product, n, 1).alias("expected_if_unrelated"),
        ratio_round(both.cast("decimal(18,0)") * n.cast("decimal(18,0)"), product, 2).alias("lift"),
    )


def basket_size_distribution(items: DataFrame) -> DataFrame:
    net = items.where(F.col("is_net_sale") == F.lit(True))
    orders = net.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"), dsum("net_revenue").alias("_value"))
    size = (F.when(F.col("_items") == 1, "1 item").when(F.col("_items") == 2, "2 items")
            .when(F.col("_items") == 3, "3 items").otherwise("4 or more items"))
    agg = orders.groupBy(size.alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_value").alias("_rev"))
    everyone = Window.partitionBy()
    return agg.select(
        "basket_size",
        F.col("orders").cast("bigint").alias("orders"),
        pct(F.col("orders"), F.sum("orders").over(everyone), 1).alias("pct_of_orders"),
        ratio_round(F.col("_rev"), F.col("orders"), 2).alias("avg_order_value"),
        rnd(F.col("_rev"), 0).alias("net_revenue"),
        pct(F.col("_rev"), F.sum("_rev").over(everyone), 1).alias("pct_of_revenue"),
    )


def top_basket_affinities(pairs: DataFrame, min_orders: int = 30, top: int = 25) -> DataFrame:
    strong = pairs.where(F.col("orders_with_both") >= min_orders)
    order = [F.col("lift").desc(), F.col("orders_with_both").desc(), "category_a", "category_b"]
    ranked = strong.orderBy(*order).limit(top)
    verdict = F.when(F.col("lift") >= 1.2, "Affinity").when(F.col("lift") <= 0.8, "Substitutes").otherwise("Chance")
    return ranked.select(
        "category_a", "category_b", "orders_with_both", "expected_if_unrelated", "support_pct",
        "confidence_a_to_b_pct", "lift", verdict.alias("verdict"),
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("pair_rank"),
    )
