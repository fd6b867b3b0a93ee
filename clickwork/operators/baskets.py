"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize


def order_products(export: DataFrame) -> DataFrame:
    """(order, item_id): the different products of every order.

    Purchases of one transaction are one order; a purchase without a transaction id is an
    order of its own.
    """
    transaction = F.col("ecommerce.transaction_id")
    own = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    order = F.when(transaction != "(not set)", F.concat(F.lit("id "), transaction)).otherwise(own)
    # numbered first: beside explode, every item would get a number of its own
    orders = export.where(F.col("event_name") == "purchase").select(order.alias("order"), F.col("items.item_id").alias("ids"))
    rows = orders.select("order", F.explode("ids").alias("item_id"))
    # row numbers may differ when a task runs again, so they are written before anything joins on them
    return materialize(rows.where("item_id IS NOT NULL"), "ordered_items").distinct()


def bought_together(products: DataFrame) -> DataFrame:
    """For each pair of products of one order: orders with both, confidence and lift.

    ``products`` has one row per (order, item_id). Each pair is counted once and then listed
    in both directions. Lift is how many times more often the two meet than by chance.
    """
    products = materialize(products, "order_products")
    orders = products.agg(F.count_distinct("order")).first()[0]
    counts = products.groupBy("item_id").agg(F.count("*").alias("item_orders"))
    other = products.withColumnRenamed("item_id", "other_item_id")
    pairs = products.join(other, "order").where(F.col("item_id") < F.col("other_item_id")) \
        .groupBy("item_id", "other_item_id").agg(F.count("*").alias("orders_together"))
    pairs = materialize(pairs, "product_pairs")
    both = pairs.union(pairs.select("other_item_id", "item_id", "orders_together"))
    of_other = counts.select(F.col("item_id").alias("other_item_id"), F.col("item_orders").alias("other_orders"))
    together = F.col("orders_together")
    return both.join(counts, "item_id").join(of_other, "other_item_id").select(
        "item_id", "other_item_id", "orders_together", "item_orders", (together / F.col("item_orders")).alias("confidence"),
        (together * F.lit(float(orders)) / (F.col("item_orders").cast("double") * F.col("other_orders"))).alias("lift"))
