"""What is bought together: the products that belong in the same basket."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.reports import report_lines
from starload.session import shared_root

PARTNERS = 10
#: Different lines that one task pairs up; more lines take more tasks, not larger ones.
LINES_PER_TASK = 150_000
#: A product's partners are dealt over this many parts, so that a best-seller fills no task.
PARTS = 64


def bought_together(lines: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each product of ``lines`` (order_id, product_id), the ``partners`` most bound to it.

    Two products score the orders with both, divided by the orders with at least
    one of them; ties go to the lower partner_id.  Repeated lines count once.  The
    lines are written to be counted, and the different ones to be paired.  Lines
    bring their product's number of orders into the pairs, so pairs are moved only to
    be counted and to be ranked.  The number of tasks follows the number of lines.
    """
    spark = lines.sparkSession
    shared_root(spark)
    sold = lines.select("order_id", "product_id").checkpoint()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(sold.count() / LINES_PER_TASK))
    baskets = sold.repartition(tasks, "order_id", "product_id").distinct().checkpoint()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    own = baskets.join(orders.hint("shuffle_hash"), "product_id").repartition(tasks, "order_id")
    other = own.select("order_id", F.col("product_id").alias("partner_id"), F.col("orders").alias("partner_orders"))
    pairs = own.join(other.hint("merge"), "order_id").where("product_id <> partner_id").drop("order_id")

    part = F.pmod(F.xxhash64("partner_id"), F.lit(PARTS)).cast("int")
    dealt = pairs.withColumn("_part", part).repartition(tasks, "product_id", "_part")
    counted = dealt.groupBy("product_id", "_part", "partner_id", "orders", "partner_orders").agg(F.count(F.lit(1)).alias("orders_together"))
    either = F.col("orders") + F.col("partner_orders") - F.col("orders_together")
    scored = counted.select("product_id", "_part", "partner_id", "orders_together", (F.col("orders_together") / either).alias("score"))

    def best(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "partner_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)

    ranked = best(best(scored, "product_id", "_part").drop("rank").repartition(tasks, "product_id"), "product_id")
    return ranked.select("product_id", "rank", "partner_id", "orders_together", "score")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products that most belong in a basket with each product, for recommendations and shelves."""
    return bought_together(report_lines(spark, source_dir))
