"""Customer details as they were when a checkout was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import full_name
from tidewater.operators.dimensions import user_versions
from tidewater.session import work_root


def sales_with_customer(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Every checkout with the customer version that was valid at ``tracsaction_date``.

    ``version_match`` is ``at_sale``, ``first_known`` for a sale before the customer's first version, which
    is then taken, or ``none`` without a sale date or customer.

    Versions and sales are sorted together by customer and time into range partitions. A sale takes
    the last version before it, from its own partition or else from the nearest earlier one that has any
    (one row per partition). So a customer with a third of all sales is spread over many tasks.
    """
    spark = transactions.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    details = F.struct(F.col("id").alias("owner"), "valid_from", full_name().alias("fullname"), "phone")
    versions = user_versions(users.select("id", "updated_at", "created_at", "first_name", "last_name", "phone")).select(
        F.col("id").alias("user_id"), F.col("valid_from").alias("at"), details.alias("version")
    )
    sales = transactions.select("user_id", F.col("tracsaction_date").alias("at"), "id", "total_amount", F.lit(True).alias("is_sale"))
    dated = F.col("at").isNotNull()
    order = ["user_id", "at", "is_sale"]
    line = (
        versions.where(dated).withColumn("is_sale", F.lit(False))
        .unionByName(sales.where(dated), allowMissingColumns=True)
        .repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    last = line.where("not is_sale").groupBy("_part").agg(F.max(F.struct("user_id", "at", "version"))["version"].alias("last"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spark.range(parts).select(F.col("id").cast("int").alias("_part")).join(last, "_part", "left")
        .select("_part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    )
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        line.withColumn("own", F.last("version", ignorenulls=True).over(so_far))
        .where("is_sale")
        .join(F.broadcast(carried), "_part")
        .withColumn("found", F.coalesce("own", "carried"))
        .withColumn("found", F.when(F.col("found.owner") == F.col("user_id"), F.col("found")))
        .select("user_id", "at", "id", "total_amount", "found")
    )
    first = versions.groupBy("user_id").agg(F.min(F.struct(F.col("at").isNull(), "at", "version"))["version"].alias("first"))
    none = sales.where(~dated).select("user_id", "at", "id", "total_amount", F.lit(None).cast(versions.schema["version"].dataType).alias("found"))
    version = F.coalesce("found", F.when(dated, F.col("first")))
    return found.unionByName(none).join(first, "user_id", "left").withColumn("version", version).select(
        "id",
        "user_id",
        F.col("at").alias("transaction_date"),
        "total_amount",
        F.when(F.col("found").isNotNull(), "at_sale").when(F.col("version").isNotNull(), "first_known").otherwise("none").alias("version_match"),
        "version.valid_from",
        "version.fullname",
        "version.phone",
    )
