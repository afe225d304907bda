"""Dense surrogate keys in a stated global order.

``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` leaves gaps that depend on the partitioning.
Instead the rows are range-partitioned on the order, sorted inside each
partition and materialised; each partition's row count then gives its
offset (a table with one row per partition, so broadcasting it is safe), and
a row's key is ``start + offset + position in partition + 1``. The result is
the same however the input was split and however many tasks run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import save


def with_dense_key(
    df: DataFrame,
    name: str,
    order: list[Column | str],
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... without gaps, in ``order``.

    ``order`` must be a total order (unique over the rows); ``start`` is the
    previous maximum key, as an int or a one-value column expression.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_key_part", F.spark_partition_id())
        .withColumn("_key_pos", F.monotonically_increasing_id())
    )
    ranged = save(ranged)
    sizes = ranged.groupBy("_key_part").agg(F.count("*").alias("_key_n"), F.min("_key_pos").alias("_key_first"))
    # One row per partition: an unpartitioned running sum over it is cheap.
    running = Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_key_off", F.coalesce(F.sum("_key_n").over(running), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = ranged.join(F.broadcast(offsets), "_key_part").withColumn(
        name,
        (start_col + F.col("_key_off") + (F.col("_key_pos") - F.col("_key_first")) + 1).cast("long"),
    )
    return keyed.drop("_key_part", "_key_pos", "_key_n", "_key_first", "_key_off")
