"""Seeded ordering and running offsets for strata of any size. All results are deterministic functions of the rows, so
a task retried after executor loss produces the same output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftrightunsigned, xxhash64

# More slices reduce skew across sort tasks, but add to the subtotals that each stratum processes in a single task.
SLICES_PER_TASK = 3


def uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the values of ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def range_bucket(df: DataFrame, fraction: Column) -> Column:
    """Map a uniformly distributed ``fraction`` to ordered range buckets, a few per shuffle partition."""
    return floor(
        fraction
        * SLICES_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def with_running_offsets(
    df: DataFrame, bucket: Column, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over preceding rows in the same ``stratum``, and the stratum's ``total``.

    Rows are ordered by ``bucket`` and then ``order_by``. Each bucket is summed independently and only the subtotals are
    combined, so no task has to process a whole stratum. ``df`` is read twice, and ``stratum`` must not be null.
    """
    bucketed = df.withColumn("slice", bucket)
    keys = ["stratum", "slice"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    stratum_window = Window.partitionBy("stratum")
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(amount).alias("amount"))
        .select(
            *keys,
            (
                F.sum("amount").over(
                    stratum_window.orderBy("slice").rowsBetween(*frame)
                )
                - col("amount")
            ).alias("before"),
            F.sum("amount").over(stratum_window).alias("total"),
        )
    )
    local_offset = (
        F.sum(amount).over(
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*frame)
        )
        - amount
    )
    joined = bucketed.withColumn("offset", local_offset).join(bucket_offsets, keys)
    return joined.withColumn("offset", col("before") + col("offset")).drop(
        "slice", "before"
    )
