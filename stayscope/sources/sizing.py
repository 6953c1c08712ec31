"""Size partitions by row count rather than by bytes.

Spark partitions file scans by bytes, but a calendar row takes about one byte in Parquet and a hundred in
a sort or hash table. By default, each core would process its entire share of a calendar in a single task.
"""

import math
from threading import Lock

from pyspark.sql import DataFrame

from stayscope.session import apply_runtime_defaults

ROWS_PER_TASK = 2_000_000
# Tables up to this size are too small to justify a row count job.
_UNCOUNTED_BYTES = 4 << 20

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_INITIAL_SHUFFLE_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_partition_conf_lock = Lock()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's scan and shuffle partition counts to target ``ROWS_PER_TASK``, and return ``df`` unchanged.

    The row count comes from the Parquet footers. The settings are only ever increased, and Spark
    still coalesces partitions for small files and small shuffles. It cannot split a row group.
    """
    spark = df.sparkSession
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _UNCOUNTED_BYTES
    ):
        return df
    apply_runtime_defaults(spark)
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    with _partition_conf_lock:
        for key, default in (
            (_MIN_SCAN_PARTITIONS_KEY, parallelism),
            (
                _INITIAL_SHUFFLE_PARTITIONS_KEY,
                spark.conf.get("spark.sql.shuffle.partitions"),
            ),
        ):
            if num_partitions > int(spark.conf.get(key, None) or default):
                spark.conf.set(key, num_partitions)
    return df
