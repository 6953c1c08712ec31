"""Plain Parquet tables with explicit schemas, supporting overwrite and append loads.

Any Parquet reader can use these tables. Concurrent writers are not supported, and a read
during a load may see partial results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stayscope.operators.keys import new_keys_only
from stayscope.sources.scratch import scratch_scope
from stayscope.sources.sizing import ensure_min_partitions
from stayscope.sources.storage import Location

# Up to this many cores, each task can write a file per partition without creating too many small files.
_MAX_DIRECT_WRITERS = 64


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to Spark types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


@dataclass(frozen=True)
class Table:
    """A Parquet table. ``columns`` maps names to Spark types, and ``partition`` is the partition column.

    On a large cluster, rows are rebalanced by the partition column before writing to produce
    evenly sized files: small partitions are coalesced and large ones are split.
    If ``order`` is set, each file is sorted by that column so that filters on it benefit from data skipping.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition: str | None = None
    order: str | None = None

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them, preventing schema drift between batches."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame with the declared schema if it does not exist."""
        return (
            self._read(self.path)
            if Location(self.spark, self.path).exists()
            else self.no_rows()
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(
        self, rows: DataFrame, partitions: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus any listed in ``partitions``.

        Listed partitions with no incoming rows are truncated. All other partitions are unchanged.
        """
        if partitions is not None:
            # Dynamic overwrite skips partitions with no rows. A single null in CSV is a row but yields a zero-byte file.
            placeholders = partitions.select(
                self.partition, F.lit(None).cast("string").alias("nothing")
            )
            _dynamic_overwrite(placeholders.write.partitionBy(self.partition)).csv(
                self.path
            )
        _dynamic_overwrite(self._writer(rows)).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append all rows, creating the table if it does not exist."""
        self._writer(rows).mode("append").parquet(self.path)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. Existing rows are never updated.

        Duplicates of a new key are all inserted, as is every row with a null in its key.
        """
        with scratch_scope(self.spark):
            self.append(new_keys_only(self.conform(rows), self.read(), keys))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = self.conform(rows)
        if not self.partition:
            return rows.write
        if self.spark.sparkContext.defaultParallelism > _MAX_DIRECT_WRITERS:
            rows = rows.hint("rebalance", self.partition)
        if self.order:
            rows = rows.sortWithinPartitions(self.partition, self.order)
        return rows.write.partitionBy(self.partition)

    def _read(self, path: str) -> DataFrame:
        return ensure_min_partitions(
            self.spark.read.schema(to_ddl_schema(self.columns)).parquet(path)
        ).select(*self.columns)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return self.conform(
            self.spark.range(0).selectExpr(
                *(f"NULL AS {name}" for name in self.columns)
            )
        )
