"""Compare hash bucket members in bounded-size groups, without materializing a row per pair.

A bucket that is too large for one task is partitioned into tiles, and each pair of tiles forms a
group. Passive members need not be compared with each other, so the cost of a bucket with a billion
passive duplicates and a few active rows is linear in its row count.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.operators.lookups import lookup_table

GROUP_KEY = ("bucket", "left_tile", "right_tile")
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TileGroup:
    """The rows from one or two tiles of a bucket, in columnar form."""

    bucket: int
    left_tile: int
    right_tile: int
    columns: dict[str, tuple]

    def comparisons(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row index, candidate indices) to compare. Each pair appears once across a bucket's groups."""
        if self.left_tile != self.right_tile:
            is_left = np.array(self.columns["tile"]) == self.left_tile
            right_rows = np.flatnonzero(~is_left)
            return ((row, right_rows) for row in np.flatnonzero(is_left))
        passive = self.columns["passive"]
        order = np.argsort(passive, kind="stable")
        return (
            (order[i], order[i + 1 :])
            for i in range(min(passive.count(False), len(order) - 1))
        )


def assign_tile_groups(members: DataFrame) -> DataFrame:
    """Assign each member a ``tile`` and replicate its row for every group it belongs to.

    ``members`` must be materialized and have a numeric ``bucket``, ``node``, ``passive`` and ``load``
    (the fraction of a tile's capacity that the member uses).
    """
    load, passive = F.col("load"), F.col("passive")
    tile_counts = [
        F.ceil(F.sum(F.when(condition, load).otherwise(0)))
        for condition in (~passive, passive)
    ]
    bucket_sizes = members.groupBy("bucket").agg(
        F.sum(load).alias("total"), F.array(*tile_counts).alias("tiles")
    )
    oversized_buckets = lookup_table(bucket_sizes.where("total > 1").drop("total"))

    active_tiles = F.col("tiles")[0]
    passive_tiles = F.col("tiles")[1]
    node_hash = F.xxhash64("node", "bucket")
    tile = F.when(passive, active_tiles + F.pmod(node_hash, passive_tiles)).otherwise(
        F.pmod(node_hash, active_tiles)
    )
    last_partner = active_tiles + F.when(passive, 0).otherwise(passive_tiles) - 1
    tiled = members.join(oversized_buckets, "bucket", "left").withColumn(
        "tile", F.coalesce(tile, F.lit(0))
    )
    paired = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.coalesce(last_partner, F.lit(0))))
    )
    pair_columns = {
        "left_tile": F.least("tile", "partner"),
        "right_tile": F.greatest("tile", "partner"),
    }
    return paired.withColumns(pair_columns).drop("load", "tiles", "partner")


def map_groups(
    df: DataFrame,
    compare: Callable[[TileGroup], Iterable[tuple]],
    schema: str | StructType,
    preprocess: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Return the rows that ``compare`` yields per group. Groups are streamed to scale to millions of small ones.

    ``preprocess`` optionally transforms each Arrow batch, which may span many groups, before grouping.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)
    value_columns = [name for name in df.columns if name not in GROUP_KEY]

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[TileGroup]:
        preprocessed = chain.from_iterable(map(preprocess, batches))
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in preprocessed
        )
        for key, members in groupby(rows, lambda row: row[len(value_columns) :]):
            yield TileGroup(*key, dict(zip(value_columns, zip(*members))))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = chain.from_iterable(map(compare, iter_groups(batches)))
        while batch := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch)], schema=arrow_schema
            )

    partitioned = (
        df.select(*value_columns, *GROUP_KEY)
        .repartition(*GROUP_KEY)
        .sortWithinPartitions(*GROUP_KEY)
    )
    return partitioned.mapInArrow(process_partition, output_schema)
