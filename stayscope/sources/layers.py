"""Merge-on-read Parquet tables that append changes, so write cost is proportional to batch size.

Each batch is stored as a layer and committed by writing a marker file. Readers merge the rows for
each key. When later layers exceed the base layer in size, compaction writes the merged rows as the
base layer of a second copy, and the two copies alternate. Committed files are never modified before
compaction, so an interrupted job loses no data.

    <path>/copy-<0 or 1>/layer=<n>/
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.operators.keys import top_rows, without_keys
from stayscope.sources.files import list_files
from stayscope.sources.scratch import scratch_scope
from stayscope.sources.storage import Location
from stayscope.sources.tables import Table

MIN_LAYERS_TO_COMPACT = 8
MAX_LAYERS = 256

Transform = Callable[[DataFrame], DataFrame]


def keep_latest_layer(keys: Sequence[str]) -> Transform:
    """Return a merge function that keeps all of a key's rows from the latest layer containing that key."""
    layer_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("layer")))
    return lambda rows: rows.withColumn("_age", layer_rank).where(F.col("_age") == 1)


def keep_highest_version(keys: Sequence[str], version_cols: Sequence[str]) -> Transform:
    """Return a merge function that keeps the highest-version row per key, regardless of batch order or replays.

    Unversioned rows are dropped if their key has a versioned row. Otherwise they are kept, including duplicates.
    """

    def merge(rows: DataFrame) -> DataFrame:
        versioned = rows.where(F.isnotnull(version_cols[0]))
        unversioned = rows.where(F.isnull(version_cols[0]))
        latest = top_rows(versioned, keys, list(map(F.desc, version_cols)), 1)
        return (
            latest
            if unversioned.isEmpty()
            else latest.unionByName(without_keys(unversioned, versioned, keys))
        )

    return merge


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that applies the ``settle`` merge function to the rows of all layers."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    settle: Transform
    partition: str | None = None

    def read(self, key_filter: Transform = lambda rows: rows) -> DataFrame:
        """Return the merged rows. ``key_filter`` can select a subset of keys first to make the merge cheaper."""
        generation, layer = self._head()
        committed_df = self._copy(generation).read().where(F.col("layer") <= layer)
        return self.settle(key_filter(committed_df)).select(*self.columns)

    def add(self, changes: DataFrame) -> None:
        """Append a batch as a new layer and compact the table if needed."""
        generation, layer = self._head()
        self._commit(changes, generation, layer + 1)
        if (
            layer + 1 >= MAX_LAYERS
            or layer + 1 >= MIN_LAYERS_TO_COMPACT
            and self._is_top_heavy(generation)
        ):
            with scratch_scope(self.spark):
                self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        generation = self._head()[0] + 1
        inactive_copy = self._copy(generation)
        if Location(self.spark, inactive_copy.path).exists():
            inactive_copy.replace(inactive_copy.no_rows())
        self._commit(rows, generation, 0)

    def _copy(self, generation: int) -> Table:
        return Table(
            self.spark,
            f"{self.path}/copy-{generation % 2}",
            {**self.columns, "layer": "int"},
            "layer",
        )

    def _commit(self, rows: DataFrame, generation: int, layer: int) -> None:
        folder = self._copy(generation).path
        Table(
            self.spark, f"{folder}/layer={layer}", self.columns, self.partition
        ).replace(rows)
        Location(self.spark, f"{folder}/_head.{generation}.{layer}").write_text("")

    def _head(self) -> tuple[int, int]:
        """Return the generation and layer of the latest commit."""
        names = (
            name
            for copy in (0, 1)
            for name in list_files(Location(self.spark, self._copy(copy).path).uri)
        )
        commits = (
            tuple(map(int, name.split(".")[1:]))
            for name in names
            if name.startswith("_head.")
        )
        return max(commits, default=(0, -1))

    def _is_top_heavy(self, generation: int) -> bool:
        folder = self._copy(generation).path
        return (
            Location(self.spark, folder).byte_count()
            > 2 * Location(self.spark, f"{folder}/layer=0").byte_count()
        )
