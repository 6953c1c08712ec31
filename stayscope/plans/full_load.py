"""Resumable full load from a manifest of CSV files into the warehouse.

Cities are fetched, validated and landed as Parquet in batches (waves). Each batch runs a few Spark
jobs regardless of its size, and is committed by writing a marker file. Once all cities are processed,
the profiles, enriched files and tables are built from the committed batches, so the output does not
depend on when or how often the load was interrupted.

    landing/<manifest fingerprint>/<run start>/<attempt>/<batch>/
"""

import logging
import math
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.keys import last_row
from stayscope.plans import landing
from stayscope.plans.ingest import ingest
from stayscope.plans.layout import OutputLayout
from stayscope.plans.loads import publish
from stayscope.plans.run_records import record_run
from stayscope.quality.columns import cleaning_counters
from stayscope.session import (
    concurrently,
    folders_listed_per_core,
    apply_runtime_defaults,
)
from stayscope.sources.files import list_folders
from stayscope.sources.landed import Snapshot
from stayscope.sources.scratch import materialize, scratch_scope
from stayscope.sources.sizing import ensure_min_partitions
from stayscope.sources.storage import Location

CITIES_PER_BATCH = 20_000
_RUN_FOLDER_FORMAT = "%Y%m%dT%H%M%S.%f"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CityBatch:
    """A batch of fetched and validated cities, with the file checks of those that passed."""

    folder: str
    statuses: DataFrame
    sound_files: DataFrame

    def land_listings(self) -> None:
        """Write the listings of the valid cities to Parquet."""
        landing.read_listings(self.sound_files).rows.write.parquet(
            f"{self.folder}/listings"
        )

    def land_calendar(self) -> None:
        """Write the calendars of the valid cities to Parquet."""
        landing.read_calendar(self.sound_files).write.parquet(f"{self.folder}/calendar")

    def land_neighbourhoods(self) -> None:
        """Write the neighbourhoods of the valid cities to Parquet."""
        landing.read_neighbourhoods(self.sound_files).write.parquet(
            f"{self.folder}/neighbourhoods"
        )

    def complete(self) -> None:
        """Write all three tables and the city statuses before writing the batch's commit marker."""
        spark = self.statuses.sparkSession
        concurrently(
            spark, self.land_listings, self.land_calendar, self.land_neighbourhoods
        )
        self.statuses.write.parquet(f"{self.folder}/statuses")
        Location(spark, f"{self.folder}/_COMMITTED").write_text("")


class FullLoad:
    """A single attempt to load a manifest, resuming its unfinished run if there is one.

    Files are read from ``store``, a table of ``url`` and ``content``, if given, or else fetched from their URLs.
    """

    def __init__(
        self, manifest: DataFrame, out_dir: str, store: DataFrame | None = None
    ):
        self._spark = manifest.sparkSession
        apply_runtime_defaults(self._spark)
        self._manifest = manifest
        self._store = store
        self._layout = OutputLayout(out_dir)
        summary = manifest.agg(
            F.hex(F.bit_xor(F.xxhash64("city", "source_ord", "files"))), F.count("*")
        )
        fingerprint, self._city_count = summary.first()
        runs_dir = f"{self._layout.landing}/{fingerprint or 'empty'}"
        unfinished = [
            run
            for run in self._folders(runs_dir)
            if not self._exists(f"{run}/_FINISHED")
        ]
        self._run = (
            unfinished[-1]
            if unfinished
            else f"{runs_dir}/{datetime.now().strftime(_RUN_FOLDER_FORMAT)}"
        )
        self._attempt = len(self._folders(self._run)) + 1
        self._waves_begun = 0
        Location(self._spark, f"{self._run}/{self._attempt}/_STARTED").write_text("")

    def run(
        self, as_of: date | None = None, cities_per_batch: int = CITIES_PER_BATCH
    ) -> DataFrame:
        """Complete the load and return each city's status, error, attempt and row counts in the four tables.

        A city fails if any of its three files is missing, is unreadable or lacks a required column.
        A failed city adds no rows, does not block other cities, and is retried if the run resumes.
        ``dropped_listings`` counts the rows dropped during cleaning for having no price.
        """
        pending = self._pending_cities()
        num_batches = max(1, math.ceil(self._city_count / cities_per_batch))
        for batch_id in range(num_batches):
            _log.info(
                "attempt %d at %s: landing wave %d of %d",
                self._attempt,
                self._run,
                batch_id + 1,
                num_batches,
            )
            with scratch_scope(self._spark):
                self.begin_wave(
                    pending.where(
                        F.pmod(F.hash("city"), F.lit(num_batches)) == batch_id
                    )
                ).complete()

        _log.info(
            "building profiles, enriched files and tables in %s", self._layout.root
        )
        statuses, *tables = concurrently(
            self._spark,
            lambda: materialize(
                last_row(self._committed("statuses"), ["city"], ["attempt"])
            ),
            *(
                partial(self._committed, table)
                for table in ("listings", "calendar", "neighbourhoods")
            ),
        )
        snapshot = Snapshot(statuses.where(F.col("status") == "success"), *tables)
        outcomes = statuses.select("city", "source_ord", "status", "error", "attempt")
        with folders_listed_per_core(self._spark):
            report = publish(snapshot, snapshot, outcomes, self._layout, as_of)
        record_run(
            statuses,
            datetime.strptime(self._run.rpartition("/")[2], _RUN_FOLDER_FORMAT),
            self._layout.runs,
        )
        Location(self._spark, f"{self._run}/_FINISHED").write_text("")
        drop_counts = (
            cleaning_counters(snapshot.sources, snapshot.listings)
            .groupBy("city")
            .agg(F.sum("dropped_rows"))
        )
        return report.join(drop_counts.toDF("city", "dropped_listings"), "city", "left")

    def begin_wave(self, manifest: DataFrame) -> CityBatch:
        """Fetch and validate the files of the given manifest rows. Call ``complete`` on the result to commit it."""
        ingest_results = ingest(manifest, self._layout.raw, self._store)
        cities = landing.city_statuses(
            landing.check_files(landing.files_received(manifest, ingest_results))
        )
        statuses = cities.drop("warning", "files").withColumn(
            "attempt", F.lit(self._attempt)
        )
        self._waves_begun += 1
        folder = f"{self._run}/{self._attempt}/{self._waves_begun}"
        return CityBatch(folder, statuses, landing.files_to_load(cities))

    def _pending_cities(self) -> DataFrame:
        if not self._committed_waves():
            return self._manifest
        loaded = self._committed("statuses").where(F.col("status") == "success")
        return materialize(self._manifest.join(loaded, "city", "left_anti"))

    def _committed_waves(self) -> list[str]:
        batch_dirs = [
            batch_dir
            for attempt_dir in self._folders(self._run)
            for batch_dir in self._folders(attempt_dir)
        ]
        return [
            batch_dir
            for batch_dir in batch_dirs
            if self._exists(f"{batch_dir}/_COMMITTED")
        ]

    def _committed(self, table: str) -> DataFrame:
        paths = [f"{batch_dir}/{table}" for batch_dir in self._committed_waves()]
        return ensure_min_partitions(
            self._spark.read.parquet(*paths, mergeSchema=table == "listings")
        )

    def _folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in list_folders(Location(self._spark, parent).uri)
        ]

    def _exists(self, path: str) -> bool:
        return Location(self._spark, path).exists()
