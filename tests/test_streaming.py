"""Tests that streaming output is unaffected by micro-batch boundaries or a crash before a commit."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayscope.crosscheck import load_crosscheck_sql
from stayscope.operators.listings import REPORTING_DATE
from stayscope.sources.landed import read_table
from stayscope.streaming import listings, nights
from tests.support import assert_same_rows, run_sql

JOBS = {
    "stream_clean_listings": listings.CleanListingsJob,
    "stream_current_listings": listings.CurrentListingsJob,
    "stream_price_changes": listings.PriceChangesJob,
    "stream_append_nights": nights.AppendNightsJob,
    "stream_occupancy_by_room_type": nights.OccupancyByRoomTypeJob,
    "stream_neighbourhood_prices": nights.NeighbourhoodPricesJob,
    "stream_feed_quality": nights.FeedQualityJob,
}


def delete_checkpoint_commit(job_dir: Path, epoch: int) -> None:
    """Delete a checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (job_dir / f"progress/commits/{epoch}").unlink()
    (job_dir / f"progress/commits/.{epoch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_replays_uncommitted_batch_idempotently(spark, awkward_dir, tmp_path, name):
    job_args = {
        "stream_clean_listings": [REPORTING_DATE],
        "stream_occupancy_by_room_type": [
            read_table(spark, awkward_dir, "raw_listings")
        ],
    }

    def run_new_instance(*batch_numbers):
        job = JOBS[name](spark, str(tmp_path), *job_args.get(name, []))
        for feed in job.feeds if batch_numbers else ():
            updates = read_table(spark, awkward_dir, feed.table)
            feed.deliver(
                updates.where(F.col("batch_no").isin(*batch_numbers)),
                f"{tmp_path}/inbox",
            )
        job.start(f"{tmp_path}/inbox").awaitTermination()
        return job.result()

    run_new_instance(1)
    run_new_instance(2, 5)
    delete_checkpoint_commit(tmp_path, epoch=1)
    columns, expected = run_sql(awkward_dir, load_crosscheck_sql()[name])
    assert_same_rows(run_new_instance().select(*columns), expected)


@pytest.mark.parametrize("named", [None, 3])
def test_on_disk_state_store_uses_configured_partitions_or_default_parallelism(
    spark, awkward_dir, tmp_path, with_settings, named
):
    with_settings({"spark.sql.shuffle.partitions": 200})
    spark.conf.unset("spark.sql.shuffle.partitions")
    job = nights.FeedQualityJob(spark, str(tmp_path))
    (feed,) = job.feeds
    feed.deliver(read_table(spark, awkward_dir, feed.table), f"{tmp_path}/inbox")
    job.start(f"{tmp_path}/inbox", state_partitions=named).awaitTermination()
    changelog_files = list(tmp_path.glob("progress/state/0/*/1.changelog"))
    assert len(changelog_files) == (named or spark.sparkContext.defaultParallelism)
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
