"""End-to-end CLI tests, from file ingestion to reporting."""

from pathlib import Path

import pytest

from stayscope.catalog import QUERIES
from stayscope.cli import main
from stayscope.sources.landed import read_table
from stayscope.streaming.feeds import CALENDAR_FEED
from tests.support import assert_same_rows, collect_sorted_rows


def test_stages_run_sequentially_on_shared_output_dir(
    spark, awkward_dir, tmp_path, capsys
):
    out_dir = str(tmp_path / "out")
    main(
        [
            "ingest",
            f"{awkward_dir}/town_manifest.parquet",
            out_dir,
            "--store",
            f"{awkward_dir}/town_files.parquet",
        ]
    )
    main(["validate", out_dir])
    assert "unreadable" in capsys.readouterr().out
    main(["clean", out_dir])
    main(["enrich", out_dir, "--as-of", "2026-06-20"])
    main(["profile", out_dir])
    assert (tmp_path / "out/profiles/Sound + well_profile.json").exists()

    with pytest.raises(ValueError, match="Cut off: calendar.csv.gz: unreadable"):
        main(["model", "Cut off", out_dir])
    main(["model", "Sound + well", out_dir, "--save", f"{tmp_path}/modelled"])
    main(["report", out_dir, "--save", f"{tmp_path}/reported"])
    model_rows, report_rows = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name in ("modelled", "reported")
    )
    assert model_rows == report_rows and len({row[0] for row in report_rows}) == 3


def test_query_command_saves_result(spark, awkward_dir, tmp_path, expected_rows):
    main(["query", "cleaning_counters", awkward_dir, "--save", f"{tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), expected_rows("cleaning_counters")
    )


def test_stream_command_processes_all_available_input(
    spark, awkward_dir, tmp_path, expected_rows
):
    CALENDAR_FEED.deliver(
        read_table(spark, awkward_dir, CALENDAR_FEED.table), f"{tmp_path}/inbox"
    )
    main(
        [
            "stream",
            "feed-quality",
            f"{tmp_path}/inbox",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), expected_rows("stream_feed_quality")
    )


def test_update_command_applies_changes_to_existing_output(
    spark, awkward_dir, tmp_path, expected_rows
):
    main(["update", "city-listings", awkward_dir, f"{tmp_path}/out", "--start"])
    main(
        [
            "update",
            "city-listings",
            awkward_dir,
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), expected_rows("replace_city_listings")
    )


def test_runs_command_summarises_by_city(spark, awkward_dir, tmp_path):
    for _ in range(2):
        main(["add-city", "_Île+Ré", awkward_dir, f"{tmp_path}/out"])
    main(["runs", f"{tmp_path}/out", "--by-city", "--save", f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "city", "failures_since"
    ) == [("_Île+Ré", 2)]


def test_every_named_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ] == []
