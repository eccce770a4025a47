"""End-to-end tests for the daily run: reruns, the quality gate and the CLI against real directories."""

import pytest

from chartledger.cli import main
from tests.builders import (
    MOST_PLAYED,
    make_entry_file,
    make_feed_file,
    make_feed_payload,
    march_time,
    write_files,
    make_snapshot,
    values,
)

FEEDS = [
    make_feed_file("us", march_time(1), make_feed_payload(march_time(1), "AB")),
    make_feed_file("us", march_time(1, 20), make_feed_payload(march_time(1, 20), "XY")),
    make_feed_file("us", march_time(2, 8), "{}"),
    make_feed_file("us", march_time(2), make_feed_payload(march_time(2), "BC")),
]


def test_cli_commands_run_end_to_end(spark, tmp_path):
    root_args = ["--root", str(tmp_path / "root")]
    landing_dir = write_files(tmp_path / "landing", FEEDS)
    for attempt in ("first", "again"):
        assert main(["daily", landing_dir, *root_args], spark) == 0
        assert (
            main(
                ["page", "top", *root_args, "--output", str(tmp_path / attempt)], spark
            )
            == 0
        )
        top_df = spark.read.parquet(str(tmp_path / attempt))
        assert values(top_df, "track_id", "movement_label") == [
            ("B", "Rising"),
            ("C", "First observed"),
        ]

    assert main(["normalize", landing_dir, "--newest", *root_args], spark) == 0
    normalized_path = (
        tmp_path / "root/entry_files/chart_entries_us_20260302T120000Z.jsonl"
    )
    assert normalized_path.read_text().count("2026-03-02T12:00:00.000000+00:00") == 2

    stale_file = make_entry_file(
        "us",
        march_time(3),
        make_snapshot(march_time(2), "BC", ingested_at="2026-03-03T12:00:00Z"),
    )
    assert main(["loaded", "us", MOST_PLAYED, "2026-03-03", *root_args], spark) == 1
    assert (
        main(
            ["load", write_files(tmp_path / "waiting", [stale_file]), *root_args], spark
        )
        == 0
    )
    assert main(["loaded", "us", MOST_PLAYED, "2026-03-03", *root_args], spark) == 0
    assert main(["build", "--mode", "incremental", *root_args], spark) == 1
    assert main(["build", "--mode", "without-repeats", *root_args], spark) == 0
