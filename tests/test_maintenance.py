"""Stored tables have the same contents regardless of how their rows are loaded."""

from datetime import date

import pytest
from chartledger.maintenance.compaction import DailyRawEntries
from chartledger.models.history import track_history
from tests.builders import make_dataframe, march_time, make_snapshot, values
from tests.compare import assert_same_table


def test_compaction_preserves_rows_and_rewrites_individual_partitions(spark, tmp_path):
    rows = (
        make_snapshot(march_time(1), "AA")
        + make_snapshot(march_time(2), "BC")
        + make_snapshot(march_time(3), "DE", ingested_at="unknown")
    )
    daily_entries = DailyRawEntries(spark, str(tmp_path))
    daily_entries.write(make_dataframe(spark, rows))
    assert_same_table(
        daily_entries.table.read().toArrow(), make_dataframe(spark, rows).toArrow()
    )

    for day in (date(2026, 3, 2), None):
        daily_entries.rewrite_day(make_dataframe(spark, rows).where("rank = 1"), day)
    assert values(daily_entries.table.read(), "track_id") == ["A", "A", "B", "D"]
    assert all(
        "ingestion_date=2026-03-02" in file
        for file in daily_entries.read_day(date(2026, 3, 2)).inputFiles()
    )


def test_compaction_rejects_corrupted_write(spark, tmp_path, monkeypatch):
    daily_entries = DailyRawEntries(spark, str(tmp_path))
    original_write = daily_entries.table.write
    monkeypatch.setattr(
        daily_entries.table,
        "write",
        lambda df, *args: original_write(df.replace("A", "B"), *args),
    )
    with pytest.raises(RuntimeError, match="lost or changed"):
        daily_entries.write(make_dataframe(spark, make_snapshot(march_time(1), "A")))
    assert daily_entries.table.read().isEmpty()
