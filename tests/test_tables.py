"""Tests for persisted tables and the shared storage directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from chartledger.sources.scratch import (
    get_shared_folder,
    tidy_scratch,
    materialize_to_parquet,
)
from chartledger.sources.tables import (
    NULL_PERIOD,
    AppendTable,
    CommitLog,
    DatePartitionedTable,
    OverwriteTable,
    overwrite_and_register,
)
from tests.builders import make_dataframe, values

ID_SCHEMA = {"id": "bigint"}


@pytest.fixture
def journal(spark, tmp_path) -> CommitLog:
    return CommitLog(spark, str(tmp_path))


def test_multi_table_commit_is_atomic(spark, journal):
    log_table = AppendTable(journal, "log", ID_SCHEMA)
    state_table = OverwriteTable(journal, "state", ID_SCHEMA)
    assert log_table.read().isEmpty() and state_table.read().isEmpty()
    with journal.commit("first") as version:
        log_table.write(spark.range(2), version)
        state_table.write(spark.range(2), version)
    with pytest.raises(InterruptedError), journal.commit("second") as version:
        log_table.write(spark.range(9), version)
        raise InterruptedError
    assert (values(log_table.read(), "id"), journal.labels()) == ([0, 1], ["first"])

    with journal.commit("second") as version:
        log_table.write(spark.range(5, 6), version)
        state_table.write(state_table.read().selectExpr("id + 10 AS id"), version)
    assert values(log_table.read(), "id") == [0, 1, 5]
    assert values(log_table.read_label("second"), "id") == [5]
    assert values(state_table.read(), "id") == [10, 11]
    assert state_table.superseded() == [state_table.folder_of(journal.versions()[0])]


@pytest.mark.parametrize("label", ["used", "has.dot", "../up"])
def test_commit_rejects_duplicate_or_invalid_label(journal, label):
    with journal.commit("used"):
        pass
    with pytest.raises(ValueError, match="must be new"), journal.commit(label):
        pass


def test_commit_fails_when_concurrent_writer_commits_first(journal):
    with pytest.raises(RuntimeError, match="one writer"), journal.commit(
        "slow"
    ), journal.commit("fast"):
        pass
    assert journal.labels() == ["fast"]


def test_simultaneous_writers_cannot_commit_same_version(journal, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(journal, "versions", list)
        with pytest.raises(RuntimeError, match="one writer"), journal.commit(
            "slow"
        ), journal.commit("fast"):
            pass
    assert journal.labels() == ["fast"]


def test_individual_partitions_are_overwritten_or_cleared(spark, journal):
    schema = {"id": "bigint", "due": "date"}
    table = DatePartitionedTable(journal, "days", schema, "day", col("due"))
    days = [date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 3), None]
    with journal.commit() as version:
        table.write(
            make_dataframe(
                spark,
                [{"id": row_id, "due": day} for row_id, day in enumerate(days)],
                schema,
            ),
            version,
        )
    with journal.commit() as version:
        table.write(
            make_dataframe(spark, [{"id": 7, "due": days[0]}], schema),
            version,
            periods=["2026-03-02"],
        )
    assert values(table.read(), "id") == [2, 3, 7]
    assert values(table.read([NULL_PERIOD, "2026-03-01", "2030-01-01"]), "id") == [3, 7]
    assert len(table.superseded()) == 2


def test_overwrite_and_register_replaces_table_and_view(spark, tmp_path):
    for row_count in (5, 2):
        assert (
            overwrite_and_register(
                "numbers", spark.range(row_count), str(tmp_path)
            ).count()
            == row_count
        )
    assert spark.table("numbers").count() == 2


def test_scratch_cleanup_removes_only_intermediate_results_of_current_job(spark):
    existing_df = materialize_to_parquet(spark.range(1), "earlier")
    with tidy_scratch(spark):
        intermediate_df = materialize_to_parquet(spark.range(1), "intermediate")
        result_df = overwrite_and_register("result", intermediate_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert existing_df.count() == result_df.count() == 1


def _fake_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_fake_session(master, {}))
