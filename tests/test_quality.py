"""Tests for data quality checks and row quarantine."""

from collections import Counter

from chartledger.models.graph import build_models
from chartledger.models.staging import stage_rows
from chartledger.quality.alerts import build_failure_alerts
from chartledger.quality.checks import Expectations, build_check_report, find_failures
from chartledger.quality.quarantine import ValidatedEntries
from chartledger.quality.suite import MODEL_CHECKS, UNCHECKED_FACT_COLUMNS
from chartledger.sources.scratch import reliable_checkpoint
from tests.builders import make_dataframe, march_time, make_snapshot, values
from tests.compare import assert_same_table


def test_suite_declares_52_checks():
    checks = [check for expectations in MODEL_CHECKS for check in expectations.checks()]
    assert Counter(rule for _, _, rule in set(checks)) == {
        "not_null": 44,
        "unique": 5,
        "accepted_values": 3,
    }


def test_checks_do_not_reference_unchecked_fact_columns():
    checked_columns = {
        column
        for expectations in MODEL_CHECKS[2:]
        for _, column, _ in expectations.checks()
    }
    assert checked_columns.isdisjoint(UNCHECKED_FACT_COLUMNS)


def test_failures_are_counted_per_rule(spark):
    rows = make_snapshot(march_time(1), ["A", "A", "A", "B", None, None], kind="songs")
    rows += make_snapshot(
        march_time(1), "BC", country="de", kind="films"
    ) + make_snapshot(march_time(1), "D", country=None, kind=None)
    accepted_kinds = {"media_kind": ["songs"]}
    suite = [
        Expectations(
            "staged",
            ["track_id", "chart_rank"],
            unique_in_chart=["track_id"],
            accepted_values=accepted_kinds,
        )
    ]
    failures_df = find_failures(
        {"staged": stage_rows(make_dataframe(spark, rows))}, suite
    )
    assert values(failures_df, "country", "rule") == [
        ("de", "accepted_values"),
        ("us", "not_null"),
        ("us", "unique"),
    ]
    assert values(
        build_check_report(failures_df, suite),
        "column_name",
        "rule",
        "failures",
        "passed",
    ) == [
        ("chart_rank", "not_null", 0, True),
        ("media_kind", "accepted_values", 2, False),
        ("track_id", "not_null", 2, False),
        ("track_id", "unique", 1, False),
    ]


def test_cross_chart_key_collision_is_reported_once_without_failing_either_chart(spark):
    rows = make_snapshot(march_time(1), "AB", country="a|b", chart_type="c")
    rows += make_snapshot(march_time(1), "AC", country="a", chart_type="b|c")
    rows += make_snapshot(march_time(1), "AA", country="x|y", chart_type="z")
    rows += make_snapshot(march_time(1), "AA", country="x", chart_type="y|z")
    failures_df = reliable_checkpoint(
        find_failures(build_models(make_dataframe(spark, rows)), MODEL_CHECKS)
    )
    assert set(values(failures_df.where("failures > 0"), "country")) == {"x", "x|y"}
    assert (
        values(
            build_check_report(failures_df, MODEL_CHECKS).where("NOT passed"),
            "rule",
            "failures",
        )
        == [("unique", 2)] * 5
    )


def test_alert_identifies_first_failing_load_per_chart(spark):
    reloaded_rows = make_snapshot(
        march_time(2),
        "A",
        ingested_at="2026-03-03T12:00:00Z",
        source_file="reload.json",
    )
    rows = (
        [row for day in (1, 2, 4) for row in make_snapshot(march_time(day), "A")]
        + reloaded_rows
        + make_snapshot(march_time(5), [None])
    )
    rows += make_snapshot(march_time(1), "A", country="de")
    rows += make_snapshot(
        march_time(2), "A", country="de", ingested_at="?", source_file="?"
    )
    alerts_df = build_failure_alerts(
        make_dataframe(spark, rows + make_snapshot(march_time(1), "A", country="fr"))
    ).drop("chart_type")
    assert values(alerts_df, *alerts_df.columns) == [
        ("de", None, "?", "stage_chart_entries", None, 2),
        ("us", march_time(3), "reload.json", "rank_history", march_time(2), 2),
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, messy_raw, tmp_path):
    tables = ValidatedEntries(spark, str(tmp_path))
    tables.sort(messy_raw)
    combined_df = tables.clean.read().union(tables.quarantine.read().drop("reasons"))
    assert_same_table(combined_df.toArrow(), messy_raw.toArrow())
