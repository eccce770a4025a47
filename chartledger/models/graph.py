"""Build all six models from a raw table in dependency order."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map
from chartledger.models.history import (
    FACT_SCHEMA,
    live_rank_history,
    build_rank_history,
    track_history,
)
from chartledger.models.marts import current_momentum, snapshot_summary
from chartledger.models.snapshots import build_snapshots
from chartledger.models.staging import (
    get_valid_load_headers,
    stage_entries,
    stage_rows,
    with_build_time,
)
from chartledger.operators.sizing import Sized, checkpoint_with_stats
from chartledger.sources.scratch import materialize_to_parquet

# Models exposed as views. Their query plans contain no materialized results.
VIEWS = {
    "stage_chart_entries": lambda raw: with_build_time(stage_rows(raw)),
    "chart_snapshots": lambda raw: build_snapshots(get_valid_load_headers(raw)),
    "rank_history": live_rank_history,
}


def define_view(name: str, raw: DataFrame) -> DataFrame:
    """Register one of the ``VIEWS`` as a temp view and return it. It reflects the contents of ``raw`` at query time."""
    view = VIEWS[name](raw)
    view.createOrReplaceTempView(name)
    return view


def build_upstream_models(raw: DataFrame, load_headers: Sized) -> dict[str, DataFrame]:
    """Build the two models upstream of the fact table, keyed by name, from ``raw`` and its load headers."""
    return {
        "stage_chart_entries": stage_entries(raw, load_headers),
        "chart_snapshots": build_snapshots(load_headers.rows),
    }


def build_fact_models(fact: DataFrame) -> dict[str, DataFrame]:
    """Return the fact table and its three derived models. ``fact`` must be materialized and hold complete snapshots."""
    return {
        "rank_history": build_rank_history(fact),
        "track_chart_history": fact,
        "current_track_momentum": current_momentum(fact),
        "chart_snapshot_summary": snapshot_summary(fact),
    }


def build_models(raw: DataFrame, skipped: Collection[str] = ()) -> dict[str, DataFrame]:
    """Build the models for all charts without running data quality checks.

    The fact table is materialized because the rank history, both marts and most checks read it. Its ``skipped``
    columns are set to null and never computed. Duplicate events stay collapsed into a ``copies`` count so that a
    heavily duplicated chart can't stall the build; a chart that passes its checks has one copy of every row.
    """
    load_headers = checkpoint_with_stats(get_valid_load_headers(raw))
    null_columns = expr_map(
        **{name: f"CAST(NULL AS {FACT_SCHEMA[name]})" for name in skipped}
    )
    fact = materialize_to_parquet(
        track_history(raw, load_headers.rows, folded=True).drop(*skipped), "fact"
    ).withColumns(null_columns)
    return build_upstream_models(raw, load_headers) | build_fact_models(fact)
