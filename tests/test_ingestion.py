"""Tests for the auxiliary outputs of the ingestion jobs. The malformed files are synthetic."""

import json

import pytest

from chartledger.ingestion.drift import profile_json_paths
from chartledger.sources.schemas import FILES_SCHEMA
from tests.builders import make_feed_file, make_dataframe, march_time, values


def test_schema_drift_flags_renamed_or_retyped_keys_as_unread(spark):
    results = [{"id": 1, "name": {"en": "A"}, "genres": [{"label": "{Pop}"}]}]
    payload = json.dumps({"feed": {"storefront": "us", "results": results}})
    paths_df = profile_json_paths(
        make_dataframe(
            spark, [make_feed_file("us", march_time(1), payload)], FILES_SCHEMA
        )
    )
    assert values(paths_df.where("NOT is_read"), "path", "json_type") == [
        ("$.feed.results[].genres[].label", "string"),
        ("$.feed.results[].name", "object"),
        ("$.feed.storefront", "string"),
    ]
