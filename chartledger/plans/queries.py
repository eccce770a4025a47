"""End-to-end jobs over a data directory. Each job uses new tables in the shared scratch directory."""

import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.columns import aggregate_each, aliased_exprs
from chartledger.functions.times import epoch_micros, ingestion_date
from chartledger.keys import CHART_KEY
from chartledger.maintenance.queries import BATCH_STARTS
from chartledger.session import shuffles_released, clone_session
from chartledger.sources.inputs import read_feed_files, read_raw_entries
from chartledger.sources.scratch import new_scratch_folder


def _stop_after_first_load(stage: str) -> None:
    if stage == "load":
        raise InterruptedError("Stopped for the restart drill")
