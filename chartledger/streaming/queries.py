"""Streaming tables populated by replaying a data directory, restarting the stream between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.times import epoch_micros
from chartledger.maintenance.current_chart import CurrentChart
from chartledger.sources.inputs import read_feed_files, read_raw_entries
from chartledger.sources.scratch import new_scratch_folder
from chartledger.streaming.entries import DistinctEntries, TrackSessions
from chartledger.streaming.history import RankMovements, SnapshotList
from chartledger.streaming.running import (
    start_entries_stream,
    start_feeds_stream,
    replay,
)
from chartledger.streaming.totals import ArtistActivity, LoadQuality
