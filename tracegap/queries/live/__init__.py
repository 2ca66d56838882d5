"""Queries that backfill the streaming jobs from static tables across batches and restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracegap.jobs import ingest
from tracegap.keys import SESSION_KEY
from tracegap.queries import inputs
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.tables import Feed, read_table
from tracegap.streaming import live_tables
from tracegap.streaming.downloads import start_download_ingestion
