"""Fetch and load jobs that run on a dataset and write their output to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from gridshift.ingest.backfill import RUNS_PER_LOAD, Backfill
from gridshift.sources import jsonl
from gridshift.sources.dataset import RAW_COLUMNS, Dataset
from gridshift.sources.storage import new_scratch_path
from gridshift.warehouse.layout import Warehouse
