"""Batch and streaming analytics for retail order feeds, built on PySpark."""

from tillstream.settings import Settings
from tillstream.sinks.table import read_table, superseded_folders
from tillstream.storage import scratch_scope

__all__ = ["Settings", "read_table", "scratch_scope", "superseded_folders"]
