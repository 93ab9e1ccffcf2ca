"""Weirline loads change-data-capture topics into partitioned tables with Spark."""

from weirline.operators.evolution import IncompatibleSchema
from weirline.settings import InvalidSettings, JobSettings, TableSettings, read_settings
from weirline.sinks.table import DamagedTable, Table
from weirline.sinks.writer import TableWriter
from weirline.streaming.load import BadMessage, TopicLoad

__all__ = [
    "BadMessage",
    "DamagedTable",
    "IncompatibleSchema",
    "InvalidSettings",
    "JobSettings",
    "Table",
    "TableSettings",
    "TableWriter",
    "TopicLoad",
    "read_settings",
]
