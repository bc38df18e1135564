"""Reads of the monitoring tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The tables of a monitoring network, by name.
COUNTIES = "counties"
MONITOR_SITES = "monitor_sites"
HOURLY_READINGS = "hourly_readings"
POLLUTION_PAYLOADS = "pollution_payloads"
OBSERVATIONS = "observations"
PREDICTION_LOG = "prediction_log"
FORECAST_REQUESTS = "forecast_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).hourly_readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_parquet_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
