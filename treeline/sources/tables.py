"""Readers for the directory's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Directory:
    """The three tables of an airport directory: countries, airports and runways."""

    countries: DataFrame
    airports: DataFrame
    runways: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Directory":
        return cls(
            read_table(spark, folder, "countries"),
            read_table(spark, folder, "airports"),
            read_table(spark, folder, "runways"),
        )
