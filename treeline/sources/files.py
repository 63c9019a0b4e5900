"""Load declared tables from CSV export files."""

from __future__ import annotations

import logging
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from treeline.schemas import Descriptor
from treeline.sources.export_lines import parse_lines

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the text files under ``path`` as a single ``line`` column."""
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def load_csv(spark: SparkSession, path: str, descriptor: Descriptor) -> DataFrame:
    """Typed records of the CSV files under ``path``; malformed lines and headers are dropped."""
    return parse_lines(read_lines(spark, path), descriptor)


def load_or_empty(spark: SparkSession, path: str, descriptor: Descriptor) -> DataFrame:
    """Like :func:`load_csv`, but a missing path gives a warning and an empty table.

    The empty table has exactly the declared columns and types, so later joins and
    aggregations still resolve.  Any other problem is raised: a bad descriptor fails
    when it is built, and unreadable files fail when the scan is set up.
    """
    try:
        lines = read_lines(spark, path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        message = f"No file was processed: {path} does not exist"
        log.warning(message)
        warnings.warn(message, UserWarning, stacklevel=2)
        return spark.createDataFrame([], descriptor.schema)
    return parse_lines(lines, descriptor)
