"""Input table reader and default run time for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storescan.sources.layout import Layout
from storescan.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 3, 31, 23, tzinfo=UTC)
TODAY = RUN_TIME.date()


def read(spark: SparkSession, data_dir: str, *layouts: Layout) -> list[DataFrame]:
    """Read the given tables from `data_dir` and return them in the same order."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(layout) for layout in layouts]
