"""Dry-run warehouses, stored in the shared scratch directory and deleted on application exit."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storescan.functions.times import is_in_dates
from storescan.sources.files import OwnedDirectory
from storescan.sources.layout import Layout
from storescan.sources.schemas import TABLES
from storescan.sources.scratch import create_scratch_dir
from storescan.sources.warehouse import TableMetadata, Table, Warehouse


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


class _CopyOnWriteTable(Table):
    """A writable shallow clone that reads the original table's files until it is rewritten."""

    def __init__(self, spark: SparkSession, path: str, original_df: DataFrame):
        super().__init__(spark, path)
        self._original: DataFrame | None = original_df

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date | None] = (),
        run_time: datetime | None = None,
    ) -> set[date | None]:
        replaced_days = super().replace_days(df, days, run_time)
        if self._original is not None:
            original_df = self.layout.with_day(self._original)
            self._original = original_df.filter(
                ~is_in_dates(self.layout.day_column, replaced_days)
            )
        return replaced_days

    def _all_versions(self, metadata: TableMetadata) -> DataFrame:
        written_df = super()._all_versions(metadata)
        if self._original is None:
            return written_df
        original_df = metadata.layout.with_key(metadata.layout.with_day(self._original))
        return written_df.unionByName(original_df, allowMissingColumns=True)

    def _rewrite(self, df: DataFrame, run_time: datetime | None) -> OwnedDirectory:
        output_dir = super()._rewrite(df, run_time)
        self._original = None
        return output_dir


class TrialWarehouse(Warehouse):
    """A copy-on-write overlay of the warehouse at `root`. Jobs read its tables but write to clones.

    Clones store only the data written to them, so a dry run costs no more than a real run.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, create_scratch_dir(spark, "trial"))
        self.original = Warehouse(spark, root)
        self._tables: dict[str, Table] = {}

    def table(self, layout: Layout) -> Table:
        if layout.name not in self._tables:
            open_table = self._copy if self.original.has(layout) else super().table
            self._tables[layout.name] = open_table(layout)
        return self._tables[layout.name]

    def has(self, layout: Layout) -> bool:
        return layout.name in self._tables or self.original.has(layout)

    def read(self, layout: Layout) -> DataFrame:
        table = self._tables.get(layout.name)
        return table.read() if table else self.original.read(layout)

    def added_files(self, layout: Layout) -> dict[str, object]:
        """Return the streaming source options, pointing at the original table if it exists."""
        return (self.original if self.original.has(layout) else super()).added_files(
            layout
        )

    def written(self, layout: Layout) -> DataFrame:
        """Read back the rows written during the dry run, excluding the original table's rows."""
        return super().read(layout)

    def _copy(self, layout: Layout) -> Table:
        copy = _CopyOnWriteTable(
            self.spark, f"{self.root}/{layout.name}", self.original.read(layout)
        )
        copy.create(
            self.original.stored_layout(layout) or TABLES.get(layout.name, layout)
        )
        return copy
