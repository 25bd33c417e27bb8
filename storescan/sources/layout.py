"""Table layout definitions and helpers for conforming DataFrames to them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, raise_error, when
from pyspark.sql.types import DateType, StructType

from storescan.functions.times import utc_date, to_utc_datetime

RUN_TIME_PLACEHOLDER = "<run time>"
LOOKUP_PAGE_ROWS = 500
BLOOM_FILTER_FPP = 0.0001
DERIVED_KEY_COLUMN = "_key"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LayoutError(ValueError):
    """Raised when data or a proposed schema change is incompatible with a table's layout."""


def folder_day(name: str) -> date | None:
    """Parse the date from a partition directory name such as 'snapshot_date=2025-03-31'."""
    partition_value = name.rpartition("=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else date.fromisoformat(partition_value)
    )


@dataclass(frozen=True)
class Layout:
    """A table's schema (as Spark DDL), column defaults and physical file layout.

    `partition_by` names a date or timestamp column; either gives one partition per UTC day. Each
    file is sorted by `cluster_by`, so filters on those columns can skip row groups. Tables marked
    `bulky` are written directly from their input partitions, without a shuffle.

    `lookup_by` is the key for streaming lookups: a column name, or a SQL string expression that is
    stored as an extra column. Files are also sorted by this key and split into pages of
    `LOOKUP_PAGE_ROWS` rows. Each page acts as a bucket of keys, so Parquet's page index can skip
    irrelevant pages, while a Bloom filter skips files that contain none of the requested keys.
    A directory per bucket would prune equally well, but multiply the files per day and per batch.
    """

    name: str
    ddl: str
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    bulky: bool = False
    lookup_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def day_column(self) -> str | None:
        """The date partition column, either declared in the schema or derived on write."""
        if (
            self.partition_by is None
            or self.schema[self.partition_by].dataType == DateType()
        ):
            return self.partition_by
        return f"{self.partition_by}_day"

    @property
    def key_column(self) -> str | None:
        """The lookup key column, either declared in the schema or derived on write."""
        return (
            self.lookup_by
            if self.lookup_by in (None, *self.columns)
            else DERIVED_KEY_COLUMN
        )

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus the derived partition column, if any."""
        if self.day_column == self.partition_by:
            return self.schema
        return StructType(list(self.schema)).add(self.day_column, DateType())

    @property
    def file_options(self) -> dict[str, object]:
        """Parquet write options for key lookups. Bloom filters are adaptive, from 1 KB to 4 MB."""
        if self.lookup_by is None:
            return {}
        return {
            "parquet.page.row.count.limit": LOOKUP_PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 4 << 20,
            f"parquet.bloom.filter.enabled#{self.key_column}": True,
            f"parquet.bloom.filter.fpp#{self.key_column}": BLOOM_FILTER_FPP,
            f"parquet.bloom.filter.candidates.number#{self.key_column}": 13,
        }

    def with_column(self, column_ddl: str) -> "Layout":
        """This layout with one more column, given as DDL such as 'rating double'."""
        return replace(self, ddl=f"{self.ddl}, {column_ddl}")

    def brought_up_to(self, target: "Layout") -> "Layout":
        """Return a copy evolved to include the new columns and lookup key of `target`."""
        new_columns = (
            column for column in target.schema if column.name not in self.columns
        )
        column_ddls = (
            f"{column.name} {column.dataType.simpleString()}" for column in new_columns
        )
        return replace(
            self, ddl=", ".join([self.ddl, *column_ddls]), lookup_by=target.lookup_by
        )

    def check_successor(self, new: "Layout") -> None:
        """Raise `LayoutError` if `new` is incompatible with existing files or readers."""
        errors = [
            f"drops or renames {name}"
            for name in self.columns
            if name not in new.columns
        ]
        errors += [
            f"retypes {column.name}"
            for column in new.schema
            if column.name in self.columns
            and column.dataType != self.schema[column.name].dataType
        ]
        errors += [
            f"newly requires {name}"
            for name in new.required
            if name not in self.required
        ]
        if len({name.lower() for name in new.columns}) < len(new.columns):
            errors.append("repeats a column")
        if new.partition_by != self.partition_by:
            errors.append("alters the partitioning")
        if errors:
            raise LayoutError(f"The change to {self.name} {', '.join(errors)}")

    def default(self, name: str, run_time: datetime | None) -> Column:
        """Return a column's default value as a typed literal, or null if it has no default."""
        value = self.defaults.get(name)
        value = to_utc_datetime(run_time) if value == RUN_TIME_PLACEHOLDER else value
        return lit(value).cast(self.schema[name].dataType)

    def complete(self, df: DataFrame, run_time: datetime | None = None) -> DataFrame:
        """Cast to the schema and add missing columns with defaults. Existing nulls stay null."""
        input_types = {column.name: column.dataType for column in df.schema}
        if unknown_columns := [
            name for name in input_types if name not in self.columns
        ]:
            raise LayoutError(f"{self.name} has no column {', '.join(unknown_columns)}")
        run_time = to_utc_datetime(run_time)
        column_exprs = {}
        for column in self.schema:
            if column.name not in input_types:
                column_exprs[column.name] = self.default(column.name, run_time)
            elif input_types[column.name] != column.dataType:
                column_exprs[column.name] = col(column.name).cast(column.dataType)
        return df.withColumns(column_exprs).select(self.columns)

    def first_missing(self) -> Column:
        """Return an expression for the name of each row's first null required column, if any."""
        null_checks = [when(isnull(name), name) for name in self.required]
        return coalesce(*null_checks, lit(None).cast("string"))

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the date partition column if it is derived."""
        if self.day_column == self.partition_by:
            return df
        return df.withColumn(self.day_column, utc_date(self.partition_by))

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add the lookup key column if it is derived."""
        if self.key_column != DERIVED_KEY_COLUMN:
            return df
        return df.withColumn(DERIVED_KEY_COLUMN, expr(self.lookup_by))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare a conformed DataFrame for writing. A null in a required column fails the write.

        Rebalancing co-locates each day's rows, splits skewed partitions and coalesces small ones.
        """
        message = f"{self.name} requires a value in"
        df = df.withColumns(
            {
                name: coalesce(name, raise_error(f"{message} {name}"))
                for name in self.required
            }
        )
        day_cols = [self.day_column] if self.day_column else []
        sort_by = list(
            filter(None, dict.fromkeys([*day_cols, *self.cluster_by, self.key_column]))
        )
        df = self.with_day(df)
        if not self.bulky:
            df = df.hint("rebalance", *day_cols)
        df = self.with_key(df)
        return df.sortWithinPartitions(sort_by) if sort_by else df
