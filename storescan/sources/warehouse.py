"""Warehouse tables: directories of Parquet files that Spark appends to or rewrites.

Spark cannot overwrite a Parquet table that it is reading, and a failed overwrite would lose the
table. A full or partition-level rewrite therefore goes to a new directory. A small versioned
metadata file, committed last, records the current layout and data directories. Each table supports
only one writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr, isnull, lit
from pyspark.sql.types import StructType

from storescan.operators.relational import (
    collect_distinct_if_small,
    first_per_key,
    isin_chunked,
    prefilter_by_keys,
    prune_by_values,
)
from storescan.sources.files import HadoopDirectory, OwnedDirectory
from storescan.sources.layout import DERIVED_KEY_COLUMN, Layout, LayoutError, folder_day
from storescan.sources.scratch import materialized

UPSERTS_PER_COMPACTION = 100

_METADATA_FILE_GLOB = "note-*.json"
_VERSION_COLUMN = "_version"

# File name prefixes that let a stream distinguish appended rows from rewritten ones.
_ADDED, _REWRITTEN = "part", "rewritten"


class TableMetadata(NamedTuple):
    """A committed table state, including the number of `upserts` to its data directory.

    `kept_days` lists the day partitions from earlier rewrites that are still active. `all_keyed`
    is true if every file was written with the layout's current lookup key.
    """

    number: int
    layout: Layout
    rows_folder: str
    upserts: int = 0
    upsert_keys: Sequence[str] = ()
    kept_days: Sequence[str] = ()
    all_keyed: bool = False


class Table:
    """A managed table. A DataFrame read from it is a snapshot as of the time of the read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._compacted: list[OwnedDirectory] = []

    def exists(self) -> bool:
        return self._folder.last_name(_METADATA_FILE_GLOB) is not None

    @property
    def layout(self) -> Layout:
        return self._note().layout

    @property
    def location(self) -> str:
        """The data directory that currently receives appends."""
        return self._location(self._note())

    @property
    def added_files(self) -> dict[str, object]:
        """Reader options that select every appended file across all data directories."""
        return {
            "path": f"{self._folder.path}/rows-*",
            "pathGlobFilter": f"{_ADDED}-*",
            **self._across_folders(),
        }

    def create(self, layout: Layout) -> None:
        """Create an empty table. Fails if the table already exists."""
        data_dir = self._new_rows_folder()
        data_dir.create()
        self._publish(TableMetadata(1, layout, data_dir.name, all_keyed=True))

    def evolve(self, layout: Layout) -> None:
        """Evolve the schema by adding nullable columns. Existing rows read null, with no rewrite."""
        metadata = self._note()
        metadata.layout.check_successor(layout)
        all_keyed = metadata.all_keyed and layout.lookup_by == metadata.layout.lookup_by
        self._publish(
            metadata._replace(
                number=metadata.number + 1, layout=layout, all_keyed=all_keyed
            )
        )

    def read(self, with_day: bool = False) -> DataFrame:
        """Read the table. `with_day` includes the day partition column derived from a timestamp."""
        metadata = self._note()
        columns = (
            metadata.layout.stored_schema.fieldNames()
            if with_day
            else metadata.layout.columns
        )
        return _get_latest_versions(self._all_versions(metadata), metadata).select(
            columns
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that share a lookup key with `keys_df`.

        For a small key set, only Parquet pages that may match are read, regardless of table size.
        """
        metadata = self._note()
        return _get_latest_versions(
            self._versions_near(metadata, keys_df), metadata
        ).select(metadata.layout.columns)

    def read_keys(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose upsert keys appear in `keys_df`. Only those rows are shuffled."""
        metadata = self._note()
        candidates = prefilter_by_keys(
            self._versions_near(metadata, keys_df, keys), keys_df, *keys
        )
        return (
            _get_latest_versions(candidates, metadata)
            .join(keys_df, list(keys), "semi")
            .select(metadata.layout.columns)
        )

    def old_copies(self) -> list[str]:
        """List directories superseded by rewrites, which can be deleted once no reader needs them."""
        current = self._note()
        history = map(self._note, self._folder.names(_METADATA_FILE_GLOB))
        previous_dirs = {metadata.rows_folder for metadata in history} - {
            current.rows_folder
        }
        partly_active_dirs = {
            partition.partition("/")[0] for partition in current.kept_days
        }
        stale_dirs = [
            name
            for name in self._folder.names("rows-*")
            if name in previous_dirs - partly_active_dirs
        ]
        stale_partitions = {
            partition
            for name in partly_active_dirs
            for partition in self._day_folders(name)
        } - {*current.kept_days}
        return [
            f"{self._folder.path}/{name}"
            for name in (*stale_dirs, *sorted(stale_partitions))
        ]

    def append(self, df: DataFrame, run_time: datetime | None = None) -> None:
        """Append rows. Omitted columns get their defaults, with `run_time` used for timestamps."""
        metadata = self._note()
        _write_parquet(metadata.layout, df, self._location(metadata), run_time)

    def append_unshuffled(
        self, df: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Append evenly partitioned rows without a shuffle. Each task sorts and writes its own."""
        metadata = self._note()
        _write_parquet(
            replace(metadata.layout, bulky=True), df, self._location(metadata), run_time
        )

    def append_new(
        self, df: DataFrame, keys: Sequence[str], run_time: datetime | None = None
    ) -> None:
        """Append only the rows whose keys are not in the table yet, making the call idempotent."""
        with materialized(df) as incoming:
            self.append(self.lacking(incoming, keys), run_time)

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of a materialized DataFrame whose keys are not in this table.

        The scan is pruned by the first key, which must never be null, and by the lookup key.
        Only rows with the requested keys are shuffled.
        """
        existing = self.read_near(df) if self.layout.lookup_by in keys else self.read()
        candidates = prefilter_by_keys(
            prune_by_values(existing, df, keys[0]), df, *keys
        )
        existing_keys = candidates.select(*keys).distinct()
        return df.join(
            existing_keys,
            [df[key].eqNullSafe(existing_keys[key]) for key in keys],
            "left_anti",
        )

    def replace(self, df: DataFrame, run_time: datetime | None = None) -> None:
        """Atomically overwrite the table with `df`, which may be derived from this table.

        Readers see the old data until the write completes. The old files are not deleted.
        """
        self._rewrite(df, run_time)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date | None] = (),
        run_time: datetime | None = None,
    ) -> set[date | None]:
        """Overwrite the day partitions found in `df` or listed in `days`, and return those days.

        A listed day with no rows becomes empty. Other partitions are not read, written or moved.
        Unlike Spark's partition overwrite, the change is atomic and deletes nothing, so `df` may
        be derived from this table, and an interrupted run leaves the table unchanged.
        """
        metadata = self._note()
        if metadata.layout.day_column is None or metadata.upserts:
            raise LayoutError(f"{metadata.layout.name} is not kept by day")
        data_dir = self._new_rows_folder()
        _write_parquet(metadata.layout, df, data_dir.path, run_time, _REWRITTEN)
        replaced_days = {*days, *map(folder_day, self._day_folders(data_dir.name))}
        existing_partitions = (
            *metadata.kept_days,
            *self._day_folders(metadata.rows_folder),
        )
        retained_partitions = [
            name
            for name in existing_partitions
            if folder_day(name) not in replaced_days
        ]
        next_version = metadata.number + 1
        self._publish(
            metadata._replace(
                number=next_version,
                rows_folder=data_dir.name,
                kept_days=retained_partitions,
            )
        )
        return replaced_days

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert complete rows, replacing those with matching keys and inserting the rest.

        Streams upsert on every batch, so rows are appended as newer versions (merge-on-read) and
        the table is compacted periodically. Of the compacted copies written by this instance, the
        latest two are retained, since the older one may still have readers.
        """
        metadata = self._note()
        metadata = metadata._replace(
            number=metadata.number + 1, upserts=metadata.upserts + 1, upsert_keys=keys
        )
        self._publish(metadata)
        versioned = df.withColumn(_VERSION_COLUMN, lit(metadata.upserts))
        _write_parquet(
            metadata.layout.with_column(f"{_VERSION_COLUMN} int"),
            versioned,
            self._location(metadata),
            None,
        )
        if metadata.upserts >= UPSERTS_PER_COMPACTION:
            self._compacted.append(self._rewrite(self.read(), None))
            if len(self._compacted) > 2:
                self._compacted.pop(0).remove()

    def _versions_near(
        self, metadata: TableMetadata, keys_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        versions = self._all_versions(metadata)
        layout = metadata.layout
        if layout.lookup_by is None or (keys and layout.lookup_by not in keys):
            return versions
        if (
            lookup_values := collect_distinct_if_small(keys_df, expr(layout.lookup_by))
        ) is None:
            return versions
        predicate = isin_chunked(layout.key_column, lookup_values)
        # Files written before a derived key was declared lack that column. Bloom filters cannot
        # rule out nulls, so add the null check only when it is required.
        if None in lookup_values or (
            layout.key_column == DERIVED_KEY_COLUMN and not metadata.all_keyed
        ):
            predicate |= isnull(layout.key_column)
        return versions.filter(predicate)

    def _all_versions(self, metadata: TableMetadata) -> DataFrame:
        schema = StructType(list(metadata.layout.stored_schema))
        schema = schema.add(_VERSION_COLUMN, "integer").add(
            DERIVED_KEY_COLUMN, "string"
        )
        paths = (
            f"{self._folder.path}/{name}"
            for name in (metadata.rows_folder, *metadata.kept_days)
        )
        return self._spark.read.load(
            list(paths), "parquet", schema, **self._across_folders()
        )

    def _across_folders(self) -> dict[str, object]:
        """Return reader options that let one scan read partitions from several parent directories."""
        return {"basePath": self._folder.path, "ignoreInvalidPartitionPaths": True}

    def _day_folders(self, data_dir: str) -> list[str]:
        return [f"{data_dir}/{name}" for name in self._folder.names(f"{data_dir}/*=*")]

    def _rewrite(self, df: DataFrame, run_time: datetime | None) -> OwnedDirectory:
        metadata = self._note()
        data_dir = self._new_rows_folder()
        _write_parquet(metadata.layout, df, data_dir.path, run_time, _REWRITTEN)
        self._publish(
            TableMetadata(
                metadata.number + 1, metadata.layout, data_dir.name, all_keyed=True
            )
        )
        return data_dir

    def _new_rows_folder(self) -> OwnedDirectory:
        return OwnedDirectory(self._spark, self._folder.path, "rows")

    def _location(self, metadata: TableMetadata) -> str:
        return f"{self._folder.path}/{metadata.rows_folder}"

    def _note(self, file_name: str | None = None) -> TableMetadata:
        file_name = file_name or self._folder.last_name(_METADATA_FILE_GLOB)
        if file_name is None:
            raise FileNotFoundError(f"No table at {self._folder.path}")
        metadata = TableMetadata(**json.loads(self._folder.read_text(file_name)))
        return metadata._replace(layout=Layout(**metadata.layout))

    def _publish(self, metadata: TableMetadata) -> None:
        content = metadata._asdict() | {"layout": asdict(metadata.layout)}
        self._folder.add_text(
            f"note-{metadata.number:010d}.json", json.dumps(content, indent=2)
        )


def _get_latest_versions(versions: DataFrame, metadata: TableMetadata) -> DataFrame:
    if not metadata.upserts:
        return versions
    return first_per_key(
        versions, metadata.upsert_keys, [desc_nulls_last(_VERSION_COLUMN)]
    )


def _write_parquet(
    layout: Layout,
    df: DataFrame,
    path: str,
    run_time: datetime | None,
    file_prefix: str = _ADDED,
) -> None:
    options = layout.file_options | {"mapreduce.output.basename": file_prefix}
    writer = layout.arrange(layout.complete(df, run_time)).write.options(**options)
    writer.parquet(path, mode="append", partitionBy=layout.day_column)


class Warehouse:
    """A collection of tables under one root directory.

    A table is either managed, in `<root>/<name>/`, or a read-only Parquet export at
    `<root>/<name>.parquet`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, layout: Layout) -> Table:
        """Return the managed table for writing, creating it with this layout if it is missing."""
        table = self._stored(layout)
        if not table.exists():
            if self._export(layout).exists():
                raise PermissionError(
                    f"{layout.name} is a read-only export; load it elsewhere"
                )
            table.create(layout)
        return table

    def upgraded(self, layout: Layout) -> Table:
        """Like `table`, but also migrate a table stored with an older layout to this one."""
        table = self.table(layout)
        stored_layout = table.layout
        if (upgraded_layout := stored_layout.brought_up_to(layout)) != stored_layout:
            table.evolve(upgraded_layout)
        return table

    def has(self, layout: Layout) -> bool:
        return self._export(layout).exists() or self._stored(layout).exists()

    def stored_layout(self, layout: Layout) -> Layout | None:
        """Return a managed table's current layout, which may include columns added since."""
        table = self._stored(layout)
        return table.layout if table.exists() else None

    def read(self, layout: Layout) -> DataFrame:
        export = self._export(layout)
        if export.exists():
            return (
                self.spark.read.schema(layout.schema)
                .parquet(export.path)
                .select(layout.columns)
            )
        return self._stored(layout).read()

    def added_files(self, layout: Layout) -> dict[str, object]:
        return self.table(layout).added_files

    def _stored(self, layout: Layout) -> Table:
        return Table(self.spark, f"{self.root}/{layout.name}")

    def _export(self, layout: Layout) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.root}/{layout.name}.parquet")
