"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from storescan.sources.files import OwnedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storescan-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return _create_owned_dir(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Like `checkpoint`, this truncates the lineage. It also gives the optimizer accurate size
    statistics, whereas a checkpoint inherits an estimate that blows up in iterative jobs.
    """
    return _store(rows, _create_owned_dir(rows.sparkSession, "step"))


class MaterializationScope:
    """Context manager that tracks materialized DataFrames and deletes their files on exit."""

    def __init__(self) -> None:
        self._held: list[tuple[DataFrame, OwnedDirectory]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.free(*(df for df, _ in self._held))

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows`, then delete the files backing `replacing`, if given."""
        folder = _create_owned_dir(rows.sparkSession, "step")
        materialized_df = _store(rows, folder)
        self._held.append((materialized_df, folder))
        self.free(replacing)
        return materialized_df

    def keep(self, result_df: DataFrame) -> None:
        """Exclude a DataFrame from this scope's cleanup, keeping it until application exit."""
        self._held = [(df, folder) for df, folder in self._held if df is not result_df]

    def free(self, *dfs: DataFrame | None) -> None:
        """Delete the files backing the given DataFrames, ignoring any not tracked by this scope."""
        for tracked_df, folder in self._held:
            if any(tracked_df is df for df in dfs):
                folder.remove()
        self._held = [
            entry for entry in self._held if all(entry[0] is not df for df in dfs)
        ]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, as long-running jobs require."""
    with MaterializationScope() as scope:
        yield scope.store(rows)


def _create_owned_dir(spark: SparkSession, purpose: str) -> OwnedDirectory:
    folder = OwnedDirectory(spark, shared_folder(spark), purpose)
    folder.create()
    folder.remove_at_exit()
    return folder


def _store(rows: DataFrame, folder: OwnedDirectory) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup to save disk space.

    Shuffle files are never read again once a result is materialized. The setting also affects
    other threads in the session, so an explicitly configured value is left unchanged.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
