"""Tests for loading synthetic archives into the records table. One has deliberate trailing junk."""

from storescan.plans.load import ArchiveReport, load_archives
from storescan.sources.archives import list_archives
from storescan.sources.schemas import PROCESSING_LOGS, RECORDS
from tests.building import make_archive, write_files
from tests.comparing import rows, values


def test_small_archives_are_fully_loaded_into_few_output_files(
    spark, warehouse, tmp_path
):
    files = {f"{i:03}.gz": make_archive("one", "two") for i in range(100)}
    files["007.gz"] += b"junk"
    root = write_files(tmp_path / "crawl", files)
    assert load_archives(warehouse, list_archives(spark, root), root) == ArchiveReport(
        200, 1
    )
    records_df = warehouse.read(RECORDS)
    assert rows(records_df, "file_path", "body") == [
        (name, body) for name in files for body in ("one", "two")
    ]
    assert values(warehouse.read(PROCESSING_LOGS), "message") == ["007.gz"]
    assert len(records_df.inputFiles()) == spark.sparkContext.defaultParallelism
