import pytest

from storescan.operators.manifest import (
    FileSelection,
    get_latest_crawl,
    index_manifest_paths,
    select_files,
)
from storescan.sources.schemas import CRAWL_MANIFEST
from tests.comparing import rows, values


@pytest.mark.parametrize(
    ("ids", "latest"),
    [
        (
            ["CC-MAIN-2024-9", "CC-MAIN-2024-10", "CC-MAIN-2030-x", "X-Y-2031-01"],
            "CC-MAIN-2024-10",
        ),
        (["CC-MAIN-2030", "CC-MAIN-x-7"], "CC-MAIN-x-7"),
        (["CC-MAIN-2024-09", "CC-MAIN-2024-9"], "CC-MAIN-2024-9"),
        (["cc-main-2031-01"], "CC-MAIN-2025-05"),
    ],
)
def test_latest_crawl_uses_numeric_ordering(table, ids, latest):
    catalog_df = table(CRAWL_MANIFEST, *({"crawl_id": crawl_id} for crawl_id in ids))
    assert values(get_latest_crawl(catalog_df), "crawl_id") == [latest]


def test_file_ordinals_ignore_blank_lines_and_line_number_gaps(table):
    lines = {-5: "a\r", 0: " \t", 7: "b", 70_000: " a ", 2**62: "c", 2**62 + 1: "d"}
    manifest_df = table(
        CRAWL_MANIFEST, *({"line_no": n, "line": line} for n, line in lines.items())
    )
    assert rows(index_manifest_paths(manifest_df), "file_ord", "file_path") == list(
        enumerate("abacd")
    )


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (FileSelection(), list(range(10))),
        (
            FileSelection(first_files=8, slice_count=3, slices=[1], files_per_slice=2),
            [1, 4],
        ),
        (FileSelection(first_files=5, slice_count=2, slices=[0]), [0, 2, 4]),
        (FileSelection(slice_count=4, files_per_slice=1), [0, 1, 2, 3]),
        (FileSelection(slice_count=4, slices=[]), []),
    ],
)
def test_select_files_applies_limits_and_slices(spark, selection, kept):
    assert (
        values(select_files(spark.range(10).toDF("file_ord"), selection), "file_ord")
        == kept
    )


@pytest.mark.parametrize(
    "wrong", [{"slice_count": 0}, {"first_files": -1}, {"slices": [3]}]
)
def test_file_selection_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        FileSelection(**wrong)
