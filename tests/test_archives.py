"""Tests for listing and reading archives. Corrupt archives are synthetic and broken on purpose."""

import gzip

import pytest

from storescan.sources.archives import (
    ArchiveStats,
    list_archives,
    estimate_archive_stats,
    read_archives,
)
from storescan.sources.crawls import CrawlFiles
from tests.building import (
    NOW,
    make_archive,
    make_crawl_index,
    make_warc_record,
    write_files,
)
from tests.comparing import rows, values


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(files: dict[str, bytes], *extra_paths: str):
        paths_df = spark.createDataFrame(
            [(p,) for p in (*files, *extra_paths)], "file_path string"
        )
        return read_archives(paths_df, write_files(tmp_path / "crawl ü 1", files))

    return write_and_read


def test_record_bodies_round_trip(read):
    warc_like_body = "a\r\n\r\nWARC/1.0\r\nWARC-Type: x\r\n\r\nb"
    bodies = ["", " padded \r\n", warc_like_body, "手" * 3_000_000, "\0"]
    records_df = read({"a.gz": make_archive(*bodies)})
    assert rows(records_df, "record_no", "body", "problem") == [
        (*b, None) for b in enumerate(bodies)
    ]


def test_reads_single_member_multi_member_and_uncompressed_archives(read):
    uncompressed = make_warc_record("one") + make_warc_record("two")
    files = {
        "many.gz": make_archive("one", "two"),
        "one.gz": gzip.compress(uncompressed),
        "plain.gz": uncompressed,
    }
    expected = [(name, body) for name in files for body in ("one", "two")]
    assert rows(read(files), "file_path", "body") == expected


def test_parses_header_fields_into_columns(read):
    extra_headers = (
        "warc-target-uri:  http://a.example/é \r\nWARC-Date: 2025-03-31T23:00:00Z\r\n"
    )
    untyped_record = b"WARC/1.1\nWARC-Date: soon\nContent-Length: 1\n\nb\n\n"
    records_df = read(
        {"a": make_warc_record("a", "warcinfo", extra_headers) + untyped_record}
    )
    assert rows(records_df, "body", "rec_type", "target_uri", "warc_date") == [
        ("a", "warcinfo", "http://a.example/é", NOW),
        ("b", None, None, None),
    ]


def test_replaces_invalid_utf8_bytes(read):
    assert values(read({"a.gz": make_archive(b"a\xff\xffb")}), "body") == [
        "a\ufffd\ufffdb"
    ]


def test_reports_corruption_and_keeps_earlier_records(read):
    valid = make_archive("kept")
    corrupt_files = {
        "cut member": valid + make_archive("lost" * 100)[:30],
        "garbled member": valid + make_archive("lost" * 100)[:12] + b"\xff" * 60,
        "trailing bytes": valid + b"not gzip",
        "cut body": valid + gzip.compress(make_warc_record("lost")[:-6]),
        "no length": valid
        + gzip.compress(b"WARC/1.0\r\nWARC-Type: metadata\r\n\r\nlost"),
        "huge length": valid
        + gzip.compress(b"WARC/1.0\r\nContent-Length: 9999999999999\r\n\r\nx"),
        "endless header": valid
        + gzip.compress(make_warc_record("lost", extra=f"A: {'a' * 2**21}\r\n")),
        "other format": valid + gzip.compress(b"<html>"),
    }
    actual = rows(read(corrupt_files), "file_path", "body", "problem")
    assert {(name, body) for name, body, problem in actual if not problem} == {
        (name, "kept") for name in corrupt_files
    }
    assert [name for name, _, problem in actual if problem] == sorted(corrupt_files)


def test_corruption_late_in_archive_does_not_drop_or_duplicate_records(read):
    bodies = [f"{i:04}" * 1000 for i in range(1000)]
    records_df = read({"a.gz": make_archive(*bodies) + make_archive("lost" * 100)[:30]})
    assert values(records_df, "body") == [None, *bodies]


def test_reports_missing_archives_and_deduplicates_paths(read):
    records_df = read(
        {"a.gz": make_archive("one"), "empty.gz": b""}, "a.gz", "gone.gz", "a.gz/below"
    )
    assert rows(records_df, "file_path", "body", "problem") == [
        ("a.gz", "one", None),
        ("a.gz/below", None, "missing"),
        ("gone.gz", None, "missing"),
    ]


def test_reports_directory_path_and_reads_remaining_archives(read):
    actual = rows(
        read({"day/a.gz": make_archive("one")}, "day"), "file_path", "body", "problem"
    )
    assert actual == [
        ("day", None, "damaged: it is a folder"),
        ("day/a.gz", "one", None),
    ]


def test_partition_count_scales_with_archive_count(spark, tmp_path):
    paths_df = spark.range(4000).selectExpr("string(id) AS file_path")
    assert read_archives(paths_df, str(tmp_path)).rdd.getNumPartitions() == 1000


def test_small_archives_share_partitions(spark, read):
    files = {f"{i:03}.gz": make_archive(f"{i:03}") for i in range(200)}
    records_df = read(files, "gone.gz")
    assert records_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert rows(records_df, "file_path", "body") == [
        *((name, name[:3]) for name in files),
        ("gone.gz", None),
    ]


def test_archive_stats_count_distinct_paths_and_average_only_file_sizes(
    spark, tmp_path
):
    root = write_files(tmp_path, {"_a": b"a" * 10, "day/.b": b"b" * 30})
    path_rows = [(path,) for path in ("_a", "_a", "day/.b", "day", "gone", "_a/below")]
    assert estimate_archive_stats(
        spark.createDataFrame(path_rows, "file_path string"), root
    ) == (5, 20)


@pytest.mark.parametrize(
    ("archives", "mean_bytes", "tasks"),
    [(0, None, 8), (4000, 0, 8), (100_000, 32 << 10, 104), (4002, 200 << 20, 1001)],
)
def test_task_count_scales_with_bytes_and_is_capped_by_archive_count(
    archives, mean_bytes, tasks
):
    assert ArchiveStats(archives, mean_bytes).tasks(cores=8) == tasks


def test_list_archives_returns_paths_relative_to_root(spark, tmp_path):
    names = [
        "1/2/3/4/5/6.gz",
        "_seg/x.gz",
        "a b/100%.wat.gz",
        "a/.d.gz",
        "a/_u.gz",
        "k=v/é.wat.gz",
    ]
    root = write_files(
        tmp_path / "a root", dict.fromkeys([*names, "notes.txt"], make_archive("x"))
    )
    assert values(list_archives(spark, f"{root}/", "*.gz"), "file_path") == names


def test_file_crawl_source_returns_catalog_and_ordered_manifest_lines(spark, tmp_path):
    lines = [f"path-{i * 7919 % 5000}\r" for i in range(5000)]
    index = make_crawl_index({"one": "\n".join(lines), "two": ""})
    source = CrawlFiles(spark, write_files(tmp_path, index))
    assert values(source.catalog(), "crawl_id") == ["one", "two"]
    assert [
        line for _, line in rows(source.manifest("one"), "line_no", "line")
    ] == lines
