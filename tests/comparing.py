"""Helpers for order-insensitive comparison of Spark, DuckDB and plain Python results."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from storescan.sources.layout import folder_day


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only the given columns."""
    if columns:
        result = result.select(list(columns))
    return sorted(_to_tuples(_to_arrow(result)), key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return [value for (value,) in rows(df, column)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""
    actual_rows = rows(result)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def components(edges: Iterable[tuple]) -> list[tuple]:
    """Compute connected components by merging one edge at a time.

    Return (node, smallest node in its component, component size) for each non-isolated node.
    """
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    return [
        (node, min(group), len(group))
        for node, group in groups.items()
        if len(group) > 1
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> Counter[str]:
    """Run the query and count the rows read by file scans, keyed by parent directory name."""

    def iter_file_scans(plan) -> Iterator:
        match plan.getClass().getSimpleName():
            case "AdaptiveSparkPlanExec":
                yield from iter_file_scans(plan.executedPlan())
            case "FileSourceScanExec":
                yield plan
            case name if name.endswith("QueryStageExec"):
                yield from iter_file_scans(plan.plan())
            case _:
                for i in range(plan.children().size()):
                    yield from iter_file_scans(plan.children().apply(i))

    df.collect()
    counts = Counter()
    for scan in iter_file_scans(df._jdf.queryExecution().executedPlan()):
        table = scan.relation().location().rootPaths().head().getParent().getName()
        counts[table] += scan.metrics().apply("numOutputRows").value()
    return counts


def get_files_by_partition(df: DataFrame) -> dict[date | None, set[str]]:
    """Return the input files of a table, grouped by date partition."""
    files_by_date = defaultdict(set)
    for path in df.inputFiles():
        files_by_date[folder_day(path.rpartition("/")[0])].add(path)
    return dict(files_by_date)


def get_rewritten_partitions(
    before_df: DataFrame, after_df: DataFrame
) -> set[date | None]:
    """Return the date partitions whose files differ between two snapshots of a table."""
    old_files = get_files_by_partition(before_df)
    new_files = get_files_by_partition(after_df)
    return {
        day for day in old_files | new_files if old_files.get(day) != new_files.get(day)
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has none.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the column names, column types and rows match the output of the SQL query."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, actual.column_names
    type_ids = [
        [column.type.id for column in table.schema] for table in (actual, expected)
    ]
    assert (
        type_ids[0] == type_ids[1]
    ), f"found {actual.schema.types}, expected {expected.schema.types}"
    assert_rows_equal(actual, _to_tuples(expected))
