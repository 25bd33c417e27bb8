"""Builders for small test tables, pages and archives. All sites and their content are fictional."""

import gzip
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storescan.sources.layout import Layout

NOW = datetime(2025, 3, 31, 23, tzinfo=UTC)
TODAY = NOW.date()

PLATFORM_HEADER = {"X-Vendrel-Stage": "production"}
PLATFORM_SCRIPT = {"Scripts": [{"url": "https://cdn.vendrel.example/app.js"}]}
PLATFORM_LINK = {"Links": [{"href": "https://shop-1.myvendrel.example/"}]}

_PLACEHOLDERS_BY_TYPE = {
    "string": "x",
    "long": 0,
    "double": 1.0,
    "date": TODAY,
    "timestamp": NOW,
}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_arrow_table(layout: Layout, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, or get a placeholder if they are required."""
    placeholders = {
        name: _PLACEHOLDERS_BY_TYPE[layout.schema[name].dataType.typeName()]
        for name in layout.required
    }
    schema = to_arrow_schema(layout.schema.toNullable())
    return pa.Table.from_pylist([placeholders | dict(row) for row in rows], schema)


def write_parquet(path: Path, layout: Layout, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(layout, rows), path)


def make_page(url: object, headers: object = None, html: object = None) -> str:
    """Build the JSON body of a metadata record."""
    envelope = {
        "WARC-Header-Metadata": {"WARC-Target-URI": url},
        "Payload-Metadata": {
            "HTTP-Response-Metadata": {"Headers": headers, "HTML-Metadata": html}
        },
    }
    return json.dumps({"Envelope": envelope})


def make_records(file_path: str, *bodies: str | None) -> list[dict]:
    """Build rows for the records table, numbered from 0."""
    return [
        {
            "file_path": file_path,
            "record_no": record_no,
            "rec_type": "metadata",
            "body": body,
        }
        for record_no, body in enumerate(bodies)
    ]


def make_warc_record(
    body: str | bytes, record_type: str = "metadata", extra: str = ""
) -> bytes:
    content = body.encode() if isinstance(body, str) else body
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{extra}Content-Length: {len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


def make_archive(*bodies: str | bytes) -> bytes:
    """Build a gzip archive with one member per metadata record."""
    return b"".join(gzip.compress(make_warc_record(body)) for body in bodies)


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_crawl_index(manifests: Mapping[str, str]) -> dict[str, bytes]:
    """Build the catalog and manifest files for the given crawls."""
    files = {
        f"crawl-data/{crawl_id}/wat.paths.gz": gzip.compress(text.encode())
        for crawl_id, text in manifests.items()
    }
    catalog = [{"id": crawl_id, "name": "A crawl"} for crawl_id in manifests]
    return files | {"collinfo.json": json.dumps(catalog, indent=2).encode()}
