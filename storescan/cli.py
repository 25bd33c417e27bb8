"""Find storefronts in web crawls, keep a registry of them and analyse them."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from storescan.functions.times import to_utc_datetime
from storescan.operators.manifest import DEFAULT_CRAWL, FileSelection
from storescan.plans import derive, load, maintain
from storescan.plans.backfill import OBSERVATION_TABLES, backfill
from storescan.plans.discover import discover
from storescan.plans.reconcile import reconcile, repair_queue
from storescan.plans.refresh import daily_refresh
from storescan.plans.reporting import log
from storescan.plans.scan import LATEST, SAVE_EVERY, resolve_crawl
from storescan.plans.views import run_sql
from storescan.queries import catalog
from storescan.session import build_session
from storescan.signatures import DEFAULT_PLATFORM_DOMAIN, FULL, Platform
from storescan.sources import schemas
from storescan.sources.crawls import CrawlFiles, CrawlTables
from storescan.sources.trial import TrialWarehouse
from storescan.sources.warehouse import Warehouse
from storescan.streaming import discovery, monitors, runner
from storescan.streaming.archives import ListedArchives

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], object]

# The streaming jobs on Parquet files, and the table whose rows each of them expects.
_STREAM_INPUT_SCHEMAS = {
    "discover": schemas.RECORDS,
    "reconcile": schemas.STAGING,
    "staging-rate": schemas.STAGING,
    "latest-snapshots": schemas.SNAPSHOTS,
    "refresh-cadences": schemas.CHANGES,
    "price-alerts": schemas.CHANGES,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    opened = TrialWarehouse if options.dry_run else Warehouse
    options.command(opened(build_session(options.local), options.warehouse), options)


def _create_tables(warehouse: Warehouse, options: Options) -> None:
    """Create every declared table that is missing."""
    load.create_tables(warehouse)


def _load(warehouse: Warehouse, options: Options) -> None:
    """Append the tables of another folder, partitioned and clustered as declared."""
    source = Warehouse(warehouse.spark, options.source)
    names = options.tables or [
        name for name, table in schemas.TABLES.items() if source.has(table)
    ]
    load.load_tables(source, warehouse, [schemas.TABLES[name] for name in names])


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Add late observations, and replace the days of the change logs that they affect."""
    source = Warehouse(warehouse.spark, options.delivery)
    late = {
        layout.name: source.read(layout)
        for layout in OBSERVATION_TABLES
        if source.has(layout)
    }
    if not late:
        raise FileNotFoundError(
            f"{options.delivery} holds no table of dated observations"
        )
    backfill(warehouse, late, run_time=options.run_time)


def _load_crawl(warehouse: Warehouse, options: Options) -> None:
    """Load a published crawl's manifest and records into tables."""
    source = _build_crawl_files(warehouse, options)
    selection = _build_file_selection(options)
    load.load_crawl(
        source, warehouse, options.crawl, selection, run_time=options.run_time
    )


def _ingest_json(warehouse: Warehouse, options: Options) -> None:
    """Append JSON lines to a table and set aside those that do not fit."""
    layout = schemas.TABLES[options.table]
    load.ingest_json(warehouse, layout, options.path, run_time=options.run_time)


def _add_column(warehouse: Warehouse, options: Options) -> None:
    """Add a nullable column to a table without rewriting it."""
    load.add_column(warehouse, schemas.TABLES[options.table], options.definition)


def _discover(warehouse: Warehouse, options: Options) -> None:
    """Scan a crawl and stage its storefronts; optionally reconcile and de-duplicate."""
    discover(
        (
            _build_crawl_files(warehouse, options)
            if options.crawl_root
            else CrawlTables(warehouse)
        ),
        warehouse,
        options.crawl,
        mode=options.mode,
        selection=_build_file_selection(options),
        scan_name=options.scan_name,
        save_every=options.save_every,
        stop_after=options.stop_after,
        with_reconciliation=options.reconcile,
        with_dedupe=options.dedupe,
        announce=options.announce,
        **_get_run_kwargs(options),
    )


def _reconcile(warehouse: Warehouse, options: Options) -> None:
    """Register and queue the staged domains that are new."""
    variant = {"announce": options.announce, "per_crawl": options.per_crawl}
    reconcile(warehouse, **variant, **_get_run_kwargs(options))


def _dedupe(warehouse: Warehouse, options: Options) -> None:
    """Keep only the newest registry row of each canonical domain."""
    maintain.dedupe_registry(
        warehouse, options.crawl, delete_by_id=options.delete_by_id
    )


def _merge_history(warehouse: Warehouse, options: Options) -> None:
    """De-duplicate the registry and move the rows of removed store ids to the surviving ones."""
    maintain.merge_history(warehouse)


def _business_info(warehouse: Warehouse, options: Options) -> None:
    """Record the profiles and contacts that the storefronts of the loaded crawls link to."""
    derive.record_business_info(warehouse, **_get_run_kwargs(options))


def _old_copies(warehouse: Warehouse, options: Options) -> None:
    """Print the folders that rewrites have superseded, to delete once nobody reads them."""
    for layout in filter(warehouse.stored_layout, schemas.TABLES.values()):
        for folder in warehouse.table(layout).old_copies():
            print(folder)


def _upsert_sightings(warehouse: Warehouse, options: Options) -> None:
    """Insert unknown staged domains and move last_seen_at forward on known ones."""
    maintain.upsert_sightings(warehouse, **_get_run_kwargs(options))


def _merge_status(warehouse: Warehouse, options: Options) -> None:
    """Update each store's reachability from its fetch history."""
    maintain.merge_status(warehouse, run_time=options.run_time)


def _repair_queue(warehouse: Warehouse, options: Options) -> None:
    """Queue the active stores that never had a first fetch."""
    repair_queue(warehouse, run_time=options.run_time)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Log the changes between observations, and queue the refreshes that are then due."""
    daily_refresh(warehouse, since=options.since, run_time=options.run_time)


def _rebuild(warehouse: Warehouse, options: Options) -> None:
    """Rebuild derived tables: the named ones, or all."""
    for name, job in derive.build_jobs(options.run_time, options.since).items():
        if not options.tables or name in options.tables:
            job(warehouse)
            log.info("Rebuilt %s", name)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on the rows added to its input table, or on files in a folder."""
    layout = _STREAM_INPUT_SCHEMAS[options.job]
    files = options.files_per_batch
    if options.inbox:
        rows = runner.read_directory_stream(
            warehouse.spark, options.inbox, layout, files
        )
    else:
        rows = runner.read_table_stream(warehouse, layout, files)
    match options.job:
        case "discover":
            manifest = warehouse.read(schemas.CRAWL_MANIFEST)
            job = discovery.stage_arriving_records(
                rows, manifest, warehouse, **_get_run_kwargs(options)
            )
        case "reconcile":
            job = discovery.reconcile_staging_stream(
                rows, warehouse, **_get_run_kwargs(options)
            )
        case "staging-rate":
            job = monitors.track_staging_rate(
                rows, warehouse, platform=options.platform
            )
        case "latest-snapshots":
            job = monitors.track_latest_snapshots(rows, warehouse)
        case "refresh-cadences":
            job = monitors.track_refresh_cadences(
                rows, warehouse, lambda: _get_run_time(options).date()
            )
        case _:
            job = monitors.emit_price_alerts(rows, warehouse)
    runner.run(job, options.every)


def _stream_crawl(warehouse: Warehouse, options: Options) -> None:
    """Follow a crawl's manifest, and stage the storefronts of every archive that it lists."""
    spark, root = warehouse.spark, options.crawl_root
    crawl_id = resolve_crawl(
        CrawlFiles(spark, root, catalog_path=options.catalog), options.crawl
    )
    lines = runner.read_manifest_stream(spark, root, crawl_id, options.files_per_batch)
    archives = ListedArchives(
        warehouse, root, options.tasks, **_get_run_kwargs(options)
    )
    archives.retry(damaged=True)
    runner.run(archives.follow(lines))
    while options.every:
        (pause,) = spark.sql(f"SELECT INTERVAL {options.every}").first()
        time.sleep(pause.total_seconds())
        archives.retry()
        runner.run(archives.follow(lines))


def _query(warehouse: Warehouse, options: Options) -> None:
    """Run a ready-made query. It leaves the warehouse unchanged."""
    texts = dict(setting.partition("=")[::2] for setting in options.set)
    now = _get_run_time(options)
    settings = catalog.parse_query_options(
        options.name, texts, platform=options.platform, run_time=now, today=now.date()
    )
    _write_or_show(
        catalog.QUERIES[options.name](warehouse.spark, options.warehouse, **settings),
        options,
    )


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run a Spark SQL query over the tables and the analytical views."""
    _write_or_show(
        run_sql(warehouse, options.statement, _get_run_time(options).date()), options
    )


def _get_run_time(options: Options) -> datetime:
    return to_utc_datetime(options.run_time)


def _get_run_kwargs(options: Options) -> dict[str, object]:
    return {"platform": options.platform, "run_time": options.run_time}


def _build_crawl_files(warehouse: Warehouse, options: Options) -> CrawlFiles:
    return CrawlFiles(
        warehouse.spark, options.crawl_root, options.tasks, options.catalog
    )


def _build_file_selection(options: Options) -> FileSelection:
    return FileSelection(
        options.first_files,
        options.slice_count,
        options.slices,
        options.files_per_slice,
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storescan", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Command, *groups: Callable, epilog: str | None = None
    ) -> Callable:
        subparser = commands.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for group in (_common_options, *groups):
            group(subparser.add_argument)
        return subparser.add_argument

    table = {"choices": schemas.TABLES, "metavar": "TABLE"}
    command(_create_tables)

    add = command(_load)
    add("source", help="a warehouse, or a folder of <table>.parquet exports")
    add("--tables", nargs="+", help="default: all that the source has", **table)

    add = command(_backfill)
    add("delivery", help="a folder of <table>.parquet exports that hold the late rows")

    add = command(_load_crawl, _crawl_options, _archive_options)
    add("crawl_root", help="the folder or bucket that holds crawl-data/")

    add = command(_ingest_json)
    add("path", help="a file or folder of JSON lines")
    add(
        "--table",
        default=schemas.STAGING.name,
        help="default: the staging log",
        **table,
    )

    add = command(_add_column)
    add("table", **table)
    add("definition", help="name and type, such as 'rating double'")

    add = command(_discover, _crawl_options, _archive_options, _announce_option)
    add(
        "--crawl-root",
        help="scan the published files here, not the warehouse's crawl tables",
    )
    add("--mode", default=FULL, help="'script_only' looks at script addresses alone")
    add("--scan-name", default="", help="a new name reads finished archives again")
    add(
        "--save-every",
        type=int,
        default=SAVE_EVERY,
        metavar="N",
        help="archives of a slice",
    )
    add(
        "--stop-after",
        type=int,
        metavar="N",
        help="leave all but N archives to the next start",
    )
    add(
        "--reconcile",
        action="store_true",
        help="then register and queue the new stores",
    )
    add(
        "--dedupe",
        action="store_true",
        help="after reconciling, de-duplicate the registry",
    )

    add = command(_reconcile, _announce_option)
    add(
        "--per-crawl",
        action="store_true",
        help="for migration checks: insert once per crawl",
    )

    add = command(_dedupe)
    add(
        "--crawl",
        default=DEFAULT_CRAWL,
        help="the crawl whose staged domains are reported",
    )
    add(
        "--delete-by-id",
        action="store_true",
        help="for migration checks: can lose stores",
    )

    for handler in (_merge_history, _upsert_sightings, _merge_status, _repair_queue):
        command(handler)
    command(_business_info)
    command(_old_copies)

    add = command(_refresh)
    add(
        "--since",
        type=date.fromisoformat,
        help="look for changes only from this day on",
    )

    add = command(_rebuild, epilog="tables:\n  " + "\n  ".join(derive.build_jobs()))
    add("--tables", nargs="+", choices=derive.build_jobs(), metavar="TABLE")
    add(
        "--since",
        type=date.fromisoformat,
        help="keep the dated tables' rows before this day",
    )

    add = command(_stream, _stream_options)
    add("job", choices=_STREAM_INPUT_SCHEMAS)
    add(
        "inbox",
        nargs="?",
        help="a folder in which Parquet files arrive, instead of the table",
    )

    add = command(_stream_crawl, _crawl_options, _tasks_option, _stream_options)
    add(
        "crawl_root",
        help="the folder that holds the manifest and receives the archives",
    )

    queries = "queries:\n  " + "\n  ".join(map(catalog.describe, catalog.QUERIES))
    add = command(_query, _output_options, epilog=queries)
    add("name", choices=catalog.QUERIES, metavar="NAME")
    add(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="lists take commas",
    )

    add = command(_sql, _output_options)
    add("statement")
    return parser


def _common_options(add: Callable) -> None:
    add("warehouse", help="the folder that holds the tables")
    add("--local", type=int, metavar="CORES", help="run on this machine")
    add("--dry-run", action="store_true", help="write to scratch copies of the tables")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="an ISO time to use in place of now",
    )
    add(
        "--platform",
        type=Platform.from_domain,
        default=DEFAULT_PLATFORM_DOMAIN,
        metavar="DOMAIN",
        help="the home domain of the commerce platform (default: %(default)s)",
    )


def _crawl_options(add: Callable) -> None:
    add("--crawl", default=LATEST, help="a crawl id, or 'latest' (the default)")
    add(
        "--catalog",
        help="the JSON list of crawls (default: collinfo.json in the crawl root)",
    )


def _archive_options(add: Callable) -> None:
    number = partial(add, type=int, metavar="N")
    number("--first-files", default=0, help="take only the first N archives")
    number("--slice-count", default=1, help="deal the archives into N slices")
    number("--slices", nargs="+", help="take only these slices, to retry them")
    number("--files-per-slice", default=0, help="take at most N archives of each slice")
    _tasks_option(add)


def _tasks_option(add: Callable) -> None:
    add("--tasks", type=int, metavar="N", help="default: a task for every few archives")


def _announce_option(add: Callable) -> None:
    add(
        "--announce",
        action="store_true",
        help="append notices of the new stores to a table",
    )


def _stream_options(add: Callable) -> None:
    add("--every", help="keep running at this interval, such as '5 minutes'")
    add("--files-per-batch", type=int, default=runner.FILES_PER_BATCH, metavar="N")


def _output_options(add: Callable) -> None:
    add("--out", help="write the whole result as Parquet to this new folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="or print N rows (default: 20)",
    )
