"""End-to-end discovery pipeline: scan a crawl, then optionally reconcile and deduplicate."""

from dataclasses import dataclass
from datetime import datetime

from storescan.functions.times import to_utc_datetime
from storescan.operators.manifest import WHOLE_CRAWL, FileSelection
from storescan.plans.maintain import DedupeReport, dedupe_registry
from storescan.plans.reconcile import ReconcileReport, reconcile
from storescan.plans.reporting import log
from storescan.plans.scan import LATEST, SAVE_EVERY, ScanReport, scan_crawl
from storescan.signatures import DEFAULT_PLATFORM, FULL, Platform
from storescan.sources.crawls import CrawlSource
from storescan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DiscoveryReport:
    """The report from each step, or None if the step was skipped."""

    scan: ScanReport
    reconciliation: ReconcileReport | None = None
    registry: DedupeReport | None = None


def discover(
    source: CrawlSource,
    warehouse: Warehouse,
    crawl_id: str = LATEST,
    *,
    mode: str = FULL,
    selection: FileSelection = WHOLE_CRAWL,
    scan_name: str = "",
    save_every: int = SAVE_EVERY,
    stop_after: int | None = None,
    with_reconciliation: bool = False,
    with_dedupe: bool = False,
    announce: bool = False,
    platform: Platform = DEFAULT_PLATFORM,
    run_time: datetime | None = None,
) -> DiscoveryReport:
    """Run the steps in order, each after the previous output is written. A failed write raises."""
    run_time = to_utc_datetime(run_time)
    common_options = {"platform": platform, "run_time": run_time}
    checkpoint_options = {
        "scan_name": scan_name,
        "save_every": save_every,
        "stop_after": stop_after,
    }
    scan_report = scan_crawl(
        source,
        warehouse,
        crawl_id,
        mode=mode,
        selection=selection,
        **checkpoint_options,
        **common_options,
    )
    if not with_reconciliation:
        if with_dedupe:
            log.warning(
                "De-duplication is skipped: it runs only after a reconciliation"
            )
        return DiscoveryReport(scan_report)
    reconcile_report = reconcile(warehouse, announce=announce, **common_options)
    dedupe_report = (
        dedupe_registry(warehouse, scan_report.crawl_id) if with_dedupe else None
    )
    return DiscoveryReport(scan_report, reconcile_report, dedupe_report)
