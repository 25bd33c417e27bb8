"""Logging helpers for job reports."""

import logging
from typing import TypeVar

log = logging.getLogger("storescan")

Report = TypeVar("Report")


def log_report(report: Report) -> Report:
    """Log a job's summary report and return it unchanged."""
    log.info("%s", report)
    return report
