"""Shared plumbing of the jobs: reading inputs, result records and reporting."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger("ratinglab")


@dataclass
class JobResult:
    """What a job produced: its main rows, where it wrote them, and figures it reports."""

    rows: DataFrame
    path: str | None = None
    report: dict = field(default_factory=dict)


def report(job: str, **figures) -> dict:
    """Log a job's figures (row counts, errors) and return them."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in figures.items()))
    return figures
