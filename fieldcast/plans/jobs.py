"""What all batch jobs share: a check of their paths, and a report."""

from __future__ import annotations

import inspect
import logging
import time
from collections.abc import Callable, Iterable, Mapping
from functools import wraps
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from fieldcast.concurrency import map_concurrently
from fieldcast.sources.storage import Folder

log = logging.getLogger(__name__)


class Report(dict[str, list[dict[str, Any]]]):
    """Named sections of a few rows each, logged as they are added."""

    def add(self, name: str, rows: Iterable[Mapping[str, Any]]) -> None:
        self[name] = [dict(row) for row in rows]
        lines = [
            ", ".join(f"{key}={value}" for key, value in row.items())
            for row in self[name]
        ]
        log.info("%s:\n  %s", name, "\n  ".join(lines or ["none"]))

    def add_tables(self, **tables: DataFrame) -> None:
        """Compute sections side by side. Their size must not grow with the data."""
        spark = next(iter(tables.values())).sparkSession
        results = map_concurrently(
            spark, lambda table: table.collect(), tables.values()
        )
        for name, rows in zip(tables, results, strict=True):
            self.add(name, (row.asDict() for row in rows))


class JobResult(NamedTuple):
    """A job's main output as it was stored, and its report."""

    table: DataFrame
    report: Report


def spark_job[**P](run: Callable[P, JobResult]) -> Callable[P, JobResult]:
    """Make a job report its paths and its time, and refuse to start if two paths are the same.

    Spark empties an output folder before it reads the input, so writing in place would lose both.
    """

    @wraps(run)
    def checked(*args: P.args, **kwargs: P.kwargs) -> JobResult:
        given = inspect.signature(run).bind(*args, **kwargs).arguments
        paths = {
            name: p
            for name, p in given.items()
            if name.endswith(("_path", "_dir")) and p
        }
        if len({Folder(given["spark"], path).uri for path in paths.values()}) < len(
            paths
        ):
            raise ValueError(
                f"{run.__name__} needs a different path for each of {paths}"
            )
        start = time.monotonic()
        result = run(*args, **kwargs)
        result.report.add(
            "run", [paths | {"seconds": round(time.monotonic() - start, 1)}]
        )
        return result

    return checked
