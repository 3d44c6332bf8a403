"""Run data quality checks concurrently and report each as a pass, a warning or an error."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from spendmart.quality.checks import ERROR, PASS, WARN
from spendmart.session import run_concurrently
from spendmart.sources.literals import literal_table
from spendmart.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

Relations = Mapping[str, DataFrame]
# Input to an aggregate check: a relation name, or a function deriving a DataFrame from relations.
Source = str | Callable[[Relations], DataFrame]

_REPORT_SCHEMA = (
    "relation string, check_name string, column_name string, "
    "severity string, failures bigint, status string"
)
_CHECK_ERRORS = (PySparkException, Py4JJavaError, KeyError)


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check and its severity. Failures are counted in one of two ways.

    ``tallies`` maps sources to aggregate expressions, whose results are summed. All aggregates on
    the same source run in a single scan, so prefer it for checks that can share work.
    ``violations`` builds a DataFrame of failing rows to count, for standalone checks.

    A shared source may fail for a reason unrelated to this check. In that case the aggregate is
    evaluated against ``fallback``.
    """

    relation: str
    name: str
    column: str = "*"
    severity: str = ERROR
    tallies: Mapping[Source, Column] = field(default_factory=dict)
    violations: Callable[[Relations], DataFrame] | None = None
    fallback: Source | None = None


class CheckResult(NamedTuple):
    """The result of one check. ``failures`` is None if the check could not be evaluated."""

    relation: str
    check_name: str
    column_name: str
    severity: str
    failures: int | None
    status: str


@dataclass(frozen=True)
class QualityReport:
    """The results of a suite of checks."""

    results: tuple[CheckResult, ...]

    @property
    def totals(self) -> dict[str, int]:
        """The number of checks with each status: ``pass``, ``warn`` and ``error``."""
        counts = Counter(result.status for result in self.results)
        return {status: counts[status] for status in (PASS, WARN, ERROR)}

    @property
    def passed(self) -> bool:
        """True if no check has the ``error`` status. Warnings are ignored."""
        return self.totals[ERROR] == 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return literal_table(spark, self.results, _REPORT_SCHEMA)


Counts = list[tuple[Check, int | None]]


def run_checks(
    spark: SparkSession, relations: Relations, checks: Sequence[Check]
) -> QualityReport:
    """Run all checks concurrently, collecting only their failure counts to the driver.

    A failing check does not stop the others. A check that cannot be evaluated, for example
    because its column is missing, is logged and reported as failed.
    """
    checks_by_source: dict[Source, list[Check]] = defaultdict(list)
    for check in checks:
        for source in check.tallies:
            checks_by_source[source].append(check)
    jobs = [
        partial(_run_aggregate_checks, relations, source, batch)
        for source, batch in checks_by_source.items()
    ]
    jobs += [
        partial(_count_violations, relations, check)
        for check in checks
        if check.violations
    ]

    counts_by_check: dict[Check, list[int | None]] = defaultdict(list)
    with scratch_scope(spark):
        for counts in run_concurrently(spark, lambda job: job(), jobs):
            for check, count in counts:
                counts_by_check[check].append(count)
    report = QualityReport(
        tuple(_build_check_result(check, counts_by_check[check]) for check in checks)
    )
    logger.info("checks finished: %s", report.totals)
    return report


def _run_aggregate_checks(
    relations: Relations,
    source: Source,
    checks: Sequence[Check],
    instead: Source | None = None,
) -> Counts:
    """Compute all aggregates in one scan. On error, retry each check alone to isolate the cause."""
    input_source = instead or source
    try:
        df = (
            relations[input_source]
            if isinstance(input_source, str)
            else input_source(relations)
        )
        row = df.agg(*(check.tallies[source] for check in checks)).first()
    except _CHECK_ERRORS:
        if len(checks) > 1:
            return [
                count
                for check in checks
                for count in _run_aggregate_checks(relations, source, [check])
            ]
        if checks[0].fallback and not instead:
            return _run_aggregate_checks(relations, source, checks, checks[0].fallback)
        return _not_evaluated(checks[0])
    return [(check, int(count or 0)) for check, count in zip(checks, row)]


def _count_violations(relations: Relations, check: Check) -> Counts:
    try:
        return [(check, check.violations(relations).count())]
    except _CHECK_ERRORS:
        return _not_evaluated(check)


def _not_evaluated(check: Check) -> Counts:
    logger.exception(
        "cannot evaluate %s on %s.%s", check.name, check.relation, check.column
    )
    return [(check, None)]


def _build_check_result(check: Check, counts: Sequence[int | None]) -> CheckResult:
    failures = None if None in counts else sum(counts)
    status = PASS if failures == 0 else check.severity
    return CheckResult(
        check.relation, check.name, check.column, check.severity, failures, status
    )
