"""Evaluate the data quality checks for each snapshot of a close and report the results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.checks import Check
from cellarbook.operators.joins import lookup_join
from cellarbook.plans.quality.stages import join_expected_values
from cellarbook.schemas import CONTROL_TOTAL_COLUMNS, SNAPSHOT_KEYS


class CloseFailed(RuntimeError):
    """Raised when any snapshot fails a check. Passing snapshots are still published."""


def evaluate_checks(
    metric_dfs: list[DataFrame],
    expected: DataFrame | None,
    checks: dict[str, list[Check]],
) -> DataFrame:
    """Return each snapshot's metrics, all its ``failures``, and the first ``failed_stage`` or null."""
    failure_exprs = [
        f"CASE WHEN NOT {check.passed} THEN struct('{stage}' AS stage, {check.fields}) END"
        for stage, stage_checks in checks.items()
        for check in stage_checks
    ]
    return (
        join_expected_values(metric_dfs, expected)
        .withColumn(
            "failures", F.expr(f"array_compact(array({', '.join(failure_exprs)}))")
        )
        .withColumn("failed_stage", F.get("failures", 0).stage)
    )


def first_failed_stage_failures() -> Column:
    """Filter ``failures`` to the first failed stage, since later failures often cascade from it."""
    return F.filter("failures", lambda failure: failure.stage == F.col("failed_stage"))


def _format_number(value: Column) -> Column:
    return F.call_function("format_number", value, F.lit("0.######"))


def extract_metrics(check_results: DataFrame) -> DataFrame:
    """Return the metrics in ``check_results`` for aggregation with those of a later stage."""
    return check_results.drop("failures", "failed_stage", *CONTROL_TOTAL_COLUMNS)


def filter_passing_snapshots(df: DataFrame, check_results: DataFrame) -> DataFrame:
    """Filter ``df`` to the snapshots with no failed checks."""
    failed_snapshots = check_results.where(F.col("failed_stage").isNotNull()).select(
        *SNAPSHOT_KEYS
    )
    return lookup_join(df, failed_snapshots, SNAPSHOT_KEYS, "left_anti")


@dataclass(frozen=True)
class CloseResult:
    """The segmented ``products`` to publish, and the check results (``verdicts``) for all snapshots."""

    products: DataFrame
    verdicts: DataFrame

    def failed_checks(self) -> DataFrame:
        """Return one row per failed check, with its snapshot, stage, and observed and expected values."""
        return self.verdicts.select(*SNAPSHOT_KEYS, F.inline("failures"))

    def run_log(self) -> DataFrame:
        """Return one row per snapshot with a success flag and any failed stage and error message."""

        def format_failure(failure: Column) -> Column:
            values = (
                _format_number(failure.observed),
                _format_number(failure.expected),
            )
            return F.format_string(
                "%s: found %s, expected %s", failure.check_name, *values
            )

        messages = F.transform(first_failed_stage_failures(), format_failure)
        failed = F.col("failed_stage").isNotNull()
        return self.verdicts.select(
            *SNAPSHOT_KEYS,
            (~failed).alias("succeeded"),
            "failed_stage",
            F.when(failed, F.array_join(messages, "; ")).alias("message"),
        )

    def raise_on_failure(self) -> None:
        """Raise ``CloseFailed`` with per-stage snapshot counts if any snapshot failed."""
        per_stage = (
            self.verdicts.dropna(subset="failed_stage").groupBy("failed_stage").count()
        )
        summaries = [
            f"{n_snapshots} at {stage}"
            for stage, n_snapshots in sorted(per_stage.collect())
        ]
        if summaries:
            raise CloseFailed(f"Snapshots stopped: {', '.join(summaries)}.")
