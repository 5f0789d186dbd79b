"""Run the monthly close in stages, checkpointing each layer so the run can be inspected and resumed.

A snapshot that fails a stage keeps its rows up to that stage and is excluded from later stages.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellarbook.plans.close.outputs import Outputs
from cellarbook.plans.close.verdicts import (
    CloseResult,
    first_failed_stage_failures,
    evaluate_checks,
    extract_metrics,
    filter_passing_snapshots,
)
from cellarbook.plans.quality import stages
from cellarbook.plans.reconcile.cleaning import clean_export
from cellarbook.plans.reconcile.merging import merge_exports
from cellarbook.plans.reconcile.revenue import compute_revenue_lines
from cellarbook.plans.segments.labels import with_segments
from cellarbook.sources import filesystem
from cellarbook.sources.exports import Exports, read_expected_values, read_exports
from cellarbook.sources.tables import (
    in_months,
    month_folder,
    collect_months,
    read_months,
    write_months,
)
from cellarbook.workspace import materialize, resolve_output_folder, run_concurrently


@dataclass(frozen=True)
class StagedRun:
    """A resumable run that executes each step once and writes only the partitions for ``months``.

    After a step's last file is written, each of its month partitions gets a completion marker with
    the run id. A partition without that marker is partially written, belongs to another run or is
    new to this one, so the step is rerun.
    """

    outputs: Outputs
    months: Sequence[date]
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _once(self, name: str, write: Callable[[], object]) -> None:
        spark = self.outputs.spark
        path = self.outputs.path(name)
        markers = [
            f"{month_folder(path, month)}/_FINISHED_{self.run_id}"
            for month in self.months
        ]
        if not markers or not all(
            filesystem.exists(spark, marker) for marker in markers
        ):
            write()
            filesystem.write_markers(spark, markers)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to this run's month partitions of the table ``name``, and read them back."""
        path = self.outputs.path(name)
        self._once(name, partial(write_months, df, path, self.months))
        return read_months(self.outputs.spark, path, df.schema, self.months)

    def reconcile(
        self,
        exports: Exports,
        expected: DataFrame | None,
        required_snapshots: DataFrame | None = None,
        on_stage: Callable[[str], None] = lambda stage: None,
    ) -> CloseResult:
        """Write each stage under ``stages`` and validate it. The clean layers keep all their columns.

        ``required_snapshots`` are validated even if they have no rows. ``on_stage`` is called with
        each stage's name once that stage is written and validated.
        """
        all_checks = stages.CHECKS_BY_STAGE

        def validate_stage(stage: str, *metric_dfs: DataFrame) -> DataFrame:
            stages_run = list(all_checks)[: list(all_checks).index(stage) + 1]
            evaluated = evaluate_checks(
                list(metric_dfs),
                expected,
                {name: all_checks[name] for name in stages_run},
            )
            evaluated = evaluated.withColumn("failures", first_failed_stage_failures())
            stored = self.store(f"stages/verdicts/{stage}", evaluated)
            on_stage(stage)
            return stored

        def store_clean(
            kind: str, df: DataFrame, check_results: DataFrame
        ) -> DataFrame:
            return self.store(
                f"stages/clean_{kind}",
                filter_passing_snapshots(clean_export(kind, df), check_results),
            )

        check_results = validate_stage(
            "inputs",
            stages.measure_inputs(exports),
            *([] if required_snapshots is None else [required_snapshots]),
        )

        cleaning_tasks = [
            partial(store_clean, kind, df, check_results)
            for kind, df in exports.items()
        ]
        clean = Exports(*run_concurrently(self.outputs.spark, *cleaning_tasks))
        clean_metrics = stages.measure_clean_exports(clean)
        check_results = validate_stage(
            "clean_web", extract_metrics(check_results), *clean_metrics
        )

        merged = self.store(
            "stages/merged",
            filter_passing_snapshots(merge_exports(clean), check_results),
        )
        check_results = validate_stage(
            "join", extract_metrics(check_results), stages.measure_join(merged)
        )

        lines = self.store(
            "stages/revenue",
            compute_revenue_lines(filter_passing_snapshots(merged, check_results)),
        )
        check_results = validate_stage(
            "revenue", extract_metrics(check_results), stages.measure_revenue(lines)
        )

        lines = filter_passing_snapshots(lines, check_results)
        segmented = self.store("stages/segments", with_segments(lines))
        segment_metrics = stages.measure_lists(lines, segmented)
        check_results = validate_stage(
            "segments", extract_metrics(check_results), segment_metrics
        )
        return CloseResult(
            materialize(filter_passing_snapshots(segmented, check_results)),
            check_results,
        )

    def deliver(self, result: CloseResult) -> None:
        """Write the segment lists, the report and the failed checks, and mark the months as closed."""
        steps = self.outputs.steps(
            result.products, result.failed_checks(), self.months
        ).items()
        with self.outputs.delivering(self.months):
            run_concurrently(
                self.outputs.spark, *(partial(self._once, *step) for step in steps)
            )


def run_close_in_stages(
    exports: Exports,
    expected: DataFrame | None,
    outputs: Outputs,
    months: Sequence[date] | None = None,
    run_id: str | None = None,
    on_stage: Callable[[str], None] = lambda stage: None,
) -> CloseResult:
    """Publish the same outputs as ``run_close`` using a ``StagedRun``.

    Rerunning with the same ``run_id`` skips the steps already completed for these months.
    """
    if months is not None:
        exports = exports.where(in_months(months))
    run = StagedRun(
        outputs, collect_months(exports.stacked()), run_id or uuid.uuid4().hex
    )
    result = run.reconcile(exports, expected, on_stage=on_stage)
    run.deliver(result)
    return result


def close_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the staged close and return each snapshot's outcome, with any failed stage and reason.

    With ``strict``, failed snapshots raise ``CloseFailed`` after the others are published.
    """
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    expected = read_expected_values(spark, data_dir)
    result = run_close_in_stages(read_exports(spark, data_dir), expected, outputs)
    if strict:
        result.raise_on_failure()
    return result.run_log()
