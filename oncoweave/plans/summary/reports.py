"""Jobs that write the main report: for all participants, per cohort and per participant."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.status import Vocabulary
from oncoweave.operators.columns import project_columns, stack_tables
from oncoweave.operators.filters import slice_cohort, select_entity
from oncoweave.operators.joins import join_on
from oncoweave.operators.sequences import order_by_time
from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.plans.summary.settings import Panel, SummarySettings
from oncoweave.plans.views.observations import BIOPSY_KEY, get_cohort_memberships
from oncoweave.sinks.delimited import write_report, write_partitioned_reports
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# Broader than the standard report: includes growth-pathway genes and calls the lab did not report.
RESEARCH_SETTINGS = SummarySettings(
    markers=Panel(("EGFR", "ER", "HER2", "PR"), ("status",)),
    copy_numbers=Panel(("EGFR", "MYC"), ("copy_number_result",)),
    variants=Panel(("KRAS", "TP53"), ("result_type",)),
    vocabulary=Vocabulary(
        positive=("High Expression", "positive", "3+"),
        negative=("Low Expression", "negative"),
    ),
)


class ReportRun:
    """Materializes the main report once so that multiple outputs can be written from it.

    ``summary`` holds the report, filtered to ``members`` if given. Rows excluded only for an
    invalid id or date go to ``quarantine.parquet`` in ``folder``. The number of biopsies with
    insufficient data for a subtype is logged as a warning.
    """

    def __init__(
        self,
        study: Study,
        settings: SummarySettings | None,
        folder: str,
        members: DataFrame | None = None,
    ):
        self.builder = builder = SummaryBuilder.for_study(study, settings)
        self._folder = folder
        observations = builder.observations(study.read)
        if members is not None:
            observations = slice_cohort(observations, "participant", members)
        unclassified_count = F.count_if(builder.is_unclassified())
        (self.summary, metrics), _ = run_concurrently(
            study.spark,
            [
                lambda: materialize_with_metrics(
                    builder.report(observations), open=unclassified_count
                ),
                lambda: publish_table(
                    builder.rejected(study.read), folder, "quarantine"
                ),
            ],
        )
        if metrics["open"]:
            log.warning(
                "%d biopsies have too little information for a subtype; audit_unclassified lists "
                "them, and unmapped_status_values shows spellings that the vocabulary lacks",
                metrics["open"],
            )

    def write(self, name: str, rows: DataFrame) -> None:
        """Write rows of the report as TSV, sorted by participant and date."""
        path = files.join(self._folder, name)
        write_report(rows, path, BIOPSY_KEY, self.builder.layout.captions, replace=True)

    def write_timeline(self, participant: int) -> DataFrame:
        """Write one participant's rows, with their number in the path instead of in a column."""
        timeline_df = select_entity(self.summary, "participant", participant)
        path = files.join(self._folder, f"participant_{participant}")
        write_report(
            timeline_df,
            path,
            BIOPSY_KEY[1:],
            self.builder.layout.captions[1:],
            replace=True,
        )
        return timeline_df


def participant_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Write the main report: statuses, subtype, copy numbers and variants for each biopsy.

    The report is written as TSV to ``summary`` in the output folder, sorted by participant and
    date. Rows excluded only for an invalid id or date go to ``quarantine.parquet``. A rerun
    overwrites both. The number of biopsies with insufficient data for a subtype is logged as a
    warning.
    """
    folder = resolve_output_folder(spark, output_dir, "participant_summary")
    run = ReportRun(Study(spark, data_dir), settings, folder)
    run.write("summary", run.summary)
    return run.summary


def summary_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: Sequence[int] = (132, 133, 135, 136, 137, 147),
    participant: int | None = 111,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Build the main report once and write the full, cohort and single-participant reports.

    The outputs are ``summary``, ``cohort`` and ``participant_<number>``, plus the quarantine table,
    and a rerun overwrites them. An empty cohort or a participant number of 0 or less disables that
    report. The result is the union of the reports, labeled by ``report``; ``warned`` flags rows
    with insufficient data for a subtype.
    """
    folder = resolve_output_folder(spark, output_dir, "summary_report_run")
    run = ReportRun(Study(spark, data_dir), settings, folder)
    reports = {"all": run.summary}
    write_tasks = [partial(run.write, "summary", run.summary)]
    if cohort:
        reports["cohort"] = slice_cohort(run.summary, "participant", cohort)
        write_tasks.append(partial(run.write, "cohort", reports["cohort"]))
    if (participant or 0) > 0:
        reports["single"] = slice_cohort(run.summary, "participant", [participant])
        write_tasks.append(partial(run.write_timeline, participant))
    run_concurrently(spark, write_tasks)
    warning_flag = run.builder.is_unclassified().alias("warned")
    return stack_tables(
        df.select(F.lit(name).alias("report"), "*", warning_flag)
        for name, df in reports.items()
    )


def participant_summary_id_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    low: int = 100,
    high: int = 200,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Write the main report for participant numbers in the half-open range ``[low, high)``."""
    range_settings = replace(settings or SummarySettings(), id_range=(low, high))
    return participant_summary(spark, data_dir, output_dir, range_settings)


def custom_panel_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main report for the research panels, with unreported calls included."""
    return participant_summary(spark, data_dir, output_dir, RESEARCH_SETTINGS)


def cohort_summary_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members_dir: str | None = None,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Write the main report once for each cohort, with all biopsies of its members.

    The reports go to ``cohorts/cohort=<name>``, and a rerun overwrites them all. ``members_dir``
    points to an alternative ``cohort_members`` table's folder, such as the output of
    ``select_cohort``.
    """
    folder = resolve_output_folder(spark, output_dir, "cohort_summary_reports")
    run, members = run_concurrently(
        spark,
        [
            lambda: ReportRun(Study(spark, data_dir), settings, folder),
            lambda: materialize(
                get_cohort_memberships(Study(spark, members_dir or data_dir))
            ),
        ],
    )
    layout = run.builder.layout
    joined_df = join_on(run.summary, members, ["participant"])
    reports_df = project_columns(joined_df, ["cohort", *layout.columns])
    path = files.join(folder, "cohorts")
    write_partitioned_reports(
        reports_df, path, "cohort", BIOPSY_KEY, layout.captions, replace=True
    )
    return reports_df


def single_participant_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    participant: int = 111,
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Write one participant's timeline to ``participant_<number>``, sorted by date.

    The default participant is the labs' control material. A number of 0 or less disables the
    report: the result is empty and nothing is written.
    """
    study = Study(spark, data_dir)
    participant_settings = replace(
        settings or SummarySettings(), id_range=(participant, participant + 1)
    )
    if participant <= 0:
        report_df = SummaryBuilder.for_study(study, participant_settings).build(
            study.read
        )
        return report_df.drop("participant").limit(0)
    folder = resolve_output_folder(spark, output_dir, "single_participant_report")
    return ReportRun(study, participant_settings, folder).write_timeline(participant)


def per_participant_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: str = "tumor_board",
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Write a separate timeline for every member of a cohort in a single pass.

    The reports go to ``participants/participant=<number>``, and a rerun overwrites them all. The
    result contains their rows, with ``line_no`` as the row number within each report.
    """
    study = Study(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "per_participant_reports")
    run = ReportRun(
        study,
        settings,
        folder,
        get_cohort_memberships(study).filter(F.col("cohort") == cohort),
    )
    layout = run.builder.layout
    path = files.join(folder, "participants")
    write_partitioned_reports(
        run.summary,
        path,
        "participant",
        BIOPSY_KEY[1:],
        layout.captions[1:],
        replace=True,
    )
    numbered_df = order_by_time(["participant"], "biopsy_date").apply(
        run.summary, lambda rows, timeline: timeline.running_count(rows, "line_no")
    )
    numbered_df = numbered_df.withColumn("line_no", F.col("line_no").cast("int"))
    return project_columns(numbered_df, ["participant", "line_no", *layout.columns[1:]])
