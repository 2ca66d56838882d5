"""Queries that build, refresh and report from the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by

from tracegap.jobs import chain, ingest, report, transform
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.skew import join_by_group
from tracegap.plans import reports
from tracegap.queries import inputs
from tracegap.sources.gap_csv import GapCsvFolder
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.tables import Feed, read_table


def refresh_gap_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloads and recompute only the affected sessions in a stored gap fact table."""
    archive = inputs.create_populated_archive(spark, data_dir)
    marts = inputs.create_gap_fact_marts(spark, data_dir)
    ingested_sessions = ingest.ingest(Feed.read(spark, data_dir), archive)
    transform.refresh_marts_ungated(archive, ingested_sessions, marts)
    gap_fact = marts.gaps.read()
    is_refreshed = col("download_id").isNotNull().alias("refreshed")
    return join_by_group(gap_fact, ingested_sessions, SESSION_KEY, "left").select(
        *gap_fact.columns, is_refreshed
    )


def driver_gap_report(
    spark: SparkSession, data_dir: str, code: str = "zav1"
) -> DataFrame:
    """Return one driver's time gains and losses along the lap from the stored gap fact table."""
    return report.driver_report(inputs.create_gap_fact_marts(spark, data_dir), code)


def export_gap_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each driver's gap table as a CSV file and read the files back."""
    folder = GapCsvFolder(spark, new_scratch_path(spark, "reports"))
    folder.write(inputs.compute_gap_fact(spark, data_dir))
    return folder.read()


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reports, refresh them after an ingest and return each report's outcome."""
    archive = inputs.create_populated_archive(spark, data_dir)
    marts = inputs.create_gap_fact_marts(spark, data_dir)
    folder = GapCsvFolder(spark, new_scratch_path(spark, "reports"))
    report.export_reports(marts, folder)
    ingested_sessions = ingest.ingest(Feed.read(spark, data_dir), archive)
    transform.refresh_marts_ungated(archive, ingested_sessions, marts)
    outcomes = report.export_reports(marts, folder, ingested_sessions).drop("path")

    final_delta = max_by("acumulado_s", "trecho_inicio_m").alias("final_delta_seconds")
    report_stats = (
        folder.read()
        .groupBy(*ENTRANT_KEY)
        .agg(count("*").alias("data_lines"), final_delta)
    )
    return (
        folder.manifest()
        .select(*ENTRANT_KEY, col("path").alias("report_path"))
        .join(outcomes, ENTRANT_KEY, "left")
        .join(report_stats, ENTRANT_KEY, "left")
        .fillna({"outcome": "kept", "data_lines": 0})
        .select(
            *ENTRANT_KEY, "outcome", "report_path", "data_lines", "final_delta_seconds"
        )
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for each driver's report."""
    return reports.driver_summary(inputs.compute_gap_fact(spark, data_dir))


def extreme_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's two worst segments and best segment, with labels."""
    return reports.extreme_segments(inputs.compute_gap_fact(spark, data_dir))
