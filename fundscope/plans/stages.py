"""Batch stages that write their outputs: ingest, clean, audit, publish, report and the full flow.

Each stage writes its table once and hands the written table (not the lazy plan) to the next, so
later stages never recompute earlier ones and lineage stays short. Reports are small aggregates
written as headed CSV; the three row tables are Parquet, ``form_d`` partitioned by filing year.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.positions import with_row_position
from fundscope.operators import cleaning, ingest, quality, serving
from fundscope.plans import reports
from fundscope.sources import search_pages, sinks
from fundscope.sources.filings import conform_raw, null_missing_text, write_csv

FLAGGED_EXTRA = (*quality.FLAG_NAMES, "has_any_issue", "quality_tier")
FORM_D_ORDER = [name for name, _, _ in serving.FORM_D_COLUMNS]

AUDIT_REPORTS = ("completeness_report", "issue_summary", "tier_distribution", "quality_scorecard")
EXPORTED_REPORTS = ("fundraising_by_quarter", "capital_by_asset_class", "exemption_breakdown",
                    "fund_size_distribution", "investor_concentration", "yoy_by_asset_class", "master_extract")
OTHER_REPORTS = ("close_rate_by_asset_class", "duplicate_filings", "quality_tier_shares", "top_fundraises",
                 "vintage_cohorts", "field_completeness", "key_findings")


class EmptyInputError(ValueError):
    """Raised when a stage receives no rows; nothing further is written."""


@dataclass
class StageOutputs:
    """Written outputs of a run: name -> (path, row count)."""
    root: str
    written: dict[str, tuple[str, int]] = field(default_factory=dict)

    def add(self, name: str, path: str, rows: int) -> None:
        self.written[name] = (path, rows)

    def manifest(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(n)) for name, (_, n) in self.written.items()]
        return spark.createDataFrame(rows, "output_name string, row_count bigint")


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise EmptyInputError(f"{what} has no rows")


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_one_report(df: DataFrame, root: str, name: str) -> tuple[str, str, int]:
    """Write one report as headed CSV, counting its rows on the way: one file, or many for the extract of all rows."""
    path = _path(root, f"reports/{name}")
    counted = Observation()
    write_csv(df.observe(counted, F.count(F.lit(1)).alias("rows")), path, single_file=name != "master_extract")
    return name, path, int(counted.get["rows"])


# Independent small reports are submitted as concurrent Spark jobs, so their few tasks share the
# cluster instead of leaving it idle while one report runs at a time.
REPORT_WRITERS = 4


def _write_reports(named: list[tuple[str, DataFrame]], root: str, out: StageOutputs | None) -> None:
    """Write each (name, report), several at once; manifest entries keep the list's order."""
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        futures = [pool.submit(_write_one_report, df, root, name) for name, df in named]
        results = [f.result() for f in futures]  # re-raises a failed write
    if out is not None:
        for name, path, rows in results:
            out.add(name, path, rows)


# ---- ingest --------------------------------------------------------------------------------------

def ingest_search_pages(pages: DataFrame, root: str, seed: int = ingest.DEFAULT_SEED,
                        max_results: int = search_pages.MAX_RESULTS, out: StageOutputs | None = None) -> DataFrame:
    """Landed pages -> raw filing rows. Writes the quarantined copies and the ingested table."""
    spark = pages.sparkSession
    quarantine_path = _path(root, "quarantined_pages")
    sinks.write_table(search_pages.quarantine_pages(pages), quarantine_path)
    rows = ingest.ingest_hits(search_pages.read_search_hits(pages, max_results), seed)
    _require_rows(rows, "the ingested search hits")
    raw_path = _path(root, "raw_filings_ingested")
    sinks.write_table(rows, raw_path)
    written = sinks.read_table(spark, raw_path, list(ingest.INGESTED_COLUMNS))
    if out is not None:
        out.add("quarantined_pages", quarantine_path, spark.read.parquet(quarantine_path).count())
    return written


# ---- clean and audit -----------------------------------------------------------------------------

def clean_stage(raw: DataFrame, root: str, as_of: str | dt.date | None = None,
                out: StageOutputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean raw filings (missing tokens already NULL), write ``clean_filings``; return it and the summary."""
    _require_rows(raw, "the raw filings input")
    spark = raw.sparkSession
    path = _path(root, "clean_filings")
    clean = cleaning.clean_filings(raw, as_of)
    sinks.write_table(clean, path)
    written = sinks.read_table(spark, path)
    summary = cleaning.cleaning_summary(raw, written)
    _write_one_report(summary, root, "cleaning_summary")
    if out is not None:
        out.add("clean_filings", path, written.count())
    return written, summary


def audit_stage(clean: DataFrame, root: str, out: StageOutputs | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add quality flags and tiers, write ``flagged_filings`` and the four audit reports."""
    spark = clean.sparkSession
    path = _path(root, "flagged_filings")
    sinks.write_table(quality.add_quality_flags(clean), path)
    flagged = sinks.read_table(spark, path)
    completeness = quality.completeness_report(clean)
    audit = {
        "completeness_report": completeness,
        "issue_summary": quality.issue_summary(flagged),
        "tier_distribution": quality.tier_distribution(flagged),
        "quality_scorecard": quality.quality_scorecard(flagged, completeness),
    }
    _write_reports(list(audit.items()), root, out)
    sinks.write_scorecard_json(audit["quality_scorecard"], _path(root, "reports/quality_scorecard_json"))
    if out is not None:
        out.add("flagged_filings", path, flagged.count())
    return flagged, audit


# ---- serving table and reports -------------------------------------------------------------------

def publish_form_d(flagged: DataFrame, root: str, out: StageOutputs | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace ``form_d`` (partitioned by filing_year) with the conformed rows; return it and verify_load."""
    spark = flagged.sparkSession
    path = _path(root, "form_d")
    # Each task writes its rows of every year where they are read. Gathering the years first would shuffle the whole table.
    sinks.write_table(serving.conform_to_schema(flagged), path, partition_by=("filing_year",))
    form_d = read_form_d(spark, path)
    check = serving.verify_load(form_d)
    _write_one_report(check, root, "verify_load")
    _write_one_report(serving.unfit_amounts(flagged), root, "unfit_amounts")
    if out is not None:
        out.add("form_d", path, form_d.count())
    return form_d, check


def read_form_d(spark: SparkSession, path: str) -> DataFrame:
    """Read the serving table back with its declared column order and types (the declared schema
    spares reading file footers to infer one; the partition column takes its declared type)."""
    return spark.read.schema(serving.FORM_D_SCHEMA).parquet(path).select(*FORM_D_ORDER)


def export_reports(form_d: DataFrame, root: str, out: StageOutputs | None = None) -> DataFrame:
    """Write the seven exported reports as headed CSV and return the key findings."""
    _require_rows(form_d, "form_d")
    _write_reports([(name, getattr(reports, name)(form_d)) for name in EXPORTED_REPORTS], root, out)
    return reports.key_findings(form_d)


def write_other_reports(form_d: DataFrame, root: str, out: StageOutputs | None = None) -> None:
    _write_reports([(name, getattr(reports, name)(form_d)) for name in OTHER_REPORTS], root, out)


def run_full_flow(raw: DataFrame, root: str, as_of: str | dt.date | None = None,
                  out: StageOutputs | None = None) -> DataFrame:
    """Raw filings -> clean -> audit -> form_d -> every report. Returns the manifest of outputs."""
    spark = raw.sparkSession
    out = out or StageOutputs(root)
    clean, _ = clean_stage(raw, root, as_of, out)
    flagged, _ = audit_stage(clean, root, out)
    form_d, _ = publish_form_d(flagged, root, out)
    export_reports(form_d, root, out)
    write_other_reports(form_d, root, out)
    return out.manifest(spark)


def acquire_full_flow(pages: DataFrame, root: str, as_of: str | dt.date | None = None,
                      seed: int = ingest.DEFAULT_SEED) -> DataFrame:
    """Landed search pages -> ingested raw filings (written) -> the full flow. Returns the manifest."""
    spark = pages.sparkSession
    out = StageOutputs(root)
    ingested = ingest_search_pages(pages, root, seed)
    raw = null_missing_text(conform_raw(with_row_position(ingest.as_raw_text(ingested))))
    out.add("raw_filings", _path(root, "raw_filings_ingested"), ingested.count())
    return run_full_flow(raw, root, as_of, out)
