"""Jobs that write datasets: the medallion layers, Parquet round trips and the CSV export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repolith.operators import enrich, reports
from repolith.plans.reports import snapshot
from repolith.session import as_of_column, new_run_dir
from repolith.sources import files
from repolith.sources.versioned import VersionedTable

GOLD_DATASETS = ("lang_stats", "top_repos_by_language")


def medallion(spark: SparkSession, bronze: DataFrame, out_dir: str,
              as_of: str | datetime | None = None) -> dict[str, str]:
    """Bronze → silver → gold, published under ``out_dir``; returns each dataset's current folder.

    Silver, both gold datasets and the age report are each a versioned table
    (``out_dir/<name>``): a run publishes new versions, so a rerun replaces
    what readers see without deleting earlier files. Silver is written first
    and the gold datasets are computed from the written silver, so the bronze
    source is read once.
    """
    root = out_dir.rstrip("/")
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in
              ("silver", *GOLD_DATASETS, "avg_age_by_language")}
    tables["silver"].write(enrich.silver_enrich(bronze, as_of_column(spark, as_of)))
    silver = tables["silver"].read()
    tables["lang_stats"].write(reports.language_stats(silver))
    tables["top_repos_by_language"].write(reports.top_by_language(silver, 3))
    tables["avg_age_by_language"].write(reports.avg_age_by_language(silver))
    return {name: table.current_path() for name, table in tables.items()}


def medallion_transforms(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Run the medallion layers over the stored table; returns the written silver table."""
    paths = medallion(spark, snapshot(spark, data_dir), new_run_dir(spark, "medallion"), as_of)
    return files.read_parquet(spark, paths["silver"])


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored table to a new folder, then again in overwrite mode; read the folder back.

    The folder is made by this job in this run, so the overwrite replaces
    only what the job itself wrote a moment earlier.
    """
    out = f"{new_run_dir(spark, 'parquet_overwrite')}/repo_snapshot"
    table = snapshot(spark, data_dir)
    table.write.parquet(out)
    table.write.mode("overwrite").parquet(out)
    return files.read_parquet(spark, out)


def parquet_scan(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Write the lang_stats gold dataset and read it back."""
    out = f"{new_run_dir(spark, 'parquet_scan')}/lang_stats"
    silver = enrich.silver_enrich(snapshot(spark, data_dir), as_of_column(spark, as_of))
    reports.language_stats(silver).write.parquet(out)
    return files.read_parquet(spark, out)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as quoted UTF-8 CSV and return the export read back as text."""
    table = snapshot(spark, data_dir)
    out = f"{new_run_dir(spark, 'csv_export')}/repo_snapshot_csv"
    files.export_csv(table, out)
    return files.read_csv_text(spark, out, table.columns)
