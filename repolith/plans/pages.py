"""Jobs over the landed API responses (``api_pages``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolith.model import REPO_COLUMNS, REPO_MODEL
from repolith.operators import metrics
from repolith.operators import validate as v
from repolith.session import new_run_dir, use_utc
from repolith.sources import pages as P
from repolith.sources.tables import API_PAGES, read_table

SCAN_KEY = ("run_id", "page", "pos")


@dataclass
class PageScan:
    """The stages of one scan over landed responses, all lazy."""

    parsed: DataFrame
    retries: DataFrame
    elements: DataFrame
    stops: DataFrame
    records: DataFrame

    @property
    def status(self) -> DataFrame:
        return self.retries


def scan_landed(landed: DataFrame) -> PageScan:
    """The scan stages over landed responses.

    The per-response summary is persisted: it is one small row per response,
    and the per-page and per-run decisions read it several times, so bodies
    are not parsed again for each of them.
    """
    parsed = P.parse_bodies(landed)
    summary = P.response_summary(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    retries = P.resolve_retries(summary)
    elements = P.unwrap(parsed)
    stops = P.run_stops(retries)
    records = P.scanned_records(landed, P.used_pages(retries, stops))
    return PageScan(parsed, retries, elements, stops, records)


def scan(spark: SparkSession, data_dir: str) -> PageScan:
    use_utc(spark)
    return scan_landed(read_table(spark, data_dir, API_PAGES))


def validated_records(records: DataFrame) -> DataFrame:
    """Scanned record elements with the record model's typed columns and ``errors``."""
    return v.validate(v.with_variant(records, "element"), REPO_MODEL)


def save_raw(records: DataFrame, path: str) -> DataFrame:
    """Write scanned records as JSON text to ``path``, as they came, and return what was written."""
    records.select("run_id", "page", F.col("pos").cast("int").alias("pos"), "received_at",
                   F.to_json("element").alias("record")).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def paged_scan_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed page request: whether it succeeded after retries, and the response in force."""
    return scan(spark, data_dir).retries.select("run_id", "page", "ok", "response_id", "attempts")


def envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record element of every successful response, as JSON text."""
    elements = scan(spark, data_dir).elements
    return elements.select("response_id", F.col("pos").cast("int").alias("pos"), F.to_json("element").alias("record"))


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records each run's scan yields: used pages in order, runs that failed left out."""
    records = scan(spark, data_dir).records
    return records.select("run_id", "page", F.col("pos").cast("int").alias("pos"), F.to_json("element").alias("record"))


def scan_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paging run: pages and records used, and why the scan stopped."""
    s = scan(spark, data_dir)
    return P.run_summary(s.status, s.stops)


def pages_to_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scanned records as typed, cleaned repository rows, keyed by run, page and position.

    The raw records are saved first; the invalid ones go to a quarantine
    dataset beside them, with their errors.
    """
    run_dir = new_run_dir(spark, "pages_to_valid_records")
    raw = save_raw(scan(spark, data_dir).records, f"{run_dir}/raw_records")
    validated = v.validate(v.parse_json_text(raw, "record"), REPO_MODEL)
    rejects = ["run_id", "page", "pos", v.reject_id(REPO_MODEL).alias("id"), v.ERRORS, "record"]
    v.split(validated, rejects, valid=False).write.parquet(f"{run_dir}/quarantine")
    return v.split(validated, ["run_id", "page", "pos", "received_at", *REPO_COLUMNS], valid=True)


def pages_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned records failing the record model, with the fields at fault."""
    validated = validated_records(scan(spark, data_dir).records)
    cols = ["run_id", "page", F.col("pos").cast("int").alias("pos"), v.reject_id(REPO_MODEL).alias("id"),
            v.ERRORS, F.to_json("element").alias("record")]
    return v.split(validated, cols, valid=False)


def scan_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and loaded counts over the scanned records (each occurrence counts)."""
    validated = validated_records(scan(spark, data_dir).records)
    return metrics.ingest_metrics(validated, SCAN_KEY)
