"""Sinks: CSV export round trip, Parquet overwrite and the medallion rerun."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from repolith.plans import outputs, reports
from repolith.sources import files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_text(spark):
    # Made-up values with quotes, commas, line breaks, padding and non-ASCII text.
    rows = [(1, ' a "q", b\n c \r\n', None, dt.datetime(2024, 1, 2, 3, 4, 5)), (2, "", "é😀", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, language string, updated_at timestamp")
    out = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/csv"
    files.export_csv(df, out)
    back = {r.id: r for r in files.read_csv_text(spark, out, df.columns).collect()}
    assert back["1"].name == ' a "q", b\n c \r\n' and back["1"].language is None
    assert back["1"].updated_at == "2024-01-02 03:04:05.000000"
    assert back["2"].name is None and back["2"].language == "é😀"
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text.startswith('"id","name","language","updated_at"\n')
    assert '"1"," a ""q"", b' in text


def test_parquet_overwrite_replaces(spark, sf_dir):
    assert _rows(outputs.parquet_overwrite(spark, sf_dir)) == _rows(reports.snapshot(spark, sf_dir))


def test_medallion_rerun_gives_same_outputs(spark, sf_dir):
    out = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")) + "/medallion"
    bronze = reports.snapshot(spark, sf_dir)
    first = outputs.medallion(spark, bronze, out)
    snap = {k: _rows(spark.read.parquet(p)) for k, p in first.items()}
    second = outputs.medallion(spark, bronze, out)
    assert all(second[k] != first[k] for k in first)
    assert {k: _rows(spark.read.parquet(p)) for k, p in second.items()} == snap
    assert all(glob.glob(p + "/*.parquet") for p in first.values())
    assert snap["lang_stats"] == _rows(reports.lang_stats(spark, sf_dir))
    assert snap["silver"] == _rows(reports.silver_enrich(spark, sf_dir))
