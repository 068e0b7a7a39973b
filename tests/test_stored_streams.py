"""Streaming jobs read a stored table in full, however its files are laid out."""

import os

import pytest
from pyspark.sql import functions as F

from macroseries.operators import store
from macroseries.plans import loads, marts, streams

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same observations as one file and as parts, newest loads in the first part."""
    source = spark.read.parquet(f"{DATA}/sf0.001/observations.parquet")
    folder = tmp_path_factory.mktemp("parts")
    source.orderBy(F.desc("ingested_at")).repartitionByRange(4, F.desc("ingested_at")).write.parquet(f"{folder}/observations.parquet")
    return f"{DATA}/sf0.001", str(folder)


@pytest.mark.parametrize("job", [streams.streaming_series_counts, streams.streaming_daily_load_volume,
                                 streams.streaming_late_rows, streams.streaming_fx_gap])
def test_a_folder_of_parts_gives_the_same_rows(spark, layouts, job):
    one, parts = (job(spark, folder) for folder in layouts)
    assert one.count() > 0
    assert one.exceptAll(parts).count() == parts.exceptAll(one).count() == 0


@pytest.mark.parametrize("job", [streams.streaming_late_rows, streams.streaming_fx_gap])
def test_several_micro_batches_give_the_same_rows(spark, tmp_path, monkeypatch, job):
    # Made-up rates: ten years of history, whose newest part is read first.
    source = spark.read.parquet(f"{DATA}/sf0.001/observations.parquet")
    older = source.withColumn("fecha", F.date_sub("fecha", 3650)).withColumn("ingested_at", F.expr("ingested_at - interval 3650 days"))
    for part, rows in enumerate([source, older]):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/observations.parquet")
        for name in os.listdir(f"{tmp_path}/observations.parquet"):
            if name.endswith(".parquet") and os.path.getmtime(path := f"{tmp_path}/observations.parquet/{name}") > 2e9 * 0.8:
                os.utime(path, (1e9 + part, 1e9 + part))
    whole = job(spark, str(tmp_path))
    monkeypatch.setattr(streams, "STORED_FILES", 1)
    parts = job(spark, str(tmp_path))
    assert whole.where("fecha < '2018-01-01'").count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_gap_of_hand_computed_rows(spark, tmp_path):
    # Made-up rates: 1000 against 800 is 25 %; a date with one rate has no gap.
    rows = spark.createDataFrame([("tipo_cambio_minorista", "a", "2024-01-02", 800.0), ("dolar_blue", "a", "2024-01-02", 1000.0),
                                  ("dolar_blue", "a", "2024-01-03", 1010.0)], "variable string, entity string, fecha string, valor double")
    schema = spark.read.parquet(f"{DATA}/sf0.001/observations.parquet").schema
    known = {c: F.col(c) for c in rows.columns}
    rows.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)).write.parquet(f"{tmp_path}/observations.parquet")
    found = [(r["entity"], str(r["fecha"])[:10], r["brecha_pct"]) for r in marts.fx_gap(spark, str(tmp_path)).collect()]
    assert found == [("a", "2024-01-02", 25.0)]


def test_previews_are_empty_without_a_completed_run(spark, tmp_path):
    for name in ("observations", "series_catalog", "page_bodies", "quote_bodies", "load_runs"):
        table = spark.read.parquet(f"{DATA}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "load_runs" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert loads.unseen_observations(spark, str(tmp_path)).count() == 0
    assert loads.revision_report(spark, str(tmp_path)).count() == 0


def test_deliveries_are_compared_with_stored_rows_of_their_own_series(spark, monkeypatch):
    compared, unseen_rows = [], store.unseen_rows

    def noted(batch, stored, *limits):
        compared.extend(row["variable"] for row in stored.select("variable").distinct().collect())
        return unseen_rows(batch, stored, *limits)

    monkeypatch.setattr(store, "unseen_rows", noted)
    assert streams.streaming_quote_ingest(spark, f"{DATA}/sf0.001").count() > 0
    assert compared == ["dolar_blue"]
