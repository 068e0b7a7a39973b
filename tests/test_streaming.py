"""Streaming jobs agree with their batch definitions, also when the input
arrives in several files and the stream is restarted in between.

The input files are slices of the stored test tables, cut by load or fetch
time and written by the test.
"""

import os

import pyarrow.parquet as pq

from macroseries.operators import store
from macroseries.operators.store import ObservationStore, init_observation_table
from macroseries.schemas import OBSERVATIONS, PAGE_BODIES
from macroseries.sources import tables
from macroseries.sources.catalog_table import paged_series_ids
from macroseries.streaming import ingest, monitors
from macroseries.streaming.common import file_stream, run_to_end
from macroseries.plans import reference_sql
from macroseries.streaming.common import latest_per_key
from tests.oracle import data_dir, duckdb_rows, normalise


def _slices(source, folder, order_column, parts):
    """Write ``source`` as ``parts`` files cut at distinct values of
    ``order_column``, with increasing modification times."""
    table = pq.read_table(source).sort_by(order_column)
    values = table.column(order_column).to_pylist()
    os.makedirs(folder, exist_ok=True)
    cuts = [0]
    for i in range(1, parts):
        cut = len(values) * i // parts
        while 0 < cut < len(values) and values[cut] == values[cut - 1]:
            cut += 1
        cuts.append(cut)
    cuts.append(len(values))
    paths = []
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        if hi > lo:
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(table.slice(lo, hi - lo), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
            paths.append(path)
    return paths


def test_late_rows_stream_matches_batch_over_several_files(spark, tmp_path):
    source = tables.table_path(data_dir("sf0.01"), "observations")
    folder = str(tmp_path / "landing")
    _slices(source, folder, "ingested_at", 4)
    stream = file_stream(spark, folder, OBSERVATIONS)
    out = str(tmp_path / "late")
    query = (monitors.flag_late_rows(stream).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    streamed = spark.read.schema(monitors.LATE_ROWS).parquet(out)
    batch = monitors.late_rows_batch(tables.observations(spark, data_dir("sf0.01")))
    assert normalise(streamed.collect()) == normalise(batch.collect())
    _, expected = duckdb_rows(reference_sql("streaming_late_rows"), data_dir("sf0.01"))
    assert normalise(streamed.collect()) == normalise(expected)


def test_page_ingest_restart_neither_loses_nor_repeats(spark, tmp_path):
    base = data_dir("sf0.01")
    source = tables.table_path(base, "page_bodies")
    landing = str(tmp_path / "landing")
    files = _slices(source, str(tmp_path / "all"), "fetched_at", 5)
    os.makedirs(landing)
    runs = tables.load_runs(spark, base)
    ids = paged_series_ids(tables.series_catalog(spark, base))
    table = ObservationStore(str(tmp_path / "observations"),
                             (tables.table_path(base, "observations"),))
    init_observation_table(spark, table)
    for group in (files[:2], files[2:]):
        for path in group:
            target = os.path.join(landing, os.path.basename(path))
            os.link(path, target)
        stream = file_stream(spark, landing, PAGE_BODIES)
        ingest.run_ingest(stream, lambda bodies: ingest.page_deliveries(bodies, runs, ids), table, str(tmp_path))
    got = table.read_segments(spark, ingest.SEGMENT_PREFIX)
    _, expected = duckdb_rows(reference_sql("streaming_page_ingest"), base)
    assert normalise(got.collect()) == normalise(expected)


def test_series_counts_over_several_files(spark, tmp_path):
    source = tables.table_path(data_dir("odd"), "observations")
    folder = str(tmp_path / "landing")
    _slices(source, folder, "ingested_at", 3)
    stream = file_stream(spark, folder, OBSERVATIONS)
    run_to_end(monitors.series_counts(stream, str(tmp_path / "changes"), str(tmp_path / "ck")))
    got = latest_per_key(spark, str(tmp_path / "changes"), monitors.SERIES_COUNTS, ["variable"])
    _, expected = duckdb_rows(reference_sql("streaming_series_counts"), data_dir("odd"))
    assert normalise(got.collect()) == normalise(expected)


def test_late_rows_batch_matches_statement_on_odd_rows(spark):
    batch = monitors.late_rows_batch(tables.observations(spark, data_dir("odd")))
    _, expected = duckdb_rows(reference_sql("streaming_late_rows"), data_dir("odd"))
    assert normalise(batch.collect()) == normalise(expected)


def test_ingest_does_not_depend_on_the_order_of_files_and_keeps_undated_rows(spark, tmp_path):
    base, columns = data_dir("sf0.01"), ", ".join(PAGE_BODIES.fieldNames())
    body = '{"metadata": {"resultset": {"count": 1}}, "results": [{"detalle": [{"fecha": null, "valor": 5.5}]}]}'  # made up
    landed = tables.page_bodies(spark, base)
    undated = landed.where("http_status = 200").limit(1).selectExpr(*(f"'{body}' AS body" if c == "body" else "-1L AS body_id" if c == "body_id" else c for c in columns.split(", ")))
    os.makedirs(tmp_path / "in")
    pq.write_table(landed.unionByName(undated).toArrow(), tmp_path / "in/page_bodies.parquet")
    for name in ("observations", "series_catalog", "load_runs", "quote_bodies"):
        os.symlink(tables.table_path(base, name), tmp_path / f"in/{name}.parquet")
    runs, ids = tables.load_runs(spark, base), paged_series_ids(tables.series_catalog(spark, base))
    found = []
    for turn, order in enumerate((1, -1)):
        folder = tmp_path / str(turn)
        os.makedirs(folder)
        for i, path in enumerate(_slices(str(tmp_path / "in/page_bodies.parquet"), str(folder / "landing"), "fetched_at", 6)[::order]):
            os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        table = ObservationStore(str(folder / "observations"), (tables.table_path(base, "observations"),))
        init_observation_table(spark, table)
        for _ in range(2):  # the second run finds nothing new
            ingest.run_ingest(file_stream(spark, str(folder / "landing"), PAGE_BODIES), lambda bodies: ingest.page_deliveries(bodies, runs, ids), table, str(folder))
        found.append(normalise(table.read_segments(spark, ingest.SEGMENT_PREFIX).collect()))
    assert found[0] == found[1] == normalise(duckdb_rows(reference_sql("streaming_page_ingest"), str(tmp_path / "in"))[1])
    assert sum(row[2] is None and row[3] == 5.5 for row in found[0]) == 1


def test_first_reports_are_grouped_instead_of_sorted(spark):
    rows = spark.createDataFrame(
        [("m2", "E1", None, 1.0, None, None, 1)],
        "variable string, entity string, fecha date, valor double, ingested_at timestamp_ntz, "
        "fetched_at timestamp_ntz, body_id bigint")
    plan = store.first_reports(rows, "body_id", "fetched_at")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "partial_min" in plan
