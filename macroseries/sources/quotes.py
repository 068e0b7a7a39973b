"""Landed responses of the parallel-market quote feed.

Each row of ``quote_bodies`` is one fetch of the whole quote history for one
entity: a JSON array of records ``{date, source, value_sell, value_buy}``.
A load keeps the records whose source is exactly ``Blue`` and whose date,
read as midnight, is at or after the run's ``as_of`` minus its lookback; it
keeps dates after ``as_of`` too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.functions.dates import iso_date, midnight, quote_cutoff
from macroseries.functions.responses import exploded_checked, parse_quote_body, quote_body_usable
from macroseries.schemas import QUOTE_REQUEST_KEY
from macroseries.sources.landed import latest_per_request, succeeded


def usable_bodies(quote_bodies: DataFrame) -> DataFrame:
    """Every status-200 body that is a JSON array, superseded ones included."""
    return succeeded(quote_bodies).where(quote_body_usable(F.col("body")))


def used_records(quote_bodies: DataFrame) -> DataFrame:
    """Records of the body a load uses: the latest status-200 one per run and
    entity. A used body that is not a JSON array fails the job."""
    latest = latest_per_request(succeeded(quote_bodies), QUOTE_REQUEST_KEY)
    flat = exploded_checked(latest, quote_body_usable(F.col("body")),
                            parse_quote_body(F.col("body")), "quote")
    return (flat.select("*", "_element.*").drop("_element")
                .withColumn("date", iso_date(F.col("date"))))


def latest_usable_bodies(quote_bodies: DataFrame) -> DataFrame:
    """The latest status-200 body per run and entity that is a JSON array."""
    return latest_per_request(usable_bodies(quote_bodies), QUOTE_REQUEST_KEY)


def records(bodies: DataFrame) -> DataFrame:
    """One row per array element, with ``date`` parsed into a date."""
    per_body = bodies.withColumn("_records", parse_quote_body(F.col("body")))
    keep = [c for c in per_body.columns if c not in ("body", "_records")]
    return (per_body.select(*keep, F.inline("_records"))
                    .withColumn("date", iso_date(F.col("date"))))


def decode_quote_json(quote_bodies: DataFrame) -> DataFrame:
    """Every usable body flattened to one row per record, all sources kept."""
    return records(usable_bodies(quote_bodies)).select(
        "body_id", "date", "source", "value_sell", "value_buy")


def parallel_records(quote_records: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Records the load keeps (source exactly ``Blue``, dated at or after the
    run's cutoff), with their columns, the run's ``as_of``, and the load
    columns ``variable``, ``fecha`` and ``valor``."""
    runs = load_runs.select("run_id", "as_of",
                            quote_cutoff(F.col("as_of"), F.col("days")).alias("cutoff"))
    kept = quote_records.join(runs, "run_id").where(
        (F.col("source") == F.lit(catalog.PARALLEL_SOURCE))
        & (midnight(F.col("date")) >= F.col("cutoff")))
    return (kept.withColumn("variable", F.lit(catalog.PARALLEL_RATE))
                .withColumn("fecha", F.col("date"))
                .withColumn("valor", F.col("value_sell")))


def parallel_quotes(quote_records: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Parallel-market selling prices within each run's lookback."""
    return parallel_records(quote_records, load_runs).select(
        "run_id", "variable", "entity", "fecha", "valor")


def quote_feed_rows(quote_bodies: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Decoded parallel-market rows of every run: run_id, variable, entity,
    fecha, valor. Repeated records stay repeated."""
    return parallel_quotes(used_records(quote_bodies), load_runs)


def quote_source_profile(quote_bodies: DataFrame) -> DataFrame:
    """Per source text as written: records, records without a selling price,
    and whether a load keeps it."""
    return (records(usable_bodies(quote_bodies)).groupBy("source").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("value_sell").isNull()).alias("null_sell"))
            .withColumn("kept", F.coalesce(F.col("source") == F.lit(catalog.PARALLEL_SOURCE),
                                           F.lit(False))))


def future_dated_quotes(quote_bodies: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Records dated after the calendar date of their run's clock."""
    runs = load_runs.select("run_id", F.to_date("as_of").alias("as_of_date"))
    rows = records(latest_usable_bodies(quote_bodies)).join(runs, "run_id")
    return rows.where(F.col("date") > F.col("as_of_date")).select(
        "run_id", "entity", "date", "source", "value_sell")
