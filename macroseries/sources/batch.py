"""Load batches: the decoded rows of one or more runs, in long form.

A run's batch stacks its paged rows and its parallel-market quotes, keeping
every row (no deduplication). Loads use the strict selection, where the
latest status-200 body of each request must parse or the job fails; reports
that must not fail use the latest body that parses instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.sources import paged, quotes


def run_batch(page_bodies: DataFrame, quote_bodies: DataFrame, load_runs: DataFrame,
              series_ids: DataFrame, strict: bool = True) -> DataFrame:
    """run_id, variable, entity, fecha, valor for every run in the inputs."""
    if strict:
        page_rows = paged.paged_series_rows(page_bodies, series_ids)
        quote_rows = quotes.quote_feed_rows(quote_bodies, load_runs)
    else:
        detail = paged.detail_rows(paged.latest_usable_bodies(page_bodies))
        page_rows = paged.with_series_names(paged.within_request_dates(detail), series_ids).select(
            "run_id", "variable", "entity", "fecha", "valor")
        quote_rows = quotes.parallel_quotes(
            quotes.records(quotes.latest_usable_bodies(quote_bodies)), load_runs)
    value = F.col("valor")
    return page_rows.unionByName(quote_rows).withColumn("valor", F.when(~F.isnan(value), value))  # a NaN counts as missing


def stamped_batch(page_bodies: DataFrame, quote_bodies: DataFrame, load_runs: DataFrame,
                  series_ids: DataFrame, strict: bool = True) -> DataFrame:
    """The batch of every run in ``load_runs``, with the run's clock as ``ingested_at``."""
    clocks = load_runs.select("run_id", F.col("as_of").alias("ingested_at"))
    return run_batch(page_bodies, quote_bodies, load_runs, series_ids, strict).join(F.broadcast(clocks), "run_id")
