"""Selection among landed responses.

A request may have landed several responses: failures (non-200 status, an
error text or NULL body), bodies cut short, and retries. Loads use the latest
status-200 response of each request; reports that must not fail pick the
latest one that also parses.

The latest response of each request is found on slim columns (key,
fetch time, id) with a grouped ``max_by``, which aggregates map-side, and
the bodies are then kept with a semi-join on ``body_id``. Adaptive execution
broadcasts the list of winning ids when its measured size is small enough,
so the large body column is filtered where it is read instead of shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_request(bodies: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """The latest-fetched row of each request (ties broken by the larger
    ``body_id``), with all its columns."""
    order = F.struct("fetched_at", "body_id")
    winners = (bodies.select(*request_key, "fetched_at", "body_id")
               .groupBy(*request_key).agg(F.max_by("body_id", order).alias("body_id")))
    return bodies.join(winners.select("body_id"), "body_id", "left_semi")


def succeeded(bodies: DataFrame) -> DataFrame:
    """Responses with HTTP status 200."""
    return bodies.where(F.col("http_status") == 200)
