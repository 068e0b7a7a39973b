"""Decoding of landed API response bodies against declared shapes.

A paged body is usable when it parses as a JSON object carrying both
``metadata`` and ``results``; a quote body is usable when it is a JSON array.
Used bodies that are not usable must stop a load rather than be skipped, so
``exploded_checked`` turns the check into a task failure inside the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.schemas import CORRUPT_FIELD, PAGED_RESPONSE, QUOTE_RESPONSE

_PAGED_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parse_paged_body(body: Column) -> Column:
    """The paged response struct; malformed text lands in the corrupt field."""
    return F.from_json(body, PAGED_RESPONSE, _PAGED_OPTIONS)


def paged_body_usable(parsed: Column) -> Column:
    """True for a JSON object with ``metadata`` and ``results``; false for a
    NULL body, broken JSON or another shape."""
    return F.coalesce(
        parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & parsed["metadata"].isNotNull()
        & parsed["results"].isNotNull(),
        F.lit(False),
    )


def first_result_details(parsed: Column) -> Column:
    """Detail rows of the first element of ``results``; NULL when empty."""
    return F.get(parsed["results"], 0)["detalle"]


def reported_count(parsed: Column) -> Column:
    """``metadata.resultset.count`` of a paged response."""
    return parsed["metadata"]["resultset"]["count"]


def quote_body_usable(body: Column) -> Column:
    """True when the body is a complete JSON array (``[]`` included)."""
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def parse_quote_body(body: Column) -> Column:
    """The array of quote records."""
    return F.from_json(body, QUOTE_RESPONSE)


def exploded_checked(bodies: DataFrame, usable: Column, elements: Column, what: str) -> DataFrame:
    """One row per array element of each body, failing on an unusable body.

    ``elements`` is the array to flatten; each element lands in ``_element``,
    and the body text is dropped. The usability flag and the array are
    computed once per body, before the flatten. The flatten is an outer
    ``posexplode``, so an unusable body still yields one row; its position is
    replaced by ``raise_error``, which fails the task when that row is read.
    The check rides on the exploded rows rather than on a filter of the
    bodies, so Catalyst cannot move it below the choice of the latest body
    per request, where superseded bodies would trip it. ``raise_error`` runs
    inside the JVM plan: a bad body stops the job at its first action, before
    anything is written.
    """
    per_body = bodies.withColumn("_usable", usable)
    per_body = per_body.withColumn("_elements", F.when(F.col("_usable"), elements))
    keep = [c for c in per_body.columns if c not in ("body", "parsed", "_elements")]
    flat = per_body.select(*keep, F.posexplode_outer("_elements").alias("_pos", "_element"))
    message = F.concat(F.lit(f"unusable {what} body_id="), F.col("body_id").cast("string"))
    position = F.when(F.col("_usable"), F.col("_pos")).otherwise(F.raise_error(message))
    return (flat.withColumn("_pos", position).where(F.col("_pos").isNotNull())
                .drop("_usable", "_pos"))
