"""Data checks on staging and the indicator tables.

A check returns its violations as rows, so a failing check can be inspected
like any other table. ``quality_report`` evaluates all twenty checks and
grades them; it reports bad data without blocking the marts, and the caller
decides whether a failure stops the job.

Every check is an aggregation: per model, one grouped pass counts NULLs and
repeated keys at once (partial aggregation happens before the shuffle), and a
global pass of one row per group folds the counts into the report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.operators import marts as mart_ops

STAGING_NOT_NULL = ("variable", "fecha", "valor")
STAGING_COLUMN_NAMES = {"variable": "nombre_variable", "fecha": "fecha", "valor": "valor"}

# Columns the not-null check covers in each mart, in report order.
MART_NOT_NULL = {
    "fx_gap": ("fecha", "tipo_cambio_oficial", "tipo_cambio_blue", "brecha_pct"),
    "monetary_aggregates": ("fecha", "base_monetaria", "m2", "multiplicador_monetario"),
    "private_credit": ("fecha", "total_mn_y_me", "total_mn", "estimado_me"),
}

REPORT_COLUMNS = ("model", "column_name", "check_name", "severity", "failures", "status")


def check_not_null(obs: DataFrame, columns: Sequence[str] = STAGING_NOT_NULL) -> DataFrame:
    """Rows with a NULL in any of ``columns``; ``failed_column`` names the
    first one in the given order. Repeated rows stay repeated."""
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return obs.select(*obs.columns, first_null.alias("failed_column")).where(
        F.col("failed_column").isNotNull())


def check_unique(df: DataFrame, keys: Sequence[str] = ("entity", "fecha")) -> DataFrame:
    """Keys that occur in more than one row, with their number of rows.
    Keys holding a NULL are not reported."""
    not_null = F.lit(True)
    for key in keys:
        not_null = not_null & F.col(key).isNotNull()
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(obs: DataFrame, accepted: Sequence[str] = catalog.ACCEPTED_SERIES,
                          column: str = "variable") -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact text), with their
    number of rows."""
    return (obs.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
               .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_components_within_total(obs: DataFrame) -> DataFrame:
    """Credit rows whose domestic components add up to more than the
    all-currency total: a strictly negative residual. Zero and NULL pass."""
    return (mart_ops.credit_rows(obs).where(F.col("estimado_me") < 0)
            .select("entity", "fecha", "total_mn_y_me", "total_mn", "estimado_me"))


def _unpivot_counts(one_row: DataFrame, model: str, checks: Sequence[tuple[str, str, str, str]]
                    ) -> DataFrame:
    """Turn a one-row frame of failure counts into report rows.

    ``checks`` holds (count column, report column name, check name, severity).
    All rows come from one ``inline`` over the single input row, so the
    aggregation behind ``one_row`` runs once, not once per check.
    """
    rows = [
        F.struct(F.lit(model).alias("model"), F.lit(column_name).alias("column_name"),
                 F.lit(check).alias("check_name"), F.lit(severity).alias("severity"),
                 F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias("failures"))
        for count_col, column_name, check, severity in checks
    ]
    return one_row.select(F.inline(F.array(*rows)))


def _staging_counts(staging: DataFrame) -> DataFrame:
    per_name = staging.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fecha").isNull()).alias("null_fecha"),
        F.count_if(F.col("valor").isNull()).alias("null_valor"))
    outside = F.col("variable").isNotNull() & ~F.col("variable").isin(list(catalog.ACCEPTED_SERIES))
    one_row = per_name.agg(
        F.sum(F.when(F.col("variable").isNull(), F.col("n"))).alias("null_variable"),
        F.sum("null_fecha").alias("null_fecha"),
        F.sum("null_valor").alias("null_valor"),
        F.count_if(outside).alias("unaccepted"))
    return _unpivot_counts(one_row, "staging", [
        ("null_variable", "nombre_variable", "not_null", "error"),
        ("null_fecha", "fecha", "not_null", "error"),
        ("null_valor", "valor", "not_null", "error"),
        ("unaccepted", "nombre_variable", "accepted_values", "warn"),
    ])


def _mart_counts(mart: DataFrame, name: str) -> DataFrame:
    columns = MART_NOT_NULL[name]
    per_key = mart.groupBy("entity", "fecha").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
        *([F.count_if(F.col("estimado_me") < 0).alias("negative")] if name == "private_credit" else []))
    one_row = per_key.agg(
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in columns],
        F.count_if((F.col("n") > 1) & F.col("fecha").isNotNull()).alias("repeated"),
        *([F.sum("negative").alias("negative")] if name == "private_credit" else []))
    checks = [(f"null_{c}", c, "not_null", "error") for c in columns]
    checks.append(("repeated", "fecha", "unique", "error"))
    if name == "private_credit":
        checks.append(("negative", "estimado_me", "components_within_total", "error"))
    return _unpivot_counts(one_row, name, checks)


def quality_report(staging: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """All twenty checks: failures per check and a pass, warn or fail grade.

    ``staging`` has the observation columns; ``marts`` maps each mart name to
    its table. Uniqueness is per entity and date.
    """
    parts = [_staging_counts(staging)]
    parts += [_mart_counts(marts[name], name) for name in MART_NOT_NULL]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
               .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return report.select(*REPORT_COLUMNS[:-1], status.alias("status"))


def with_failed_checks(mart: DataFrame, name: str) -> DataFrame:
    """The rows of the mart ``name`` with ``failed_checks``, the names of the checks that each row fails.

    A repeated date fails on all of its rows. Copies of a date were already brought
    together by the mart's own join, so counting them moves no further rows.
    """
    same_date = Window.partitionBy("entity", "fecha")
    failures = {
        "not_null": F.greatest(*[F.col(c).isNull() for c in MART_NOT_NULL[name]]),
        "unique": F.count(F.lit(1)).over(same_date) > 1,
    }
    if name == "private_credit":
        failures["components_within_total"] = F.coalesce(F.col("estimado_me") < 0, F.lit(False))
    return mart.withColumn("failed_checks", F.array_compact(F.array(*[F.when(failed, F.lit(check)) for check, failed in failures.items()])))


def held_back_counts(checked: DataFrame, name: str) -> DataFrame:
    """Per entity, the rows built, published and failing each check, from rows with ``failed_checks``."""
    failing = lambda check: F.count_if(F.array_contains("failed_checks", check))
    return checked.groupBy(F.lit(name).alias("mart"), "entity").agg(
        F.count(F.lit(1)).alias("built_rows"), F.count_if(F.size("failed_checks") == 0).alias("published_rows"),
        failing("not_null").alias("null_rows"), failing("unique").alias("repeated_rows"),
        failing("components_within_total").alias("negative_rows"))
