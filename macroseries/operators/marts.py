"""The three indicator tables, as DataFrame transformations of observations.

- ``fx_gap``: premium of the parallel dollar over the retail official rate.
- ``monetary_aggregates``: monetary base, M2, the money multiplier and the
  growth of each over 30 joined rows.
- ``private_credit``: total loans, seven domestic components, their
  subtotal, the foreign-currency residual, four shares and 30-row growth.

Each is keyed by entity and date. Growth looks back 30 rows of the joined
result within the entity, after the join, never 30 calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries import catalog
from macroseries.functions import add_left_to_right, pct_change, ratio, share_of_total
from macroseries.operators.series import (
    DEFAULT_KEYS,
    align_on_date,
    lag_rows,
    pair_series,
    pivot_max,
    select_series,
)

GROWTH_ROWS = 30

FX_GAP_COLUMNS = ("entity", "fecha", "tipo_cambio_oficial", "tipo_cambio_blue", "brecha_pct")
MONETARY_COLUMNS = ("entity", "fecha", "base_monetaria", "m2", "multiplicador_monetario",
                    "var_bm_30d_pct", "var_m2_30d_pct")
COMPONENT_COLUMNS = tuple(alias for _, alias in catalog.CREDIT_COMPONENTS)
CREDIT_COLUMNS = ("entity", "fecha", "total_mn_y_me", "total_mn", "estimado_me",
                  *COMPONENT_COLUMNS, "pct_hipotecarios", "pct_personales",
                  "pct_tarjeta_credito", "pct_estimado_me", "var_total_30d_pct")


def fx_gap(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Exchange-rate gap on every date holding both rates.

    ``brecha_pct = (blue - official) / official * 100`` rounded to two
    decimals; NULL when the official rate is 0 or either value is NULL.
    """
    pairs = pair_series(obs, (catalog.OFFICIAL_RATE, "tipo_cambio_oficial"),
                        (catalog.PARALLEL_RATE, "tipo_cambio_blue"), keys)
    return pairs.select(
        *keys, "fecha", "tipo_cambio_oficial", "tipo_cambio_blue",
        pct_change(F.col("tipo_cambio_blue"), F.col("tipo_cambio_oficial")).alias("brecha_pct"))


def fx_gap_rows(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Gap rows with a non-NULL gap, the input of the cross-entity reports."""
    return fx_gap(obs, keys).where(F.col("brecha_pct").isNotNull())


def monetary_aggregates(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                        growth_rows: int = GROWTH_ROWS) -> DataFrame:
    """Monetary base and M2 on dates holding both, their ratio and growth."""
    pairs = pair_series(obs, (catalog.MONETARY_BASE, "base_monetaria"), (catalog.M2, "m2"), keys)
    base, m2 = F.col("base_monetaria"), F.col("m2")
    tiebreak = ("base_monetaria", "m2")
    return pairs.select(
        *keys, "fecha", "base_monetaria", "m2",
        ratio(m2, base).alias("multiplicador_monetario"),
        pct_change(base, lag_rows("base_monetaria", growth_rows, keys, tiebreak)).alias("var_bm_30d_pct"),
        pct_change(m2, lag_rows("m2", growth_rows, keys, tiebreak)).alias("var_m2_30d_pct"),
    )


def credit_components(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per entity and date with any component row; each component is
    the largest non-NULL value under its name, NULL when there is none."""
    return pivot_max(obs, catalog.CREDIT_COMPONENTS, keys)


def credit_total(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return select_series(obs, catalog.CREDIT_TOTAL, "total_mn_y_me", keys)


def domestic_subtotal() -> Column:
    """The seven components added left to right, unrounded."""
    return add_left_to_right(F.col(c) for c in COMPONENT_COLUMNS)


def credit_rows(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Components paired with every total row of the same entity and date,
    with the domestic subtotal and the foreign-currency residual."""
    joined = align_on_date(credit_components(obs, keys), credit_total(obs, keys), keys)
    total_mn = domestic_subtotal()
    return joined.select(
        *keys, "fecha", "total_mn_y_me", total_mn.alias("total_mn"),
        (F.col("total_mn_y_me") - total_mn).alias("estimado_me"), *COMPONENT_COLUMNS)


def private_credit(obs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   growth_rows: int = GROWTH_ROWS) -> DataFrame:
    """The private-credit indicator table."""
    rows = credit_rows(obs, keys)
    total = F.col("total_mn_y_me")
    return rows.select(
        *keys, "fecha", "total_mn_y_me", "total_mn", "estimado_me", *COMPONENT_COLUMNS,
        share_of_total(F.col("hipotecarios"), total).alias("pct_hipotecarios"),
        share_of_total(F.col("personales"), total).alias("pct_personales"),
        share_of_total(F.col("tarjeta_credito"), total).alias("pct_tarjeta_credito"),
        share_of_total(F.col("estimado_me"), total).alias("pct_estimado_me"),
        pct_change(total, lag_rows("total_mn_y_me", growth_rows, keys, ("total_mn_y_me",)))
        .alias("var_total_30d_pct"),
    )


MARTS = {
    "fx_gap": fx_gap,
    "monetary_aggregates": monetary_aggregates,
    "private_credit": private_credit,
}

# The series that each mart is computed from.
MART_SERIES = {
    "fx_gap": (catalog.OFFICIAL_RATE, catalog.PARALLEL_RATE),
    "monetary_aggregates": (catalog.MONETARY_BASE, catalog.M2),
    "private_credit": (catalog.CREDIT_TOTAL, *(name for name, _ in catalog.CREDIT_COMPONENTS)),
}

#: Marts with growth columns. Growth looks back within an entity, so all rows of an entity come out of one task.
GATHERED_MARTS = frozenset({"monetary_aggregates", "private_credit"})
