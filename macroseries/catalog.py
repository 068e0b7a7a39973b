"""Series names the indicators and checks depend on.

The loader fetches the series listed in the ``series_catalog`` table; the
names below are the ones the marts and checks refer to directly.
"""

# Exchange-rate gap: the retail official rate and the parallel-market dollar.
OFFICIAL_RATE = "tipo_cambio_minorista"
PARALLEL_RATE = "dolar_blue"
WHOLESALE_RATE = "tipo_cambio_mayorista"

# International reserves, in millions of dollars.
RESERVES = "reservas_internacionales"

# Interest rates: the personal-loan rate and the wholesale deposit rate (BADLAR).
LENDING_RATE = "tasa_prestamos_personales"
DEPOSIT_RATE = "tasa_badlar"

# Monetary aggregates.
MONETARY_BASE = "base_monetaria"
M2 = "m2"

# Private credit: the all-currency total and its seven domestic components,
# as (stored series name, mart column name), in the mart's column order.
CREDIT_TOTAL = "prestamos_sector_privado"
CREDIT_COMPONENTS = (
    ("prestamos_adelantos_cuenta", "adelantos_cuenta"),
    ("prestamos_documentos", "documentos"),
    ("prestamos_hipotecarios", "hipotecarios"),
    ("prestamos_prendarios", "prendarios"),
    ("prestamos_personales", "personales"),
    ("prestamos_tarjeta_credito", "tarjeta_credito"),
    ("prestamos_otros", "otros"),
)

# The monthly series; gap reports skip it because monthly dates are 28-31 days apart.
MONTHLY_SERIES = ("expectativas_inflacion_rem",)

# The series published every calendar day, weekends included. Series in
# neither list are published on business days (Monday to Friday).
DAILY_SERIES = ("tipo_cambio_mayorista",)

# Series names the staging check accepts (exact text). It includes
# tasa_politica_monetaria, which no loader fetches.
ACCEPTED_SERIES = (
    "reservas_internacionales",
    "tipo_cambio_minorista",
    "tipo_cambio_mayorista",
    "tasa_badlar",
    "tasa_politica_monetaria",
    "tasa_prestamos_personales",
    "base_monetaria",
    "prestamos_sector_privado",
    "expectativas_inflacion_rem",
    "m2",
    "prestamos_adelantos_cuenta",
    "prestamos_documentos",
    "prestamos_hipotecarios",
    "prestamos_prendarios",
    "prestamos_personales",
    "prestamos_tarjeta_credito",
    "prestamos_otros",
    "dolar_blue",
)

# Paged API: rows per page, and the provider tags of the catalog.
PAGE_LIMIT = 1000
PAGED_PROVIDER = "central_bank_api"
QUOTE_PROVIDER = "quote_feed"

# The quote feed's parallel-market source label (case-sensitive).
PARALLEL_SOURCE = "Blue"
