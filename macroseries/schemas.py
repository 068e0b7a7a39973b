"""Declared schemas of every stored table and landed response.

Nothing is inferred: Parquet reads pass these schemas, and JSON bodies are
decoded against the response shapes below, which name only the fields the
jobs use.
"""

from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
OBSERVATION_COLUMNS = tuple(OBSERVATIONS.fieldNames())
OBSERVATION_KEY = ("variable", "entity", "fecha")

SERIES_CATALOG = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("series_id", T.IntegerType()),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

PAGE_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.IntegerType()),
        T.StructField("entity", T.StringType()),
        T.StructField("desde", T.StringType()),
        T.StructField("hasta", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
PAGE_REQUEST_KEY = ("run_id", "series_id", "entity", "desde", "hasta", "page_offset")

QUOTE_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
QUOTE_REQUEST_KEY = ("run_id", "entity")

TABLES = {
    "observations": OBSERVATIONS,
    "series_catalog": SERIES_CATALOG,
    "load_runs": LOAD_RUNS,
    "page_bodies": PAGE_BODIES,
    "quote_bodies": QUOTE_BODIES,
}

# Paged API response: {"metadata": {"resultset": {"count": N}},
#                      "results": [{"detalle": [{"fecha": "...", "valor": x}]}]}
# The extra field receives the raw text of a body that does not parse.
CORRUPT_FIELD = "_unparsed_body"
PAGED_RESPONSE = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [T.StructField("resultset", T.StructType([T.StructField("count", T.LongType())]))]
            ),
        ),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "detalle",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("fecha", T.StringType()),
                                        T.StructField("valor", T.DoubleType()),
                                    ]
                                )
                            ),
                        )
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# Quote feed response: a JSON array of records.
QUOTE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("value_sell", T.DoubleType()),
        T.StructField("value_buy", T.DoubleType()),
    ]
)
QUOTE_RESPONSE = T.ArrayType(QUOTE_RECORD)

# Long load batch: one row per decoded observation of one run.
BATCH = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("variable", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("valor", T.DoubleType()),
    ]
)
