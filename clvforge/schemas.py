"""Declared schemas of the invoice, cleaned, feature and prediction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared type names of the field lists and the Spark types they stand for.
# INTEGER and FLOAT are 64-bit in the declared schemas.
DECLARED_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "DATE": T.DateType(),
}

INVOICE_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)
INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]

CUSTOMER_DAYS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_value", T.DoubleType()),
        T.StructField("order_qty_articles", T.LongType()),
    ]
)
CUSTOMER_DAY_COLUMNS = [f.name for f in CUSTOMER_DAYS.fields]

# The 13 predictors, in the order of the feature table.
PREDICTORS = [
    "monetary_dnn",
    "monetary_btyd",
    "frequency_dnn",
    "frequency_btyd",
    "recency",
    "T",
    "time_between",
    "avg_basket_value",
    "avg_basket_size",
    "cnt_returns",
    "has_returned",
    "frequency_btyd_clipped",
    "monetary_btyd_clipped",
]

SUMMARY_COLUMNS = ["customer_id"] + PREDICTORS[:11]

FEATURE_COLUMNS = ["customer_id"] + PREDICTORS + ["target_monetary_clipped", "target_monetary"]

FEATURES = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [
        T.StructField(
            c,
            T.LongType()
            if c
            in (
                "frequency_dnn",
                "frequency_btyd",
                "recency",
                "T",
                "cnt_returns",
                "has_returned",
                "frequency_btyd_clipped",
            )
            else T.DoubleType(),
        )
        for c in FEATURE_COLUMNS[1:]
    ]
)

SCORING_INPUT = T.StructType([f for f in FEATURES.fields if f.name not in ("target_monetary_clipped", "target_monetary")])

PREDICTIONS = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("predicted_monetary", T.DoubleType())]
)

INVOICE_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

LOADED_LINES = T.StructType(
    INVOICE_LINES.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


def struct_from_fields(fields: list[tuple[str, str]]) -> T.StructType:
    """Build a StructType from an ordered list of (name, declared type)."""
    out = []
    for name, type_name in fields:
        key = type_name.upper()
        if key not in DECLARED_TYPES:
            raise ValueError(f"unknown declared type {type_name!r} for field {name!r}")
        out.append(T.StructField(name, DECLARED_TYPES[key], True))
    return T.StructType(out)
