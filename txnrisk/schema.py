"""Names and types of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 transaction columns, in table order, with their Spark types.
TRANSACTION_FIELDS = [
    ("TransactionId", T.StringType()),
    ("BatchId", T.StringType()),
    ("AccountId", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("CustomerId", T.StringType()),
    ("CurrencyCode", T.StringType()),
    ("CountryCode", T.IntegerType()),
    ("ProviderId", T.StringType()),
    ("ProductId", T.StringType()),
    ("ProductCategory", T.StringType()),
    ("ChannelId", T.StringType()),
    ("Amount", T.DoubleType()),
    ("Value", T.DoubleType()),
    ("TransactionStartTime", T.TimestampType()),
    ("PricingStrategy", T.IntegerType()),
    ("FraudResult", T.IntegerType()),
]

TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
TRANSACTION_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]

CUSTOMER_ID = "CustomerId"
TIME = "TransactionStartTime"
AMOUNT = "Amount"
TARGET = "FraudResult"

# Column kinds follow the stored types: numeric types are numeric, strings are
# categorical, and the timestamp is neither.
NUMERIC_COLUMNS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.NumericType)]
TEXT_COLUMNS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.StringType)]

# Categorical inputs of the weight-of-evidence encoder and scorecard.
WOE_FEATURES = ["ProductCategory", "ChannelId", "ProviderId", "ProductId", "PricingStrategy"]

# Feature blocks of the transaction feature matrix.
MATRIX_NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy"]
MATRIX_CATEGORICAL = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId"]

RFM_MEASURES = ["Recency", "Frequency", "Monetary", "MedianAmt", "AvgAmt", "StdAmt"]

# Inputs a scoring request must carry, and the numeric ones among them.
REQUEST_FEATURES = ["ProductCategory", "ChannelId", "Amount", "Value", "PricingStrategy"]
REQUEST_NUMERIC = ["Amount", "Value", "PricingStrategy"]
REQUEST_CATEGORICAL = ["ProductCategory", "ChannelId"]


def numeric_columns(schema: T.StructType) -> list[str]:
    """Columns of a numeric type, booleans excluded, in schema order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(schema: T.StructType) -> list[str]:
    """Columns of string type, in schema order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
