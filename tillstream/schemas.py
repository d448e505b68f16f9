"""Declared schemas for every table the jobs read or write.

Nothing is inferred: export files, topic records and decoded lines all have a
fixed shape, so readers pass these types explicitly.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
"""Exact money type of a line's total price (thousand VND, four decimals)."""

# Field names of a transaction inside a store export file.
EXPORT_ITEM = T.StructType(
    [
        T.StructField("ProductID", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Price", MONEY),
    ]
)
EXPORT_TRANSACTION = T.StructType(
    [
        T.StructField("TransactionID", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Items", T.ArrayType(EXPORT_ITEM)),
    ]
)

# Transactions as typed nested rows, with the file they came from.
ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]
)
TRANSACTION = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("txn_timestamp", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# A record of the invoice topic, as Kafka's source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The consumer's typed invoice line plus the record position it came from.
INVOICE_LINE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("store", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("total_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Field names of an invoice message on the wire.
MESSAGE_FIELDS = (
    "TransactionID",
    "CustomerID",
    "TransactionTime",
    "ProductID",
    "Quantity",
    "TotalPrice",
    "Store",
    "Branch",
)

# Metric names, as used for history tables and feed labels.
TOTAL_REVENUE = "total_revenue"
TOTAL_QUANTITY = "total_quantity"
PRODUCT_REVENUE = "product_revenue"
STORE_REVENUE = "store_revenue"
METRICS = (TOTAL_REVENUE, TOTAL_QUANTITY, PRODUCT_REVENUE, STORE_REVENUE)

# One row per accepted line per metric: the running figure after the line.
METRIC_HISTORY = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# A current figure of one metric and key.
METRIC_FIGURE = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# History tables as the dashboard reads them.
REVENUE_HISTORY = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("total_revenue", T.DoubleType())]
)
QUANTITY_HISTORY = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("total_quantity", T.IntegerType())]
)
PRODUCT_REVENUE_HISTORY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
STORE_REVENUE_HISTORY = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
