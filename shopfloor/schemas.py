"""Declared schemas of the tables the jobs read and write.

Every column is nullable: the sources are bags of rows with no constraints, and
the operators handle nulls explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product_id", T.LongType()),
)
MENU = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("price", T.IntegerType()),
)
MEMBERS = _schema(
    ("customer_id", T.StringType()),
    ("join_date", T.DateType()),
)
PRODUCTS = _schema(
    ("product_number", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("length", T.IntegerType()),
    ("width", T.IntegerType()),
)
SENSOR_LINES = _schema(
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)
READINGS = _schema(
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("sensor_id", T.StringType()),
    ("reading_date", T.StringType()),
    ("temp", T.DoubleType()),
)
STOCK_ITEMS = _schema(
    ("item_id", T.LongType()),
    ("item_name", T.StringType()),
    ("total_quantity", T.IntegerType()),
    ("per_item_cost", MONEY),
)
CART_REQUESTS = _schema(
    ("seq", T.LongType()),
    ("cart_id", T.LongType()),
    ("item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("requested_at", T.TimestampNTZType()),
)
DELIVERY_CARTS = _schema(
    ("cart_id", T.LongType()),
    ("customer_name", T.StringType()),
    ("address", T.StringType()),
    ("distance_km", T.IntegerType()),
)
LEDGER = _schema(
    ("seq", T.LongType()),
    ("cart_id", T.LongType()),
    ("item_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("per_item_cost", MONEY),
)
STOCK_CHANGES = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("item_id", T.LongType()),
    ("item_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("per_item_cost", MONEY),
    ("changed_at", T.TimestampNTZType()),
)
FORM_ENTRIES = _schema(
    ("entry_id", T.LongType()),
    ("item_id", T.StringType()),
    ("quantity", T.StringType()),
    ("unit_cost", T.StringType()),
    ("distance_km", T.StringType()),
    ("confirm", T.StringType()),
)
STAFF_RECORDS = _schema(
    ("emp_id", T.LongType()),
    ("full_name", T.StringType()),
    ("dept", T.StringType()),
    ("title", T.StringType()),
    ("salary", T.DecimalType(10, 2)),
    ("hired_on", T.DateType()),
    ("manager_id", T.LongType()),
    ("notes", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)
CHECKOUT_OUTCOMES = _schema(
    ("seq", T.LongType()),
    ("cart_id", T.LongType()),
    ("item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("status", T.StringType()),
    ("stock_after", T.IntegerType()),
)

TABLES: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "products": PRODUCTS,
    "sensor_lines": SENSOR_LINES,
    "stock_items": STOCK_ITEMS,
    "cart_requests": CART_REQUESTS,
    "delivery_carts": DELIVERY_CARTS,
    "ledger_history": LEDGER,
    "stock_changes": STOCK_CHANGES,
    "form_entries": FORM_ENTRIES,
    "staff_records": STAFF_RECORDS,
}


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns from ``df``, cast explicitly to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
