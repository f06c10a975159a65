"""Column names and types of the event log, before and after cleaning."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

# The nine fields of the shop's CSV export in file order, with their nullability.
EVENT_SCHEMA = (
    StructType()
    .add("event_time", TimestampType(), False)
    .add("event_type", StringType(), False)
    .add("product_id", StringType(), False)
    .add("category_id", StringType(), False)
    .add("category_code", StringType(), True)
    .add("brand", StringType(), True)
    .add("price", DoubleType(), False)
    .add("user_id", StringType(), False)
    .add("user_session", StringType(), False)
)
EVENT_FIELDS = EVENT_SCHEMA.fieldNames()

CATEGORY_LEVELS = [f"category_level_{depth}" for depth in range(1, 5)]
TOP_CATEGORY = CATEGORY_LEVELS[0]
DATE_PARTITION_COLUMNS = ["year", "month", "day"]
FILE_KEY = ["file_year", "file_month"]
PRODUCT_KEY = ["product_id", "category_id"]
SESSION_KEY = ["user_session"]

# Events have no ID, so these twelve columns form the natural key of a stored event.
EVENT_DEDUP_KEY = [
    name for name in EVENT_FIELDS if name != "category_code"
] + CATEGORY_LEVELS
STORE_COLUMNS = EVENT_DEDUP_KEY + DATE_PARTITION_COLUMNS

_COLUMN_TYPES = {
    **{field.name: field.dataType for field in EVENT_SCHEMA},
    **dict.fromkeys(CATEGORY_LEVELS, StringType()),
    **dict.fromkeys(DATE_PARTITION_COLUMNS + FILE_KEY, IntegerType()),
}


def schema_ddl(columns: list[str]) -> str:
    """Return a DDL schema string for the given columns, with every column nullable."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name].simpleString()}" for name in columns)
