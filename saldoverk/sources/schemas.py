"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    column_types = (
        dict.fromkeys(("book_id", *string_columns), StringType()) | typed_columns
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The six tables that make up a book. GUIDs are only unique within a book.
BOOK_TABLE_SCHEMAS = {
    "transactions": _schema("guid", "num", "post_date", "enter_date", "description"),
    "splits": _schema(
        "guid",
        "tx_guid",
        "account_guid",
        "lot_guid",
        "memo",
        value_num=LongType(),
        quantity_denom=LongType(),
        value_denom=LongType(),
    ),
    "accounts": _schema("guid", "name", "account_type", "code", "parent_guid"),
    "invoices": _schema("guid", "id", "post_txn", "post_lot", "owner_guid"),
    "customers": _schema("guid", "id", "name"),
    "vendors": _schema("guid", "id", "name"),
}

# Extracts of these tables overlap, so they may contain any number of exact duplicates.
TABLES_WITH_DUPLICATES = ("transactions", "splits")

TABLE_SCHEMAS = {
    **BOOK_TABLE_SCHEMAS,
    "periods": _schema(
        year_code=IntegerType(), start_date=DateType(), end_date=DateType()
    ),
    "headers": _schema("content"),
    "files": _schema(
        file_id=LongType(), saved_at=TimestampType(), content=BinaryType()
    ),
}

# The union of the six book table schemas, so that whole books can be loaded, compared or stored in one pass.
# Columns that do not belong to a row's source table are null.
UNION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        *{
            field.name: field
            for schema in BOOK_TABLE_SCHEMAS.values()
            for field in schema
        }.values(),
    ]
)

# The required schema of a saved SQLite file: the book tables without `book_id`, using SQLite type names.
SQLITE_LAYOUT = {
    name: {
        field.name: "integer" if field.dataType == LongType() else "text"
        for field in schema[1:]
    }
    for name, schema in BOOK_TABLE_SCHEMAS.items()
}
