"""Dimension objects: the customers, vendors and invoices referenced by current-year ledger rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from saldoverk.functions.sie import (
    CUSTOMER_DIM,
    DIMENSION_COLUMNS,
    INVOICE_DIM,
    VENDOR_DIM,
)
from saldoverk.operators.running import row_number, with_running_aggregates

# Label prefix for each object type, in the order the types appear in a document.
CUSTOMER_LABEL = "Kund: "
VENDOR_LABEL = "Leverantör: "
CUSTOMER_INVOICE_LABEL = "Kundfaktura: #"
VENDOR_BILL_LABEL = "Leverantörsfaktura: #"

OBJECT_ORDER = ["part", "object_id", "label"]


def used_parties(ledger: DataFrame, side: str) -> DataFrame:
    """Return the distinct ids and names for the 'customer' or 'vendor' side, dropping rows where either is null."""
    return ledger.select("book_id", f"{side}_id", f"{side}_name").dropna().distinct()


def used_invoices(ledger: DataFrame) -> DataFrame:
    """Return the distinct combinations of invoice and owner ids. An owner may be a customer, vendor, both or neither."""
    return (
        ledger.filter("invoice_id IS NOT NULL")
        .groupBy("book_id", "invoice_id", "customer_id", "vendor_id")
        .agg(
            isnotnull("customer_id").alias("is_customer_invoice"),
            isnotnull("vendor_id").alias("is_vendor_bill"),
            count("*").alias("posting_count"),
        )
    )


def invoices_by_side(invoices: DataFrame) -> DataFrame:
    """Unpivot `used_invoices` into one row per side, 'customer' or 'vendor', with a non-null owner."""
    owners = invoices.selectExpr(
        "book_id", "invoice_id", "customer_id AS customer", "vendor_id AS vendor"
    )
    return owners.unpivot(["book_id", "invoice_id"], None, "side", "party_id").filter(
        "party_id IS NOT NULL"
    )


def _object_declarations() -> list[Column]:
    """Build one declaration struct per object type, null where the type does not apply to the ledger row.

    `owners` distinguishes invoices with the same id but different owners, so each is declared once.
    """
    owners = array("customer_id", "vendor_id")
    object_types = [
        ("customer_id", CUSTOMER_DIM, CUSTOMER_LABEL, "customer_name"),
        ("vendor_id", VENDOR_DIM, VENDOR_LABEL, "vendor_name"),
        ("customer_id", INVOICE_DIM, CUSTOMER_INVOICE_LABEL, "invoice_id"),
        ("vendor_id", INVOICE_DIM, VENDOR_BILL_LABEL, "invoice_id"),
    ]
    return [
        when(
            isnotnull(party_id_col) & isnotnull(name_col),
            struct(
                lit(part).alias("part"),
                lit(dim).alias("dim"),
                col(DIMENSION_COLUMNS[dim]).alias("object_id"),
                concat(lit(prefix), name_col).alias("label"),
                (owners if dim == INVOICE_DIM else lit(None)).alias("owners"),
            ),
        )
        for part, (party_id_col, dim, prefix, name_col) in enumerate(
            object_types, start=1
        )
    ]


def dimension_objects(ledger: DataFrame) -> DataFrame:
    """Extract the distinct objects to declare in one pass over the ledger. `OBJECT_ORDER` sorts them within a book."""
    declarations = ledger.select("book_id", inline(array(*_object_declarations())))
    return declarations.filter("part IS NOT NULL").distinct()


def with_listing_order(objects: DataFrame) -> DataFrame:
    """Add `seq`, each object's row number within its book."""
    return with_running_aggregates(
        objects, ["book_id"], [*OBJECT_ORDER, "owners"], seq=row_number()
    )


def audit_objects(ledger: DataFrame) -> DataFrame:
    """Find objects referenced by postings that are undeclared or declared more than once in the document."""
    references = [
        struct(lit(dim).alias("dim"), col(name).alias("object_id"))
        for dim, name in DIMENSION_COLUMNS.items()
    ]
    occurrences = [
        *(
            struct(reference.alias("used"), lit(None).alias("declared"))
            for reference in references
        ),
        *(
            struct(lit(None).alias("used"), declaration.alias("declared"))
            for declaration in _object_declarations()
        ),
    ]
    return (
        ledger.select("book_id", inline(array(*occurrences)))
        .filter("used.object_id <> '' OR declared IS NOT NULL")
        .groupBy("book_id", "used", "declared")
        .count()
        .groupBy(
            "book_id",
            coalesce("used.dim", "declared.dim").alias("dim"),
            coalesce("used.object_id", "declared.object_id").alias("object_id"),
        )
        .agg(
            expr("sum(count) FILTER (WHERE used IS NOT NULL) AS use_count"),
            count("declared").alias("declared_count"),
        )
        .filter("use_count > 0 AND declared_count <> 1")
        .selectExpr(
            "book_id",
            "dim",
            "object_id",
            "if(declared_count = 0, 'undeclared', 'repeated') AS problem",
            "use_count",
            "declared_count",
        )
    )
