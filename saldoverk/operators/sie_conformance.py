"""Validate SIE 4 documents from their text alone, regardless of which program generated them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from saldoverk.frames import union_all
from saldoverk.functions.cp437 import fits_cp437, outside_cp437
from saldoverk.functions.dates import parse_compact_date
from saldoverk.functions.money import MONEY
from saldoverk.functions.sie import field_value
from saldoverk.functions.sie_standard import (
    CHECKSUM_TAG,
    DATE_FIELDS,
    POSTING_TAGS,
    REQUIRED_TAGS,
    is_well_formed,
    parse_object_list,
    record_fields,
    record_group,
)
from saldoverk.operators.headers import parse_fiscal_years
from saldoverk.operators.running import (
    accumulate_partitions,
    preceding_max,
    partition_by_range,
    with_running_aggregates,
)
from saldoverk.scratch import materialize

# Importers may reject a document with errors but usually accept one with warnings.
SEVERITIES = {
    "not_a_record": "error",
    "unknown_tag": "warning",
    "malformed_record": "error",
    "impossible_date": "error",
    "control_character": "error",
    "outside_code_page": "error",
    "missing_record": "error",
    "checksum_place": "error",
    "record_order": "warning",
    "voucher_structure": "error",
    "voucher_numbering": "error",
    "unbalanced_voucher": "error",
    "voucher_outside_year": "error",
    "undeclared": "error",
    "repeated": "error",
    "figures_disagree": "warning",
    "opening_not_carried": "warning",
}

# The `subject` values of the two checksum records.
_CHECKSUM_START = f"{CHECKSUM_TAG} start"
_CHECKSUM_VALUE = f"{CHECKSUM_TAG} value"


def check_documents(lines: DataFrame) -> DataFrame:
    """Validate (book_id, line_no, line) rows and return one row per violation with `rule`, `severity` and `detail`.

    Missing required records are reported at line 0.
    """
    # Repartition first to balance the expensive parsing across tasks, regardless of the input file splits.
    records = materialize(
        _parse_records(partition_by_range(lines, ["book_id", "line_no"])), compact=True
    )
    records_with_context = accumulate_partitions(
        records.filter("place IS NOT NULL"),
        ["book_id"],
        ["line_no"],
        previous=preceding_max(struct("line_no", "tag", "place")),
        voucher=preceding_max(expr("if(tag = '#VER', line_no, NULL)")),
    )
    violations = [
        _check_line_rules(records),
        _check_document_rules(records),
        _check_checksums(records),
        _check_record_sequence(records_with_context),
        _check_voucher_numbers(records),
        _check_voucher_balances(records_with_context),
        _check_voucher_dates(records),
        _check_declarations(records),
        _check_figures(records),
    ]
    is_warning = col("rule").isin(
        [rule for rule, severity in SEVERITIES.items() if severity == "warning"]
    )
    return union_all(violations).select(
        "book_id",
        "line_no",
        "rule",
        when(is_warning, "warning").otherwise("error").alias("severity"),
        "detail",
    )


def _field_at(position: int) -> Column:
    return field_value(get("fields", position))


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into the columns used for validation. `subject` identifies what a record declares."""
    tag = col("tag")
    is_balance, is_voucher, is_posting = (
        tag.isin("#IB", "#UB", "#RES"),
        tag == "#VER",
        tag == "#TRANS",
    )
    subject = (
        when(
            is_balance | (tag == "#OBJEKT"),
            concat_ws(" ", tag, _field_at(1), _field_at(2)),
        )
        .when(tag.isin("#KONTO", "#DIM", "#RAR"), concat_ws(" ", tag, _field_at(1)))
        .when(tag == "#UNDERDIM", concat_ws(" ", lit("#DIM"), _field_at(1)))
        .when(
            tag == CHECKSUM_TAG,
            when(size("fields") == 1, _CHECKSUM_START).otherwise(_CHECKSUM_VALUE),
        )
        .when((col("place") <= 1) & (tag != "#PROSA"), tag)
    )
    dates = [
        when(tag == name, _field_at(pos))
        for name, positions in DATE_FIELDS.items()
        for pos in positions
    ]
    invalid_dates = [
        when(text.rlike(r"^[0-9]{8}\z") & isnull(parse_compact_date(text)), text)
        for text in dates
    ]
    return (
        lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
        .filter(col("line").rlike(r"[^ \t]"))
        .withColumn("fields", record_fields("line"))
        .withColumn("tag", _field_at(0))
        .withColumn("place", record_group("tag"))
        .withColumns(
            {
                "well_formed": is_well_formed("line"),
                "has_control": concat_ws("", "fields").rlike(r"[\x00-\x1F\x7F]"),
                "impossible_date": coalesce(*invalid_dates),
                "subject": subject,
                "account": when(is_posting, _field_at(1)).when(
                    is_balance, _field_at(2)
                ),
                "dimension": when(tag == "#OBJEKT", _field_at(1)).when(
                    tag == "#UNDERDIM", _field_at(3)
                ),
                "objects": when(is_posting, parse_object_list(get("fields", 2))),
                "year_code": when(is_balance, _field_at(1)),
                "value": when(is_balance | is_posting, _field_at(3).try_cast(MONEY)),
                "series": when(is_voucher, _field_at(1)),
                "number": when(is_voucher, _field_at(2).try_cast("bigint")),
                "date": when(is_voucher, parse_compact_date(_field_at(3))),
            }
        )
        .drop("fields")
    )


def _build_violations(df: DataFrame, **rule_details: Column) -> DataFrame:
    """Return a violation for each row and rule whose detail expression is not null."""
    violations = [
        struct(lit(rule).alias("rule"), detail.alias("detail"))
        for rule, detail in rule_details.items()
    ]
    return df.select("book_id", "line_no", inline(array(*violations))).filter(
        "detail IS NOT NULL"
    )


def _check_line_rules(records: DataFrame) -> DataFrame:
    tag, line = col("tag"), col("line")
    is_known_tag = isnotnull("place") | (tag == CHECKSUM_TAG)
    return _build_violations(
        records,
        not_a_record=when(~is_known_tag & ~tag.startswith("#"), line),
        unknown_tag=when(~is_known_tag & tag.startswith("#"), tag),
        malformed_record=when(is_known_tag & ~col("well_formed"), line),
        impossible_date=col("impossible_date"),
        control_character=when(col("has_control"), line),
        outside_code_page=when(~fits_cp437(line), outside_cp437(line)),
    )


def _check_document_rules(records: DataFrame) -> DataFrame:
    documents = records.groupBy("book_id").agg(
        array(
            *(
                expr(f"if(bool_or(tag = '{tag}'), NULL, '{tag}')")
                for tag in REQUIRED_TAGS
            )
        ).alias("missing"),
        expr("max(line_no) FILTER (WHERE tag = '#VER') AS last_voucher"),
        expr("coalesce(max(line_no) FILTER (WHERE tag = '}'), 0) AS last_close"),
    )
    missing_tags = documents.selectExpr(
        "book_id", "0L AS line_no", "explode(missing) AS tag"
    )
    unclosed_vouchers = documents.filter("last_voucher > last_close").withColumnRenamed(
        "last_voucher", "line_no"
    )
    return _build_violations(missing_tags, missing_record=col("tag")).union(
        _build_violations(
            unclosed_vouchers,
            voucher_structure=lit("the document ends inside this voucher"),
        )
    )


def _check_checksums(records: DataFrame) -> DataFrame:
    """Check that a checksum's start marker directly follows #FLAGGA and its value is the last record.

    The checksum value is not recomputed.
    """
    documents = records.groupBy("book_id").agg(
        expr(f"min(line_no) FILTER (WHERE subject = '{_CHECKSUM_START}') AS announced"),
        expr(f"max(line_no) FILTER (WHERE subject = '{_CHECKSUM_VALUE}') AS given"),
        expr("min(line_no) FILTER (WHERE tag = '#FLAGGA') AS flag"),
        expr("min(line_no) FILTER (WHERE place > 0) AS first_summed"),
        expr("max(line_no) AS last"),
    )
    detail = """CASE WHEN announced IS NULL THEN 'given but not announced'
                     WHEN given IS NULL THEN 'announced but not given'
                     WHEN announced NOT BETWEEN flag AND first_summed THEN 'not announced right after #FLAGGA'
                     WHEN given < last THEN 'not given last' END"""
    with_checksum = documents.withColumn(
        "line_no", coalesce("announced", "given")
    ).filter("line_no IS NOT NULL")
    return _build_violations(with_checksum, checksum_place=expr(detail))


def _check_record_sequence(records_with_context: DataFrame) -> DataFrame:
    """Check record order and voucher structure by comparing each record with the previous one."""
    detail = "concat(tag, ' after ', coalesce(previous.tag, 'nothing'))"
    tag = col("tag")
    previous_tag = expr("coalesce(previous.tag, '')")
    is_invalid_opening = (tag == "{") != (previous_tag == "#VER")
    is_invalid_continuation = tag.isin(*POSTING_TAGS, "}") != previous_tag.isin(
        "{", *POSTING_TAGS
    )
    return _build_violations(
        records_with_context,
        record_order=expr(f"if(place < previous.place, {detail}, NULL)"),
        voucher_structure=when(
            is_invalid_opening | is_invalid_continuation, expr(detail)
        ),
    )


def _check_voucher_numbers(records: DataFrame) -> DataFrame:
    """Check that voucher numbers strictly increase within each series, even when series are interleaved."""
    vouchers = (
        records.filter("tag = '#VER'")
        .select("book_id", "series", "line_no", "number")
        .dropna()
    )
    return _build_violations(
        with_running_aggregates(
            vouchers,
            ["book_id", "series"],
            ["line_no"],
            highest=preceding_max("number"),
        ),
        voucher_numbering=expr(
            "if(number <= highest, concat(number, ' after ', highest), NULL)"
        ),
    )


def _check_voucher_balances(records_with_context: DataFrame) -> DataFrame:
    balances = (
        records_with_context.filter("tag = '#TRANS' AND voucher IS NOT NULL")
        .groupBy("book_id", col("voucher").alias("line_no"))
        .agg(F.sum("value").alias("balance"))
    )
    return _build_violations(
        balances,
        unbalanced_voucher=expr(
            "if(balance <> 0, concat('off by ', round(balance, 2)), NULL)"
        ),
    )


def _check_voucher_dates(records: DataFrame) -> DataFrame:
    out_of_range = (
        records.filter("tag = '#VER'")
        .join(
            parse_fiscal_years(records.filter("tag = '#RAR'")).filter("year_code = 0"),
            "book_id",
        )
        .filter("date NOT BETWEEN header_start AND header_end")
    )
    return _build_violations(
        out_of_range,
        voucher_outside_year=expr(
            "concat(date, ' is not in ', header_start, ' to ', header_end)"
        ),
    )


def _check_declarations(records: DataFrame) -> DataFrame:
    """Check that referenced accounts, dimensions and objects are declared, and that declarations are unique."""
    declarations = records.filter("subject IS NOT NULL").select(
        "book_id", "line_no", "subject"
    )
    first_declarations = materialize(
        declarations.groupBy("subject", "book_id").agg(
            F.min("line_no").alias("first_line")
        )
    )

    account_and_dimension_refs = records.selectExpr(
        "book_id",
        "line_no",
        "coalesce('#KONTO ' || account, '#DIM ' || dimension) AS subject",
    )
    object_refs = (
        records.select("book_id", "line_no", explode("objects").alias("object"))
        .withColumn("fields", record_fields("object"))
        .select(
            "book_id",
            "line_no",
            concat_ws(" ", lit("#OBJEKT"), _field_at(0), _field_at(1)),
        )
    )
    undeclared = (
        account_and_dimension_refs.dropna()
        .union(object_refs)
        .join(first_declarations, ["subject", "book_id"], "left_anti")
    )
    duplicates = declarations.join(first_declarations, ["subject", "book_id"]).filter(
        "line_no > first_line"
    )
    return _build_violations(undeclared, undeclared=col("subject")).union(
        _build_violations(
            duplicates, repeated=expr("concat(subject, ', first on line ', first_line)")
        )
    )


def _check_figures(records: DataFrame) -> DataFrame:
    """Check that year 0's balances reconcile with its vouchers, and its opening balances with the prior year's close."""
    is_closing = "tag IN ('#UB', '#RES') AND year_code = '0'"
    account_totals = (
        records.filter("value IS NOT NULL")
        .groupBy("book_id", "account")
        .agg(
            expr(
                f"coalesce(min(line_no) FILTER (WHERE {is_closing}), min(line_no)) AS line_no"
            ),
            expr(
                f"round(coalesce(sum(value) FILTER (WHERE {is_closing}), 0), 2) AS stated"
            ),
            expr(
                "round(coalesce(sum(value) FILTER (WHERE tag = '#IB' AND year_code = '0'), 0), 2) AS opening"
            ),
            expr(
                "round(coalesce(sum(value) FILTER (WHERE tag = '#TRANS'), 0), 2) AS posted"
            ),
            expr(
                "round(sum(value) FILTER (WHERE tag = '#UB' AND year_code = '-1'), 2) AS carried"
            ),
        )
    )
    return _build_violations(
        account_totals.withColumn("summed", expr("opening + posted")),
        figures_disagree=expr(
            "if(stated <> summed, concat(account, ' states ', stated, ' but sums to ', summed), NULL)"
        ),
        opening_not_carried=expr(
            "if(opening <> carried, concat(account, ' opens with ', opening, ' but closed with ', carried), NULL)"
        ),
    )
