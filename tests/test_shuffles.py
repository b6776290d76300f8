"""Test that splits are shuffled only for joins, and with their GUIDs packed."""

import re

import pytest

from saldoverk import broadcasts, read_books
from saldoverk.functions.guids import guid_sort_key, pack_guids, unpack_guids
from saldoverk.jobs.posting_archive import PostingArchive
from saldoverk.operators import ledger, postings
from saldoverk.plans.catalog import discover_queries
from saldoverk.plans.journal.queries import build_current_ledger
from saldoverk.streaming.ledger import _filter_to_batch_books
from tests.support.comparing import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def books(spark, sample_folder):
    return read_books(spark, sample_folder)


@pytest.fixture
def shuffle_keys(capsys):
    def get_shuffle_keys(df) -> str:
        df.explain("formatted")
        keys = re.findall(r"Arguments: hashpartitioning\((.*)", capsys.readouterr().out)
        assert keys
        return "\n".join(keys)

    return get_shuffle_keys


def test_packing_halves_guid_size_and_round_trips_any_string(spark):
    # Synthetic data: the first GUID is the hex encoding of the second.
    guids = [
        "61" * 16,
        "a" * 16,
        "a" * 15,
        "a" * 15 + ".",
        "ff" * 16,
        "FF" * 16,
        "ff" * 16 + "\n",
        "å" * 8,
        "",
        None,
    ]
    packed_df = pack_guids(
        spark.createDataFrame(list(enumerate(guids)), "id int, tx_guid string")
    )
    assert (
        packed_df.filter("id = 0").selectExpr("octet_length(tx_guid)").first()[0] == 16
    )
    assert packed_df.select("tx_guid").distinct().count() == len(guids)
    assert rows_of(unpack_guids(packed_df)) == list(enumerate(guids))


@pytest.mark.parametrize("match", ["best", "all"])
def test_document_ledger_is_not_shuffled_by_split(books, shuffle_keys, match):
    assert not re.search(
        "split_guid|row_guid", shuffle_keys(ledger.document_ledger(books, match))
    )


def test_ledger_all_matches_is_not_shuffled_by_row_guid(
    spark, sample_folder, shuffle_keys
):
    assert "row_guid" not in shuffle_keys(
        discover_queries()["ledger_all_matches"](spark, sample_folder)
    )


def test_transactions_are_filtered_to_books_in_batch(books, output):
    [batch_transactions] = _filter_to_batch_books(
        books.only(["007"]).splits, output, books.transactions
    )
    assert (
        0
        < batch_transactions.count()
        == books.only(["007"]).transactions.count()
        < books.transactions.count()
    )


def test_invoice_matches_are_not_shuffled_by_split(spark, sample_folder, shuffle_keys):
    assert "split_guid" not in shuffle_keys(
        discover_queries()["invoice_matches"](spark, sample_folder)
    )


def test_joined_rows_are_not_shuffled_by_split(books, shuffle_keys):
    assert "split_guid" not in shuffle_keys(
        postings.build_joined_rows(books, *ledger.LEDGER_DETAILS)
    )


def test_live_and_archived_tables_use_zstd_compression(spark, books, output):
    archive = PostingArchive(spark, output)
    archive.update(postings.all_postings(books, "lot_guid"), books.periods)
    files = [*archive.live().inputFiles(), *archive.archived().inputFiles()]
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_full_ledger_is_not_shuffled_by_split(books, shuffle_keys):
    assert "split_guid" not in shuffle_keys(ledger.build_ledger(books))


def test_activity_count_bypasses_join_for_splits_without_a_lot(
    spark, sample_folder, shuffle_keys
):
    assert "coalesce" not in shuffle_keys(
        discover_queries()["book_sql"](spark, sample_folder)
    )


def test_rejected_rows_are_not_shuffled_by_split(books, shuffle_keys):
    assert "split_guid" not in shuffle_keys(postings.rejected_rows(books))


def test_voucher_ledger_is_not_shuffled_by_split(books, shuffle_keys):
    assert "split_guid" not in shuffle_keys(
        build_current_ledger(books, "description", "memo")
    )


def test_sort_key_shortens_guids_and_preserves_string_order(spark):
    # Synthetic data: valid and malformed GUIDs, including the characters just outside each hex digit range.
    suffixes = ["", *"\0\n/019:A`aefgå😀"]
    prefixes = {digit * count for digit in "09af" for count in (0, 1, 30, 31, 32)}
    guids = [
        None,
        *sorted(
            {
                prefix + middle + suffix
                for prefix in prefixes
                for middle in suffixes
                for suffix in suffixes
            }
        ),
    ]
    df = spark.createDataFrame(
        list(enumerate(guids)), "id int, guid string"
    ).withColumn("key", guid_sort_key("guid"))
    sorted_rows = df.orderBy("key", df.id.desc()).collect()
    assert [row.guid for row in sorted_rows] == guids
    assert len(sorted_rows[guids.index("9" * 32)].key) == 17


def test_broadcasts_only_within_row_limit(spark, configure, shuffle_keys, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(broadcasts, "_MOST_ROWS", 3)
    df = spark.range(9).selectExpr("id % 5 AS book", "id % 2 AS side")
    small_df, large_df = (
        broadcasts.broadcast_if_small(spark.range(count).toDF("book"))
        for count in (3, 4)
    )
    assert "book" not in shuffle_keys(df.join(small_df, "book").groupBy("side").count())
    assert "book" in shuffle_keys(df.join(large_df, "book").groupBy("side").count())
