"""Small hand-built test corpora. All texts, including the malformed ones, are synthetic."""

from collections.abc import Iterable
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saldoverk.scratch import materialize
from tests.support.comparing import data_folder


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


_SCHEMA = pa.schema(
    zip(Doc._fields, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    row_id row_hash kept n_words failed_rules size shard position virtual_slot score fingerprint n_tokens token_ids
    round_trips removed_spans n_removed kept_bytes ranges stays share copy copies group weight target rank count node
    host path rule verdict trust is_blocked _slice dotted.name
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, with a stop word after every third one."""
    rng = Random(seed)
    syllables = "ba ce di fo gu ha jö ki lo mé nu pa re si to vu".split()
    stop_words = ["the", "of", "and"]
    return " ".join(
        (
            rng.choice(stop_words)
            if i % 4 == 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    )


EDGE_CASE_DOCS = [
    Doc(-1, None),
    Doc(-2, ""),
    Doc(-3, " \t\r\n\x0b\x0c "),
    Doc(-4, "one"),
    Doc(
        -5, "Ünï cödé\xa0😀 \u2028 汉字\x00 nul ▁mark <|endoftext|> <s> 𐀀𐀁  \n\n  tail "
    ),
    Doc(-6, generate_prose(6, 60_000)),
    Doc(-7, "x" * 30_000),
    Doc(-8, generate_prose(8, 80), None, None),
    *[Doc(-9, generate_prose(9, 80))] * 3,
    Doc(-10, generate_prose(10, 80)),
    Doc(-10, generate_prose(11, 80)),
    Doc(None, generate_prose(12, 80)),
    Doc(None, generate_prose(13, 80)),
    Doc(None, None, None, None),
    Doc(2**63 - 1, generate_prose(14, 80), source=""),
]


def make_docs(texts: Iterable[str | None]) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of the documents, backed by multiple files."""
    return materialize(
        spark.createDataFrame(
            pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *output_columns: str
) -> None:
    """Assert that each column from `with_conflicting_columns` appears once and only `output_columns` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        output_columns
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `rows_of` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_shared_table(scale: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
