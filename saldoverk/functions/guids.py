"""Pack GUIDs to half their size to reduce shuffle volume.

A GUID is usually 32 random hex digits, which shuffle compression cannot shrink. Packing decodes them to 16
bytes. Other strings are kept, with one byte appended if they are 16 bytes or longer to prevent collisions.
Packed GUIDs are only for equality comparisons with each other: they are not readable or order-preserving.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SPLIT_REFERENCES = ("tx_guid", "account_guid", "lot_guid")
POSTING_GUIDS = ("split_guid", *SPLIT_REFERENCES)


def _pack_guid_sql(name: str) -> str:
    return rf"""CASE WHEN {name} RLIKE r'^[0-9a-f]{{32}}\z' THEN string(unhex({name}))
                     WHEN octet_length({name}) >= 16 THEN {name} || '.' ELSE {name} END"""


def _unpack_guid_sql(name: str) -> str:
    return f"""CASE WHEN octet_length({name}) = 16 THEN lower(hex({name}))
                    WHEN octet_length({name}) > 16 THEN string(substring(binary({name}), 1, octet_length({name}) - 1))
                    ELSE {name} END"""


def _convert_columns(
    df: DataFrame, columns: Collection[str], build_sql: Callable[[str], str]
) -> DataFrame:
    return df.withColumns(
        {name: expr(build_sql(name)) for name in df.columns if name in columns}
    )


def pack_guids(df: DataFrame, columns: Collection[str] = POSTING_GUIDS) -> DataFrame:
    """Pack the given GUID columns, skipping any that are not in the DataFrame."""
    return _convert_columns(df, columns, _pack_guid_sql)


def unpack_guids(df: DataFrame, columns: Collection[str] = POSTING_GUIDS) -> DataFrame:
    """Restore the original values of columns packed by `pack_guids`."""
    return _convert_columns(df, columns, _unpack_guid_sql)


def guid_sort_key(name: str) -> Column:
    """Build a binary sort key that preserves GUID string order and takes only 17 bytes for a standard GUID.

    Other strings sort just before or after the nearest standard GUID, with their own bytes as the tiebreaker.
    """
    hex_prefix = f"regexp_extract({name}, '^[0-9a-f]{{0,32}}', 0)"
    return expr(
        rf"""CASE WHEN {name} RLIKE r'^[0-9a-f]{{32}}\z' THEN concat(unhex({name}), X'01')
                  WHEN length({hex_prefix}) = 32 OR {name} > {hex_prefix} || 'f'
                      THEN concat(unhex(rpad({hex_prefix}, 32, 'f')), X'02', binary({name}))
                  WHEN {name} > {hex_prefix} || '9'
                      THEN concat(unhex(rpad({hex_prefix} || 'a', 32, '0')), X'00', binary({name}))
                  ELSE concat(unhex(rpad({hex_prefix}, 32, '0')), X'00', binary({name})) END"""
    )
