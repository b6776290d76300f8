"""Hash fingerprints for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, xxhash64

from saldoverk.functions.columns import ColumnOrName


def fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent fingerprint string.

    Uses two independent sums of 64-bit row hashes. Sums support map-side aggregation, so groups can be
    any size. The collision probability for two different groups is about 1 in 2**128.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), *columns).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return concat_ws(":", *hash_sums)
