"""How streams deal their keys over state entries.

A state entry for every key costs a call for every key.  Keys are dealt over a fixed
number of buckets instead, and the state has one entry for each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checkpoints are bound to this number.
BUCKETS = 1024


def bucket_of(key: str) -> Column:
    """The bucket of a key; null keys have one of their own."""
    return F.when(F.col(key).isNull(), BUCKETS).otherwise(F.pmod(F.xxhash64(key), F.lit(BUCKETS))).cast("int")
