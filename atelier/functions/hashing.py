"""Seeded, layout-independent random numbers.

Spark's ``rand`` and ``sampleBy`` depend on how rows are partitioned, so the
same seed can keep different rows on different clusters. Here every random
draw is a hash of the seed, a purpose ("salt") and the row's key, so the result
depends only on the data. Use a different salt for every purpose: reusing one
would correlate, say, the class cap with the train/val/test split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of an md5 digest are 52 bits.
_SCALE = float(2 ** 52)
NULL_KEY = "\u0000null"


def uniform(seed, salt, *keys) -> Column:
    """A number in [0, 1) from ``md5('<seed>:<salt>:<key>...')``.

    Keys must identify rows uniquely; a NULL key is replaced by a fixed marker.
    """
    parts = [F.lit(str(seed)), F.lit(salt) if isinstance(salt, str) else salt.cast("string")]
    for k in keys:
        col = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_KEY)))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def uniform_sql(seed, salt: str, key_sql: str) -> str:
    """The same draw as ``uniform`` written for DuckDB, for reference SQL in tests."""
    return (f"(('0x' || substr(md5('{seed}:{salt}:' || coalesce(cast({key_sql} as varchar), "
            f"chr(0) || 'null')), 1, 13))::UBIGINT::DOUBLE / {_SCALE!r})")
