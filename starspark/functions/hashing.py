"""Change-detection hash of a dimension member.

The payload is the business key in decimal followed, per hashed attribute, by
``|<length>:<value>``; a NULL attribute contributes ``|:`` and an empty string
``|0:``, so the two differ, and the length prefix keeps ``("a|b", "c")`` apart from
``("a", "b|c")``. The digest is SHA-256 over the UTF-16LE bytes of the payload,
written as 64 lower-case hex characters. Everything stays in JVM expressions.

The ``*_sql`` builders return Spark SQL text, which becomes one expression in a
single call; the Column forms wrap them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_ENCODING = "UTF-16LE"


def utf16_length_sql(expr: str) -> str:
    """Length in UTF-16 code units, ignoring trailing U+0020 spaces; NULL stays NULL."""
    return f"CAST(octet_length(encode(rtrim({expr}), '{HASH_ENCODING}')) DIV 2 AS INT)"


def hash_payload_sql(key: str, attributes: Sequence[str]) -> str:
    """The length-prefixed text that :func:`row_hash` digests."""
    parts = [f"CAST({key} AS STRING)"]
    for a in attributes:
        parts += ["'|'", f"coalesce(CAST({utf16_length_sql(a)} AS STRING), '')", "':'", f"coalesce({a}, '')"]
    return f"concat({', '.join(parts)})"


def digest_sql(payload: str) -> str:
    return f"sha2(encode({payload}, '{HASH_ENCODING}'), 256)"


def utf16_length(c: str) -> Column:
    return F.expr(utf16_length_sql(c))


def hash_payload(key: str, attributes: Sequence[str]) -> Column:
    return F.expr(hash_payload_sql(key, attributes))


def row_hash(key: str, attributes: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the member's payload in UTF-16LE."""
    return F.expr(digest_sql(hash_payload_sql(key, attributes)))
