"""Key and identity expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator placed between the parts of a hashed surrogate key.
KEY_SEPARATOR = "_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex SHA-1 of the parts as text joined by ``_``.

    ``concat`` (not ``concat_ws``) is used on purpose: a NULL part makes the
    whole key NULL instead of being skipped, so ``(1, NULL)`` and ``(NULL, 1)``
    never share a key.  Integers are written in plain decimal and dates as
    ``yyyy-MM-dd``, which is what ``CAST(... AS STRING)`` produces.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(_col(p).cast("string"))
    return F.sha1(F.concat(*pieces))


def version_id(key: str | Column, valid_from: str | Column) -> Column:
    """MD5 of a key and the instant its version opened.

    Within one history ``(key, valid_from)`` is unique, so the id is distinct
    per version.  The instant is taken as epoch microseconds so the value does
    not depend on the session time zone.
    """
    return F.md5(
        F.concat_ws(
            "|",
            _col(key).cast("string"),
            F.unix_micros(_col(valid_from)).cast("string"),
        )
    )
