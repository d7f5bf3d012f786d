"""Text expressions that several operators share; all run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\f\r"
#: A word is a maximal run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column) -> Column:
    """The text, or an empty one for NULL."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` does just that, and faster,
    where a text holds only one-byte characters."""
    text = or_empty(text)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words as bigint."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("long")


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text, 256)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used.

    Spark may copy an expression to each place that names it, which inside a
    lambda means once per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
