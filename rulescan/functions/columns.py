"""Column expressions shared by the operators (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"
CR = "\r"
NUL = "\u0000"


def cut_at(col: Column, ch: str) -> Column:
    """Text before the first ``ch``; the whole text when it has none."""
    return F.substring_index(col, ch, 1)


def cut_at_cr(col: Column) -> Column:
    return cut_at(col, CR)


def strip_one_trailing_cr(col: Column) -> Column:
    """Remove one CR at the very end, leaving any other CR in place."""
    return F.when(col.endswith(CR), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def apply_newline_policy(col: Column, newline: str) -> Column:
    """The three CR policies: 'cut_at_cr', 'strip_crlf' or 'keep_cr'."""
    if newline == "cut_at_cr":
        return cut_at_cr(col)
    if newline == "strip_crlf":
        return strip_one_trailing_cr(col)
    if newline == "keep_cr":
        return col
    raise ValueError(f"unknown newline policy {newline!r}")


def as_byte_chars(col: Column) -> Column:
    """Re-read a string as its UTF-8 bytes, one character per byte (ISO-8859-1).

    Regular expressions applied to the result work on bytes: '.' is one byte
    and a multi-byte character is several characters.
    """
    return F.decode(col.cast("binary"), "ISO-8859-1")


def bytes_as_chars(col: Column) -> Column:
    """Binary column to a string with one character per byte."""
    return F.decode(col, "ISO-8859-1")


def byte_chars_to_utf8(col: Column) -> Column:
    """Inverse of ``bytes_as_chars``: decode the bytes as UTF-8, U+FFFD for bad bytes."""
    return F.make_valid_utf8(F.encode(col, "ISO-8859-1").cast("string"))


def binary_to_text(col: Column) -> Column:
    """Decode UTF-8 bytes, each malformed sequence read as U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def split_lines(col: Column) -> Column:
    """Split text at LF the way a line reader does.

    A final empty piece after a last LF is dropped, so empty text gives no lines
    and 'a\\n' gives one line. Null text gives null (no lines once exploded).
    The text is split once: one final LF is taken off first.
    """
    body = F.when(col.endswith(LF), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, LF, -1))
    )


def ids_csv(ids: Column, id_base: int = 0) -> Column:
    """Render an int array as '0,3,9' ('' when empty), adding ``id_base`` to each id."""
    if id_base:
        ids = F.transform(ids, lambda x: x + F.lit(id_base))
    return F.array_join(ids.cast("array<string>"), ",")


def parse_ids(text: Column) -> Column:
    """Parse stored hit-list text into an int array, order and repeats kept.

    One trailing CR is removed first; '' is the empty list. Null, '(null)' or any
    piece that is not a decimal integer, or does not fit an int, gives null.
    """
    t = strip_one_trailing_cr(text)
    pieces = F.split(t, ",", -1)
    all_ints = F.forall(pieces, lambda s: s.rlike(r"^-?[0-9]+\z") & s.try_cast("int").isNotNull())
    as_ints = F.transform(pieces, lambda s: s.try_cast("int"))
    return (
        F.when(t.isNull() | (t == "(null)"), F.lit(None))
        .when(t == "", F.array().cast("array<int>"))
        .when(all_ints, as_ints)
        .otherwise(F.lit(None))
    )
