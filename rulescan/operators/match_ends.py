"""Match ends found by searching backwards.

Whether some match of a rule ends at a position, from any start, is quickly seen from that
position: a search that runs from right to left meets the end of the rule first and gives up there
if it does not fit. The ``regex`` package searches so, with each rule compiled once for a task.

Only rules of common syntax (see ``gram_join``) are searched here, on lines where they have one
meaning to all engines.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulescan.functions.patterns import leading_flags, split_last_repeat
from rulescan.operators.gram_join import BOUNDARY, arrow_form

_FLAGS = regex.VERSION0 | regex.ASCII


class _Backwards:
    """One rule, ready to find where its matches end."""

    def __init__(self, form: str):
        # What is a boundary beside other letters than ASCII ones is left to Java.
        self.ascii_only = BOUNDARY.search(form) is not None
        head, repeated = split_last_repeat(form) or (form, None)
        self.head = regex.compile(head, _FLAGS | regex.REVERSE)
        # Ends on a repeat at the end of a rule follow each other, so the repeat is read once and forwards.
        self.run = repeated and regex.compile(f"{form[:leading_flags(form)]}(?:{repeated})*+", _FLAGS)

    def ends(self, line: str) -> list[int] | None:
        if "\n" in line or "\v" in line or self.ascii_only and not line.isascii():
            return None
        heads = [match.end() for match in self.head.finditer(line, overlapped=True) if match.end()][::-1]
        if self.run is None:
            return heads
        ends = []
        for head in heads:
            if not ends or head > ends[-1]:
                ends.extend(range(head, self.run.match(line, head).end() + 1))
        return ends


@lru_cache(100_000)
def _backwards(rule: str) -> _Backwards | None:
    known = arrow_form(rule)
    return known and _Backwards(known[0])


def count_ends(rule: str, lines: pa.Array) -> list[int]:
    """How many match ends the rule has in each line; 0 where this is left to Java."""
    search = _backwards(rule)
    return [len(search.ends(line) or ()) if search else 0 for line in lines.to_pylist()]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def ends_from_behind(lines: pa.Array, rules: pa.Array) -> pa.Array:
    """Ascending offsets (from 1) right after which some match of the rule ends; null where this is left to Java."""
    def one(line: str | None, rule: str | None) -> list[int] | None:
        if line is None or rule is None or (search := _backwards(rule)) is None:
            return None
        return search.ends(line)

    return pa.array(map(one, lines.to_pylist(), rules.to_pylist()), pa.list_(pa.int32()))
