"""Rules that repeat a group of alternatives, such as ``(ab|cd)+e``.

Java's engine recurses once per repeat of such a group, so a long line ends the
executor. These rules are matched by Arrow's regular expressions instead, whose
time grows with the line only, one Arrow batch of lines at a time. The few rules
those cannot read (look-around, back-references, escapes with another meaning
there) go to the ``regex`` package, which keeps its own stack.

Most lines hit none of these rules. The rules that Arrow reads are therefore joined into
alternatives of one expression, and only the lines that it finds are searched for each rule.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letter escapes that mean the same to Java and Arrow; nested classes do not.
_SAME_MEANING = re.compile(r"(?:[^\\]|\\[^A-Za-z0-9]|\\[dDwWtnrfx])*", re.DOTALL)
_NESTED_CLASS = re.compile(r"\[[^\]]*(?:\[|&&)")


def _arrow_reads(pattern: str) -> bool:
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
        return True
    except pa.ArrowInvalid:
        return False


def _any_of(patterns: list[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def _joined(rules: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
    """``rules`` in as few runs as Arrow can read as one expression each."""
    if len(rules) < 2 or _arrow_reads(_any_of([pattern for _, pattern in rules])):
        return [rules] if rules else []
    half = len(rules) // 2
    return _joined(rules[:half]) + _joined(rules[half:])


def _found(lines: pa.Array, pattern: str) -> np.ndarray:
    """Positions of the lines with a match, by Arrow."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(lines, pattern), False).to_numpy(False))


def repeated_group_hits(lines: DataFrame, rules: list[tuple[int, str]], line_col: str = "line") -> DataFrame:
    """Every (line row, ``rule_id``) where one of ``rules`` (id, pattern) matches."""
    plain = [
        (rule_id, pattern) for rule_id, pattern in rules
        if _SAME_MEANING.fullmatch(pattern) and not _NESTED_CLASS.search(pattern) and _arrow_reads(pattern)
    ]
    others = [rule for rule in rules if rule not in plain]
    runs = _joined(plain)
    ordered = [rule_id for run in runs for rule_id, _ in run] + [rule_id for rule_id, _ in others]

    @F.arrow_udf("array<int>")
    def matching_ids(batch: pa.Array) -> pa.Array:
        hits = []
        for run in runs:
            some = _found(batch, _any_of([pattern for _, pattern in run]))
            lines_hit = batch.take(pa.array(some))
            hits += [some[_found(lines_hit, pattern)] for _, pattern in run]
        for _, pattern in others:
            search = regex.compile(pattern, regex.V1 | regex.ASCII).search
            hits.append(np.flatnonzero([x is not None and search(x) is not None for x in batch.to_pylist()]))
        at = np.concatenate(hits)
        ids = np.repeat(np.array(ordered, "int32"), [len(h) for h in hits])
        order = np.argsort(at, kind="stable")
        starts = np.searchsorted(at[order], np.arange(len(batch) + 1)).astype("int32")
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(ids[order]))

    return lines.select("*", F.explode(matching_ids(F.col(line_col))).alias("rule_id"))
