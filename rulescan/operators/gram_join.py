"""The matching join by pieces of text: a line only meets the rules whose fixed text it may hold.

Most rules hold some fixed text. Each of them is filed under one short piece of it, the
one that fewest rules share. Every task looks up which of these pieces its lines hold, all
pieces in one pass over the text, so neither the number of rules nor the length of a line
multiplies the work. Rules without fixed text meet every line.

A rule that is nothing but fixed text is compared right there, wherever its piece was found,
for all lines of a batch at once. Most hits of large rule feeds come from such rules.

Java's engine compiles a rule anew for each line. A rule of another kind that meets many lines of a batch is
therefore searched by Arrow in all of them at once, where both engines give the same answer:
rules of common syntax, those with word boundaries or ``(?i)`` on ASCII lines only. All other
pairs are left to Java.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulescan.functions.patterns import leading_flags, required_texts

MAX_BROADCAST_RULES = 500_000

# A piece is up to eight bytes of UTF-8 read as one number, so that numpy compares it at once.
PIECE_BYTES = 8
# Filed here, a rule meets every line.
EVERY_LINE = 0
# Positions looked up at once, which bounds the memory that very long lines take.
POSITIONS = 1 << 20
# A rule that a line meets is sent as one number, whose upper bits hold the number of its match ends.
ENDS_BIT = 32
# From so many lines on, one search by Arrow costs less than one by Java for each line.
MANY_LINES = 16

# Counts the match ends of one rule in each line, 0 where it can't tell.
CountEnds = Callable[[str, pa.Array], list[int]]

# Syntax with one meaning to Java and Arrow on text without LF and VT.
_COMMON = re.compile(
    r"(?:[^\\\[(]|\\[!-/:-@\[-`{-~ ]|\\[dDwWsSbBtrf]|\((?:\?:|(?!\?))"
    r"|\[\^?(?:[^\\\[\]&^]|\\[!-/:-@\[-`{-~ ]|\\[dDwWsS])+\])*"
)
# Java knows word boundaries beside other letters than ASCII ones.
BOUNDARY = re.compile(r"(?<!\\)(?:\\\\)*\\[bB]")
_POSSESSIVE = re.compile(r"[*+?}]\+")

# Rules that are nothing but fixed text, after their flags.
_FLAGS = r"^(?:\(\?[dism]+\))*"
_ANY_CASE = r"^(?:\(\?[dsm]+\))*\(\?[dsm]*i"
_FIXED = r"\A(?:[^\\\[\](){}.*+?^$|]|\\[!-/:-@\[-`{-~ ])+\z"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@F.pandas_udf(T.ArrayType(T.LongType()))
def _pieces(regexes: pd.Series) -> pd.Series:
    """The pieces of all texts that a line with a match must hold."""
    def one(regex: str) -> list[int]:
        found = set()
        for text in required_texts(regex):
            b = text.encode("utf-8", "replace").lower()
            size = min(PIECE_BYTES, len(b))
            found |= {int.from_bytes(b[i:i + size], "little") for i in range(len(b) - size + 1)}
        return np.array(sorted(found), "uint64").view("int64")

    return regexes.map(one)


def filed_rules(rules: DataFrame) -> DataFrame:
    """Add ``_piece``: of all pieces of the rule's fixed text the one that fewest rules hold, then the longest."""
    pieces = rules.select("regex").distinct().select("regex", F.explode(_pieces("regex")).alias("_piece"))
    shared = pieces.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct("_n", -F.length(F.hex("_piece")), "_piece")
    rarest = pieces.join(shared, "_piece").groupBy("regex").agg(F.min_by("_piece", order).alias("_piece"))
    return rules.join(rarest, "regex", "left").na.fill(EVERY_LINE, ["_piece"])


@lru_cache(100_000)
def arrow_form(regex: str) -> tuple[str, bool] | None:
    """The rule for Arrow's engine and whether only ASCII lines may go there; None if none may."""
    start = leading_flags(regex)
    flags, rest = set(regex[:start]), regex[start:]
    if flags - set("(?idsm)") or not _COMMON.fullmatch(rest) or _POSSESSIVE.search(rest):
        return None
    if "i" in flags and not rest.isascii():
        return None
    form = f"(?i){rest}" if "i" in flags else rest
    try:
        pc.match_substring_regex(pa.array([""]), form)
    except pa.ArrowInvalid:
        return None
    return form, "i" in flags or BOUNDARY.search(rest) is not None


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``text`` on, as one number; zeros follow its end."""
    padded = np.concatenate([text, np.zeros(PIECE_BYTES, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct ones of numbers from 0 on, ascending."""
    ordered = np.sort(numbers)
    return ordered[np.diff(ordered, prepend=-1) > 0]


def _totals(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of numbers from 0 on, ascending, each with the sum of its counts."""
    order = np.argsort(numbers, kind="stable")
    first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    return numbers[order][first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranges of ``count`` numbers from ``first`` on, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


class _FixedTexts:
    """Rules that are nothing but fixed text, which is compared where a piece of it was found."""

    def __init__(self, pieces: np.ndarray, regexes: pa.ChunkedArray):
        text = pc.replace_substring_regex(regexes, _FLAGS, "", max_replacements=1)
        any_case = pc.match_substring_regex(regexes, _ANY_CASE).to_numpy()
        fixed = pc.match_substring_regex(text, _FIXED).to_numpy() & (~any_case | pc.string_is_ascii(text).to_numpy())
        self.rules = np.flatnonzero(fixed & (pieces != EVERY_LINE))
        self.any_case = any_case[self.rules]
        texts = pc.replace_substring_regex(text.take(pa.array(self.rules)), r"\\(.)", r"\1").cast(pa.binary()).to_pylist()
        texts = [t.lower() if folded else t for t, folded in zip(texts, self.any_case)]
        filed = [int(piece).to_bytes(PIECE_BYTES, "little").rstrip(b"\0") for piece in pieces[self.rules].view("uint64")]
        # Where the piece lies in the text, which is the same wherever the text is found.
        self.ahead = np.array([t.lower().find(piece) for t, piece in zip(texts, filed)], "int64")
        self.size = np.array([len(t) for t in texts], "int64")
        self.start = np.cumsum(self.size) - self.size
        self.words = _words(np.frombuffer(b"".join(texts), np.uint8))

    def found(self, rule: np.ndarray, at: np.ndarray, line: np.ndarray, ends: np.ndarray, words: np.ndarray,
              lower: np.ndarray) -> np.ndarray:
        """Which of the rules, whose pieces were found ``at`` these positions, have their whole text there."""
        begin = at - self.ahead[rule]
        left = np.flatnonzero((begin >= ends[line]) & (begin + self.size[rule] <= ends[line + 1]))
        whole = [left[:0]]
        done = 0
        while len(left):
            own = rule[left]
            bits = 8 * np.minimum(self.size[own] - done, PIECE_BYTES)
            mask = np.uint64(2**64 - 1) >> (64 - bits).astype("uint64")
            place = begin[left] + done
            here = np.where(self.any_case[own], lower[place], words[place])
            same = ((here ^ self.words[self.start[own] + done]) & mask) == 0
            done += PIECE_BYTES
            more = self.size[own] > done
            whole.append(left[same & ~more])
            left = left[same & more]
        return np.concatenate(whole)


class _Filed:
    """Rules by the piece they are filed under, ready to look up the lines of one batch after another."""

    def __init__(self, pieces: np.ndarray, regexes: pa.ChunkedArray, count_ends: CountEnds | None = None):
        self.regexes, self.count_ends = regexes, count_ends
        self.known, number = np.unique(pieces.view("uint64"), return_inverse=True)
        self.fixed = _FixedTexts(pieces, regexes)
        other = np.delete(np.arange(len(pieces)), self.fixed.rules)
        # Rules by the number of their piece: those compared on the spot, then all others.
        self.fixed_order, self.fixed_first, self.n_fixed = self._by_piece(number[self.fixed.rules])
        order, self.first, self.n_rules = self._by_piece(number[other])
        self.order = other[order]
        size = sum((self.known >> np.uint64(8 * i) > 0).astype(int) for i in range(PIECE_BYTES))
        self.numbers = {int(k): np.flatnonzero(size == k) for k in np.unique(size) if k}
        self.shift = np.uint64(64 - max(16, math.ceil(math.log2(16 * len(self.known) + 1))))
        self.maybe = {k: np.zeros(1 << (64 - int(self.shift)), bool) for k in self.numbers}
        for k, numbers in self.numbers.items():
            self.maybe[k][self._slot(self.known[numbers])] = True
        # For any two bytes the sizes of the pieces that start with them, one bit each.
        self.starts = np.zeros((256, 256), np.uint8)
        for k, numbers in self.numbers.items():
            first, second = self.known[numbers] & np.uint64(255), self.known[numbers] >> np.uint64(8) & np.uint64(255)
            self.starts[slice(None) if k == 1 else second, first] |= np.uint8(1 << (k - 1))
        self.starts = self.starts.ravel()

    def _by_piece(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = np.bincount(number, minlength=len(self.known))
        return np.argsort(number, kind="stable"), np.cumsum(count) - count, count

    def _slot(self, text: np.ndarray) -> np.ndarray:
        return (text * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def met(self, lines: pa.Array) -> tuple[np.ndarray, ...]:
        """Rules and lines that meet, by rule and line, and which lines Arrow may search: for ASCII rules, for all.

        Then the rules of fixed text, the lines that hold it, and how often.
        """
        texts = lines.cast(pa.large_binary())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, "int64")[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
        any_text = lines.is_valid().to_numpy(False).copy()
        ascii_text = any_text.copy()
        everywhere = np.flatnonzero(self.known == EVERY_LINE)
        codes = [(np.arange(len(lines))[:, None] * len(self.known) + everywhere).ravel()]
        words, lower = _words(raw), _words(_LOWER.take(raw))
        held, times = [np.zeros(0, "int64")], [np.zeros(0, "int64")]
        for start in range(int(ends[0]), int(ends[-1]), POSITIONS):
            part = raw[start:start + POSITIONS + PIECE_BYTES]
            n = min(POSITIONS, len(part))
            for fit, other in ((ascii_text, part[:n] > 127), (any_text, (part[:n] == 10) | (part[:n] == 11))):
                fit[np.searchsorted(ends, np.flatnonzero(other) + start, "right") - 1] = False
            here = lower[start:start + n].copy()
            sizes = self.starts.take(here.astype(np.uint16))
            some = np.flatnonzero(sizes != 0)
            here, sizes = here[some], sizes[some]
            for size in self.numbers:
                fit = sizes & np.uint8(1 << (size - 1)) != 0
                at, text = some[fit], here[fit] & np.uint64(2 ** (8 * size) - 1)
                maybe = self.maybe[size][self._slot(text)]
                at, text = at[maybe], text[maybe]
                nearest = np.minimum(np.searchsorted(self.known, text), len(self.known) - 1)
                right = self.known[nearest] == text
                at, number = at[right] + start, nearest[right]
                line = np.searchsorted(ends, at, "right") - 1
                others = self.n_rules[number] > 0
                codes.append(_distinct(line[others] * len(self.known) + number[others]))
                count = self.n_fixed[number]
                rule, line = self.fixed_order[_each(self.fixed_first[number], count)], np.repeat(line, count)
                whole = self.fixed.found(rule, np.repeat(at, count), line, ends, words, lower)
                found = line[whole] * len(self.fixed.rules) + rule[whole]
                for total, part_total in zip((held, times), _totals(found, np.ones(len(found), "int64"))):
                    total.append(part_total)
        line, number = np.divmod(_distinct(np.concatenate(codes)), len(self.known))
        n_rules = self.n_rules[number]
        rule = self.order[_each(self.first[number], n_rules)]
        line = np.repeat(line, n_rules)
        by_rule = np.argsort(rule, kind="stable")
        found, n_held = _totals(np.concatenate(held), np.concatenate(times))
        held_line, held_rule = np.divmod(found, max(1, len(self.fixed.rules)))
        return rule[by_rule], line[by_rule], ascii_text & any_text, any_text, self.fixed.rules[held_rule], held_line, n_held

    def search(self, lines: pa.Array) -> pa.Array:
        """For each line the rules it meets, times two, plus one where the rule is known to match.

        The bits from ``ENDS_BIT`` on hold the number of match ends, or 0 where they were not counted.
        """
        rule, line, ascii_text, any_text, held_rule, held_line, n_held = self.met(lines)
        state, n_ends = np.zeros(len(rule), np.int8), np.zeros(len(rule), "int64")
        starts = np.flatnonzero(np.diff(rule, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(rule))):
            if end - start < MANY_LINES or (known := arrow_form(self.regexes[int(rule[start])].as_py())) is None:
                continue
            form, ascii_only = known
            some = start + np.flatnonzero((ascii_text if ascii_only else any_text)[line[start:end]])
            found = pc.match_substring_regex(lines.take(pa.array(line[some])), form).to_numpy(False)
            state[some] = np.where(found, 1, -1)
            if self.count_ends:
                some = some[found]
                n_ends[some] = self.count_ends(self.regexes[int(rule[start])].as_py(), lines.take(pa.array(line[some])))
        left = np.flatnonzero(state >= 0)
        line = np.concatenate([line[left], held_line])
        known = np.concatenate([rule[left] * 2 + state[left], held_rule * 2 + 1])
        known |= np.concatenate([n_ends[left], n_held]) << ENDS_BIT
        by_line = np.argsort(line, kind="stable")
        offsets = np.searchsorted(line[by_line], np.arange(len(lines) + 1)).astype("int32")
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(known[by_line]))


def _rules_met(line: Column, pieces: np.ndarray, regexes: pa.ChunkedArray, count_ends: CountEnds | None) -> Column:
    @F.arrow_udf("array<long>")
    def met(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filed = _Filed(pieces, regexes, count_ends)
        for batch in batches:
            yield filed.search(batch) if len(batch) else pa.array([], pa.list_(pa.int64()))

    return met(line)


def gram_join(lines: DataFrame, rules: DataFrame, line_col: str = "line",
              max_broadcast_rules: int = MAX_BROADCAST_RULES, count_ends: CountEnds | None = None) -> DataFrame:
    """Every (line row, rule) where the rule matches or still may, with all columns of both and ``_found``.

    ``rules`` needs ``regex``. Where ``_found`` is false, whether the rule matches is left to the caller.
    ``_n_ends`` is the number of the rule's match ends, or 0 where they were not counted. Those of fixed
    text are known anyway, all others are counted by ``count_ends`` if given.
    """
    # A rule file, which every task gets as a whole; the tasks name its rules by their position here.
    filed = filed_rules(rules).toArrow()
    n = len(filed)
    pieces = filed["_piece"].to_numpy()
    numbered = lines.sparkSession.createDataFrame(filed.drop(["_piece"]).append_column("_rule", pa.array(np.arange(n))))
    met = lines
    if n:
        met = met.withColumn("_met", F.explode(_rules_met(F.col(line_col), pieces, filed["regex"], count_ends)))
    else:
        met = met.withColumn("_met", F.lit(0).cast("long"))
    rule = F.shiftright(F.col("_met").bitwiseAND(F.lit((1 << ENDS_BIT) - 1)), 1)
    met = met.withColumns({"_rule": rule, "_found": F.col("_met") % 2 == 1, "_n_ends": F.shiftright("_met", ENDS_BIT)}).drop("_met")
    out = None
    for first in range(0, max(n, 1), max_broadcast_rules):
        part = numbered.where(F.col("_rule").between(first, first + max_broadcast_rules - 1))
        joined = met.join(F.broadcast(part), "_rule").drop("_rule")
        out = joined if out is None else out.unionByName(joined)
    return out
