"""Match ends found from behind, and rules of fixed text compared on the spot."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from rulescan.operators.gram_join import gram_join
from rulescan.operators.match_ends import count_ends, ends_from_behind
from rulescan.plans import queries as q
from tests.conftest import rows_of

# Made-up lines and rules.
LINES = ["that = abc def that:x", "aaa 12 ab", "ABCD-x then Then", "x\r", "über x12 x1", "", "xaaaa xa xaa", "a😀b a😀"]
RULES = [r"that\s*[:=]\s*\S+", r"a+|\d+", r"[A-Z]{3}-x", "(?i)then", r"x$", r"\bx\d{1,2}\b", r"xa{2,}", r"x.{0,4}a", "(?:ab)?ab", "^x", r"a.\w*", r"\b"]


def _ends(rule: str, line: str) -> list[int]:
    """Each offset tried by itself."""
    return [e for e in range(1, len(line) + 1) if re.search(f"(?a:{rule.removeprefix('(?i)')})(?=[\\s\\S]{{{len(line) - e}}}\\Z)", line,
                                                            re.I * rule.startswith("(?i)"))]


def test_ends_from_behind_equal_a_trial_of_each_offset(spark):
    pairs = [(line, "(?d)" + rule) for line in LINES for rule in RULES]
    found = spark.createDataFrame(pairs, "line string, rule string").select(ends_from_behind("line", "rule")).collect()
    for (line, rule), (ends,) in zip(pairs, found):
        if r"\b" in rule and not line.isascii():
            assert ends is None
        else:
            assert ends == _ends(rule[4:], line), (line, rule)


def test_ends_are_counted_during_the_search(spark):
    rules = [*RULES, "ab", "that", "a", "(?i)X"]
    lines_df = spark.createDataFrame([(n, line) for n, line in enumerate(LINES) for _ in range(20)], "n int, line string").coalesce(1)
    rules_df = spark.createDataFrame([(i, "(?d)" + rule) for i, rule in enumerate(rules)], "rule_id int, regex string")
    found = gram_join(lines_df, rules_df, count_ends=count_ends).where("_found").select("n", "rule_id", "_n_ends").distinct()
    expected = [(n, i, len(_ends(rule, line))) for n, line in enumerate(LINES) for i, rule in enumerate(rules)
                if re.search(f"(?a){rule}" if rule[:2] != "(?" else rule, line) and (line.isascii() or r"\b" not in rule)]
    assert rows_of(found, "n", "rule_id", "_n_ends") == expected


def test_a_long_repeat_at_the_end_of_a_rule_is_read_once(spark, tables):
    folder = tables.text_lines(["that=" + "x" * 200_000 + " y"]).rule_lines([r"that\s*[:=]\s*\S+"]).folder
    ends = q.match_events(spark, folder).agg(F.count("*"), F.min("end_offset"), F.max("end_offset")).first()
    assert tuple(ends) == (200_000, 6, 200_005)
    assert q.line_event_count(spark, folder).first().n_events == 200_000
    assert q.run_summary(spark, folder).first().n_events == 200_000


def test_rules_of_fixed_text_need_no_further_search(spark):
    # Made-up lines; the Kelvin sign is no k, and a text must not run on into the next line.
    lines = ["the the end", "The the", "a 10.2.3", "10x2", "my KEY", "\u212aey", "ey the", "the", None, "über allem steht the the"]
    rules = ["the the", r"10\.2", "(?i)key", "allem steht", "über", "e", "the"]
    lines_df = spark.createDataFrame(list(enumerate(lines)), "n int, line string").coalesce(1)
    rules_df = spark.createDataFrame([(i, "(?d)" + r) for i, r in enumerate(rules)], "rule_id int, regex string")
    met = gram_join(lines_df, rules_df)
    expected = [(n, i, True) for n, line in enumerate(lines) for i, r in enumerate(rules)
                if line is not None and re.search("(?a)" + r if r[:2] != "(?" else "(?ai)" + r[4:], line)]
    assert rows_of(met, "n", "rule_id", "_found") == expected
