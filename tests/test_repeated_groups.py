"""Rules that repeat groups: joined into one expression, they hit what each of them hits alone."""

from __future__ import annotations

import re

from rulescan.operators.repeated_groups import repeated_group_hits
from tests.conftest import rows_of

RULES = [
    (3, "(?s)(ab|cd)+e"),
    (5, "(?i)(?:x|yz)+\\."),
    (6, "(?P<part>a|b)+c"),
    (7, "(?P<part>c|d)+a"),  # a name used twice can't stand in one expression
    (9, "(a|b)+(?=z)"),  # not for Arrow
    (12, "^(?:a|)+$"),
]
LINES = ["", "abcde", "XyZ.", "yz", "abc", "cda abz", "aaa", None, "ab\ncde", "abcde", "é" * 50 + "cde"]


def test_joined_rules_hit_as_each_alone(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    expect = sorted(
        (i, rule_id) for i, line in enumerate(LINES) for rule_id, pattern in RULES
        if line is not None and re.search(pattern, line)
    )
    assert rows_of(repeated_group_hits(lines, RULES), "line_id", "rule_id") == expect
    for rule in RULES:
        assert rows_of(repeated_group_hits(lines, [rule]), "line_id", "rule_id") == [hit for hit in expect if hit[1] == rule[0]]
