"""Matching queries on small tables built here, with hand-worked answers.

The main case: lines 'aaa', '', 'b1', 'ab', 'zz' and the rule file 'a+',
(blank), '\\d', 'ab'. Positional ids: 'a+' is 0, the blank line 1 (rejected
as empty), '\\d' 2 and 'ab' 3.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulescan.plans import queries as q
from tests.conftest import rows_of

LINES = ["aaa", "", "b1", "ab", "zz"]
RULES = ["a+", "", "\\d", "ab"]


@pytest.fixture
def golden(tables):
    return tables.text_lines(LINES).rule_lines(RULES).folder


def test_pairs_golden(spark, golden):
    assert rows_of(q.match_pairs(spark, golden)) == [(0, 0), (2, 2), (3, 0), (3, 3)]


def test_keep_unmatched_golden(spark, golden):
    got = {r.line_id: (list(r.ids), r.n_rules) for r in q.keep_unmatched(spark, golden).collect()}
    assert got == {0: ([0], 1), 1: ([], 0), 2: ([2], 1), 3: ([0, 3], 2), 4: ([], 0)}


def test_events_golden(spark, golden):
    assert rows_of(q.match_events(spark, golden)) == [
        (0, 0, 1), (0, 0, 2), (0, 0, 3), (2, 2, 2), (3, 0, 1), (3, 3, 2)
    ]


def test_totals_golden(spark, golden):
    r = q.total_hits(spark, golden).first()
    assert (r.n_pairs, r.n_events, r.n_lines_hit) == (4, 6, 3)
    counts = {r.line_id: r.n_events for r in q.line_event_count(spark, golden).collect()}
    assert counts == {0: 3, 1: 0, 2: 1, 3: 2, 4: 0}


def test_rule_counts_and_rejects_golden(spark, golden):
    assert rows_of(q.rule_hit_count(spark, golden)) == [(0, 2), (2, 1), (3, 1)]
    assert rows_of(q.rejected_rules(spark, golden)) == [("watch_64", 1, "", "empty")]


def test_ids_to_csv_bases(spark, golden):
    zero = dict(rows_of(q.ids_to_csv(spark, golden)))
    one = dict(rows_of(q.ids_to_csv(spark, golden, id_base=1)))
    assert zero == {0: "0", 1: "", 2: "2", 3: "0,3", 4: ""}
    assert one == {0: "1", 1: "", 2: "3", 3: "1,4", 4: ""}


def test_partition_work_two_chunks(spark, golden):
    got = rows_of(q.partition_work(spark, golden, k=2))
    # Lines 0-2 and 3-4; bytes 3+0+2 and 2+2; pairs 2 and 2.
    assert got == [(0, 3, 5, 2), (1, 2, 4, 2)]
    empty_chunks = rows_of(q.partition_work(spark, golden, k=7))
    assert [r[1] for r in empty_chunks] == [1, 1, 1, 1, 1, 0, 0]


def test_event_ends_example(spark, tables):
    folder = tables.text_lines(["aaa 12"]).rule_lines(["a+|\\d+"]).folder
    assert [r.end_offset for r in q.match_events(spark, folder).orderBy("end_offset").collect()] == [1, 2, 3, 5, 6]


def test_copies_and_null_lines(spark, tables):
    # Line 0 is delivered twice; line 5 was lost (null).
    lines = [(0, "a", "aaa"), (1, "a", "b1"), (0, "a", "aaa"), (5, "b", None)]
    folder = tables.text_lines(lines).rule_lines(RULES).folder
    assert rows_of(q.match_pairs(spark, folder)) == [(0, 0), (1, 2)]
    kept = {r.line_id: list(r.ids) for r in q.keep_unmatched(spark, folder).collect()}
    assert kept == {0: [0], 1: [2], 5: []}
    totals = {r.dataset: (r.n_lines, r.n_bytes, r.n_pairs) for r in q.run_totals(spark, folder).collect()}
    assert totals == {"a": (2, 5, 2), "b": (1, 0, 0)}


def test_rule_checks(spark, tables):
    patterns = ["(", "a" * 1001, "a" * 1000, "a*", "^(a|b)*$", "a{b", "(ab|cd)+e", "(?:ab)?x"]
    folder = tables.rule_lines(patterns).folder
    got = {r.rule_id: (r.reason, r.matches_empty) for r in q.validate_rules(spark, folder).collect()}
    assert got == {
        0: ("bad_pattern", None),
        1: ("too_long", None),
        2: (None, False),
        3: (None, True),
        4: ("unsafe", True),
        5: ("bad_pattern", None),
        6: ("unsafe", False),
        7: (None, False),
    }


def test_matches_empty_rules_left_out_of_events(spark, tables):
    folder = tables.text_lines(["xyz"]).rule_lines(["a*", "y"]).folder
    assert rows_of(q.match_pairs(spark, folder)) == [(0, 0), (0, 1)]
    assert rows_of(q.match_events(spark, folder)) == [(0, 1, 2)]


def test_only_lf_ends_a_line(spark, tables):
    folder = tables.text_lines(["a\rb", "ab\r", "a b"]).rule_lines(["a.b", "ab$", "b$"]).folder
    # CR and U+2028 are ordinary characters: '.' matches them and '$' is not before them.
    assert rows_of(q.match_pairs(spark, folder)) == [(0, 0), (0, 2), (2, 0), (2, 2)]


def test_byte_mode(spark, tables):
    folder = tables.text_lines(["é1", "ab1"]).rule_lines(["^.{3}$"]).folder
    assert rows_of(q.byte_mode_match(spark, folder)) == [(0, 0), (1, 0)]
    assert rows_of(q.match_pairs(spark, folder)) == [(1, 0)]


def test_basic_dialect(spark, tables):
    lines = ["a$b", "xb", "a{b", "w", "b", "ab" * 20000]
    rules = ["a$b", "^a|b", "a{b", "\\w", "^(a|b)*$", "(", ""]
    folder = tables.text_lines(lines).rule_lines(rules, rule_set="edge_cases").folder
    got = rows_of(q.match_basic(spark, folder))
    assert got == [(0, 0), (0, 1), (2, 1), (2, 2), (3, 3), (4, 1), (4, 4), (5, 1), (5, 4)]
    norm = {r.rule_id: r.status for r in q.normalize_basic_dialect(spark, folder, rule_set="edge_cases").collect()}
    assert norm == {0: "accepted", 1: "accepted", 2: "accepted", 3: "accepted", 4: "accepted",
                    5: "rejected", 6: "rejected"}


def test_contains_rule(spark, tables):
    folder = tables.text_lines(["An ERROR here", "fine", None]).folder
    assert rows_of(q.contains_rule(spark, folder)) == [(0, True), (1, False), (2, False)]


def test_result_does_not_depend_on_split(spark, tables):
    lines = [f"line {i} aaa {i % 7} ab" if i % 3 else f"zz {i}" for i in range(300)]
    folder = tables.text_lines(lines).rule_lines(RULES).folder
    base = rows_of(q.match_pairs(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(q.match_pairs(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    spread = spark.read.parquet(f"{folder}/text_lines.parquet").repartition(13)
    from rulescan.operators.match import match_pairs
    from rulescan.plans.common import standard_rules

    rules, _ = standard_rules(spark, folder)
    assert rows_of(match_pairs(spread.select("line_id", "line"), rules)) == base


def test_split_rule_table_gives_same_pairs(spark, tables):
    lines = [f"w{i} a{i % 5} {i}" for i in range(200)]
    rules = [f"a{j}" for j in range(5)] + ["\\d{2}", "w1"]
    folder = tables.text_lines(lines).rule_lines(rules).folder
    from rulescan.operators.match import hit_lists, join_rules
    from rulescan.plans.common import standard_rules

    accepted, _ = standard_rules(spark, folder)
    lines_df = spark.read.parquet(f"{folder}/text_lines.parquet").select("line_id", "line")
    whole = rows_of(join_rules(lines_df, accepted).select("line_id", "rule_id"))
    sliced = rows_of(join_rules(lines_df, accepted, max_broadcast_rules=2).select("line_id", "rule_id"))
    assert whole == sliced
    lists = hit_lists(lines_df, accepted, max_broadcast_rules=2)
    assert lists.count() == 200
    assert rows_of(lists.select("line_id", F.explode("ids"))) == whole


def test_event_ends_past_the_short_repeat_bound(spark, tables):
    # A repeat longer than the first bound must still give every end.
    long_run = "a" * 300
    word = "x" + "w" * 600 + " y"
    folder = tables.text_lines([long_run, word, "a"]).rule_lines(["a+", "x\\w+ y", "a|x{5,}"]).folder
    ends = {}
    for r in q.match_events(spark, folder).collect():
        ends.setdefault((r.line_id, r.rule_id), []).append(r.end_offset)
    assert sorted(ends[(0, 0)]) == list(range(1, 301))
    assert ends[(1, 1)] == [len(word)]
    assert ends[(2, 0)] == [1] and ends[(2, 2)] == [1]
    assert sorted(ends[(0, 2)]) == list(range(1, 301))


def test_case_insensitive_rules(spark, tables):
    # Made-up lines: the Kelvin sign lower-cases to an ASCII k; the dotted
    # capital I lower-cases to two characters.
    lines = ["An ERROR here", "no match", "Key error", "İLOGIN x", "ErRoR"]
    folder = tables.text_lines(lines).rule_lines(["(?i)error", "(?i)login", "(?i)key"]).folder
    assert rows_of(q.match_pairs(spark, folder)) == [(0, 0), (2, 0), (3, 1), (4, 0)]
    assert rows_of(q.match_pairs(spark, folder)) == rows_of(q.match_pairs(spark, folder, rule_set="watch_64"))


def test_a_line_on_which_a_rule_fails_is_empty_and_the_rest_goes_on(spark, tables):
    """Java's engine recurses for each round of rule 1, which no stack holds on the second line."""
    lines = ["xaay", "x" + "a" * 400_000 + "y", "xy", None, "aab"]
    tables.text_lines(lines).rule_lines(["x", r"(\X)+y", "b$"])
    found = {r.line_id: r.ids for r in q.keep_unmatched(spark, tables.folder).collect()}
    assert found == {0: [0, 1], 1: [], 2: [0, 1], 3: [], 4: [2]}
    assert rows_of(q.match_pairs(spark, tables.folder)) == [(0, 0), (0, 1), (1, 0), (2, 0), (2, 1), (4, 2)]


def test_match_pairs_writes_the_refused_rules(spark, tables, tmp_path):
    tables.text_lines(["ab"]).rule_lines(["a", "", "("])
    assert rows_of(q.match_pairs(spark, tables.folder, out=f"{tmp_path}/run")) == [(0, 0)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/run/rejected_rules"), "rule_id", "reason") == [(1, "empty"), (2, "bad_pattern")]


def test_rules_that_meet_many_lines_match_as_in_java(spark, tables):
    # Made-up lines, each in many copies, so that rules are searched in whole batches of lines.
    lines = ["lo ends", "loé", "the lo", "LO key=1", "Key", "key", "a\x0bb", "a\nb", "über x9", "x\r", "", None, "lo" * 900 + "é"]
    rules = [r"lo\b", r"\blo", r"(?i)key", r"(?i)lo\s*k", r"a\sb", r"a.b", r"^b", r"a$", r"über\s\w\d", r"x$", r"[^ ]+é",
             r"lo (ends|key)", r"l{1,2}o++", r"é$", "", r"x?", r"(?:lo){3}[a-zé]", r"\Qlo e\E", r"LO key=\d", r"10\.\d+ .*/search"]
    tables.text_lines(lines * 40).rule_lines(rules)
    text = spark.read.parquet(f"{tables.folder}/text_lines.parquet")
    flags = text.select("line_id", *[F.col("line").rlike("(?d)" + p).alias(str(i)) for i, p in enumerate(rules)])
    expected = sorted((r.line_id, i) for r in flags.collect() for i, p in enumerate(rules) if p and r[i + 1])
    assert rows_of(q.match_pairs(spark, tables.folder)) == expected
    lists = rows_of(q.keep_unmatched(spark, tables.folder).select("line_id", "n_rules"))
    counts = [sum(1 for line, _ in expected if line == i) for i in range(len(lines) * 40)]
    assert lists == list(enumerate(counts))
