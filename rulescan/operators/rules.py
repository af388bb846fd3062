"""Rule preparation: reading rule files, checking rules and attaching flags.

A rule file is a table ``(rule_set, rule_pos, pattern)`` with one row per line
of the file. Everything here is a projection or filter on that small table;
the checks run in Spark (Java's own ``Pattern.compile`` through ``try_reflect``
for syntax, a pandas UDF for the backtracking check) so a rule is judged by
the same regex engine that later matches it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulescan.functions.columns import as_byte_chars, cut_at_cr
from rulescan.functions.patterns import (
    LENGTH_MARK,
    SHORT_REPEAT,
    BasicDialectError,
    basic_to_java,
    is_unsafe,
    long_repeat_probes,
    lookbehind_template,
    repeat_floor,
    required_literal,
    required_literal_ci,
    trim_leading_repeats,
)

MAX_RULE_BYTES = 1000
BATCH_SIZE = 50

# Inline flags per run profile. (?d) makes LF the only line terminator, so a CR
# inside a line is an ordinary character for '.', '^' and '$'.
FLAG_PREFIX = {
    "none": "(?d)",
    "dotall": "(?ds)",
    "dotall_multiline": "(?dsm)",
}

# The same for engines that know no (?d): there LF alone ends a line anyway.
PLAIN_FLAG_PREFIX = {
    "none": "",
    "dotall": "(?s)",
    "dotall_multiline": "(?sm)",
}


class RuleError(ValueError):
    """Raised when a run must not start because of its rules."""


@F.pandas_udf(T.BooleanType())
def _unsafe_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else is_unsafe(p))


@F.pandas_udf(T.StringType())
def _literal_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else required_literal(p))


@F.pandas_udf(T.StringType())
def _lookbehind_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else lookbehind_template(p))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _long_probes_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else long_repeat_probes(p, SHORT_REPEAT + 1))


@F.pandas_udf(T.IntegerType())
def _repeat_floor_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: 0 if p is None else repeat_floor(p)).astype("int32")


@F.pandas_udf(T.StringType())
def _literal_ci_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(lambda p: None if p is None else required_literal_ci(p))


@F.pandas_udf(T.StringType())
def _matching_form_udf(patterns: pd.Series) -> pd.Series:
    return patterns.map(trim_leading_repeats)


@F.pandas_udf(T.StringType())
def _basic_udf(patterns: pd.Series) -> pd.Series:
    def one(p):
        if p is None:
            return None
        try:
            return basic_to_java(p)
        except BasicDialectError:
            return None

    return patterns.map(one)


def java_compiles(pattern: Column) -> Column:
    """True when Java's regex compiler accepts the pattern."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def rule_file(rule_lines: DataFrame, rule_set: str | None = None) -> DataFrame:
    """Rows of one rule set (or all), the pattern cut at its first CR."""
    df = rule_lines
    if rule_set is not None:
        df = df.filter(F.col("rule_set") == rule_set)
    return df.select(
        "rule_set",
        F.col("rule_pos").cast("int").alias("rule_pos"),
        cut_at_cr(F.col("pattern")).alias("pattern"),
    )


def read_rules_position(rule_lines: DataFrame, rule_set: str) -> DataFrame:
    """One rule per file line; the id is its 0-based position, blanks included."""
    return rule_file(rule_lines, rule_set).select(
        "rule_set", F.col("rule_pos").alias("rule_id"), "pattern"
    )


def read_rules_dense(rule_lines: DataFrame, rule_set: str, id_base: int = 0) -> DataFrame:
    """Drop empty rules and number the rest 0, 1, 2... (or from 1) in file order.

    The rule file is small and bounded, so the dense numbering is a row_number
    over one rule set.
    """
    rules = rule_file(rule_lines, rule_set).filter(F.length("pattern") > 0)
    w = Window.partitionBy("rule_set").orderBy("rule_pos")
    return rules.select(
        "rule_set",
        (F.row_number().over(w) - 1 + F.lit(id_base)).cast("int").alias("rule_id"),
        F.col("rule_pos").alias("source_pos"),
        "pattern",
    )


def length_reason(pattern: Column) -> Column:
    return F.when(F.length(pattern) == 0, F.lit("empty")).when(
        F.octet_length(pattern) > MAX_RULE_BYTES, F.lit("too_long")
    )


def filter_rules(rule_lines: DataFrame, rule_set: str) -> DataFrame:
    """Accept or reject each rule by length alone: empty or over 1,000 bytes."""
    rules = rule_file(rule_lines, rule_set)
    reason = length_reason(F.col("pattern"))
    return rules.select(
        "rule_set",
        F.col("rule_pos").alias("rule_id"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
    )


def checked_rules(rules: DataFrame, pattern_col: str = "pattern") -> DataFrame:
    """Add ``reason`` (first failing check) and ``status`` to a rule table.

    Checks in order: 'empty', 'too_long' (over 1,000 UTF-8 bytes), 'bad_pattern'
    (Java refuses it) and 'unsafe' (a repeated group holding | or a quantifier).
    Each check only runs on rules that passed the ones before it.
    """
    p = F.col(pattern_col)
    by_length = length_reason(p)
    reason = (
        F.when(by_length.isNotNull(), by_length)
        .when(~java_compiles(p), F.lit("bad_pattern"))
        .when(_unsafe_udf(p), F.lit("unsafe"))
    )
    out = rules.withColumn("reason", reason)
    return out.withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )


def validate_rules(rule_lines: DataFrame, rule_set: str | None = None,
                   on_bad_rule: str = "skip") -> DataFrame:
    """One status and reason per rule, plus whether the rule matches ''.

    With ``on_bad_rule='fail'`` a RuleError is raised when any rule is rejected.
    """
    rules = rule_file(rule_lines, rule_set).withColumnRenamed("rule_pos", "rule_id")
    out = checked_rules(rules)
    matches_empty = F.when(
        F.col("reason").isNull() | (F.col("reason") == "unsafe"),
        F.regexp_like(F.lit(""), F.col("pattern")),
    )
    out = out.select("rule_set", "rule_id", "status", "reason", matches_empty.alias("matches_empty"))
    if on_bad_rule == "fail":
        fail_if_rejected(out)
    return out


def fail_if_rejected(checked: DataFrame) -> None:
    bad = checked.filter(F.col("status") != "accepted").select("rule_id", "reason").limit(5).collect()
    if bad:
        listed = ", ".join(f"{r.rule_id}:{r.reason}" for r in bad)
        raise RuleError(f"rejected rules: {listed}")


def rejected_rules(rule_lines: DataFrame, rule_set: str) -> DataFrame:
    """The rules a run skips, with the first reason that applies."""
    rules = rule_file(rule_lines, rule_set).withColumnRenamed("rule_pos", "rule_id")
    return (
        checked_rules(rules)
        .filter(F.col("status") == "rejected")
        .select("rule_set", "rule_id", "pattern", "reason")
    )


def batch_rules(rule_lines: DataFrame, rule_set: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch number of every rule position, rejected rules included."""
    return rule_file(rule_lines, rule_set).select(
        "rule_set",
        F.col("rule_pos").alias("rule_id"),
        F.floor(F.col("rule_pos") / batch_size).cast("int").alias("batch"),
    )


def rule_flags(rule_lines: DataFrame, rule_set: str, flags: str = "none") -> DataFrame:
    """Accepted rules with the run's regex flags written into the pattern."""
    prefix = FLAG_PREFIX[flags]
    rules = rule_file(rule_lines, rule_set).withColumnRenamed("rule_pos", "rule_id")
    return (
        checked_rules(rules)
        .filter(F.col("status") == "accepted")
        .select(
            "rule_set",
            "rule_id",
            F.lit(flags).alias("flags"),
            F.concat(F.lit(prefix), F.col("pattern")).alias("effective"),
        )
    )


def rule_set_summary(rule_lines: DataFrame) -> DataFrame:
    """Per rule set: rows, accepted rules, rejections by reason, repeated patterns."""
    rules = rule_file(rule_lines).withColumnRenamed("rule_pos", "rule_id")
    checked = checked_rules(rules)
    first_pos = Window.partitionBy("rule_set", "pattern", "status")
    repeated = (F.col("status") == "accepted") & (
        F.col("rule_id") > F.min("rule_id").over(first_pos)
    )
    checked = checked.withColumn("repeated", repeated)

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, True))

    return checked.groupBy("rule_set").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if(F.col("status") == "accepted").alias("n_accepted"),
        count_if(F.col("reason") == "empty").alias("n_empty"),
        count_if(F.col("reason") == "too_long").alias("n_too_long"),
        count_if(F.col("reason") == "bad_pattern").alias("n_bad"),
        count_if(F.col("reason") == "unsafe").alias("n_unsafe"),
        count_if(F.col("repeated")).alias("n_repeated"),
    )


def normalize_basic_dialect(rule_lines: DataFrame, rule_set: str) -> DataFrame:
    """Each basic-dialect rule as an equivalent Java regex, or rejected."""
    rules = rule_file(rule_lines, rule_set)
    java = _basic_udf(F.col("pattern"))
    return rules.select(
        "rule_set",
        F.col("rule_pos").alias("rule_id"),
        F.when(java.isNull(), "rejected").otherwise("accepted").alias("status"),
        java.alias("java_pattern"),
    )


def basic_java(pattern: Column) -> Column:
    """Basic-dialect rule text to Java regex text (null when not readable)."""
    return _basic_udf(pattern)


def prepared_rules(
    rule_lines: DataFrame,
    rule_set: str,
    *,
    flags: str = "none",
    unit: str = "char",
    id_mode: str = "position",
    id_base: int = 0,
    reject_empty_matchers: bool = False,
    on_bad_rule: str = "skip",
    dialect: str = "java",
    pattern_cut: str = "cr",
    checks: str = "standard",
) -> tuple[DataFrame, DataFrame]:
    """Rules ready to match, and the rules refused.

    Returns ``(accepted, rejected)``. ``accepted`` has ``rule_id``, ``pattern``
    (as written), ``regex`` (the pattern with flags, in bytes when
    ``unit='byte'``) and ``lit`` (a substring every match contains, '' when
    none is known). ``rejected`` has ``rule_id``, ``pattern``, ``reason``.

    Options mirror the matcher profiles: ``id_mode`` 'position' keeps file
    positions (blank lines keep theirs), 'dense' drops empty rules and numbers
    the rest from ``id_base``; ``dialect`` 'basic' reads rules in the small
    basic dialect; ``reject_empty_matchers`` also refuses rules that match the
    empty string (needed when every match end is reported); ``pattern_cut``
    'cr' cuts at the first CR, 'cr_nul' also at the first NUL, 'none' keeps the
    line whole; ``checks`` 'standard' refuses empty, over-long, bad and unsafe
    rules, 'syntax' only bad ones (an empty rule then matches every line).
    ``accepted`` also carries ``lookbehind``, the rule in the form that
    ``match_events`` splits lines with (null when Java cannot hold it in a
    look-behind), ``matches_empty``, and, with the basic dialect or 'syntax'
    checks, ``repeated_group``: the text of a rule that ``join_rules`` must keep
    away from Java's engine (``is_unsafe``), null for all others. ``may_fail`` marks
    rules that repeat a group at all, which ``join_rules`` tries line by line.
    """
    df = rule_lines.filter(F.col("rule_set") == rule_set)
    raw = F.col("pattern")
    if pattern_cut == "cr":
        raw = cut_at_cr(raw)
    elif pattern_cut == "cr_nul":
        raw = F.substring_index(cut_at_cr(raw), "\u0000", 1)
    rules = df.select(F.col("rule_pos").cast("int").alias("rule_pos"), raw.alias("pattern"))
    if id_mode == "dense":
        rules = rules.filter(F.length("pattern") > 0)
        w = Window.partitionBy(F.lit(0)).orderBy("rule_pos")
        rules = rules.withColumn("rule_id", (F.row_number().over(w) - 1 + F.lit(id_base)).cast("int"))
    else:
        rules = rules.withColumn("rule_id", (F.col("rule_pos") + F.lit(id_base)).cast("int"))

    if dialect == "basic":
        # Over bytes, every byte of the rule is one literal of the dialect.
        text = as_byte_chars(F.col("pattern")) if unit == "byte" else F.col("pattern")
        java = _basic_udf(text)
        rules = rules.withColumn("java", java).withColumn(
            "reason",
            F.when(F.length("pattern") == 0, F.lit("empty")).when(F.col("java").isNull(), F.lit("bad_pattern")),
        )
        source = F.col("java")
    elif checks == "syntax":
        p = F.col("pattern")
        rules = rules.withColumn("reason", F.when(~java_compiles(p), F.lit("bad_pattern")))
        source = p
    else:
        rules = checked_rules(rules).drop("status")
        source = F.col("pattern")
    if reject_empty_matchers:
        rules = rules.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason")).when(
                F.regexp_like(F.lit(""), source), F.lit("matches_empty")
            ),
        )
    body = as_byte_chars(source) if unit == "byte" and dialect != "basic" else source
    if dialect == "basic":
        # The translation already fixes every line-terminator question.
        regex = body
    else:
        regex = F.concat(F.lit(FLAG_PREFIX[flags]), body)
    # The matching form drops what a leading repeat adds nothing to (same hits,
    # same match ends); checks and reports keep the rule as written.
    rules = rules.withColumn("regex", _matching_form_udf(regex)).withColumn("lit", _literal_udf(body)).withColumn(
        "lit_ci", _literal_ci_udf(body)
    )
    lookbehind = _lookbehind_udf(F.col("regex"))
    # A look-behind needs a bounded pattern; try it with a large bound.
    sample = F.concat(F.lit("(?<="), F.regexp_replace(lookbehind, LENGTH_MARK, "1000000"), F.lit(")"))
    rules = rules.withColumn("lookbehind", F.when(java_compiles(sample), lookbehind))
    rules = rules.withColumn("long_probes", _long_probes_udf(F.col("regex"))).withColumn(
        "repeat_floor", _repeat_floor_udf(F.col("regex"))
    )
    rules = rules.withColumn("matches_empty", F.when(F.col("reason").isNull(), F.regexp_like(F.lit(""), source)))
    columns = ["rule_id", "pattern", "regex", "lit", "lit_ci", "lookbehind", "long_probes", "repeat_floor",
               "matches_empty"]
    if dialect == "basic" or checks == "syntax":
        rules = rules.withColumn(
            "repeated_group", F.when(_unsafe_udf(source), F.concat(F.lit(PLAIN_FLAG_PREFIX[flags]), body))
        )
        columns.append("repeated_group")
    accepted = rules.filter(F.col("reason").isNull()).select(*columns, F.col("regex").rlike(r"\)[*+{]").alias("may_fail"))
    rejected = rules.filter(F.col("reason").isNotNull()).select("rule_id", "pattern", "reason")
    if on_bad_rule == "fail":
        bad = rejected.limit(5).collect()
        if bad:
            listed = ", ".join(f"{r.rule_id}:{r.reason}" for r in bad)
            raise RuleError(f"rejected rules: {listed}")
    return accepted, rejected
