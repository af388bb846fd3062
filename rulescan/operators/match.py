"""The matching join: which rules match which lines.

The core is a theta join ``lines ⋈ rules ON line ~ rule``. The rule table is
small and bounded (a rule file), so it is broadcast and the text is never
shuffled. A line only meets the rules whose fixed text it may hold (``gram_join``).
Each such pair first runs a cheap ``contains`` on a literal that every match must
hold, and only then the regex, inside one CASE so the cheap test is always first.

A rule table larger than ``max_broadcast_rules`` is split into slices of that
size, each broadcast on its own, and the slice joins are unioned, so no
broadcast grows with the rule file. Rules that repeat a group of alternatives
would overflow the stack of Java's engine on a long line; where a run accepts
them, another engine matches them (``repeated_groups``).

A rule that repeats any other group can still fail on a line (Java recurses once a round
if the group holds a look-around or a reference). Such rules are tried, not just run: a
failure costs that line its hits and nothing else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulescan.functions.patterns import LENGTH_MARK, SHORT_REPEAT
from rulescan.operators.gram_join import MAX_BROADCAST_RULES, gram_join
from rulescan.operators.match_ends import count_ends, ends_from_behind
from rulescan.operators.repeated_groups import repeated_group_hits


def match_condition(line: Column, regex: Column, lit: Column) -> Column:
    """True when the rule finds a match anywhere in the line; false for a null line.

    The regex only runs when the line holds the rule's literal. A null regex stands for a rule
    that is nothing but its literal.
    """
    guarded = F.when(line.contains(lit), regex.isNull() | F.regexp_like(line, regex)).otherwise(F.lit(False))
    return F.coalesce(guarded, F.lit(False))


def tried_match(line: Column, regex: Column) -> Column:
    """'true' or 'false' as the rule finds a match anywhere in the line or not; null where Java's engine fails."""
    whole = F.concat(F.lit("(?s:.*?)(?:"), regex, F.lit(")(?s:.*)"))
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("matches"), whole, line)


def spread(lines: DataFrame) -> DataFrame:
    """Give a CPU-heavy scan at least one task per core.

    A large input already arrives in many file splits and is left alone (no
    shuffle of the text); a small input held in a few splits is dealt out
    round-robin so that every core matches a share of it.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def join_rules(
    lines: DataFrame,
    rules: DataFrame,
    *,
    how: str = "inner",
    line_col: str = "line",
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    spread_input: bool = True,
    failed: str | None = None,
    n_ends: str | None = None,
) -> DataFrame:
    """Every (line row, rule) where the rule matches; with ``how='left'`` every
    line is in the result, with a null ``rule_id`` if no rule matches it.

    ``rules`` needs ``rule_id``, ``regex`` and ``lit`` (see ``prepared_rules``).
    The result carries all line columns plus ``rule_id``. When the rules are
    matched in several parts, ``how='left'`` may give a line a null ``rule_id``
    next to its hits, so that the text is never shuffled to find out.

    A rule that fails on a line has no hit there. ``failed`` names a column that tells: a line
    row with a null ``rule_id`` has true in it for each rule that failed, all others have false.

    ``n_ends`` names a column for the number of match ends (see ``with_event_ends``), which are
    counted during the search where that is possible; all other rows have 0 in it.
    """
    repeated = []
    if "repeated_group" in rules.columns:
        # At most one rule file; its patterns go to the tasks with the function.
        apart = rules.filter(F.col("repeated_group").isNotNull()).select("rule_id", "repeated_group")
        repeated = [tuple(r) for r in apart.collect()]
        rules = rules.filter(F.col("repeated_group").isNull())
    risky = rules.filter("may_fail") if "may_fail" in rules.columns else None
    if risky is not None:
        rules = rules.filter("not may_fail")
        risky = None if risky.isEmpty() else risky
    plain = F.regexp_replace("regex", r"^\(\?[dsm]+\)", "") == F.col("lit")
    rule_cols = rules.select("rule_id", "regex", F.when(~plain, F.col("regex")).alias("_regex"), F.col("lit").alias("_lit"),
                             *([(~F.col("matches_empty")).cast("int").alias("_counts")] if n_ends else []))
    if how == "left":
        # A row without a rule meets every line and keeps it.
        rule_cols = rule_cols.unionByName(rules.sparkSession.range(1).select(
            F.lit(None).cast(rules.schema["rule_id"].dataType).alias("rule_id"), F.lit("").alias("regex"), F.lit(None).cast("string").alias("_regex"), F.lit("").alias("_lit")
        ), allowMissingColumns=True)
    if spread_input:
        lines = spread(lines)
    line_c = F.col(line_col)
    met = gram_join(lines, rule_cols, line_col, max_broadcast_rules, count_ends if n_ends else None)
    hit = match_condition(line_c, F.col("_regex"), F.col("_lit"))
    counted = [F.coalesce(F.col("_n_ends") * F.col("_counts"), F.lit(0)).cast("long").alias(n_ends)] if n_ends else []
    out = met.where(F.col("_found") | F.col("rule_id").isNull() | hit).select(*lines.columns, "rule_id", *counted)
    if repeated:
        out = out.unionByName(repeated_group_hits(lines, repeated, line_col), allowMissingColumns=True)
    if failed:
        out = out.withColumn(failed, F.lit(False))
    if risky is not None:
        # A try can't stand in the join's condition, so the join tests the literals alone.
        ci = (F.col("lit_ci") if "lit_ci" in risky.columns else F.lit("")).alias("_lit_ci")
        risky = risky.select("rule_id", F.col("regex").alias("_regex"), F.col("lit").alias("_lit"), ci)
        guard = line_c.contains(F.col("_lit")) & F.col("_lower").contains(F.col("_lit_ci"))
        tried = lines.withColumn("_lower", F.lower(line_c)).join(F.broadcast(risky), guard)
        tried = tried.withColumn("_found", tried_match(line_c, F.col("_regex"))).drop("_lower", "_lit_ci")
        hits = tried.filter(F.col("_found") == "true")
        if failed:
            lost = tried.filter(F.col("_found").isNull())
            hits = hits.withColumn(failed, F.lit(False)).unionByName(
                lost.withColumn("rule_id", F.lit(None).cast("int")).withColumn(failed, F.lit(True))
            )
        out = out.unionByName(hits.drop("_regex", "_lit", "_found"), allowMissingColumns=True)
    return out.na.fill(0, [n_ends]) if n_ends else out


def match_pairs(lines: DataFrame, rules: DataFrame, key: str = "line_id",
                **kwargs) -> DataFrame:
    """Distinct (line key, rule_id) pairs; repeated rows of a line give one pair."""
    keys = [key] if isinstance(key, str) else list(key)
    return join_rules(lines, rules, **kwargs).select(*keys, "rule_id").distinct()


def hit_lists(lines: DataFrame, rules: DataFrame, key: str | list[str] = "line_id",
              extra: list[str] | None = None, **kwargs) -> DataFrame:
    """One row per line key with the ascending distinct matching ``ids`` array.

    Lines without a hit get an empty array, and so does a line on which a rule
    fails. The grouping shuffles only (key, rule_id) pairs, never the text; copies of
    a line collapse here.
    """
    keys = [key] if isinstance(key, str) else list(key)
    extra = extra or []
    joined = join_rules(lines, rules, how="left", failed="_failed", **kwargs)
    found = F.array_sort(F.collect_set("rule_id"))
    grouped = joined.groupBy(*keys).agg(
        F.when(~F.max("_failed"), found).otherwise(F.array().cast("array<int>")).alias("ids"),
        *[F.first(c).alias(c) for c in extra],
    )
    return grouped


def contains_rule(lines: DataFrame, pattern: str, line_col: str = "line",
                  flags_prefix: str = "(?d)") -> Column:
    """Boolean flag column: one fixed rule over the whole line column."""
    return F.coalesce(F.col(line_col).rlike(flags_prefix + pattern), F.lit(False))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _running_sums(lengths: pd.Series) -> pd.Series:
    """Running totals of each array (the end offset after every piece)."""
    return lengths.map(lambda a: None if a is None else np.cumsum(a, dtype=np.int64).astype(np.int32))


def event_ends(line: Column, regex: Column, lookbehind: Column, short_repeat: int,
               long_probes: Column | None = None, floor: Column | None = None) -> Column:
    """Ascending offsets (from 1) right after which some match of the rule ends, for any rule that Java reads.

    The line is split at every position preceded by a match of the rule: a
    look-behind ``(?<=R)`` holds at position e exactly when some match of R,
    from any start, ends at e, and Java tries every start and every way to
    match before it gives up. The piece lengths then add up to the offsets.

    ``lookbehind`` is the rule in its look-behind form (``lookbehind_template``)
    whose unbounded repeats need a bound. Java tries every start up to that
    bound before each position, so the bound sets the cost: it is
    ``short_repeat`` unless one of ``long_probes`` (the rule with one repeat
    forced past ``short_repeat``) finds a match in the line, and only then the
    line length. ``floor`` keeps the bound at or above every least count.
    Where ``lookbehind`` is null, every offset is probed with a look-ahead that
    pins the match end instead (slower, same result).
    """
    n = F.length(line)
    if long_probes is not None:
        needs_long = F.coalesce(F.exists(long_probes, lambda p: F.regexp_like(line, p)), F.lit(False))
        bound = F.when(needs_long, n).otherwise(F.least(n, F.lit(short_repeat)))
    else:
        bound = n
    if floor is not None:
        bound = F.greatest(bound, floor)
    bounded = F.regexp_replace(lookbehind, LENGTH_MARK, bound.cast("string"))
    # Java measures a look-behind in UTF-16 units unless the pattern holds a character beyond
    # U+FFFF; one repeated zero times makes it count characters, which takes far longer.
    mark = F.when(F.regexp_like(line, F.lit("[\\x{10000}-\\x{10FFFF}]")), F.lit("(?:\U0001F600){0}")).otherwise(F.lit(""))
    pieces = F.split(line, F.concat(F.lit("(?<="), mark, bounded, F.lit(")")), -1)
    lengths = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda s: F.length(s))
    by_split = _running_sums(lengths)

    def ends_here(e: Column) -> Column:
        probe = F.concat(F.lit("(?:"), regex, F.lit(")(?=[\\s\\S]{"), (n - e).cast("string"), F.lit("}\\z)"))
        return F.regexp_like(line, probe)

    by_probe = F.when(n >= 1, F.filter(F.sequence(F.lit(1), n), ends_here)).otherwise(
        F.array().cast("array<int>")
    )
    return F.when(lookbehind.isNotNull(), by_split).otherwise(by_probe)


def with_event_ends(pairs_with_line: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ends``: every position right after which some match of the rule
    ends, counting from 1, from any start, ascending.

    Works only on pairs that already match, so the cost is paid where there
    is a hit. Offsets are in the unit of the line column (code points, or
    bytes on byte-mode lines). ``ends`` is null for rules that match the empty
    string, which would end everywhere, and for a row without a rule.
    """
    r = rules.filter(~F.col("matches_empty")).select(
        "rule_id", F.col("regex").alias("_regex"), F.col("lookbehind").alias("_lb"),
        F.col("long_probes").alias("_probes"), F.col("repeat_floor").alias("_floor"),
    )
    if r.count() <= MAX_BROADCAST_RULES:
        r = F.broadcast(r)
    joined = pairs_with_line.join(r, "rule_id", "left")
    joined = joined.withColumn("_ends", ends_from_behind(F.col(line_col), F.col("_regex")))
    left = F.when(F.col("_ends").isNull(), F.col(line_col))
    ends = F.coalesce("_ends", event_ends(left, F.col("_regex"), F.col("_lb"), SHORT_REPEAT,
                                          F.col("_probes"), F.col("_floor")))
    return joined.select(*pairs_with_line.columns, F.when(F.col("_regex").isNotNull(), ends).alias("ends"))


def match_events(pairs_with_line: DataFrame, rules: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per (pair, end_offset), see ``with_event_ends``."""
    found = with_event_ends(pairs_with_line, rules, line_col)
    # A plain explode first looks whether there are any ends, for which Spark would find them all twice.
    events = found.select(*pairs_with_line.columns, F.explode_outer("ends").alias("end_offset"))
    return events.where("end_offset is not null")
