"""Reports for the people who maintain rule sets: overlap, changes, pre-filters, incidents, modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulescan.functions.patterns import ascii_word_boundaries
from rulescan.operators.match import join_rules
from rulescan.operators.rules import prepared_rules
from rulescan.plans.common import DEFAULT_RULE_SET, standard_hit_lists, standard_lines, standard_rules, tables
from rulescan.session import new_folder
from rulescan.sources.lines import balanced_file_lines, file_lines


def rule_overlap(spark: SparkSession, folder: str, rule_set: str = "watch_256") -> DataFrame:
    """For any two rules that hit a common line: the lines each hits and the lines both hit.

    Lines with the same hits are counted together first, so pairs are formed once
    for each distinct list of rules and not for each line.
    """
    lists = standard_hit_lists(spark, folder, rule_set).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    first = lists.select("ids", "n", F.explode("ids").alias("rule_a"))
    both = first.select("rule_a", F.explode("ids").alias("rule_b"), "n").where("rule_a <= rule_b")
    counts = both.groupBy("rule_a", "rule_b").agg(F.sum("n").alias("n_both"))
    # A rule paired with itself gives its own count: one row for each rule.
    own = counts.where("rule_a = rule_b")
    n_a = own.select("rule_a", F.col("n_both").alias("n_a"))
    n_b = own.select("rule_b", F.col("n_both").alias("n_b"))
    pairs = counts.where("rule_a < rule_b").join(n_a, "rule_a").join(n_b, "rule_b")
    return pairs.select("rule_a", "rule_b", "n_a", "n_b", "n_both")


def rule_update(spark: SparkSession, folder: str, old: str = DEFAULT_RULE_SET, new: str = "watch_256") -> DataFrame:
    """Per dataset, how many lines are flagged by both rule sets, by one of them, or by none.

    A rule that both sets hold is matched once; the lines are read once for both sets.
    """
    in_old, in_new = 1, 2
    sets = [standard_rules(spark, folder, name)[0].withColumn("in_set", F.lit(bit))
            for name, bit in ((old, in_old), (new, in_new))]
    # The id of a merged rule says which sets hold it.
    merged = sets[0].unionByName(sets[1]).groupBy("regex", "lit", "lit_ci").agg(
        F.bit_or("in_set").cast("int").alias("rule_id")
    )
    hits = join_rules(standard_lines(spark, folder), merged.cache(), how="left")
    lines = hits.groupBy("dataset", "line_id").agg(F.coalesce(F.bit_or("rule_id"), F.lit(0)).alias("flags"))

    def lines_with(flags: int) -> Column:
        return F.count(F.when(F.col("flags") == flags, True))

    return lines.groupBy("dataset").agg(
        lines_with(in_old | in_new).alias("n_both"), lines_with(in_old).alias("n_lost"),
        lines_with(in_new).alias("n_gained"), lines_with(0).alias("n_neither"),
    )


def rule_literal_coverage(spark: SparkSession, folder: str, rule_set: str = "watch_2000") -> DataFrame:
    """Per rule: the text a line must hold before the regex runs, the share of lines that do, and the hits."""
    rules, _ = standard_rules(spark, folder, rule_set)
    lines = standard_lines(spark, folder).where("line is not null").dropDuplicates(["line_id"]).select("line")
    # Each literal is searched once, as a rule of its own under a negative id, together with the rules.
    literal = rules.where("lit != ''").groupBy("lit").agg((-1 - F.min("rule_id")).alias("rule_id"))
    quoted = F.regexp_replace("lit", r"([\\.\[\]{}()*+?^$|])", r"\\$1")
    both = rules.select("rule_id", "regex", "lit", "lit_ci", "may_fail").unionByName(
        literal.select("rule_id", quoted.alias("regex"), "lit", F.lit("").alias("lit_ci"), F.lit(False).alias("may_fail"))
    )
    counts = join_rules(lines, both).groupBy("rule_id").agg(F.count(F.lit(1)).alias("n")).cache()
    passed = literal.join(counts, "rule_id").select("lit", F.col("n").alias("n_passed"))
    n_lines = standard_lines(spark, folder).where("line is not null").agg(F.countDistinct("line_id")).scalar()
    n = F.when(F.col("lit") == "", n_lines).otherwise(F.coalesce("n_passed", F.lit(0)))
    found = rules.select("rule_id", "lit").join(counts, "rule_id", "left").join(passed, "lit", "left")
    return found.select(
        "rule_id", F.col("lit").alias("literal"), n.alias("n_passed"), F.try_divide(n, n_lines).alias("share"),
        F.coalesce("n", F.lit(0)).alias("n_hits"),
    )


def _joined_spans(spans: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Spans (start, end, n_lines) of one key joined while each starts at most ``gap_us`` after the one before."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    apart = F.col("start") - F.lag("end").over(order) > gap_us
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_lines").alias("n_lines")
    ).drop("_span")


def hit_incidents(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                  gap_seconds: int = 600) -> DataFrame:
    """Hits of one rule in one dataset grouped into incidents without a pause over ``gap_seconds``.

    Hits are joined inside stretches of time first and the few resulting spans
    across them after that, so a rule that hits very often fills no single task.
    Lines without a time of receipt belong to no incident.
    """
    rules, _ = standard_rules(spark, folder, rule_set)
    (text_lines,) = tables(spark, folder, "text_lines")
    lines = text_lines.where("received_at is not null").select("line_id", "dataset", "received_at", "line")
    hits = join_rules(lines, rules).select("dataset", "rule_id", "line_id", "received_at").distinct()
    time = F.unix_micros("received_at")
    gap_us = gap_seconds * 1_000_000
    stretch = F.floor(time / (144 * max(gap_us, 1_000_000)))
    single = hits.select("dataset", "rule_id", stretch.alias("stretch"), time.alias("start"), time.alias("end"),
                         F.lit(1).cast("long").alias("n_lines"))
    spans = _joined_spans(single, ["dataset", "rule_id", "stretch"], gap_us)
    return _joined_spans(spans.drop("stretch"), ["dataset", "rule_id"], gap_us).select(
        "dataset", "rule_id", F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"), "n_lines",
    )


def feed_pairs(spark: SparkSession, folder: str, rule_set: str | None = None, out: str | None = None) -> DataFrame:
    """Every (line_id, rule_id) hit of the large rule feed, or of one rule set when named.

    The refused rules are written with their reason to ``rejected_rules`` under ``out``.
    """
    if rule_set is None:
        (feed,) = tables(spark, folder, "rule_feed")
        rule_set = "feed"
        rule_lines = feed.select(F.lit(rule_set).alias("rule_set"), F.col("rule_id").alias("rule_pos"), "pattern")
    else:
        (rule_lines,) = tables(spark, folder, "rule_lines")
    rules, rejected = prepared_rules(rule_lines, rule_set)
    rejected.write.parquet(f"{out or new_folder(spark, 'feed_pairs')}/rejected_rules")
    pairs = join_rules(standard_lines(spark, folder), rules.cache())
    return pairs.select("line_id", F.col("rule_id").cast("long")).distinct()


def mode_parity(spark: SparkSession, folder: str, rule_set: str = "edge_cases", out: str | None = None) -> DataFrame:
    """Per rule, the file lines it hits over bytes and over characters, or in one of the two ways alone.

    Word boundaries know ASCII words only in both ways. The lines where the ways
    differ are written to ``differing_lines`` under ``out``, with the rules each alone hits.
    """
    (files,) = tables(spark, folder, "text_files")
    (rule_lines,) = tables(spark, folder, "rule_lines")
    key = ["file_id", "line_no"]
    ways = []
    for unit, bit in (("byte", 1), ("char", 2)):
        rules, _ = prepared_rules(rule_lines, rule_set, unit=unit, pattern_cut="cr_nul", reject_empty_matchers=True)
        rules = rules.withColumn("regex", ascii_word_boundaries(F.col("regex"))).cache()
        lines = balanced_file_lines(file_lines(files, newline="cut_at_cr", cut_nul=True, unit=unit), files)
        ways.append(join_rules(lines, rules, spread_input=False).select(*key, "rule_id", F.lit(bit).alias("way")))
    path = out or new_folder(spark, "mode_parity")
    ways[0].unionByName(ways[1]).groupBy(*key, "rule_id").agg(F.bit_or("way").alias("ways")).write.parquet(f"{path}/hits")
    hits = spark.read.parquet(f"{path}/hits")

    def rules_of(way: int) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("ways") == way, F.col("rule_id"))))

    hits.where("ways < 3").groupBy(*key).agg(
        rules_of(1).alias("only_bytes"), rules_of(2).alias("only_chars")
    ).write.parquet(f"{path}/differing_lines")
    counts = hits.groupBy("rule_id").agg(*[
        F.count(F.when(F.col("ways") == way, True)).alias(name)
        for way, name in ((3, "n_both"), (1, "n_only_cpu"), (2, "n_only_gpu"))
    ])
    return rules.select("rule_id").join(counts, "rule_id", "left").na.fill(0)
