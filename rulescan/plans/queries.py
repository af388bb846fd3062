"""Every query of the engine as a function of (spark, folder, options).

``folder`` holds the input tables as Parquet (``text_lines``, ``text_files``,
``rule_lines``, ``run_outputs``, ``run_metrics`` and the shared tables such
as ``documents``). Each function returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulescan.functions.columns import apply_newline_policy, ids_csv, parse_ids
from rulescan.operators.match import contains_rule as contains_rule_col
from rulescan.operators.match import join_rules, match_events as events_of, with_event_ends
from rulescan.operators.ordering import exclusive_running_sum, split_even as split_even_op
from rulescan.operators import rules as R
from rulescan.plans.common import (
    DEFAULT_DATASET,
    DEFAULT_RULE_SET,
    standard_hit_lists,
    standard_lines,
    standard_pairs_with_dataset,
    standard_rules,
    tables,
)
from rulescan.session import new_folder
from rulescan.sources.lines import (
    dataset_label as label_of,
    file_lines,
    line_ids,
    lines_from_column as split_column,
)

MIB = 1048576.0


# ---------------------------------------------------------------- matching

def match_pairs(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, out: str | None = None) -> DataFrame:
    """Every distinct (line_id, rule_id) where the rule matches somewhere in the line.

    The refused rules are written with their reason to ``rejected_rules`` under ``out``.
    """
    rules, rejected = standard_rules(spark, folder, rule_set)
    rejected.write.parquet(f"{out or new_folder(spark, 'match_pairs')}/rejected_rules")
    lines = standard_lines(spark, folder)
    return join_rules(lines, rules).select("line_id", "rule_id").distinct()


def match_pairs_large_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The pair join at the largest rule set (2,000 rules)."""
    return match_pairs(spark, folder, rule_set="watch_2000")


def byte_mode_match(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Match pairs with lines and rules read as UTF-8 bytes, one character per byte."""
    rules, _ = standard_rules(spark, folder, rule_set, unit="byte")
    lines = standard_lines(spark, folder, unit="byte")
    return join_rules(lines, rules).select("line_id", "rule_id").distinct()


def match_basic(spark: SparkSession, folder: str, rule_set: str = "edge_cases") -> DataFrame:
    """Match pairs for rules in the small basic dialect, matched as the dialect intends."""
    rules, _ = standard_rules(spark, folder, rule_set, dialect="basic")
    lines = standard_lines(spark, folder)
    return join_rules(lines, rules).select("line_id", "rule_id").distinct()


def contains_rule(spark: SparkSession, folder: str, pattern: str = "(?i)error") -> DataFrame:
    """One fixed rule over the whole line column: a flag per line."""
    (text_lines,) = tables(spark, folder, "text_lines")
    flagged = text_lines.select("line_id", contains_rule_col(text_lines, pattern).alias("hit"))
    return flagged.dropDuplicates(["line_id"])


def _events(spark: SparkSession, folder: str, rule_set: str, unit: str = "char") -> DataFrame:
    rules, _ = standard_rules(spark, folder, rule_set, unit=unit, reject_empty_matchers=True)
    lines = standard_lines(spark, folder, unit=unit)
    pairs = join_rules(lines, rules).select("line_id", "rule_id", "line")
    return events_of(pairs, rules).select("line_id", "rule_id", F.col("end_offset").cast("int")).distinct()


def match_events(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Every (line_id, rule_id, end_offset) where some match of the rule ends."""
    return _events(spark, folder, rule_set)


def keep_unmatched(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Every line with its ascending id list (empty when none) and its length."""
    hits = standard_hit_lists(spark, folder, rule_set)
    return hits.select("line_id", F.col("ids").cast("array<int>"), F.size("ids").cast("long").alias("n_rules"))


def match_pages(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Raw web pages scanned line by line: distinct (page_id, line_no, rule_id)."""
    rules, _ = standard_rules(spark, folder, rule_set)
    (pages,) = tables(spark, folder, "pages")
    lines = split_column(pages, ["page_id"], "html")
    return join_rules(lines, rules).select("page_id", "line_no", "rule_id").distinct()


def match_conversations(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Conversation lines matching each rule, per speaker role (every row counts)."""
    rules, _ = standard_rules(spark, folder, rule_set)
    (conv,) = tables(spark, folder, "conversations")
    lines = split_column(conv, ["role"], "text")
    return join_rules(lines, rules).groupBy("role", "rule_id").agg(F.count(F.lit(1)).alias("n_lines"))


def match_event_props(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Per rule: distinct event ids and events rows whose props hold a matching line."""
    rules, _ = standard_rules(spark, folder, rule_set)
    (events,) = tables(spark, folder, "events")
    rows = events.select("event_id", "props", F.monotonically_increasing_id().alias("_row"))
    lines = split_column(rows, ["event_id", "_row"], "props")
    hits = join_rules(lines, rules).select("event_id", "_row", "rule_id").distinct()
    return hits.groupBy("rule_id").agg(
        F.countDistinct("event_id").alias("n_events"), F.count(F.lit(1)).alias("n_rows")
    )


# ------------------------------------------------------------ aggregations

def line_hit_count(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Distinct matching rules per line, zero for lines without a hit."""
    hits = standard_hit_lists(spark, folder, rule_set)
    return hits.select("line_id", F.size("ids").cast("long").alias("n_rules"))


def _events_per_pair(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Events of each distinct (line_id, rule_id). Copies of a line have equal events, so any one of them counts."""
    counted = F.col("n_ends") > 0
    # Most ends are counted during the search; only the other hits need the text once more.
    hits = join_rules(lines, rules, n_ends="n_ends").select(
        "line_id", "rule_id", "n_ends", F.when(~counted, F.col("line")).alias("line")
    )
    n = F.when(counted, F.col("n_ends")).otherwise(F.size("ends"))
    return with_event_ends(hits, rules).groupBy("line_id", "rule_id").agg(F.max(n).alias("n"))


def line_event_count(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Match events per line (repeats by end offset counted), zero when none."""
    (text_lines,) = tables(spark, folder, "text_lines")
    rules, _ = standard_rules(spark, folder, rule_set, reject_empty_matchers=True)
    counts = _events_per_pair(standard_lines(spark, folder), rules).groupBy("line_id").agg(F.sum("n").alias("n_events"))
    ids = text_lines.select("line_id").distinct()
    return ids.join(counts, "line_id", "left").select(
        "line_id", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")
    )


def rule_hit_count(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Lines each accepted rule matches, zero kept."""
    rules, _ = standard_rules(spark, folder, rule_set)
    pairs = match_pairs(spark, folder, rule_set)
    counts = pairs.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return rules.select("rule_id").join(counts, "rule_id", "left").select(
        "rule_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


def total_hits(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """One row: distinct pairs, events, and lines with at least one pair."""
    rules, _ = standard_rules(spark, folder, rule_set)
    per_line = _events_per_pair(standard_lines(spark, folder), rules).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum(F.greatest("n", F.lit(0))).alias("n_events")
    )
    return per_line.agg(
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("n_events"),
        F.count(F.lit(1)).cast("long").alias("n_lines_hit"),
    )


def run_totals(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Per dataset: distinct lines, bytes of non-null lines, accepted rules, hit pairs."""
    rules, _ = standard_rules(spark, folder, rule_set)
    hits = standard_hit_lists(spark, folder, rule_set, extra_line_cols={"_b": F.octet_length("line")})
    n_rules = rules.count()
    per_ds = hits.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("n_bytes"),
        F.sum(F.size("ids")).alias("n_pairs"),
    )
    return per_ds.select(
        "dataset", F.col("n_lines").cast("long"), F.col("n_bytes").cast("long"),
        F.lit(n_rules).cast("long").alias("n_rules"), F.col("n_pairs").cast("long"),
    )


def partition_work(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, k: int = 4) -> DataFrame:
    """K even contiguous chunks of the distinct lines in line_id order, with
    the lines, bytes and pairs each chunk holds (empty chunks too)."""
    hits = standard_hit_lists(spark, folder, rule_set, extra_line_cols={"_b": F.octet_length("line")})
    chunked = split_even_op(hits.select("line_id", "_b", F.size("ids").alias("_p")), k, [])
    per_chunk = chunked.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_b").alias("n_bytes"), F.sum("_p").alias("n_pairs")
    )
    all_chunks = spark.range(k).select(F.col("id").cast("int").alias("chunk"))
    return all_chunks.join(per_chunk, "chunk", "left").select(
        "chunk",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
    )


def hot_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
              min_lines: int = 10000, every: int = 500) -> DataFrame:
    """Rules with more than 10,000 matching lines, plus every 500th rule."""
    counts = rule_hit_count(spark, folder, rule_set)
    return counts.filter((F.col("n_lines") > min_lines) | (F.col("rule_id") % every == 0))


def batch_progress(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                   batch_size: int = R.BATCH_SIZE, every: int = 10) -> DataFrame:
    """Cumulative hit pairs after each batch of 50 rules, every tenth batch and the last."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    batches = R.batch_rules(rule_lines, rule_set, batch_size).select("batch").distinct()
    pairs = match_pairs(spark, folder, rule_set)
    per_batch = pairs.groupBy(F.floor(F.col("rule_id") / batch_size).cast("int").alias("batch")).agg(
        F.count(F.lit(1)).alias("batch_pairs")
    )
    # One row per batch of one rule file: a bounded table, ordered as a whole.
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    full = batches.join(per_batch, "batch", "left").select(
        "batch", F.coalesce("batch_pairs", F.lit(0)).cast("long").alias("batch_pairs")
    )
    full = full.withColumn("cumulative_pairs", F.sum("batch_pairs").over(w).cast("long")).withColumn(
        "_last", F.max("batch").over(Window.partitionBy(F.lit(0)))
    )
    return full.filter((F.col("batch") % every == 0) | (F.col("batch") == F.col("_last"))).drop("_last")


def dataset_rule_hits(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Matching lines per (dataset, rule) and their share of the dataset's lines."""
    (text_lines,) = tables(spark, folder, "text_lines")
    pairs = standard_pairs_with_dataset(spark, folder, rule_set)
    counts = pairs.groupBy("dataset", "rule_id").agg(F.count(F.lit(1)).alias("n_lines"))
    sizes = text_lines.groupBy("dataset").agg(F.countDistinct("line_id").alias("_n"))
    return counts.join(sizes, "dataset").select(
        "dataset", "rule_id", F.col("n_lines").cast("long"),
        (F.col("n_lines") / F.col("_n")).cast("double").alias("share"),
    )


def ids_to_csv(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, id_base: int = 0) -> DataFrame:
    """Each line's matching ids as comma-joined text, '' when none."""
    hits = standard_hit_lists(spark, folder, rule_set)
    return hits.select("line_id", ids_csv(F.col("ids"), id_base).alias("ids"))


def order_by_line(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                  dataset: str = DEFAULT_DATASET) -> DataFrame:
    """A dataset's per-line id lists in input order with their 0-based position."""
    hits = standard_hit_lists(spark, folder, rule_set, dataset=dataset)
    rows = hits.select("line_id", ids_csv(F.col("ids")).alias("ids"))
    positioned = exclusive_running_sum(rows.withColumn("_g", F.lit(0)), ["_g"], ["line_id"])
    return positioned.select("position", "line_id", "ids").orderBy("position")


# ------------------------------------------------------------- rule tables

def read_rules_position(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Rules with id = 0-based file position, blank lines included."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.read_rules_position(rule_lines, rule_set)


def read_rules_dense(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, id_base: int = 0) -> DataFrame:
    """Rules with empty lines dropped, the rest numbered densely in file order."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.read_rules_dense(rule_lines, rule_set, id_base)


def filter_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Accept or reject rules by length alone."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.filter_rules(rule_lines, rule_set)


def validate_rules(spark: SparkSession, folder: str, on_bad_rule: str = "skip") -> DataFrame:
    """Status and reason for every rule of every rule set."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.validate_rules(rule_lines, None, on_bad_rule)


def rejected_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """The rules a run skips, with the reason."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.rejected_rules(rule_lines, rule_set)


def batch_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Batch of 50 by position for every rule."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.batch_rules(rule_lines, rule_set)


def rule_flags(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, flags: str = "none") -> DataFrame:
    """Accepted rules with the run's regex flags applied."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.rule_flags(rule_lines, rule_set, flags)


def rule_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule set: rows, accepted, rejections by reason, repeated patterns."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.rule_set_summary(rule_lines)


def normalize_basic_dialect(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Basic-dialect rules rewritten as Java regex, or rejected."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    return R.normalize_basic_dialect(rule_lines, rule_set)


def check_limits(spark: SparkSession, folder: str, max_lines: int = 131072, max_rules: int = 4096) -> DataFrame:
    """For every (dataset, rule set): counts against the caps, and whether a run may start."""
    text_lines, rule_lines = tables(spark, folder, "text_lines", "rule_lines")
    n_lines = text_lines.groupBy("dataset").agg(F.countDistinct("line_id").alias("n_lines"))
    n_rules = R.rule_file(rule_lines).groupBy("rule_set").agg(
        F.count(F.when(F.length("pattern") > 0, True)).alias("n_rules")
    )
    # Every dataset meets every rule file: the per-file counts (one row per rule
    # file, a bounded table) come in as one scalar-subquery array per dataset row.
    per_file = n_rules.agg(F.collect_list(F.struct("rule_set", "n_rules"))).scalar()
    grid = n_lines.select("dataset", "n_lines", F.inline(per_file))
    status = (
        F.when(F.col("n_lines") == 0, "no_lines")
        .when(F.col("n_rules") == 0, "no_rules")
        .when(F.col("n_lines") > max_lines, "too_many_lines")
        .when(F.col("n_rules") > max_rules, "too_many_rules")
        .otherwise("ok")
    )
    return grid.select("dataset", "rule_set", F.col("n_lines").cast("long"), F.col("n_rules").cast("long"),
                       status.alias("status"))


# ------------------------------------------------------------- line sources

def lines_from_column(spark: SparkSession, folder: str) -> DataFrame:
    """Documents split into numbered lines as a file reader would."""
    (docs,) = tables(spark, folder, "documents")
    return split_column(docs, ["doc_id"], "text", carry={"dataset": F.col("source")}).select(
        "dataset", "doc_id", "line_no", "line"
    )


def read_lines(spark: SparkSession, folder: str, newline: str = "cut_at_cr") -> DataFrame:
    """Raw files into ordered lines under a newline policy."""
    (files,) = tables(spark, folder, "text_files")
    return file_lines(files, newline=newline).select("file_id", "dataset", "line_no", "line", "n_bytes")


def with_line_id(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based line ids per dataset, files in path order."""
    (files,) = tables(spark, folder, "text_files")
    return line_ids(files)


def clean_newlines(spark: SparkSession, folder: str, newline: str = "cut_at_cr") -> DataFrame:
    """One of the three CR policies applied to delivered lines."""
    (text_lines,) = tables(spark, folder, "text_lines")
    cleaned = apply_newline_policy(F.col("line"), newline)
    out = text_lines.select("line_id", cleaned.alias("line")).dropDuplicates(["line_id"])
    return out.select("line_id", "line", F.octet_length("line").cast("int").alias("n_bytes"))


def line_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and bytes per line, checked against the recorded byte count."""
    (text_lines,) = tables(spark, folder, "text_lines")
    n_bytes = F.octet_length("line")
    out = text_lines.select(
        "line_id",
        F.length("line").cast("int").alias("n_chars"),
        n_bytes.cast("int").alias("_nb"),
        F.when(F.col("line").isNotNull(), F.coalesce(n_bytes == F.col("n_bytes"), F.lit(False))).alias("recorded_ok"),
    ).dropDuplicates(["line_id"])
    return out.select("line_id", "n_chars", F.col("_nb").alias("n_bytes"), "recorded_ok")


def dataset_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: files, file bytes, bytes of lines without newlines, lines."""
    (files,) = tables(spark, folder, "text_files")
    per_file = files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("file_bytes")
    )
    lines = file_lines(files, newline="strip_crlf")
    per_line = lines.groupBy("dataset").agg(
        F.sum("n_bytes").alias("line_bytes"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_file.join(per_line, "dataset", "left").select(
        "dataset", F.col("n_files").cast("long"), F.col("file_bytes").cast("long"),
        F.coalesce("line_bytes", F.lit(0)).cast("long").alias("line_bytes"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )


def bound_lines(spark: SparkSession, folder: str, max_bytes: int = 2047) -> DataFrame:
    """First ``max_bytes`` bytes of every line, and whether it was longer."""
    (text_lines,) = tables(spark, folder, "text_lines")
    b = F.col("line").cast("binary")
    out = text_lines.filter(F.col("line").isNotNull()).select(
        "line_id",
        F.substring(b, 1, max_bytes).alias("head"),
        (F.octet_length("line") > max_bytes).alias("truncated"),
    )
    return out.dropDuplicates(["line_id"])


def split_long_lines(spark: SparkSession, folder: str, piece_bytes: int = 99999) -> DataFrame:
    """Lines cut into consecutive pieces of ``piece_bytes`` bytes (the last shorter)."""
    (text_lines,) = tables(spark, folder, "text_lines")
    one = text_lines.filter(F.col("line").isNotNull()).select("line_id", F.col("line").cast("binary").alias("_b"))
    one = one.dropDuplicates(["line_id"])
    n = F.octet_length("_b")
    last = F.greatest(F.ceil(n / piece_bytes) - 1, F.lit(0)).cast("int")
    pieces = one.select("line_id", "_b", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    return pieces.select(
        "line_id", "piece",
        F.substring("_b", F.col("piece") * piece_bytes + 1, piece_bytes).alias("chunk"),
    )


def dataset_label(spark: SparkSession, folder: str) -> DataFrame:
    """Run label from each file's base name."""
    (files,) = tables(spark, folder, "text_files")
    return files.select("file_id", label_of(F.col("path")).alias("label"))


def split_even(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Each dataset's lines in K contiguous chunks differing in size by at most one."""
    (text_lines,) = tables(spark, folder, "text_lines")
    ids = text_lines.select("dataset", "line_id").dropDuplicates(["line_id"])
    return split_even_op(ids, k, ["dataset"]).select("dataset", "line_id", "chunk")


# ------------------------------------------------------------- run outputs

def _run_rows(spark: SparkSession, folder: str) -> DataFrame:
    (outs,) = tables(spark, folder, "run_outputs")
    return outs.dropDuplicates(["run_id", "line_id"])


def parse_run_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hit-list text back into int lists, order and repeats kept."""
    rows = _run_rows(spark, folder)
    ids = parse_ids(F.col("ids_text"))
    return rows.select("run_id", "dataset", "line_id", ids.alias("ids"), ids.isNotNull().alias("valid"))


def sort_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored id lists sorted numerically, repeats kept."""
    rows = _run_rows(spark, folder)
    return rows.select("run_id", "line_id", F.array_sort(parse_ids(F.col("ids_text"))).alias("ids"))


def line_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored id lists reduced to distinct ids, ascending."""
    rows = _run_rows(spark, folder)
    return rows.select(
        "run_id", "line_id", F.array_sort(F.array_distinct(parse_ids(F.col("ids_text")))).alias("ids")
    )


def diff_runs(spark: SparkSession, folder: str, run_a: str = "cpu_t4_r1", run_b: str = "gpu_r1") -> DataFrame:
    """Lines whose written text differs between two runs, or that one run lacks."""
    rows = _run_rows(spark, folder)
    a = rows.filter(F.col("run_id") == run_a).select("line_id", F.col("ids_text").alias("a_ids"), F.lit(True).alias("_in_a"))
    b = rows.filter(F.col("run_id") == run_b).select("line_id", F.col("ids_text").alias("b_ids"), F.lit(True).alias("_in_b"))
    j = a.join(b, "line_id", "full")
    kind = (
        F.when(F.col("_in_b").isNull(), "only_a")
        .when(F.col("_in_a").isNull(), "only_b")
        .otherwise("changed")
    )
    differs = F.col("_in_a").isNull() | F.col("_in_b").isNull() | ~F.col("a_ids").eqNullSafe(F.col("b_ids"))
    return j.filter(differs).select("line_id", "a_ids", "b_ids", kind.alias("kind"))


def normalized_diff_runs(spark: SparkSession, folder: str, run_a: str = "cpu_t4_r1", run_b: str = "solo_dense_r1",
                         base_a: int = 0, base_b: int = 1) -> DataFrame:
    """Compare two runs after removing repeats, order, id base and trailing CR."""
    rows = _run_rows(spark, folder)

    def side(run: str, base: int, tag: str) -> DataFrame:
        ids = parse_ids(F.col("ids_text"))
        norm = F.array_sort(F.array_distinct(F.transform(ids, lambda x: x - F.lit(base))))
        return rows.filter(F.col("run_id") == run).select(
            "line_id", norm.alias(f"_{tag}"), F.lit(True).alias(f"_in_{tag}")
        )

    j = side(run_a, base_a, "a").join(side(run_b, base_b, "b"), "line_id", "full")
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    ok_a, ok_b = in_a & F.col("_a").isNotNull(), in_b & F.col("_b").isNotNull()
    empty = F.array().cast("array<int>")
    a_set = F.when(ok_a, F.col("_a")).otherwise(empty)
    b_set = F.when(ok_b, F.col("_b")).otherwise(empty)
    only_a = F.when(ok_a, F.array_sort(F.array_except(F.col("_a"), b_set)))
    only_b = F.when(ok_b, F.array_sort(F.array_except(F.col("_b"), a_set)))
    status = (
        F.when(~in_a, "missing_a")
        .when(~in_b, "missing_b")
        .when(~ok_a | ~ok_b, "invalid")
        .when(F.size(F.array_except(F.col("_a"), F.col("_b"))) + F.size(F.array_except(F.col("_b"), F.col("_a"))) > 0, "differs")
    )
    return j.select("line_id", only_a.alias("only_a"), only_b.alias("only_b"), status.alias("status")).filter(
        F.col("status").isNotNull()
    )


# ----------------------------------------------------------------- metrics

@F.pandas_udf(T.StringType())
def _fixed2(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else "%.2f" % v)


@F.pandas_udf(T.StringType())
def _fixed4(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else "%.4f" % v)


def metric_text(col, decimals: int):
    """Fixed decimals rounded from the double's exact binary value; 'inf' for infinity."""
    body = _fixed2(col) if decimals == 2 else _fixed4(col)
    return (
        F.when(col == F.lit(float("inf")), F.lit("inf"))
        .when(col == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(body)
    )


def round_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored metric rows formatted for the CSV: 2 decimals, latency 4."""
    (m,) = tables(spark, folder, "run_metrics")
    m = m.dropDuplicates(["run_id"])
    return m.select(
        "run_id",
        metric_text(F.col("throughput_input_per_sec"), 2).alias("throughput_input_per_sec"),
        metric_text(F.col("throughput_mbytes_per_sec"), 2).alias("throughput_mbytes_per_sec"),
        metric_text(F.col("throughput_match_per_sec"), 2).alias("throughput_match_per_sec"),
        metric_text(F.col("latency_ms"), 4).alias("latency_ms"),
    )


def sweep_speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Mean throughput per (matcher, dataset, threads) and speed-up over one thread."""
    (m,) = tables(spark, folder, "run_metrics")
    m = m.dropDuplicates(["run_id"]).filter(
        (F.col("throughput_input_per_sec") != 0) & (F.col("latency_ms") != F.lit(float("inf")))
    )
    g = m.groupBy("matcher_name", "dataset", "threads").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("throughput_input_per_sec").alias("mean_lines_per_sec")
    )
    one = g.filter(F.col("threads") == 1).select(
        F.col("matcher_name").alias("_m"), F.col("dataset").alias("_d"), F.col("mean_lines_per_sec").alias("_base")
    )
    j = g.join(one, F.col("matcher_name").eqNullSafe(F.col("_m")) & (F.col("dataset") == F.col("_d")), "left")
    return j.select(
        "matcher_name", "dataset", F.col("threads").cast("int"), F.col("n_runs").cast("long"),
        F.col("mean_lines_per_sec").cast("double"),
        F.try_divide(F.col("mean_lines_per_sec"), F.col("_base")).cast("double").alias("speedup"),
    )


def run_rates(per_dataset: DataFrame, elapsed_s: float) -> DataFrame:
    """Throughput columns from per-dataset totals (n_lines, n_bytes, n_pairs)."""
    e = F.lit(float(elapsed_s))
    return per_dataset.select(
        "dataset",
        (F.col("n_lines") / e).cast("double").alias("lines_per_sec"),
        (F.col("n_bytes") / F.lit(MIB) / e).cast("double").alias("mbytes_per_sec"),
        (F.col("n_pairs") / e).cast("double").alias("match_per_sec"),
        F.when(F.col("n_lines") > 0, F.lit(1000.0) * e / F.col("n_lines")).cast("double").alias("latency_ms"),
    )


def throughput_metrics(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                       elapsed_s: float = 1.0) -> DataFrame:
    """Lines, MiB and matches per second and ms per line for a given elapsed time."""
    if not elapsed_s > 0:
        raise ValueError("elapsed_s must be > 0")
    return run_rates(run_totals(spark, folder, rule_set), elapsed_s)


def run_summary(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                elapsed_s: float = 1.0) -> DataFrame:
    """The totals a run prints at its end, as one row: lines, bytes, rules,
    hit pairs, match events and lines with a hit, with the rates for a given
    elapsed time."""
    if not elapsed_s > 0:
        raise ValueError("elapsed_s must be > 0")
    rules, _ = standard_rules(spark, folder, rule_set)
    (text_lines,) = tables(spark, folder, "text_lines")
    lines = text_lines.groupBy("line_id").agg(F.max(F.octet_length("line")).alias("b")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("b"), F.lit(0)).alias("n_bytes")
    )
    n_rules = rules.agg(F.count(F.lit(1))).scalar()
    # The hit totals come in as one scalar subquery (a single aggregate row).
    hits = total_hits(spark, folder, rule_set).select(F.struct("*")).scalar()
    e = F.lit(float(elapsed_s))
    row = lines.select("*", n_rules.alias("n_rules"), hits.alias("hits")).select("*", "hits.*")
    return row.select(
        F.col("n_lines").cast("long"), F.col("n_bytes").cast("long"), F.col("n_rules").cast("long"),
        F.col("n_pairs").cast("long"), F.col("n_events").cast("long"), F.col("n_lines_hit").cast("long"),
        e.alias("elapsed_s"),
        (F.col("n_lines") / e).alias("lines_per_sec"),
        (F.col("n_bytes") / F.lit(MIB) / e).alias("mbytes_per_sec"),
        (F.col("n_pairs") / e).alias("match_per_sec"),
        F.when(F.col("n_lines") > 0, F.lit(1000.0) * e / F.col("n_lines")).alias("latency_ms"),
    )
