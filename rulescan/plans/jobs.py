"""Whole runs: rule file and line files in; ordered result text, the rejected
rules and an appended metrics row out.

Each matcher profile differs only in how lines and rules are read and what a
hit is; the plan is the same. Lines are matched under their (file_id,
line_no) key and grouped on narrow key rows. That per-line result is written
first: the write is the timed match stage, and the only time the contents are
read. The run's totals are observed on that write. Each line then gets its dense ``line_id``
from the stored rows, and the ordered text file is derived from the table with ids.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rulescan.functions.columns import NUL, apply_newline_policy, cut_at, ids_csv
from rulescan.operators.match import hit_lists, join_rules, with_event_ends
from rulescan.operators.ordering import exclusive_running_sum
from rulescan.operators.rules import RuleError, prepared_rules
from rulescan.plans.common import DEFAULT_DATASET, DEFAULT_RULE_SET, standard_rules, tables
from rulescan.session import new_folder
from rulescan.sinks.files import (
    append_csv_rows,
    metric_schema,
    read_csv_rows,
    read_ordered_text,
    write_ordered_text,
)
from rulescan.sources.lines import (
    balanced_file_lines,
    dataset_label,
    file_line_counts,
    file_lines,
    lines_from_column,
    numbered_in_file,
    placed_lines_from_paths,
    rule_lines_from_path,
    with_line_id,
)

MIB = 1048576.0
KEY = ["file_id", "line_no"]


class RunResult:
    """Where a run put its outputs (all under one run folder)."""

    def __init__(self, folder: str):
        self.folder = folder
        self.matched = f"{folder}/matched"
        self.table = f"{folder}/result"
        self.text = f"{folder}/text"
        self.rejected = f"{folder}/rejected_rules"
        self.metrics = f"{folder}/metrics"


def _files(spark: SparkSession, folder: str, dataset: str | None) -> DataFrame:
    (files,) = tables(spark, folder, "text_files")
    if dataset is not None:
        files = files.filter(F.col("dataset") == dataset)
    return files


def _fail_on_empty(files: DataFrame) -> None:
    if files.filter(F.col("n_bytes") > 0).limit(1).count() == 0:
        raise RuleError("no input lines")


class Measured(NamedTuple):
    """What a match stage took and gave."""

    elapsed_s: float
    n_lines: int
    n_matches: int


def _timed_write(df: DataFrame, path: str, matches: Column) -> Measured:
    """Write ``df``, a row for each line, and sum ``matches`` over it in the same pass."""
    totals = Observation()
    observed = df.observe(totals, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(matches), F.lit(0)).alias("m"))
    start = time.monotonic()
    observed.write.mode("errorifexists").parquet(path)
    return Measured(time.monotonic() - start, totals.get["n"], totals.get["m"])


def _metrics_row(spark: SparkSession, measured: Measured, n_bytes: int, label: str | None, threads: int) -> DataFrame:
    e = max(measured.elapsed_s, 1e-9)
    values = [
        measured.n_lines / e,
        n_bytes / MIB / e,
        measured.n_matches / e,
        (1000.0 * e / measured.n_lines) if measured.n_lines else float("inf"),
    ]
    head = label if label is not None else threads
    return spark.createDataFrame([(head, *values)], metric_schema(label is not None))


def _finish(spark: SparkSession, run: RunResult, measured: Measured, text_col: str, n_bytes: int,
            label: str | None, threads: int | None, rejected: DataFrame | None,
            metrics_folder: str | None) -> DataFrame:
    """Ordered text, rejected rules and one metrics row of a run whose result is written."""
    result = spark.read.parquet(run.table)
    write_ordered_text(result, "line_id", text_col, run.text)
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(run.rejected)
    threads = threads or spark.sparkContext.defaultParallelism
    row = _metrics_row(spark, measured, n_bytes, label, threads)
    append_csv_rows(row, metrics_folder or run.metrics, run.folder)
    return result


def read_metrics(spark: SparkSession, folder: str, label: bool) -> DataFrame:
    """A metrics folder written by the jobs, typed."""
    return read_csv_rows(spark, folder, metric_schema(label))


def _write_matched(per_line: DataFrame, files: DataFrame, run: RunResult, matches: Column) -> Measured:
    """Match and store the per-line rows, then store them with their line ids."""
    measured = _timed_write(per_line, run.matched, matches)
    matched = per_line.sparkSession.read.parquet(run.matched)
    with_line_id(matched, files).select("line_id", *matched.drop(*KEY).columns).write.parquet(run.table)
    return measured


def _ids_in(text: str) -> Column:
    """How many ids a column of comma-joined ids holds."""
    return F.when(F.col(text) == "", 0).otherwise(F.size(F.split(text, ",")))


# ------------------------------------------------------------------ CPU mode

def cpu_scan_job(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET,
                 rule_set: str = DEFAULT_RULE_SET, on_bad_rule: str = "skip",
                 out: str | None = None, metrics_folder: str | None = None,
                 threads: int | None = None) -> DataFrame:
    """CPU-mode run: every match event, byte-wise, with repeats, in line order.

    Lines and patterns are cut at their first CR or NUL and matched as bytes
    with no flags; each line's ids list one rule id per (rule, end offset),
    ordered by the offset and then the rule id. Rules that are empty, over
    1,000 bytes, invalid, unsafe or that match the empty string are skipped
    (or fail the run with ``on_bad_rule='fail'``). Writes the id text in line
    order, the rejected rules and one metrics row (bytes = file sizes,
    matches = events).
    """
    rules, rejected = prepared_rules(
        tables(spark, folder, "rule_lines")[0], rule_set, unit="byte", pattern_cut="cr_nul",
        reject_empty_matchers=True, on_bad_rule=on_bad_rule,
    )
    rules = rules.cache()
    files = _files(spark, folder, dataset)
    lines = balanced_file_lines(file_lines(files, newline="cut_at_cr", cut_nul=True, unit="byte"), files)
    pairs = join_rules(lines, rules, how="left", spread_input=False).select(*KEY, "rule_id", "line")
    rule_id = F.col("rule_id")
    events = F.transform("ends", lambda end: F.struct(end.alias("end"), rule_id.alias("rule_id")))
    per_line = with_event_ends(pairs, rules).select(*KEY, events.alias("events")).groupBy(*KEY).agg(
        F.array_sort(F.flatten(F.collect_list("events"))).alias("events")
    )
    run = RunResult(out or new_folder(spark, "cpu_scan"))
    ids = ids_csv(F.transform("events", lambda e: e["rule_id"]))
    measured = _write_matched(per_line.select(*KEY, ids.alias("ids")), files, run, _ids_in("ids"))
    n_bytes = files.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return _finish(spark, run, measured, "ids", n_bytes, None, threads, rejected, metrics_folder)


# ------------------------------------------------------------------ GPU mode

def gpu_scan_job(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET,
                 rule_set: str = DEFAULT_RULE_SET, out: str | None = None,
                 metrics_folder: str | None = None, matcher_name: str = "spark-rlike") -> DataFrame:
    """GPU-mode run: positional ids, distinct and ascending per line.

    Lines and patterns are cut at their first CR or NUL, invalid UTF-8 reads
    as U+FFFD, matching is over code points. Blank, over-long, invalid and
    unsafe rules are skipped and listed with their reason. Writes the id text
    in line order and one labelled metrics row (bytes = file sizes, matches =
    distinct pairs).
    """
    rules, rejected = prepared_rules(tables(spark, folder, "rule_lines")[0], rule_set, pattern_cut="cr_nul")
    rules = rules.cache()
    files = _files(spark, folder, dataset)
    lines = balanced_file_lines(file_lines(files, newline="cut_at_cr", cut_nul=True), files)
    per_line = hit_lists(lines, rules, key=KEY, spread_input=False)
    run = RunResult(out or new_folder(spark, "gpu_scan"))
    measured = _write_matched(per_line.select(*KEY, ids_csv(F.col("ids")).alias("ids")), files, run, _ids_in("ids"))
    n_bytes = files.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return _finish(spark, run, measured, "ids", n_bytes, matcher_name, None,
                   rejected.select("rule_id", "pattern", "reason"), metrics_folder)


# ------------------------------------------------------- stand-alone matcher

def standalone_scan_job(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET,
                        rule_set: str = DEFAULT_RULE_SET, piece_bytes: int = 99999,
                        out: str | None = None, metrics_folder: str | None = None,
                        threads: int | None = None) -> DataFrame:
    """Stand-alone CPU run: dense 1-based ids, dot-all and multi-line, bytes.

    One trailing CR per line is removed and a line is cut at its first NUL;
    a line over ``piece_bytes`` bytes becomes consecutive pieces, each a line
    of its own. Empty rules are dropped and the rest numbered 1, 2, 3...; any
    invalid rule fails the run before anything is written. Writes
    the id text in line order and one metrics row (bytes = sum of line
    lengths, matches = distinct pairs).
    """
    rules, _ = prepared_rules(
        tables(spark, folder, "rule_lines")[0], rule_set, unit="byte", id_mode="dense", id_base=1,
        flags="dotall_multiline", on_bad_rule="fail", checks="syntax",
    )
    rules = rules.cache()
    files = _files(spark, folder, dataset)
    lines = balanced_file_lines(file_lines(files, newline="strip_crlf", cut_nul=True, unit="byte"), files)
    n = F.length("line")
    last = F.greatest(F.ceil(n / piece_bytes) - 1, F.lit(0)).cast("int")
    pieces = lines.select(*KEY, "path", "dataset", "line", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    pieces = pieces.withColumn("line", F.substring("line", F.col("piece") * piece_bytes + 1, piece_bytes))
    pieces = pieces.withColumn("n_bytes", F.length("line"))
    per_piece = hit_lists(pieces, rules, key=[*KEY, "piece"], extra=["path", "dataset", "n_bytes"], spread_input=False)
    run = RunResult(out or new_folder(spark, "standalone_scan"))
    measured = _timed_write(per_piece.withColumn("ids", ids_csv(F.col("ids"))), run.matched, _ids_in("ids"))
    # Pieces renumber the lines, so ids come from ranking the narrow result rows.
    matched = spark.read.parquet(run.matched)
    ranked = exclusive_running_sum(matched, ["dataset"], ["path", "file_id", "line_no", "piece"], out="line_id")
    ranked.select("line_id", "ids").write.parquet(run.table)
    n_bytes = matched.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return _finish(spark, run, measured, "ids", n_bytes, None, threads, None, metrics_folder)


# ------------------------------------------------------------- count runs

def basic_count_job(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET,
                    rule_set: str = DEFAULT_RULE_SET, on_bad_rule: str = "skip",
                    max_bytes: int = 2047, out: str | None = None) -> DataFrame:
    """Basic-dialect count run: lines cut to ``max_bytes`` bytes, CR kept,
    byte-wise matching, count of distinct matching rules per line.

    Each rule line is one rule of the small basic dialect; blank or
    malformed rules are dropped, or fail the run with ``on_bad_rule='fail'``.
    A run without input lines fails. Writes the counts as text in line order.
    """
    rules, _ = prepared_rules(
        tables(spark, folder, "rule_lines")[0], rule_set, unit="byte", dialect="basic",
        pattern_cut="none", on_bad_rule=on_bad_rule,
    )
    rules = rules.cache()
    files = _files(spark, folder, dataset)
    _fail_on_empty(files)
    lines = file_lines(files, newline="keep_cr", unit="byte").withColumn("line", F.substring("line", 1, max_bytes))
    per_line = hit_lists(balanced_file_lines(lines, files), rules, key=KEY, spread_input=False)
    run = RunResult(out or new_folder(spark, "basic_count"))
    _write_matched(per_line.select(*KEY, F.size("ids").cast("long").alias("n_rules")), files, run, F.col("n_rules"))
    out_df = spark.read.parquet(run.table)
    write_ordered_text(out_df, "line_id", "n_rules", run.text)
    return out_df


def column_count_job(spark: SparkSession, folder: str, dataset: str = DEFAULT_DATASET,
                     rule_set: str = DEFAULT_RULE_SET, out: str | None = None) -> DataFrame:
    """Columnar count run: lines split at LF only (CR and NUL kept), count of
    distinct matching rules per line.

    Every rule line is a rule, kept whole; a blank rule matches every line.
    Any invalid rule fails the run, as does a run without lines.
    Writes the counts as text in line order.
    """
    rules, _ = prepared_rules(
        tables(spark, folder, "rule_lines")[0], rule_set, pattern_cut="none", checks="syntax",
        on_bad_rule="fail",
    )
    rules = rules.cache()
    files = _files(spark, folder, dataset)
    _fail_on_empty(files)
    lines = balanced_file_lines(file_lines(files, newline="keep_cr"), files)
    per_line = hit_lists(lines, rules, key=KEY, spread_input=False)
    run = RunResult(out or new_folder(spark, "column_count"))
    _write_matched(per_line.select(*KEY, F.size("ids").cast("long").alias("n_rules")), files, run, F.col("n_rules"))
    out_df = spark.read.parquet(run.table)
    write_ordered_text(out_df, "line_id", "n_rules", run.text)
    return out_df


# ------------------------------------------------------------- runs from paths

def scan_paths(spark: SparkSession, text_paths: str | list[str], rule_path: str, out: str | None = None) -> DataFrame:
    """Text files of any size and a rule file on disk in; one id list for each line out.

    Lines and rules are cut at their first CR or NUL; a file's dataset is its name
    without the extension. Files that share this name are one dataset: their lines are
    numbered on from file to file, in path order. Under ``out`` go the id text of each dataset in line
    order (``text/dataset=...``), the refused rules and one metrics row for each
    dataset. A rule file without lines has no rules, so nothing is hit. The time of the run is shared out by the bytes of the datasets.
    """
    rule_lines = rule_lines_from_path(spark, rule_path)
    first = rule_lines.select("rule_set").first()
    rules, rejected = prepared_rules(rule_lines, first.rule_set if first else "", pattern_cut="cr_nul")
    cleaned = cut_at(apply_newline_policy(F.col("line"), "cut_at_cr"), NUL)
    place = ["path", "split", "row"]
    lines = placed_lines_from_paths(spark, text_paths).select(*place, cleaned.alias("line"), F.octet_length("line").alias("n_bytes"))
    per_line = hit_lists(lines, rules.cache(), key=place, extra=["n_bytes"], spread_input=False)
    run = RunResult(out or new_folder(spark, "path_scan"))
    elapsed = _timed_write(per_line.withColumn("n", F.size("ids")).withColumn("ids", ids_csv(F.col("ids"))), run.matched, F.col("n")).elapsed_s
    rejected.write.parquet(run.rejected)
    # Only now, without the text, do lines get their numbers.
    matched = numbered_in_file(spark.read.parquet(run.matched))
    files = matched.groupBy("path").agg((F.max("line_no") + 1).alias("n_lines")).withColumn("dataset", dataset_label(F.col("path")))
    files = exclusive_running_sum(files, ["dataset"], ["path"], weight=F.col("n_lines"), out="first_line")
    line_no = (F.col("first_line") + F.col("line_no")).alias("line_no")
    matched.join(files, "path").select("dataset", line_no, "ids", "n_bytes", "n").write.parquet(run.table)
    result = spark.read.parquet(run.table)
    in_order = result.orderBy("dataset", "line_no").select("dataset", F.col("ids").alias("value"))
    in_order.write.partitionBy("dataset").text(run.text)
    totals = result.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_pairs")
    )
    all_bytes = result.agg(F.sum("n_bytes")).scalar()
    seconds = F.greatest(F.lit(elapsed) * F.try_divide("n_bytes", all_bytes), F.lit(1e-9))
    append_csv_rows(totals.select(
        "dataset", (F.col("n_lines") / seconds).alias("throughput_input_per_sec"),
        (F.col("n_bytes") / MIB / seconds).alias("throughput_mbytes_per_sec"),
        (F.col("n_pairs") / seconds).alias("throughput_match_per_sec"),
        (1000.0 * seconds / F.col("n_lines")).alias("latency_ms"),
    ), run.metrics, run.folder)
    return result.select("dataset", "line_no", "ids")


# ------------------------------------------------------------- other runs

def document_scan_job(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                      out: str | None = None) -> DataFrame:
    """Shared documents split into lines and matched: the ordered id list of
    every document line ('' when none), written as a Parquet table."""
    rules, _ = standard_rules(spark, folder, rule_set)
    (docs,) = tables(spark, folder, "documents")
    lines = lines_from_column(docs, ["doc_id"], "text", carry={"dataset": F.col("source")})
    per_line = hit_lists(lines, rules, key=["doc_id", "line_no"], extra=["dataset"])
    result = per_line.select("dataset", "doc_id", "line_no", ids_csv(F.col("ids")).alias("ids"))
    path = out or new_folder(spark, "document_scan")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def multi_dataset_job(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """All files at once, labelled by base name: matching lines per label and
    rule, zeros included, next to the label's line count."""
    rules, _ = standard_rules(spark, folder, rule_set)
    files = _files(spark, folder, None).withColumn("dataset", dataset_label(F.col("path")))
    lines = balanced_file_lines(file_lines(files, newline="strip_crlf"), files).withColumnRenamed("dataset", "label")
    hits = join_rules(lines, rules, spread_input=False).groupBy("label", "rule_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    counts = file_line_counts(files).groupBy(F.col("dataset").alias("label")).agg(F.sum("n_lines").alias("n"))
    # A label whose files are all empty has no lines, but is still reported.
    labels = files.select(F.col("dataset").alias("label")).distinct()
    totals = labels.join(counts, "label", "left").select("label", F.coalesce("n", F.lit(0)).alias("n_total"))
    # Every label meets every accepted rule: the rule ids come in as one
    # scalar-subquery array (bounded by the rule file), exploded per label.
    rule_ids = rules.agg(F.array_sort(F.collect_list("rule_id"))).scalar()
    grid = totals.select("label", "n_total", F.explode(rule_ids).alias("rule_id"))
    return grid.join(hits, ["label", "rule_id"], "left").select(
        "label", F.col("rule_id").cast("int"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.col("n_total").cast("long"),
    )


def elapsed(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
            dataset: str | None = None) -> DataFrame:
    """Wall time of the match stage alone: reading, rule preparation and writing
    excluded.

    The lines are read once and dealt out to the tasks, which ends the reading. Every line then notes
    the time at which its match begins, and every result row the time at which it is there;
    ``elapsed_s`` lies between the first and the last of them, by the clocks of the executors.
    ``read_and_match_s`` is the time of the whole action and ``read_s`` the rest of it.
    Nothing is written or held in memory.
    """
    rules, _ = standard_rules(spark, folder, rule_set)
    n_rules = rules.count()
    (text_lines,) = tables(spark, folder, "text_lines")
    if dataset is not None:
        text_lines = text_lines.filter(F.col("dataset") == dataset)
    lines = text_lines.filter("line is not null").select("line_id", "line")
    now = F.expr("cast(reflect('java.lang.System', 'currentTimeMillis') as long)")
    parts = max(lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    dealt = lines.repartition(parts).withColumn("begun", now)
    results = join_rules(dealt, rules, how="left", spread_input=False).withColumn("done", now)
    seen = Observation()
    results = results.observe(
        seen, F.count("rule_id").alias("n_pairs"), F.min("begun").alias("first"), F.max("done").alias("last")
    )
    start = time.monotonic()
    results.write.format("noop").mode("overwrite").save()
    total_s = time.monotonic() - start
    match_s = (seen.get["last"] - seen.get["first"]) / 1000 if seen.get["last"] else 0.0
    return spark.createDataFrame(
        [(rule_set, dataset, lines.count(), n_rules, seen.get["n_pairs"], total_s - match_s, total_s, match_s)],
        "rule_set string, dataset string, n_rows long, n_rules long, n_pair_rows long, "
        "read_s double, read_and_match_s double, elapsed_s double",
    )


def sweep_job(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
              threads: tuple[int, ...] = (1, 2, 4, 8, 16, 32), datasets: list[str] | None = None,
              metrics_folder: str | None = None) -> DataFrame:
    """Parallelism sweep: each dataset's files scanned with 1, 2, 4, ... workers.

    For every dataset and worker count the lines are dealt into that many
    partitions and matched (the GPU-mode plan); the elapsed time of each run
    gives one metrics row, appended to ``metrics_folder``. Returns every row
    with the speed-up over the same dataset at one worker.
    """
    rules, _ = standard_rules(spark, folder, rule_set)
    files = _files(spark, folder, None)
    if datasets is None:
        datasets = [r.dataset for r in files.select("dataset").distinct().orderBy("dataset").collect()]
    metrics_folder = metrics_folder or new_folder(spark, "sweep_metrics")
    rows = []
    for ds in datasets:
        # Read and split once; the timed runs then measure the match alone
        # (a lost cached block is recomputed from the files).
        lines = file_lines(files.filter(F.col("dataset") == ds), newline="cut_at_cr", cut_nul=True).select(
            *KEY, "line", "n_bytes"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        sizes = lines.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("b")).first()
        for k in threads:
            spread = lines.repartition(k)
            start = time.monotonic()
            n_pairs = join_rules(spread, rules, spread_input=False).select(*KEY, "rule_id").distinct().count()
            e = max(time.monotonic() - start, 1e-9)
            rows.append((ds, k, sizes.n, sizes.b, n_pairs, e))
        lines.unpersist()
    runs = spark.createDataFrame(
        rows, "dataset string, threads int, n_lines long, n_bytes long, n_pairs long, elapsed_s double"
    )
    e = F.col("elapsed_s")
    metrics = runs.select(
        "dataset", "threads",
        (F.col("n_lines") / e).alias("throughput_input_per_sec"),
        (F.col("n_bytes") / F.lit(MIB) / e).alias("throughput_mbytes_per_sec"),
        (F.col("n_pairs") / e).alias("throughput_match_per_sec"),
        F.when(F.col("n_lines") > 0, F.lit(1000.0) * e / F.col("n_lines"))
        .otherwise(F.lit(float("inf"))).alias("latency_ms"),
    )
    append_csv_rows(metrics, metrics_folder)
    base = metrics.filter(F.col("threads") == 1).select(
        "dataset", F.col("throughput_input_per_sec").alias("_one")
    )
    return metrics.join(base, "dataset", "left").withColumn(
        "speedup", F.try_divide(F.col("throughput_input_per_sec"), F.col("_one"))
    ).drop("_one")


# ------------------------------------------------------------- text sinks

def _dataset_hit_lists(spark: SparkSession, folder: str, rule_set: str, dataset: str) -> DataFrame:
    from rulescan.plans.common import standard_hit_lists

    return standard_hit_lists(spark, folder, rule_set, dataset=dataset)


def write_hits_text(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                    dataset: str = DEFAULT_DATASET, out: str | None = None) -> DataFrame:
    """A dataset's per-line id lists written as text in line order, read back
    as (position, text)."""
    hits = _dataset_hit_lists(spark, folder, rule_set, dataset)
    path = out or new_folder(spark, "hits_text")
    write_ordered_text(hits.select("line_id", ids_csv(F.col("ids")).alias("text")), "line_id", "text", path)
    return read_ordered_text(spark, path)


def write_counts_text(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                      dataset: str = DEFAULT_DATASET, out: str | None = None) -> DataFrame:
    """A dataset's per-line matching-rule counts written as text in line order,
    read back as (position, text)."""
    hits = _dataset_hit_lists(spark, folder, rule_set, dataset)
    path = out or new_folder(spark, "counts_text")
    counts = hits.select("line_id", F.size("ids").cast("string").alias("text"))
    write_ordered_text(counts, "line_id", "text", path)
    return read_ordered_text(spark, path)


def append_metrics(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                   matcher_name: str | None = None, threads: int = 1, elapsed_s: float = 1.0,
                   metrics_folder: str | None = None, run_id: str | None = None) -> DataFrame:
    """Append one metrics row per dataset of a run to a CSV folder (header only
    when the folder is new) and return the folder read back. A run with a
    ``run_id`` is appended once, however often it is repeated."""
    from rulescan.plans.queries import run_rates, run_totals

    if not elapsed_s > 0:
        raise ValueError("elapsed_s must be > 0")
    rates = run_rates(run_totals(spark, folder, rule_set), elapsed_s)
    rows = rates.select(
        F.lit(matcher_name).cast("string").alias("matcher_name"), "dataset",
        F.lit(threads).cast("int").alias("threads"),
        "lines_per_sec", "mbytes_per_sec", "match_per_sec", "latency_ms",
    )
    path = metrics_folder or new_folder(spark, "metrics")
    append_csv_rows(rows, path, run_id)
    schema = rows.schema
    return read_csv_rows(spark, path, schema)

