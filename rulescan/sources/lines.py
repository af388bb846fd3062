"""Line sources: delivered lines, raw files and text columns of other tables.

Every source yields rows of lines with a key, a dataset label and the text.
Raw files are kept as bytes until the line split, so newline and byte/char
options are exact: the split and CR policies work on one character per byte,
and only then is a line decoded as UTF-8 (bad bytes read as U+FFFD) unless
the run matches over bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescan.functions.columns import (
    NUL,
    apply_newline_policy,
    as_byte_chars,
    byte_chars_to_utf8,
    bytes_as_chars,
    cut_at,
    split_lines,
)
from rulescan.operators.ordering import exclusive_running_sum
from rulescan.session import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def delivered_lines(text_lines: DataFrame, unit: str = "char") -> DataFrame:
    """Delivered lines as (line_id, dataset, line); copies are kept.

    Copies of a line are identical, so callers collapse them where their
    result is keyed by line (grouping pairs, not text, wherever possible).
    """
    line = F.col("line")
    if unit == "byte":
        line = as_byte_chars(line)
    return text_lines.select("line_id", "dataset", line.alias("line"))


def distinct_lines(text_lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per line_id (copies collapse)."""
    cols = cols or ["line_id", "dataset", "line", "n_bytes"]
    return text_lines.select(*cols).dropDuplicates(["line_id"])


def lines_from_column(
    df: DataFrame,
    key_cols: list[str],
    text_col: str,
    carry: dict[str, Column] | None = None,
    line_no: str = "line_no",
) -> DataFrame:
    """Split a text column into numbered lines as a file reader would.

    A final empty piece after a last LF is dropped; empty or null text gives
    no lines. CR and every other character stay in the line.
    """
    carry = carry or {}
    cols = [F.col(c) for c in key_cols] + [v.alias(k) for k, v in carry.items()]
    return df.select(*cols, F.posexplode(split_lines(F.col(text_col))).alias(line_no, "line")).withColumn(
        line_no, F.col(line_no).cast("int")
    )


def file_lines(
    text_files: DataFrame,
    *,
    dataset: str | None = None,
    newline: str = "keep_cr",
    unit: str = "char",
    cut_nul: bool = False,
) -> DataFrame:
    """Lines of raw files: (file_id, dataset, path, line_no, line, n_bytes).

    ``newline`` is the CR policy, ``cut_nul`` also cuts a line at its first
    NUL, ``unit`` 'byte' keeps one character per byte for byte-wise matching.
    ``n_bytes`` is the line's byte count after the policy.
    """
    files = text_files
    if dataset is not None:
        files = files.filter(F.col("dataset") == dataset)
    raw = files.select(
        "file_id", "dataset", "path",
        F.posexplode(split_lines(bytes_as_chars(F.col("content")))).alias("line_no", "_raw"),
    )
    cleaned = apply_newline_policy(F.col("_raw"), newline)
    if cut_nul:
        cleaned = cut_at(cleaned, NUL)
    raw = raw.withColumn("_raw", cleaned)
    text = F.col("_raw") if unit == "byte" else byte_chars_to_utf8(F.col("_raw"))
    return raw.select(
        "file_id", "dataset", "path",
        F.col("line_no").cast("long").alias("line_no"),
        text.alias("line"),
        F.length("_raw").cast("int").alias("n_bytes"),
    )


def file_line_counts(text_files: DataFrame) -> DataFrame:
    """Lines of each file as (file_id, dataset, path, n_lines), counted in the bytes without splitting."""
    chars = bytes_as_chars(F.col("content"))
    n_lf = F.length(chars) - F.length(F.regexp_replace(chars, "\n", ""))
    n_lines = F.when(F.length(chars) == 0, F.lit(0)).when(chars.endswith("\n"), n_lf).otherwise(n_lf + 1)
    return text_files.select("file_id", "dataset", "path", n_lines.cast("long").alias("n_lines"))


def first_line_ids(counts: DataFrame) -> DataFrame:
    """Add ``first_line_id``: the lines of the dataset's files before this one, in path (byte) order."""
    return exclusive_running_sum(
        counts, ["dataset"], ["path", "file_id"], weight=F.col("n_lines"), out="first_line_id"
    )


def line_ids(text_files: DataFrame) -> DataFrame:
    """Every line of the files as (dataset, line_id, file_id, line_no).

    ``line_id`` is the dense 0-based position over the dataset's lines, files in
    path order. The contents are read once, to count lines; the ids follow from
    the counts.
    """
    shared_folder(text_files.sparkSession)
    counted = first_line_ids(file_line_counts(text_files).checkpoint())
    last = F.col("n_lines") - 1
    lines = counted.filter("n_lines > 0").select(
        "dataset", "first_line_id", "file_id", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("line_no")
    )
    return lines.select("dataset", (F.col("first_line_id") + F.col("line_no")).alias("line_id"), "file_id", "line_no")


def with_line_id(results: DataFrame, text_files: DataFrame) -> DataFrame:
    """Add ``line_id`` (see ``line_ids``) to stored rows, at least one for each (file_id, line_no).

    The line counts come from the rows themselves, so no file content is read.
    """
    counts = results.groupBy("file_id").agg((F.max("line_no") + 1).alias("n_lines"))
    files = counts.join(text_files.select("file_id", "dataset", "path"), "file_id")
    return results.join(first_line_ids(files).select("file_id", "first_line_id"), "file_id").withColumn(
        "line_id", (F.col("first_line_id") + F.col("line_no")).cast("long")
    ).drop("first_line_id")


def dataset_label(path: Column) -> Column:
    """File base name without its last '.extension' (unchanged without a dot)."""
    base = F.element_at(F.split(path, "/", -1), -1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def placed_lines_from_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files of any size as (path, split, row, line), each file read in many splits.

    Only LF ends a line. ``row`` rises by one from line to line of a split, so
    ``numbered_in_file`` can number the lines later, without the text. Invalid UTF-8
    reads as U+FFFD.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.make_valid_utf8("value").alias("line"),
    )


def numbered_in_file(placed: DataFrame) -> DataFrame:
    """Replace ``split`` and ``row`` by ``line_no``, the 0-based position in the file however it was split.

    A split's lines are consecutive, so the sizes of the splits before it are all that must
    be known. ``placed`` holds every line once and must give the same rows when read again.
    """
    splits = placed.groupBy("path", "split").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = exclusive_running_sum(splits, ["path"], ["split"], weight=F.col("_n"), out="_before")
    line_no = F.col("row") - F.col("_first") + F.col("_before")
    return placed.join(splits, ["path", "split"]).withColumn("line_no", line_no).drop("split", "row", "_first", "_n", "_before")


def rule_lines_from_path(spark: SparkSession, path: str) -> DataFrame:
    """A rule file on disk as ``rule_lines`` rows; the rule set is named after the file."""
    whole = spark.read.text(path, wholetext=True).select(
        dataset_label(F.col("_metadata.file_path")).alias("rule_set"), F.make_valid_utf8("value").alias("text")
    )
    return whole.select("rule_set", F.posexplode(split_lines(F.col("text"))).alias("rule_pos", "pattern"))


def text_files_from_paths(spark: SparkSession, paths: str | list[str],
                          recursive: bool = True) -> DataFrame:
    """Raw files on any Hadoop file system as a ``text_files`` table.

    Each file is one row: ``file_id`` (a 64-bit hash of the path), ``dataset``
    (the name of the folder holding the file), ``path``, ``content`` (the
    bytes), ``n_bytes`` and ``modified_at``. Every reader of ``text_files``
    (line splitting, line ids in path order, the scan jobs) then works on the
    files as they are stored.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(paths)
    folder = F.element_at(F.split(F.col("path"), "/", -1), -2)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        folder.alias("dataset"),
        "path",
        "content",
        F.col("length").cast("long").alias("n_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def balanced_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of raw files, dealt across tasks when one file would dominate.

    A file is one row, so all its lines come out of the task that reads it.
    When the largest file holds more than one task's fair share of the bytes
    (read from the ``n_bytes`` column, not the content), the lines are hash-
    partitioned on (file_id, line_no) so the matching is spread evenly;
    otherwise they stay where they were read, with no shuffle.
    """
    spark = lines.sparkSession
    sizes = files.agg(F.max("n_bytes").alias("big"), F.sum("n_bytes").alias("total")).first()
    if not sizes or not sizes.total:
        return lines
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    if sizes.big * tasks <= sizes.total:
        return lines
    return lines.repartition(tasks, "file_id", "line_no")
