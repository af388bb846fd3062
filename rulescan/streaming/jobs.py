"""Streaming runs: delivered lines read as a stream against a static rule set.

Every stream matches with the same broadcast join as the batch runs. Progress and
state live in a checkpoint folder, so a stopped job restarted on the same folders
continues where it stopped, with no hit missing or counted twice:

* ``stream_match_job`` drops repeated deliveries of a line by ``line_id`` (exact
  state, no watermark, so late lines are never dropped) and appends hit pairs through the
  file sink, whose commit log makes each micro-batch land exactly once;
* ``stream_hit_lists`` merges each micro-batch's lines into a table keyed by ``line_id``. A line
  delivered again takes the place of its earlier row, so the stream keeps no state at all;
* ``stream_rule_counts`` drops repeated deliveries in the same way as the pairs and merges the
  counts that a micro-batch changed into a table keyed by dataset and rule.

With ``once=False`` a job returns its running query, to be stopped by the caller;
``rule_counts_table`` and ``hit_lists_table`` read what it has written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulescan.functions.columns import ids_csv
from rulescan.operators.match import hit_lists, join_rules
from rulescan.plans.common import DEFAULT_RULE_SET, standard_rules
from rulescan.session import is_file, new_folder, path_exists
from rulescan.sinks.keyed_table import KeyedTable


class StreamRun:
    """Folders of one streaming job: output, checkpoint and rejected rules."""

    def __init__(self, folder: str):
        self.folder = folder
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"
        self.rejected = f"{folder}/rejected_rules"


def _line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Delivered lines as a stream from a folder of Parquet files (or one file)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        # The file source watches folders: watch the file's folder, this file only.
        folder, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source).select("line_id", "dataset", "line")


def _first_deliveries(lines: DataFrame) -> DataFrame:
    """The stream without lines delivered again, which are exact copies."""
    return lines.dropDuplicates(["line_id"])


def _prepare(spark: SparkSession, folder: str, rule_set: str, run_folder: str | None, name: str):
    rules, rejected = standard_rules(spark, folder, rule_set)
    run = StreamRun(run_folder or new_folder(spark, name))
    if not path_exists(spark, run.rejected):
        rejected.write.parquet(run.rejected)
    return rules, run


def _run(query_builder, run: StreamRun, once: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _hit_lists_output(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, ["line_id"], "line_id long, dataset string, ids string")


def _rule_counts_output(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, ["dataset", "rule_id"], "dataset string, rule_id int, n_lines long")


def stream_match_job(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                     source: str | None = None, run_folder: str | None = None,
                     once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Append every matching (dataset, line_id, rule_id) of the streamed lines
    to a Parquet table; returns the table once the available input is in."""
    source = source or f"{folder.rstrip('/')}/text_lines.parquet"
    rules, run = _prepare(spark, folder, rule_set, run_folder, "stream_match")
    lines = _first_deliveries(_line_stream(spark, source, max_files_per_trigger))
    pairs = join_rules(lines, rules, spread_input=False).select("dataset", "line_id", "rule_id")
    query = _run(pairs.writeStream.format("parquet").option("path", run.output).outputMode("append"), run, once)
    return spark.read.parquet(run.output) if once else query


def stream_rule_counts(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                       source: str | None = None, run_folder: str | None = None,
                       once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Running count of distinct matching lines per (dataset, rule) over the
    streamed lines; returns the current table."""
    source = source or f"{folder.rstrip('/')}/text_lines.parquet"
    rules, run = _prepare(spark, folder, rule_set, run_folder, "stream_rule_counts")
    lines = _first_deliveries(_line_stream(spark, source, max_files_per_trigger))
    counts = join_rules(lines, rules, spread_input=False).groupBy("dataset", "rule_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    sink = counts.writeStream.outputMode("update").foreachBatch(_rule_counts_output(spark, run.output).upsert)
    query = _run(sink, run, once)
    return rule_counts_table(spark, run.output) if once else query


def rule_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """Current (dataset, rule_id, n_lines) of a ``stream_rule_counts`` output."""
    return _rule_counts_output(spark, output).read()


def stream_hit_lists(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                     source: str | None = None, run_folder: str | None = None,
                     once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Per-line hit lists kept current while lines stream in, one row for each
    line_id; returns the current table. Copies of a line within one micro-batch are taken as
    identical; across micro-batches the newest delivery counts."""
    source = source or f"{folder.rstrip('/')}/text_lines.parquet"
    rules, run = _prepare(spark, folder, rule_set, run_folder, "stream_hit_lists")
    lines = _line_stream(spark, source, max_files_per_trigger)

    table = _hit_lists_output(spark, run.output)

    def merge(batch: DataFrame, batch_id: int) -> None:
        hits = hit_lists(batch, rules, key="line_id", extra=["dataset"])
        table.upsert(hits.select("line_id", "dataset", ids_csv(F.col("ids")).alias("ids")), batch_id)

    sink = lines.writeStream.outputMode("append").foreachBatch(merge)
    query = _run(sink, run, once)
    return hit_lists_table(spark, run.output) if once else query


def hit_lists_table(spark: SparkSession, output: str) -> DataFrame:
    """Current (line_id, dataset, ids) of a ``stream_hit_lists`` output."""
    return _hit_lists_output(spark, output).read()
