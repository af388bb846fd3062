"""Intermediate tables that survive lost executors.

``stored`` writes a DataFrame as Parquet under the cluster's shared folder and
reads it back: later steps start from the files instead of recomputing it, and
read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rulescan.session import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared folder, and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
