"""Intermediate tables, written once to the cluster's shared folder and read back."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from cartpulse.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A path of its own for one run's files, below the folder all executors share."""
    return f"{shared_dir(spark)}/cartpulse-llm/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again.

    This cuts the lineage at a copy that outlives lost executors, computes the
    rows once for all that read them, and tells the planner their true size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
