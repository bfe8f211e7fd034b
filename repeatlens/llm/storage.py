"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from repeatlens.sources.sinks import shared_state_dir


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared state folder and read it back.

    Later steps start from the stored rows, so neither a second use nor a lost
    executor runs the chain above again.  Each call takes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{shared_state_dir(spark)}/{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)
