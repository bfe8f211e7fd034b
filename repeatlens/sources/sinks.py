"""Writing result tables and locating the shared state folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repeatlens.functions.dates import interval_seconds


# Quotes are doubled, blanks kept and times given to the microsecond, as CSV readers
# outside Spark expect.  A missing value is an empty field, an empty text is "".
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a result table to the new folder ``path``."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


VERSIONS = "number bigint, path string, batch bigint"


def latest_version(spark: SparkSession, home: str) -> Row | None:
    """Number, folder and batch of the latest complete version in ``home``; None if there is none yet."""
    try:
        return spark.read.schema(VERSIONS).parquet(f"{home}/versions").orderBy(F.desc("number"), "path").first()
    except AnalysisException:  # no such folder
        return None


def record_version(spark: SparkSession, home: str, path: str, batch: int | None = None) -> None:
    """Name ``path`` as the version after the latest one.  Readers of an earlier version aren't disturbed: its files stay."""
    latest = latest_version(spark, home)
    row = (latest["number"] + 1 if latest else 0, path, batch)
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{home}/versions")


def publish(df: DataFrame, home: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new version of the table in ``home``; ``published`` then names it instead of the one before."""
    path = write_table(df, f"{home}/{fmt}-{uuid.uuid4().hex}", fmt)
    record_version(df.sparkSession, home, path)
    return path


def published(spark: SparkSession, home: str) -> str:
    """Folder of the latest version of the table in ``home``."""
    return latest_version(spark, home)["path"]


def export_customer_base(base: DataFrame, home: str, fmt: str = "parquet", name: str = "customer_base") -> DataFrame:
    """Publish the one-row-per-customer table for the dashboard tool and read it back.

    The dashboard tool reads the view ``name`` of the session's catalog, which always shows the latest export.  Dashboard tools don't read intervals, so
    the gap to the second order is also given in seconds.
    """
    spark = base.sparkSession
    seconds = interval_seconds(F.col("second_order_date"), F.col("first_order_date"))
    out = base.withColumn("seconds_to_second_order", seconds)
    path = publish(out, home, fmt)
    # With a fixed separator, other line breaks in texts stay as they are.  An empty
    # field reads as ``nullValue``, which must differ from an empty text.
    options = {**CSV_FORMAT, "multiLine": True, "lineSep": "\n", "nullValue": "\0missing", "emptyValue": ""} if fmt == "csv" else {}
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()}
    version = f"{name}_{uuid.uuid4().hex}"
    spark.catalog.createTable(version, path=path, source=fmt, schema=out.schema, **options)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{version}`")
    return spark.table(f"`{name}`")


def shared_state_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables and job state that every executor and a restarted driver can see.

    It is the cluster's ``spark.checkpoint.dir``, to be set when the session is built.  Only a session on one machine may do
    without: it gets a fresh folder of its own, so nothing is found again after a restart.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="repeatlens-state-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps that use the result several times then read the stored rows
    instead of running the whole chain again, and a lost executor does not
    undo the work.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_state_dir(spark), "rdd"))
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new shared folder and read it from there: ``checkpointed`` for tables too large to keep as plain rows."""
    path = f"{shared_state_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
