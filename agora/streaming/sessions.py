"""Posting sessions, kept current while post lines arrive as files in any order.

A session found in one batch may later be joined to others by a post that comes months
late.  So every batch writes only the sessions of its own posts, and reading joins those
that lie close enough; nothing has to wait for late posts, and none is dropped.  Each batch
writes folders named after its number.  A batch that runs again after a crash replaces
them, so every post counts once.

Now and then a batch also writes the joined sessions of all batches so far, and reading
starts from the newest of these tables, so that its work doesn't grow with the number of
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.social import merge_sessions, posting_sessions
from agora.sources.posts import with_post_fields
from agora.streaming.posts import _run, post_lines_stream

SESSIONS = "handle string, session_start timestamp_ntz, session_end timestamp_ntz, posts bigint"


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The finished table at ``path``, with the number of each ``batch``; None if there is none yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(f"{SESSIONS}, batch bigint").parquet(path)


def current_sessions(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """``(handle, session_start, session_end, posts)`` over all batches, or those with a number under ``before``."""
    parts, first = [], -1
    merged = _written(spark, f"{out_dir}/merged")
    if merged is not None:
        if before is not None:
            merged = merged.where(F.col("batch") < before)
        first = merged.agg(F.max("batch")).first()[0]
        first = -1 if first is None else first
        parts.append(merged.where(F.col("batch") == first))
    sessions = _written(spark, f"{out_dir}/sessions")
    if sessions is not None:
        later = F.col("batch") > first
        parts.append(sessions.where(later if before is None else later & (F.col("batch") < before)))
    if not parts:
        return spark.createDataFrame([], SESSIONS)
    whole = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return merge_sessions(whole.drop("batch"))


def session_updates(lines: DataFrame, out_dir: str, checkpoint_dir: str, merge_every: int = 100,
                    available_now: bool = True):
    """Start the query that writes ``<out>/sessions`` and ``<out>/quarantine``, a folder for each batch.

    Every ``merge_every`` batches it also writes ``<out>/merged``.  With ``available_now`` it
    stops when all files present are read; otherwise it keeps running.
    """
    spark = lines.sparkSession

    def update(batch: DataFrame, number: int) -> None:
        parsed = with_post_fields(batch).persist()
        try:
            parsed.where(~F.col("valid")).select("file", "line").write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch={number}")
            posting_sessions(parsed.where("valid")).write.mode("overwrite").parquet(f"{out_dir}/sessions/batch={number}")
        finally:
            parsed.unpersist()
        if (number + 1) % merge_every == 0:
            current_sessions(spark, out_dir, number + 1).write.mode("overwrite").parquet(f"{out_dir}/merged/batch={number}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (lines.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint_dir}/sessions")
            .trigger(**trigger).start())


def run_sessions(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str, base_path: str | None = None,
                 max_files_per_trigger: int | None = None, merge_every: int = 100) -> DataFrame:
    """Read every available file, stop, and return the current sessions."""
    lines = post_lines_stream(spark, path, base_path, max_files_per_trigger)
    _run([session_updates(lines, out_dir, checkpoint_dir, merge_every)])
    return current_sessions(spark, out_dir)
