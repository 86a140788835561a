"""Following a growing run log with Structured Streaming.

The newest success counts per file name are a streaming aggregation
(``max`` of a struct keyed by ``line_no``) whose state lives in the query's
checkpoint; each micro-batch's updated keys are written to
``<table>/batch_id=<n>`` (overwritten on replay), and readers take the newest
row per key. A restart resumes after the last line read.

Every micro-batch writes each part of the state, however few lines have arrived, so
there are no more parts than tasks that run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortqc.operators.runlog import LOG_COLUMNS, parsed_run_log


def start_latest_per_file(log_lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the newest parsed success line per file name of a streaming ``line_no, line`` source."""
    parsed = parsed_run_log(log_lines)
    rest = [c for c in LOG_COLUMNS if c != "GZ_File"]
    newest = parsed.groupBy("GZ_File").agg(F.max(F.struct(*rest)).alias("r"))
    flat = newest.select("GZ_File", *[F.col("r." + c).alias(c) for c in rest])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = flat.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    # A query copies the session's settings as it starts and keeps its number of parts in the checkpoint.
    spark, parts = log_lines.sparkSession, "spark.sql.shuffle.partitions"
    configured = spark.conf.get(parts)
    spark.conf.set(parts, min(int(configured), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(parts, configured)


def current_latest_per_file(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.read.parquet(table)
    rest = [c for c in LOG_COLUMNS if c != "GZ_File"]
    newest = rows.groupBy("GZ_File").agg(F.max(F.struct(*rest)).alias("r"))
    return newest.select(
        F.col("r.line_no").alias("line_no"), "GZ_File", *[F.col("r." + c).alias(c) for c in rest if c != "line_no"]
    )
