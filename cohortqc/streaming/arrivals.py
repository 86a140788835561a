"""Structured Streaming over arriving variant files.

Arrivals are rows of the file listing (``variant_files`` schema) that land in
a folder over time; the stream reads them with ``readStream`` and a checkpoint.
Each micro-batch is processed with ``foreachBatch``:

* the batch's '.gz' files in cohort folders are counted from their lines (a
  semi-join of the lines to the batch's files, so only arriving files are
  parsed);
* the batch's rows are written to ``<table>/batch_id=<n>`` with overwrite, so a
  batch replayed after a restart replaces its own output instead of adding to
  it (exactly once per batch, from the checkpointed offsets);
* readers take the newest row per key across batches (merge on read), so a
  late file updates its key or day without rewriting unaffected rows.

No watermark drops late rows: a file that arrives weeks after its day still
lands in that day's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortqc.operators.cohorts import discover_cohorts
from cohortqc.operators.variants import FUNNEL, file_counts


def arrivals_stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Listing rows landing under ``landing`` as a stream (Parquet files, read in arrival order)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _cohort_gz(listing: DataFrame, cohort_dirs: DataFrame) -> DataFrame:
    cohorts = discover_cohorts(cohort_dirs).select(F.col("Cohort").alias("cohort_dir"))
    return listing.filter(F.col("file_name").endswith(".gz")).join(cohorts, "cohort_dir", "left_semi").select(
        F.col("cohort_dir").alias("Cohort"), F.col("file_path").alias("GZ_File"), "arrived_at"
    )


def start_file_counts(arrivals: DataFrame, lines: DataFrame, cohort_dirs: DataFrame,
                      table: str, checkpoint: str) -> StreamingQuery:
    """Keep each arriving file's progressive counts in ``table``, one batch folder per micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        files = _cohort_gz(batch, cohort_dirs)
        counts = file_counts(lines, files, FUNNEL)
        counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return (
        arrivals.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by :func:`start_file_counts`: the newest row per file across batches."""
    rows = spark.read.parquet(table)
    keep = [c for c in rows.columns if c not in ("GZ_File", "batch_id")]
    newest = rows.groupBy("GZ_File").agg(F.max(F.struct("batch_id", *keep)).alias("r"))
    return newest.select(
        F.col("r.Cohort").alias("Cohort"), "GZ_File", F.col("r.arrived_at").alias("arrived_at"),
        *[F.col("r." + c).alias(c) for c in FUNNEL],
    )


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_daily_arrivals(arrivals: DataFrame, lines: DataFrame, cohort_dirs: DataFrame,
                         table: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch, per cohort and UTC arrival day: files landed, their records and passing sites."""
    def process(batch: DataFrame, batch_id: int) -> None:
        files = _cohort_gz(batch, cohort_dirs)
        counts = file_counts(lines, files, ("N_Records", "Het_Count"))
        per_day = counts.groupBy("Cohort", utc_day(F.col("arrived_at")).alias("day")).agg(
            F.count("*").alias("n_files"),
            F.sum("N_Records").alias("N_Records"),
            F.sum("Het_Count").alias("Het_Count"),
        )
        per_day.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return (
        arrivals.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_daily_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """Totals per cohort and day across all batches (a late file adds to its own day)."""
    rows = spark.read.parquet(table)
    return rows.groupBy("Cohort", "day").agg(
        F.sum("n_files").cast("bigint").alias("n_files"),
        F.sum("N_Records").cast("bigint").alias("N_Records"),
        F.sum("Het_Count").cast("bigint").alias("Het_Count"),
    )
