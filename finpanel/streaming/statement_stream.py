"""Continuous panel maintenance from statement lines read as a stream.

Each micro-batch is reduced to its latest cell versions and upserted into a
versioned cell table: per (company_id, year, metric) the stored row with the
greatest (uploaded_at, upload_id, value) is kept, so a late line never
overrides a newer upload, and re-applying a batch changes nothing.  The panel
buckets the batch touched are then rebuilt from the cell table.

Progress is tracked by Structured Streaming's checkpoint.  A batch that was
running when the query stopped is replayed on restart; because the upsert is
a per-cell maximum, the replay is idempotent, so no line is lost or applied
twice in effect.

Both tables are partitioned by a hash bucket of ``company_id``.  Without a
transactional table format, an upsert rewrites the buckets its batch touches;
with Delta or Iceberg the same merge would be a ``MERGE INTO``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finpanel.sources.statements import (
    LINE_SCHEMA, PANEL_METRICS, latest_cells, pivot_cells, statement_cells,
)
from finpanel.sources.store import (
    BUCKET, DEFAULT_BUCKETS, bucket_count, bucket_of, deal_anew, finish_interrupted_write, overwrite_buckets,
    upsert_latest,
)

CELL_KEY = ["company_id", "year", "metric"]


def cells_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/cells"


def panel_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/panel"


def progress_path(state_root: str) -> str:
    return f"{state_root.rstrip('/')}/progress"


def apply_lines(spark: SparkSession, lines: DataFrame, state_root: str,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert one batch of lines into the cell table and rebuild the touched panel buckets."""
    cells = latest_cells(statement_cells(lines))
    version = F.struct("uploaded_at", "upload_id", "value")
    touched = upsert_latest(spark, cells_path(state_root), cells, CELL_KEY, version, buckets)
    if not touched:
        return
    stored = spark.read.parquet(cells_path(state_root)).where(F.col(BUCKET).isin(touched))
    panel = pivot_cells(stored.drop(BUCKET), PANEL_METRICS)
    # The panel has as many buckets as the cells, so that both hold the same companies.
    count = bucket_count(spark, cells_path(state_root))
    finish_interrupted_write(spark, panel_path(state_root))
    deal_anew(spark, panel_path(state_root), count)
    overwrite_buckets(spark, panel.withColumn(BUCKET, bucket_of("company_id", count)), panel_path(state_root))


def start_statement_stream(spark: SparkSession, source: str, state_root: str,
                           max_files_per_trigger: int | None = None,
                           buckets: int = DEFAULT_BUCKETS,
                           available_now: bool = True) -> StreamingQuery:
    """Start the maintenance query over a folder (or file pattern) of line files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_lines(batch.sparkSession, batch, state_root, buckets)

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", progress_path(state_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_maintained_panel(spark: SparkSession, state_root: str) -> DataFrame:
    """The maintained panel, in the statement panel's column order."""
    return spark.read.parquet(panel_path(state_root)).select(
        "company_id", "year", *PANEL_METRICS)
