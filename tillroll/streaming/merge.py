"""Structured Streaming intake: point-of-sale lines and order mail.

Both streams use ``foreachBatch`` with an idempotent merge into a table, and a
checkpoint in the shared folder. If a batch is replayed after a failure or a
restart, the merge finds its rows already present, so nothing is lost or
repeated. No watermark is used: a late row is merged into its own day however
late it arrives, because the merge reads back only the days a batch touches.

Rows of any day can be in any file, so a merge may rewrite the whole store. All files that
wait are therefore one batch, unless a limit is given: a backlog is merged once, not once for each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import AMENDMENT_PATTERN
from tillroll.operators import masters as ms
from tillroll.operators import messages as mg
from tillroll.sources import sync
from tillroll.sources.snapshots import exists, list_dirs
from tillroll.sources.tables import MAIL_MESSAGES, POS_LINES


def _file_stream(spark: SparkSession, schema, source_dir: str, file_glob: str, max_files: int | None) -> DataFrame:
    """Stream the files of a folder; a table that is itself a folder of part files is streamed from there."""
    if file_glob in list_dirs(spark, source_dir):
        source_dir, file_glob = f"{source_dir}/{file_glob}", "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def merge_lines_stream(spark: SparkSession, source_dir: str, store_path: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge point-of-sale lines arriving as Parquet files into the day-partitioned store.

    Runs until the files present are processed (``availableNow``) and returns the store.
    """
    stream = _file_stream(spark, POS_LINES, source_dir, file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        sync.upsert_day_partitions(batch, store_path, POS_LINES, "c_date")

    q = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return sync.read_store(spark, store_path, POS_LINES)


INTAKE_KEY = ["message_id", "attachment_index"]
INTAKE_COLUMNS = [*INTAKE_KEY, "attachment_name", "sender_email", "subject", "received", "outlet_code", "is_amendment"]


def intake_rows(messages: DataFrame, outlets_clean: DataFrame) -> DataFrame:
    """Spreadsheet attachments of messages with their outlet and amendment flag."""
    att = mg.spreadsheet_attachments(mg.attribute(messages, outlets_clean))
    amend = F.coalesce(F.col("attachment_name").rlike(AMENDMENT_PATTERN), F.lit(False)) | F.coalesce(
        F.col("subject").rlike(AMENDMENT_PATTERN), F.lit(False)
    )
    return att.withColumn("is_amendment", amend).select(*INTAKE_COLUMNS)


def append_new(rows: DataFrame, table_path: str, key: list[str], date_col: str) -> None:
    """Append rows whose key is not yet in the table (idempotent append).

    The table is split by day of ``date_col``. Rows of one key share a day, so only the days of this batch are
    looked through, however long the table gets.
    """
    spark = rows.sparkSession
    new = rows.dropDuplicates(key).withColumn("day", F.to_date(date_col))
    if exists(spark, table_path):
        days = [r[0] for r in new.select("day").distinct().collect()]  # calendar days, so few
        known = F.col("day").isin([d for d in days if d]) | F.lit(None in days) & F.col("day").isNull()
        new = new.join(spark.read.parquet(table_path).where(known).select(*key), key, "left_anti")
    new.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(table_path)  # few files a day


def mail_intake_stream(spark: SparkSession, messages_dir: str, outlets: DataFrame, table_path: str,
                       checkpoint: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Record every spreadsheet attachment of arriving mail once, with its outlet."""
    outlets_clean = ms.outlet_master_clean(outlets)
    stream = _file_stream(spark, MAIL_MESSAGES, messages_dir, file_glob, max_files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        append_new(intake_rows(batch, outlets_clean), table_path, INTAKE_KEY, "received")

    q = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(table_path).select(*INTAKE_COLUMNS)
