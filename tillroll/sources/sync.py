"""Incremental point-of-sale sync into day-partitioned Parquet stores.

The store keeps each distinct raw row once, partitioned by ``partition_day``
('YYYY-MM-DD' of the date column, 'unknown' without one). A batch is merged
only into the days it touches: those days are read back (partition pruning),
unioned with the batch, de-duplicated and written with dynamic partition
overwrite, so other days are untouched. The merge is idempotent, so rerunning
a sync, replaying a stream batch or restarting after a lost executor gives
the same store.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import sinks
from tillroll.sources.snapshots import exists
from tillroll.sources.tables import conformed, union_sources

PARTITION = "partition_day"
UNKNOWN_DAY = "unknown"
LATE_ALLOWANCE = dt.timedelta(days=1)

# Functions here run inside Python tasks; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_partition_day(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(PARTITION, F.coalesce(F.date_format(date_col, "yyyy-MM-dd"), F.lit(UNKNOWN_DAY)))


def store_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(PARTITION, T.StringType(), True)])


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A day-partitioned store read with its declared schema (partition_day stays text)."""
    return spark.read.schema(store_schema(schema)).parquet(path)


def high_water_mark(df: DataFrame, date_col: str, by_source: bool = True) -> DataFrame:
    """Latest non-NULL date per source (or overall) and the bound the next extract re-reads from."""
    keys = ["source_database"] if by_source else []
    g = df.groupBy(*keys) if keys else df.groupBy()
    out = g.agg(F.max(date_col).alias("high_water"))
    if not by_source:
        out = out.withColumn("source_database", F.lit(None).cast("string"))
    return out.select(
        "source_database", "high_water",
        (F.col("high_water") - F.expr("INTERVAL 1 DAY")).alias("reread_from"),
    )


def extract_range(source: DataFrame, date_col: str, since=None, until=None) -> DataFrame:
    """Rows between optional inclusive bounds; the filter is pushed into the source scan.

    A date as upper bound includes that whole day.
    """
    out = source
    if since is not None:
        out = out.where(F.col(date_col) >= F.lit(since))
    if until is not None:
        whole_day = isinstance(until, dt.date) and not isinstance(until, dt.datetime)
        out = out.where(F.col(date_col) < F.lit(until + dt.timedelta(days=1)) if whole_day else F.col(date_col) <= F.lit(until))
    return out


def read_jdbc_range(spark: SparkSession, url: str, table: str, date_col: str, since=None, until=None,
                    num_partitions: int = 4, fetch_size: int = 50_000, **options) -> DataFrame:
    """Extract a SQL table between optional bounds, read in parallel slices of the date column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in options.items():
        reader = reader.option(k, v)
    if since is not None and until is not None:
        reader = (reader.option("partitionColumn", date_col).option("lowerBound", str(since))
                  .option("upperBound", str(until)).option("numPartitions", num_partitions))
    return extract_range(reader.load(), date_col, since, until)


def incremental_extract(spark: SparkSession, source: DataFrame, store_path: str, schema: T.StructType,
                        date_col: str) -> DataFrame:
    """The part of ``source`` the next sync must read.

    Each source system is read from its own latest stored date minus one day (late rows), so
    one that lags behind the others loses nothing; systems new to the store are read in full.
    Undated rows are always read again, as nothing tells whether they are new.
    """
    if not exists(spark, store_path):
        return source
    by_source = "source_database" in schema.names
    # One row per source system reaches the driver.
    marks = [r for r in high_water_mark(read_store(spark, store_path, schema), date_col, by_source).collect() if r.high_water]
    if not marks:
        return source
    date, system = F.col(date_col), F.col("source_database") if by_source else F.lit(None)
    wanted = date.isNull()
    for r in marks:
        wanted = wanted | (system.eqNullSafe(F.lit(r.source_database)) & (date >= F.lit(r.reread_from)))
    if by_source:
        known = [r.source_database for r in marks if r.source_database is not None]
        unseen = ~F.coalesce(system.isin(known), F.lit(False))
        wanted = wanted | (unseen & system.isNotNull() if len(known) < len(marks) else unseen)
    return source.where(wanted)


def upsert_day_partitions(batch: DataFrame, store_path: str, schema: T.StructType, date_col: str) -> None:
    """Merge a batch into its days of the store, keeping each distinct raw row once."""
    spark = batch.sparkSession
    b = with_partition_day(batch.select(*[F.col(f.name).cast(f.dataType) for f in schema]), date_col)
    if exists(spark, store_path):
        days = [r[0] for r in b.select(PARTITION).distinct().collect()]  # a list of dates, so only their folders are read
        merged = read_store(spark, store_path, schema).where(F.col(PARTITION).isin(days)).unionByName(b)
    else:
        merged = b
    _write_days(merged, store_path)


def _write_days(rows: DataFrame, store_path: str) -> None:
    """Replace the days of ``rows`` with their distinct rows, in few files a day; large days are split."""
    (rows.dropDuplicates().hint("rebalance", F.col(PARTITION)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(store_path))


def backfill_range(extracts: dict[str, DataFrame], store_path: str, schema: T.StructType, date_col: str,
                   since: dt.date, until: dt.date) -> DataFrame:
    """Merge a date range of every source system's extract into the store; returns the store.

    Columns are matched by name; those that an extract lacks are NULL. Both days count whole, and
    undated rows lie in no range. Days outside the range stay as they are, and a rerun changes nothing.
    """
    parts = [conformed(extract_range(df, date_col, since, until), schema, source) for source, df in extracts.items()]
    upsert_day_partitions(union_sources(parts), store_path, schema, date_col)
    return read_store(parts[0].sparkSession, store_path, schema)


def sync_table(spark: SparkSession, source: DataFrame, store_path: str, schema: T.StructType, date_col: str) -> DataFrame:
    """One incremental sync step: extract from the high-water mark minus a day, merge, read back."""
    upsert_day_partitions(incremental_extract(spark, source, store_path, schema, date_col), store_path, schema, date_col)
    return read_store(spark, store_path, schema)


def in_months(date_col: str, months: list[str]) -> Column:
    """Is the date in one of the months ('YYYY-MM')? Written as date bounds, which reach the scan."""
    found = F.lit(False)
    for month in months:
        first = dt.date.fromisoformat(f"{month}-01")
        after = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        found = found | ((F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after)))
    return found


def month_plan(lines: DataFrame, date_from: dt.date, date_to: dt.date, existing_months: list[str],
               date_col: str = "c_date") -> DataFrame:
    """Monthly extracts to rebuild: months the synced range touches, and months with data
    that have no extract yet; with the number of distinct raw rows per month."""
    spark = lines.sparkSession
    lo, hi = sorted([date_from, date_to])
    touched, m = [], dt.date(lo.year, lo.month, 1)
    while m <= hi:
        touched.append(m.strftime("%Y-%m"))
        m = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    month = F.date_format(date_col, "yyyy-MM")
    built = [x for x in existing_months if x not in touched]
    counts = (
        lines.where(F.col(date_col).isNotNull() & ~in_months(date_col, built)).distinct()
        .groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("line_rows"))
    )
    t = spark.createDataFrame([(x,) for x in touched], "month string").withColumn("reason", F.lit("touched"))
    done = touched + list(existing_months)
    missing = counts.where(~F.col("month").isin(done)).select("month", F.lit("missing").alias("reason"))
    plan = t.unionByName(missing)
    return plan.join(counts, "month", "left").select(
        "month", "reason", F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows")
    )


def refresh_months(lines: DataFrame, plan: DataFrame, extract_path: str, date_col: str = "c_date") -> None:
    """Rewrite the monthly extracts listed in ``plan`` only; other months stay untouched."""
    months = [r.month for r in plan.select("month").distinct().collect()]  # one text a month
    listed = lines.where(in_months(date_col, months)).withColumn("month", F.date_format(date_col, "yyyy-MM")).distinct()
    (listed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(extract_path))


def month_fingerprints(spark: SparkSession, store_path: str) -> DataFrame:
    """A fingerprint of each month of a day-partitioned store, from the names, sizes and times of its files.

    Nothing is read but the list of files. Undated rows belong to no month.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(store_path)
    month = F.substring(F.col(PARTITION).cast("string"), 1, 7)
    return files.where(F.col(PARTITION).cast("string") != UNKNOWN_DAY).groupBy(month.alias("month")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "path", "length", "modificationTime"))), ","), 256).alias("fingerprint"))


def refresh_changed_months(spark: SparkSession, store_path: str, schema: T.StructType, extract_path: str) -> list[str]:
    """Bring the monthly extracts under ``extract_path`` in line with the store; returns the months rewritten.

    A written table holds the fingerprint of each month at its last extract. Months whose files are as they
    were are neither read nor written. Read the extracts with ``sinks.read_parts(spark, extract_path, "extracts", "month")``.
    """
    now = month_fingerprints(spark, store_path)
    if exists(spark, f"{extract_path}/_runs"):
        now = now.join(sinks.read_parts(spark, extract_path, "fingerprints", "month"), ["month", "fingerprint"], "left_anti")
    changed = now.collect()  # two texts a month
    if changed:
        months = [r.month for r in changed]
        days = F.substring(PARTITION, 1, 7).isin(months)
        tables = {"extracts": read_store(spark, store_path, schema).where(days).withColumn("month", F.substring(PARTITION, 1, 7)).drop(PARTITION),
                  "fingerprints": spark.createDataFrame([tuple(r) for r in changed], "month string, fingerprint string")}
        sinks.replace_parts(tables, extract_path, "month", tables["fingerprints"])
    return sorted(r.month for r in changed)


FILE_CHECK_SCHEMA = "path string, partition_day string, length long, readable boolean, error string"


def _check_footers(batches):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        ok, err = [], []
        for p in pdf["path"]:
            try:
                fs, rel = pafs.FileSystem.from_uri(p)
                with fs.open_input_file(rel) as fh:
                    pq.read_metadata(fh)
                ok.append(True)
                err.append(None)
            except Exception as e:
                ok.append(False)
                err.append(f"{type(e).__name__}: {e}")
        yield pd.DataFrame({
            "path": pdf["path"], "partition_day": pdf["partition_day"].astype("string"),
            "length": pdf["length"], "readable": ok, "error": err,
        })


def check_store_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Every Parquet file of a day-partitioned store with whether its footer reads.

    Files are listed with the binaryFile source without their contents; each task then
    opens its files and reads only the footer, so the check runs in parallel.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(store_path)
        .select("path", F.col(PARTITION).cast("string").alias(PARTITION), "length")
    )
    return files.mapInPandas(_check_footers, FILE_CHECK_SCHEMA)


def repair_partitions(spark: SparkSession, store_path: str, source: DataFrame, schema: T.StructType,
                      date_col: str) -> DataFrame:
    """Re-extract from ``source`` the days that hold unreadable files.

    Rows in the readable files of such a day stay, also where the source no longer has them. Returns
    the file check with a ``repaired`` flag: true where the day had a bad file and has none now.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(spark)
    # Materialise the check before rewriting any day, so the report shows the files as found.
    check = check_store_files(spark, store_path).checkpoint(eager=True)
    broken = {r[0] for r in check.where(~F.col("readable")).select(PARTITION).distinct().collect()}
    if broken:
        fresh = with_partition_day(source.select(*[F.col(f.name).cast(f.dataType) for f in schema]), date_col)
        kept = spark.read.schema(store_schema(schema)).option("ignoreCorruptFiles", True).parquet(store_path)
        _write_days(kept.unionByName(fresh).where(F.col(PARTITION).isin(*broken)), store_path)
        left = check_store_files(spark, store_path).where(F.col(PARTITION).isin(*broken) & ~F.col("readable"))
        broken -= {r[0] for r in left.select(PARTITION).distinct().collect()}
    return check.withColumn("repaired", F.col(PARTITION).isin(*broken) if broken else F.lit(False))
