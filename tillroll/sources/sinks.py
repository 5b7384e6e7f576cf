"""Writing tables: materialised intermediates, report exports and versioned tables.

Materialising to the shared checkpoint folder cuts lineage: a lost executor then
re-reads the written files instead of recomputing the whole upstream plan.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the read-back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as its own Parquet table under ``out_dir``; returns name -> path."""
    paths = {}
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


RATIO_COLUMN = re.compile(r"(^|_)(ratio|share|pct|percent)(_|$)")


def percent_to_fraction(df: DataFrame) -> DataFrame:
    """Ratio, share and percent columns, known by their names, become fractions; '12.34%' and 12.34 both give 0.1234."""
    out = []
    for f in df.schema:
        c = F.col(f.name)
        if RATIO_COLUMN.search(f.name) and isinstance(f.dataType, (T.StringType, T.NumericType)):
            number = F.regexp_replace(c, r"[%,\s]", "").try_cast("double") if isinstance(f.dataType, T.StringType) else c.cast("double")
            c = (number / 100.0).alias(f.name)
        out.append(c)
    return df.select(*out)


def export_reports(reports: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each chosen report or checklist as a table, percents as fractions.

    Returns a manifest (report, path, format) of what was written.
    """
    spark = next(iter(reports.values())).sparkSession
    rows = []
    for name, df in reports.items():
        path = f"{out_dir}/{name}"
        conv = percent_to_fraction(df)
        writer = conv.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        rows.append((name, path, fmt))
    return spark.createDataFrame(rows, "report string, path string, format string")


def write_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write a new version of a table under ``root/version=<v>``; readers take the newest.

    A version becomes visible only after its job commits, so replacing a table is atomic
    for readers; earlier versions stay until a retention job removes them.
    """
    version = version or time.strftime("%Y%m%d%H%M%S") + f"{int(time.time() * 1000) % 1000:03d}"
    path = f"{root}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table (listing only, no data scan)."""
    from tillroll.sources.snapshots import exists, list_dirs

    versions = [d.split("=", 1)[1] for d in list_dirs(spark, root) if d.startswith("version=")]
    done = [v for v in versions if exists(spark, f"{root}/version={v}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/version={max(done)}")


def replace_parts(tables: dict[str, DataFrame], root: str, part: str, parts: DataFrame, within: dict[str, list[str]] | None = None,
                  order: dict[str, list[str]] | None = None) -> None:
    """Replace some parts (days, files) of several tables at once; all others stay as they are.

    ``parts`` names the parts in column ``part``; one for which a table has no rows is empty from now on. Rows
    are written beside the old ones, then a small table names the run that counts for each part: readers
    see all tables change together, and a run that stops halfway changes nothing for them.
    ``within`` splits a table's parts further, by the columns given for its name; ``order`` sorts the rows of its files.
    """
    run = F.lit(time.time_ns())
    for name, df in tables.items():
        folders = [part, "run", *(within or {}).get(name, [])]
        rows = df.hint("rebalance", F.col(part)).withColumn("run", run)
        if order and name in order:
            rows = rows.sortWithinPartitions(*folders, *order[name])
        rows.write.mode("append").partitionBy(*folders).parquet(f"{root}/{name}")
    parts.select(part).distinct().withColumn("run", run).coalesce(1).write.mode("append").parquet(f"{root}/_runs")


def read_parts(spark: SparkSession, root: str, name: str, part: str) -> DataFrame:
    """The current rows of a table written by replace_parts: of each part, those of its last finished run."""
    last = spark.read.parquet(f"{root}/_runs").groupBy(part).agg(F.max("run").alias("run"))
    return spark.read.parquet(f"{root}/{name}").join(F.broadcast(last), [part, "run"]).drop("run")
