"""Stored extracts whose columns and types changed over time, read as one typed table."""

from __future__ import annotations

import json
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.snapshots import exists
from tillroll.sources.tables import conformed

# Functions here run inside Python tasks; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Which types a column can grow into between files: each reads as every later one of its row.
WIDENING = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
)
_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


def wider(column: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both; an error names the column if there is none."""
    if a == b:
        return a
    names = (a.simpleString(), b.simpleString())
    for row in WIDENING:
        if set(names) <= set(row):
            return max((a, b), key=lambda t: row.index(t.simpleString()))
    raise ValueError(f"column {column} holds {names[0]} in some files and {names[1]} in others")


def merged_schema(schemas: list[T.StructType]) -> T.StructType:
    """All columns of several schemas, by name, each with the widest of its types."""
    def merge(a: T.StructType, b: T.StructType) -> T.StructType:
        types = {f.name: f.dataType for f in a}
        for f in b:
            types[f.name] = wider(f.name, types[f.name], f.dataType) if f.name in types else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])

    return reduce(merge, schemas, T.StructType())


def _read_footers(batches):
    """The schema in each file's footer, as JSON; only the end of the file is read."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_schema

    for batch in batches:
        found = []
        for path in batch["path"]:
            local = path.startswith("file:")
            fs, name = (pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")) if local else pafs.FileSystem.from_uri(path)
            with fs.open_input_file(name) as file:
                schema = pq.read_schema(file)
            written = (schema.metadata or {}).get(_SPARK_SCHEMA)
            found.append(written.decode() if written else from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
        yield pd.DataFrame({"schema": found})


def file_schemas(spark: SparkSession, root: str) -> list[T.StructType]:
    """The different schemas of all Parquet files under ``root``, in a fixed order.

    Executors read the footers. The driver gets one text for each schema, not for each file.
    """
    if not exists(spark, root):
        return []
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    found = files.select("path").mapInPandas(_read_footers, "schema string").distinct().orderBy("schema").collect()
    return [T.StructType.fromJson(json.loads(r.schema)) for r in found]


def _as_written(column: str) -> Column:
    """Read 32-bit numbers by their decimal digits, so that 1.1 stays 1.1 among 64-bit ones."""
    c = F.col(column)
    short = c.cast("float")
    return F.when(short.cast("double") == c, short.cast("string").cast("double")).otherwise(c)


def scan_extracts(spark: SparkSession, root: str, schema: T.StructType, folders: tuple[str, ...] = ()) -> DataFrame:
    """Read all extracts under ``root`` as one table with the columns and types of ``schema``.

    Columns are matched by name. One that a file lacks is NULL there, one that it holds in a narrower
    type is widened, and columns that only newer files have follow after those of ``schema``.
    ``folders`` names columns whose values are in the folders' names (``name=value``), outermost first.
    Files are read in one scan, which skips folders and columns that a query doesn't ask for. Without
    any file the table is empty.
    """
    schemas = file_schemas(spark, root)
    if not schemas:
        return spark.createDataFrame([], schema)
    stored = merged_schema(schemas)
    placed = T.StructType([*stored.fields, *[T.StructField(name, T.StringType()) for name in folders]])
    rows = spark.read.schema(placed).parquet(root)
    short = {f.name for each in schemas for f in each if f.dataType == T.FloatType()}
    rows = rows.withColumns({f.name: _as_written(f.name) for f in stored if f.name in short and f.dataType == T.DoubleType()})
    newer = [f for f in stored if f.name not in schema.names]
    return conformed(rows, T.StructType([*schema.fields, *newer]))
