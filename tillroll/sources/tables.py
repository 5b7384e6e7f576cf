"""Declared schemas of the raw back-office tables and their readers.

Each reader names its columns, so Catalyst prunes the Parquet scan to what a
query uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import utrim
from tillroll.session import table_path

_S, _D, _TS = T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POS_LINES = _schema(
    ("source_database", _S), ("store_name", _S), ("sales_no", _S), ("item_no", _S), ("item_name", _S),
    ("disc_name", _S), ("take_away_item", _S), ("qty", _D), ("sub_total", _D), ("item_sub_total", _D),
    ("disc_amt", _D), ("pro_disc_amt", _D), ("svc_amt", _D), ("tax_amt", _D), ("c_date", _TS),
    ("order_datetime", _TS),
)
POS_PAYMENTS = _schema(
    ("source_database", _S), ("store_name", _S), ("sales_no", _S), ("payment_name", _S), ("tender_amt", _D),
    ("c_date", _TS),
)
POS_CANCELS = _schema(
    ("source_database", _S), ("store_name", _S), ("sales_no", _S), ("item_name", _S), ("qty", _D), ("c_date", _TS),
)
ITEM_MASTER = _schema(("item_name", _S), ("category_code", _S), ("m_date", _TS))

CELL = T.StructType([T.StructField("text", _S), T.StructField("num", _D), T.StructField("ts", _TS)])
JOURNAL_ROWS = _schema(("file", _S), ("row_no", T.IntegerType()), ("cells", T.ArrayType(CELL)))
WORKBOOK_CELLS = _schema(
    ("file", _S), ("sheet", _S), ("visible", T.BooleanType()), ("row_no", T.IntegerType()),
    ("col_no", T.IntegerType()), ("text", _S), ("num", _D), ("ts", _TS), ("fill", _S),
)
ATTACHMENT = T.StructType([T.StructField("name", _S), T.StructField("content", T.BinaryType())])
MAIL_MESSAGES = _schema(
    ("message_id", T.LongType()), ("sender_email", _S), ("sender_name", _S), ("subject", _S), ("body", _S),
    ("received", _TS), ("attachments", T.ArrayType(ATTACHMENT)),
)

# Schemas of the tables a point-of-sale sync extracts and stores, with their date column.
SYNC_TABLES: dict[str, tuple[T.StructType, str]] = {
    "pos_lines": (POS_LINES, "c_date"),
    "pos_payments": (POS_PAYMENTS, "c_date"),
    "pos_cancels": (POS_CANCELS, "c_date"),
    "item_master": (ITEM_MASTER, "m_date"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def conformed(df: DataFrame, schema: T.StructType, source: str | None = None) -> DataFrame:
    """The columns of ``schema`` by name and type, NULL where missing, tagged with ``source`` if given."""
    have = set(df.columns)
    out = df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    return out if source is None else out.withColumn("source_database", F.lit(source))


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_config_csv(spark: SparkSession, path: str, columns: list[str], upper: tuple[str, ...] = (),
                    lower: tuple[str, ...] = ()) -> DataFrame:
    """Read a configuration CSV (UTF-8, optional byte-order mark) with a header row.

    Header names and values are trimmed; listed columns are upper- or lower-cased; columns
    missing from the file are NULL.
    """
    raw = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    names = {c.replace("\ufeff", "").strip().lower(): c for c in raw.columns}
    out = []
    for c in columns:
        src = names.get(c.lower())
        v = utrim(F.col(f"`{src}`")) if src else F.lit(None).cast("string")
        if c in upper:
            v = F.upper(v)
        if c in lower:
            v = F.lower(v)
        out.append(v.alias(c))
    return raw.select(*out)
