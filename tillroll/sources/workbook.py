"""Spreadsheet files (.xlsx) to the long cell table, parsed on the executors.

Spark has no Excel source, so each task opens its files with the standard
library (an .xlsx file is a zip of XML parts) and emits one row per non-empty
cell with its cached value, fill colour and sheet visibility. Files are
distributed by the binaryFile source or by any DataFrame of (file, content);
a file that cannot be read yields one row with ``error`` set instead of
failing the job. Lock files ('~$...') are skipped.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_SCHEMA = ("file string, sheet string, visible boolean, row_no int, col_no int, text string, num double, "
               "ts timestamp_ntz, fill string, error string")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_EPOCH = dt.datetime(1899, 12, 30)
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_COLUMNS = ("file", "sheet", "visible", "row_no", "col_no", "text", "num", "ts", "fill", "error")

# Functions here run inside Python tasks; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col_index(ref: str) -> tuple[int, int]:
    m = re.match(r"([A-Z]+)(\d+)", ref)
    letters, row = m.group(1), int(m.group(2))
    col = 0
    for ch in letters:
        col = col * 26 + (ord(ch) - 64)
    return row, col


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", code)) and "general" not in code


def _text_of(si) -> str:
    return "".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))


def parse_xlsx(name: str, data: bytes) -> list[tuple]:
    """Cells of one workbook as tuples in CELL_SCHEMA order."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        date_styles, fills_of_style = set(), {}
        if "xl/styles.xml" in names:
            st = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in st.findall("m:numFmts/m:numFmt", _NS)}
            fills = []
            for f in st.findall("m:fills/m:fill", _NS):
                fg = f.find("m:patternFill/m:fgColor", _NS)
                fills.append(fg.get("rgb") if fg is not None else None)
            for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
                fmt = int(xf.get("numFmtId", 0))
                if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
                    date_styles.add(i)
                fid = int(xf.get("fillId", 0))
                fills_of_style[i] = fills[fid] if fid < len(fills) else None
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sh in wb.findall("m:sheets/m:sheet", _NS):
            sheet_name = sh.get("name")
            visible = sh.get("state", "visible") == "visible"
            target = targets.get(sh.get(_REL), "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            if path not in names:
                continue
            ws = ET.fromstring(z.read(path))
            for c in ws.iter(f"{{{_NS['m']}}}c"):
                ref = c.get("r")
                if not ref:
                    continue
                r, col = _col_index(ref)
                t, s = c.get("t"), int(c.get("s", 0))
                v = c.find("m:v", _NS)
                val = v.text if v is not None else None
                text = num = ts = None
                if t == "s" and val is not None:
                    text = shared[int(val)]
                elif t == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    text = _text_of(is_) if is_ is not None else None
                elif t in ("str", "e"):
                    text = val
                elif t == "b" and val is not None:
                    num = float(val)
                elif val is not None:
                    x = float(val)
                    if s in date_styles:
                        ts = _EPOCH + dt.timedelta(days=x)
                    else:
                        num = x
                fill = fills_of_style.get(s)
                if text is None and num is None and ts is None and fill is None:
                    continue
                rows.append((name, sheet_name, visible, r, col, text, num, ts, fill, None))
    return rows


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for name, content in zip(pdf["file"], pdf["content"]):
            base = posixpath.basename(str(name))
            if base.startswith("~$"):
                continue
            try:
                out.extend(parse_xlsx(str(name), bytes(content)))
            except Exception as e:
                out.append((name, None, None, None, None, None, None, None, None, f"{type(e).__name__}: {e}"))
        yield pd.DataFrame(out, columns=list(_COLUMNS)) if out else pd.DataFrame(
            {c: pd.Series(dtype="object") for c in _COLUMNS}
        )


def workbook_cells_from_files(files: DataFrame) -> DataFrame:
    """Cell table of spreadsheet files given as (file, content) rows."""
    return files.select("file", "content").mapInPandas(_parse_batches, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cell table of every .xlsx file under ``path`` (lock files skipped)."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    )
    return workbook_cells_from_files(files)
