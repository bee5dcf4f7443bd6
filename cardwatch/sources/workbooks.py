"""Spreadsheet (.xlsx) feeds read as a Spark job.

Spark has no spreadsheet source, so the workbooks are loaded as binary files and each one is decoded
on an executor with the standard library (`zipfile`, `xml.etree`). Only the named sheet is read,
columns are taken by position (cell references, so skipped empty cells stay in place), shared and
inline strings are both understood, and date cells are converted from spreadsheet serial days.
Spark packs the workbooks into tasks by size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import columns as C

BLACKLIST_COLUMNS = [("entry_date", "date"), ("passport", "string")]
TERMINAL_COLUMNS = [("terminal_id", "string"), ("terminal_type", "string"), ("terminal_city", "string"),
                    ("terminal_address", "string")]


def read_sheets(spark: SparkSession, folder: str, sheet: str, columns: Sequence[tuple[str, str]],
                header_rows: int = 1, feed: str | None = None) -> DataFrame:
    """One row per data row of sheet `sheet` in every workbook of `folder`, plus `file_name`.

    `columns` gives (name, kind) by position, kind 'string' or 'date'; empty cells are NULL and
    `header_rows` leading rows are skipped. With a `feed`, only files with its name and a real date are read. One that
    can't be read, or lacks the sheet, fails the job with its path: a damaged delivery must not pass for an empty one.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{feed or ''}*.xlsx").load(folder).select("path", "content")
    if feed:
        files = files.where(C.parse_file_date(F.regexp_extract("path", "[^/]*$", 0), feed).isNotNull())
    fields = [T.StructField(name, T.TimestampNTZType() if kind == "date" else T.StringType()) for name, kind in columns]
    schema = T.StructType(fields + [T.StructField("file_name", T.StringType())])
    spec = list(columns)

    def decode(batches):
        # Self-contained, so that Python workers need only the standard library and pandas.
        import datetime as dt
        import io
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
        names = [c for c, _ in spec]

        def col_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            idx = 0
            for ch in letters:
                idx = idx * 26 + (ord(ch) - 64)
            return idx - 1

        def text_of(node):
            return "".join(t.text or "" for t in node.iter(f"{{{ns['m']}}}t"))

        def sheet_rows(data):
            z = zipfile.ZipFile(io.BytesIO(data))
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            rid = None
            for s in wb.iter(f"{{{ns['m']}}}sheet"):
                if s.get("name") == sheet:
                    rid = s.get(rel_ns)
            if rid is None:
                raise ValueError(f"it has no sheet {sheet!r}")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            target = None
            for r in rels:
                if r.get("Id") == rid:
                    target = r.get("Target")
            target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            shared = []
            if "xl/sharedStrings.xml" in z.namelist():
                sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [text_of(si) for si in sst.findall("m:si", ns)]
            root = ET.fromstring(z.read(target))
            out = []
            for row in list(root.iter(f"{{{ns['m']}}}row"))[header_rows:]:
                values = [None] * len(spec)
                for pos, cell in enumerate(row.findall("m:c", ns)):
                    ref = cell.get("r")
                    i = col_index(ref) if ref else pos
                    if i >= len(spec):
                        continue
                    kind = cell.get("t")
                    if kind == "inlineStr":
                        node = cell.find("m:is", ns)
                        val = text_of(node) if node is not None else None
                    else:
                        v = cell.find("m:v", ns)
                        raw = v.text if v is not None else None
                        if raw is None:
                            val = None
                        elif kind == "s":
                            val = shared[int(raw)]
                        else:
                            val = raw
                    if val is not None and spec[i][1] == "date":
                        val = dt.datetime(1899, 12, 30) + dt.timedelta(days=float(val))
                    values[i] = val
                out.append(values)
            return out

        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                file = path.rstrip("/").rsplit("/", 1)[-1]
                try:
                    found = sheet_rows(bytes(content))
                except Exception as e:
                    raise ValueError(f"cannot read workbook {path}: {e}") from e
                for values in found:
                    rows.append([*values, file])
            frame = pd.DataFrame(rows, columns=[*names, "file_name"])
            for c, kind in spec:
                if kind == "date":
                    frame[c] = pd.to_datetime(frame[c])
                else:
                    frame[c] = frame[c].astype(object)
            yield frame

    return files.mapInPandas(decode, schema)


def read_blacklist_workbooks(spark: SparkSession, folder: str, header_rows: int = 1) -> DataFrame:
    """Rows of the 'blacklist' sheets: entry date and passport."""
    return read_sheets(spark, folder, "blacklist", BLACKLIST_COLUMNS, header_rows, "passport_blacklist")


def read_terminal_workbooks(spark: SparkSession, folder: str, header_rows: int = 1) -> DataFrame:
    """Rows of the 'terminals' sheets: id, type, city and address."""
    return read_sheets(spark, folder, "terminals", TERMINAL_COLUMNS, header_rows, "terminals")
