"""Decode a folder of .xlsx/.xlsm workbooks into one cell table.

Files are read with Spark's ``binaryFile`` source and decoded on executors by ``mapInPandas``
with the standard library's ``zipfile`` and ``xml.etree`` (files are not splittable, so
parallelism comes from their number). Output rows are yielded in bounded batches, so a large
workbook never has to fit in one pandas frame. A file that cannot be decoded yields one row with
the error message instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = ("file_id long, sheet string, sheet_idx int, row_idx int, col_idx int, text string, "
               "kind string, error string")
BATCH_ROWS = 50_000
#: Columns of Spark's reader of whole files, which a stream has to declare.
BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_REF = re.compile(r"^([A-Z]+)(\d+)$")
_EPOCH_1900 = _dt.datetime(1899, 12, 30)
_EPOCH_1904 = _dt.datetime(1904, 1, 1)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    # drop quoted literals, bracketed colours/locales and escaped characters before looking
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", bare))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indices of cell formats (cellXfs) that display dates."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{_NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{_NS_MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return ["".join(t.text or "" for t in si.iter(f"{_NS_MAIN}t")) for si in root.findall(f"{_NS_MAIN}si")]


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether the 1904 date system is used."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{_NS_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_NS_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_NS_MAIN}sheet"):
        t = target[s.get(f"{_NS_REL}id")]
        part = t.lstrip("/") if t.startswith("/") else f"xl/{t}"
        out.append((s.get("name"), part))
    return out, date1904


def _serial_text(v: str, date1904: bool) -> str:
    epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
    moment = epoch + _dt.timedelta(days=float(v))
    moment = (moment + _dt.timedelta(microseconds=500_000)).replace(microsecond=0)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(v: str) -> str:
    """A number cell's digits as stored, but for a fraction that is all zeros: '28.00' is '28', '0.5420' stays."""
    return re.sub(r"^([+-]?\d+)\.0*$", r"\1", v)


def _cells(zf: zipfile.ZipFile, part: str, strings: list[str], date_styles: set[int],
           date1904: bool) -> Iterator[tuple[int, int, str, str]]:
    """(row_idx, col_idx, text, kind) of every non-blank cell of one sheet part."""
    with zf.open(part) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_NS_MAIN}c":
                continue
            m = _REF.match(el.get("r", ""))
            if not m:
                el.clear()
                continue
            row, col = int(m.group(2)) - 1, _col_index(m.group(1))
            t = el.get("t", "n")
            v_el = el.find(f"{_NS_MAIN}v")
            v = v_el.text if v_el is not None else None
            if t == "inlineStr":
                is_el = el.find(f"{_NS_MAIN}is")
                text = "".join(x.text or "" for x in is_el.iter(f"{_NS_MAIN}t")) if is_el is not None else None
                kind = "string"
            elif t == "s":
                text, kind = (strings[int(v)] if v is not None else None), "string"
            elif t == "str":
                text, kind = v, "string"
            elif t == "b":
                text, kind = ("TRUE" if v == "1" else "FALSE") if v is not None else None, "bool"
            elif t == "e":
                text, kind = v, "error"
            elif t == "d":
                text, kind = (v.replace("T", " ")[:19] if v else None), "date"
            elif v is not None and int(el.get("s", "0")) in date_styles:
                text, kind = _serial_text(v, date1904), "date"
            else:
                text, kind = (_number_text(v) if v is not None else None), "number"
            el.clear()
            if text is not None and text != "":
                yield row, col, text, kind


def _file_id(path: str):
    stem = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
    return int(stem) if stem.isdigit() else None


def decode_workbook(path: str, content: bytes) -> Iterator[dict]:
    """Every non-blank cell of one workbook in runs of ``BATCH_ROWS``; an error row where it cannot be read on."""
    fid = _file_id(path)
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets, date1904 = _sheets(zf)
        strings = _shared_strings(zf)
        styles = _date_styles(zf)
        rows = []
        for sheet_idx, (name, part) in enumerate(sheets):
            for r, c, text, kind in _cells(zf, part, strings, styles, date1904):
                rows.append((fid, name, sheet_idx, r, c, text, kind, None))
                if len(rows) == BATCH_ROWS:
                    yield {"rows": rows}
                    rows = []
    except Exception as exc:  # a damaged file becomes an error row
        yield {"rows": [(None, None, None, None, None, None, None, f"{path}: {type(exc).__name__}: {exc}")]}
        return
    yield {"rows": rows}


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "sheet", "sheet_idx", "row_idx", "col_idx", "text", "kind", "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for chunk in decode_workbook(path, bytes(content)):
                out = pd.DataFrame(chunk["rows"], columns=cols)
                yield out.astype({"file_id": "Int64", "sheet_idx": "Int32", "row_idx": "Int32", "col_idx": "Int32"})


def decode_files(files: DataFrame) -> DataFrame:
    """Cells of workbook files given as ``path`` and ``content``."""
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def workbook_cells(spark: SparkSession, folder: str, glob: str = "*.xls[xm]") -> DataFrame:
    """One row per non-blank cell of every workbook in ``folder`` (error rows for bad files)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return decode_files(files)
