"""Page parsing checked against Python's own HTML parser and urljoin, page by page."""

import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.operators.pages import first_download_link, html_links
from macrotide.plans.volumes import TABLE1_METRICS, TABLE2_METRICS
from tests.conftest import data_root

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


class Walker(HTMLParser):
    """Collects tables (rows of cell texts) and anchors, ignoring script and style content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.anchors = [], []
        self._hidden = 0
        self._table = self._row = self._cell = self._anchor = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._hidden += 1
        elif self._hidden:
            return
        elif tag == "table":
            self._table = []
        elif tag == "tr" and self._table is not None:
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._cell = []
        elif tag == "a":
            self._anchor = {"attrs": dict(attrs), "text": []}

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._hidden -= 1
        elif self._hidden:
            return
        elif tag in ("td", "th") and self._cell is not None:
            self._row.append(clean_cell("".join(self._cell)))
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self._table.append(self._row)
            self._row = None
        elif tag == "table" and self._table is not None:
            self.tables.append(self._table)
            self._table = None
        elif tag == "a" and self._anchor is not None:
            self.anchors.append(self._anchor)
            self._anchor = None

    def handle_data(self, data):
        if self._hidden:
            return
        if self._cell is not None:
            self._cell.append(data)
        if self._anchor is not None:
            self._anchor["text"].append(data)


def clean_cell(text):
    t = text.replace("\xa0", " ").strip()
    bare = t.replace(",", "")
    return bare if "," in t and NUMBER.match(bare) else t


def walk(html):
    w = Walker()
    w.feed(html)
    return w


def pages(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_html_table_cells(spark, folder):
    root = os.path.join(data_root(), folder)
    expected = []
    for pid, html in zip(*[pages(folder, "volume_pages")[c] for c in ("page_id", "html")]):
        t = walk(html).tables
        if len(t) >= 2:
            for ti in range(2):
                for ri, row in enumerate(t[ti]):
                    expected += [(pid, ti, ri, ci, txt) for ci, txt in enumerate(row)]
    got = [tuple(r) for r in jobs.html_table_cells(spark, root).collect()]
    assert sorted(got) == sorted(expected)


def _value(text):
    if text is None:
        return None
    t = text.replace(",", "").strip()
    return float(t) if NUMBER.match(t) or re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)[eE][+-]?\d+$", t) else None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_clearing_volumes(spark, folder):
    import datetime as dt

    root = os.path.join(data_root(), folder)
    vp = pages(folder, "volume_pages")
    expected = []
    for pid, year, html in zip(vp["page_id"], vp["report_year"], vp["html"]):
        t = walk(html).tables
        if len(t) < 2:
            continue
        sides = []
        for table in t[:2]:
            by_date = {}
            for row in table:
                if row and re.match(r"^\d{1,2}/\d{1,2}$", row[0]):
                    m, d = (int(x) for x in row[0].split("/"))
                    try:
                        day = dt.date(int(year), m, d)
                    except ValueError:
                        continue
                    by_date.setdefault(day, row)
            sides.append(by_date)
        for day in set(sides[0]) | set(sides[1]):
            r1, r2 = sides[0].get(day), sides[1].get(day)
            for i, metric in enumerate(TABLE1_METRICS):
                expected.append((pid, day, "OCC", metric, _value(r1[i + 1]) if r1 and len(r1) > i + 1 else None))
            for i, metric in enumerate(TABLE2_METRICS):
                expected.append((pid, day, "OCC", metric, _value(r2[i + 1]) if r2 and len(r2) > i + 1 else None))
    got = [tuple(r) for r in jobs.clearing_volumes(spark, root).collect()]
    assert sorted(got, key=_row_key) == sorted(expected, key=_row_key)


def _row_key(r):
    return (r[0], r[1], r[3])


def _anchors(folder):
    dp = pages(folder, "download_pages")
    out = []
    for pid, url, html in zip(dp["page_id"], dp["url"], dp["html"]):
        for i, a in enumerate(walk(html).anchors):
            href = a["attrs"].get("href")
            out.append({"page_id": pid, "anchor_idx": i, "text": "".join(a["text"]).replace("\xa0", " ").strip(),
                        "href": href, "url": urljoin(url, href) if href is not None else None,
                        "class": a["attrs"].get("class")})
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("needle,case_sensitive", [("margin statistics", False), ("Rig Count", True), ("", False)])
def test_html_links(spark, folder, needle, case_sensitive):
    root = os.path.join(data_root(), folder)
    expected = [tuple(a.values()) for a in _anchors(folder)
                if (needle in a["text"] if case_sensitive else needle.upper() in a["text"].upper())]
    df = html_links(spark.read.parquet(os.path.join(root, "download_pages.parquet")), needle, case_sensitive)
    assert sorted(tuple(r) for r in df.collect()) == sorted(expected, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("rule,needle", [("excel_ci", "Farm Income"), ("excel_ci", "rig count"),
                                         ("upper", "MARGIN"), ("case_sensitive", "Index Earnings")])
def test_first_download_link(spark, rule, needle):
    folder = "sf0.1"
    root = os.path.join(data_root(), folder)
    best = {}
    for a in _anchors(folder):
        if rule == "case_sensitive":
            ok = needle in a["text"]
        elif rule == "upper":
            ok = needle in a["text"].upper()
        else:
            ok = needle.lower() in a["text"].lower() and (a["url"] or "").endswith((".xlsx", ".xls"))
        if ok and a["page_id"] not in best:
            best[a["page_id"]] = (a["page_id"], a["anchor_idx"], a["text"], a["url"])
    df = first_download_link(spark.read.parquet(os.path.join(root, "download_pages.parquet")), rule, needle)
    assert sorted(tuple(r) for r in df.collect()) == sorted(best.values())


def test_url_filenames_cover_every_href(spark):
    root = os.path.join(data_root(), "sf0.1")
    n_href = sum(1 for a in _anchors("sf0.1") if a["href"] is not None)
    df = jobs.url_filenames(spark, root)
    assert df.count() == n_href
    assert df.where(F.col("filename").isNull()).count() == 0
