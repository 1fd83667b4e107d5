"""Operators over stored HTML pages: table cells, anchors, download links, denial pages.

All parsing happens inside the task that scans the page (no shuffle, no Python worker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.html import anchor_text, anchors, attribute, open_tag, table_rows, tables
from macrotide.functions.urls import download_filename, resolve_url

# Phrases of access-denial pages, searched in this order in the lower-cased page.
DENIAL_PHRASES = [
    "access denied",
    "forbidden",
    "403 forbidden",
    "access to this resource on the server is denied",
    "you don't have permission to access",
]
LINK_RULES = ("case_sensitive", "upper", "excel_ci")


def page_tables(pages: DataFrame, n_tables: int = 2) -> DataFrame:
    """Pages with their first ``n_tables`` tables as arrays of rows of cell texts.

    Pages with fewer tables are dropped.
    """
    t = tables(F.col("html"))
    return (
        pages.select("*", t.alias("_tables"))
        .where(F.size("_tables") >= n_tables)
        .withColumn("tables", F.transform(F.slice("_tables", 1, n_tables), table_rows))
        .drop("_tables", "html")
    )


def html_table_cells(pages: DataFrame) -> DataFrame:
    """The first two tables of every page as cells (page_id, table_idx, row_idx, col_idx, text)."""
    t = page_tables(pages.select("page_id", "html"))
    return (
        t.select("page_id", F.posexplode("tables").alias("table_idx", "rows"))
        .select("page_id", "table_idx", F.posexplode("rows").alias("row_idx", "cells"))
        .select("page_id", "table_idx", "row_idx", F.posexplode("cells").alias("col_idx", "text"))
    )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor of every page in document order with text, href, resolved url and class."""
    # staged projections: each extracted piece is computed once and then referenced
    a = pages.select("page_id", "url", F.posexplode(anchors(F.col("html"))).alias("anchor_idx", "a"))
    a = a.select("page_id", "url", F.col("anchor_idx").cast("int").alias("anchor_idx"),
                 open_tag(F.col("a")).alias("tag"), anchor_text(F.col("a")).alias("text"))
    a = a.select("page_id", "url", "anchor_idx", "text", attribute(F.col("tag"), "href").alias("href"),
                 attribute(F.col("tag"), "class").alias("class"))
    return a.select("page_id", "anchor_idx", "text", "href",
                    resolve_url(F.col("url"), F.col("href")).alias("link_url"), "class")


def html_links(pages: DataFrame, needle: str = "margin statistics",
               case_sensitive: bool = False) -> DataFrame:
    """Anchors whose visible text contains ``needle`` (both upper-cased unless case-sensitive)."""
    a = page_anchors(pages)
    if case_sensitive:
        match = F.col("text").contains(needle)
    else:
        match = F.upper(F.col("text")).contains(needle.upper())
    return a.where(match).select(
        "page_id", "anchor_idx", "text", "href", F.col("link_url").alias("url"), "class"
    )


def first_download_link(pages: DataFrame, rule: str = "excel_ci",
                        needle: str = "Farm Income") -> DataFrame:
    """Per page, the first anchor matching the rule; pages without one are absent."""
    if rule not in LINK_RULES:
        raise ValueError(f"unknown rule {rule!r}; use one of {LINK_RULES}")
    a = page_anchors(pages)
    text, url = F.col("text"), F.col("link_url")
    if rule == "case_sensitive":
        match = text.contains(needle)
    elif rule == "upper":
        match = F.upper(text).contains(needle)
    else:
        match = F.lower(text).contains(needle.lower()) & (url.endswith(".xlsx") | url.endswith(".xls"))
    return (
        a.where(match)
        .groupBy("page_id")
        .agg(F.min(F.struct("anchor_idx", "text", F.col("link_url").alias("url"))).alias("m"))
        .select("page_id", "m.anchor_idx", "m.text", "m.url")
    )


def url_filenames(pages: DataFrame, decode: bool = True,
                  fallback: str = "usda_downloaded_data.xlsx") -> DataFrame:
    """File name each linked download would be saved under."""
    a = page_anchors(pages).where(F.col("href").isNotNull())
    return a.select("page_id", "anchor_idx", F.col("link_url").alias("url"),
                    download_filename(F.col("link_url"), decode, fallback).alias("filename"))


def denial_phrase(html) -> F.Column:
    low = F.lower(html)
    out = F.lit(None).cast("string")
    for phrase in reversed(DENIAL_PHRASES):
        out = F.when(low.contains(phrase), F.lit(phrase)).otherwise(out)
    return out


def flag_blocked_pages(download: DataFrame, volume: DataFrame) -> DataFrame:
    """Every stored page with the first denial phrase found (null when none)."""
    parts = [
        download.select(F.lit("download").alias("kind"), "page_id", denial_phrase(F.col("html")).alias("phrase")),
        volume.select(F.lit("volume").alias("kind"), "page_id", denial_phrase(F.col("html")).alias("phrase")),
    ]
    return parts[0].unionByName(parts[1]).select(
        "kind", "page_id", F.col("phrase").isNotNull().alias("blocked"), "phrase"
    )


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

def _phrase_sql(col: str) -> str:
    whens = " ".join(f"WHEN contains(lower({col}), '{p.replace(chr(39), chr(39) * 2)}') THEN '{p.replace(chr(39), chr(39) * 2)}'"
                     for p in DENIAL_PHRASES)
    return f"CASE {whens} END"


FLAG_BLOCKED_PAGES_SQL = f"""
SELECT kind, page_id, phrase IS NOT NULL AS blocked, phrase FROM (
  SELECT 'download' AS kind, page_id, {_phrase_sql('html')} AS phrase FROM download_pages
  UNION ALL
  SELECT 'volume', page_id, {_phrase_sql('html')} FROM volume_pages)
"""
