"""HTML extraction with JVM-side regular expressions and higher-order functions.

Pages are parsed where they are stored: each page's tables, rows, cells and anchors are pulled out
with ``regexp_extract_all`` and walked with ``transform``/``posexplode``, so no page is shipped to a
Python worker and no shuffle is needed. Nested tables and spanning cells are out of scope.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.text import strip_ws

# Markup that never renders: comments, scripts and styles (with their content).
_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
ANCHOR_PATTERN = r"(?is)<a\b[^>]*>.*?</a\s*>"
_TAG = r"(?s)<[^>]*>"

_REFERENCE = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
# Every named character reference, 'eacute' -> 'é'; a map literal once the optimizer has read it.
_NAMED = json.dumps({name[:-1]: char for name, char in html5.items() if name.endswith(";")})


def visible_html(html: Column) -> Column:
    """Page markup without comments, scripts and styles."""
    return F.regexp_replace(html, _HIDDEN, "")


def _referenced(token: Column) -> Column:
    """The character of one reference; the token itself if there is none. A non-breaking space is a space."""
    hexadecimal = token.rlike("^&#[xX]")
    digits = F.regexp_extract(token, r"^&#[xX]?0*([0-9a-fA-F]{1,7});$", 1)
    code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10)).cast("long")
    valid = token.startswith("&#") & (digits != "") & code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    named = F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), F.regexp_extract(token, "^&([A-Za-z0-9]+);$", 1))
    return F.translate(F.coalesce(numeric, named, token), "\u00a0", " ")


def decode_entities(c: Column) -> Column:
    """Decode all named and numeric character references in one pass ('&amp;lt;' reads '&lt;').

    The text is worked out once, however often the decoding looks at it.
    """
    return let(c, _decoded)


def _decoded(text: Column) -> Column:
    found = F.transform(F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(0)), _referenced)
    between = F.split(text, _REFERENCE, -1)
    joined = F.array_join(F.zip_with(between, F.concat(found, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.contains("&"), joined).otherwise(text)


def inner_text(fragment: Column) -> Column:
    """Visible text of a fragment: tags removed, entities decoded, trimmed."""
    return strip_ws(decode_entities(F.regexp_replace(fragment, _TAG, "")))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda over the bound value)."""
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def _number_without_commas(t: Column) -> Column:
    bare = F.regexp_replace(t, ",", "")
    is_number = t.contains(",") & bare.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    return F.when(is_number, bare).otherwise(t)


def cell_text(fragment: Column) -> Column:
    """Table cell text; thousands separators are removed when the rest is a number."""
    return let(inner_text(fragment), _number_without_commas)


def tables(html: Column) -> Column:
    """Array of table bodies in document order, hidden markup ignored."""
    return F.regexp_extract_all(visible_html(html), F.lit(TABLE_PATTERN), 1)


def table_rows(table: Column) -> Column:
    """Array of rows, each an array of cleaned cell texts."""
    rows = F.regexp_extract_all(table, F.lit(ROW_PATTERN), 1)
    return F.transform(
        rows,
        lambda r: F.transform(F.regexp_extract_all(r, F.lit(CELL_PATTERN), 1), cell_text),
    )


def anchors(html: Column) -> Column:
    """Array of anchor elements (whole ``<a ...>...</a>`` markup) in document order."""
    return F.regexp_extract_all(visible_html(html), F.lit(ANCHOR_PATTERN), 0)


def _open_tag(anchor: Column) -> Column:
    return F.regexp_extract(anchor, r"(?is)^(<a\b[^>]*>)", 1)


def open_tag(anchor: Column) -> Column:
    """The opening ``<a ...>`` tag of an anchor element."""
    return _open_tag(anchor)


def attribute(tag: Column, name: str) -> Column:
    """Attribute value of an opening tag, entities decoded; NULL when absent."""
    base = r"(?is)\s" + name + r"\s*=\s*"
    dq = F.regexp_extract(tag, base + r'"([^"]*)"', 1)
    sq = F.regexp_extract(tag, base + r"'([^']*)'", 1)
    bare = F.regexp_extract(tag, base + r"([^\s\"'>]+)", 1)
    value = (
        F.when(tag.rlike(base + '"'), dq)
        .when(tag.rlike(base + "'"), sq)
        .when(tag.rlike(base + r"[^\s\"'>]"), bare)
        .when(tag.rlike(base), F.lit(""))
    )
    return decode_entities(value)


def anchor_text(anchor: Column) -> Column:
    body = F.regexp_extract(anchor, r"(?is)^<a\b[^>]*>(.*)</a\s*>$", 1)
    return inner_text(body)
