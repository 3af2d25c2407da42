"""Anchor extraction from one XHTML page, as a Python UDF.

This is the one place where rows are handled in Python: telling a
well-formed XML document from a malformed one, and tracking which anchors
sit inside the ``bodyContent`` div at any nesting depth, needs a real XML
parser. Spark's ``xpath`` functions fail the whole query on the first
malformed page, so the standard library's expat parser runs inside a
UDF instead. No DTD or external entity is fetched.
"""

from __future__ import annotations

import xml.parsers.expat

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_ID = "bodycontent"
SLICE_PAGES = 256
HREFS = pa.list_(pa.string())
HREFS_TYPE = T.ArrayType(T.StringType())


def body_anchor_hrefs(document: str) -> list[str] | None:
    """``href`` values of the anchors inside the bodyContent div, in document order.

    Element names match in any case (``a``/``A``, ``div``/``DIV``); the
    attribute must be named exactly ``id`` and its value must equal
    ``bodyContent`` ignoring case. Nested divs change nothing. Returns None
    when ``document`` is not a well-formed XML 1.0 document.
    """
    parser = xml.parsers.expat.ParserCreate()
    parser.SetParamEntityParsing(xml.parsers.expat.XML_PARAM_ENTITY_PARSING_NEVER)
    opened: list[bool] = []
    depth = 0
    hrefs: list[str] = []

    def start(name, attrs):
        nonlocal depth
        tag = name.lower()
        is_body = tag == "div" and attrs.get("id", "").lower() == BODY_ID
        opened.append(is_body)
        if is_body:
            depth += 1
        elif tag == "a" and depth > 0 and "href" in attrs:
            hrefs.append(attrs["href"])

    def end(name):
        nonlocal depth
        if opened.pop():
            depth -= 1

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(document, True)
    except (xml.parsers.expat.ExpatError, ValueError):
        return None
    return hrefs


def anchors_of_batch(html: pa.Array) -> pa.Array:
    """``body_anchor_hrefs`` of every page of an Arrow batch (null when malformed).

    A batch may hold ten thousand pages. Only the page being parsed is a Python
    string, and the hrefs of a slice of pages go back to Arrow before the next slice.
    """
    slices = []
    for start in range(0, len(html), SLICE_PAGES):
        documents = (page.as_py() for page in html.slice(start, SLICE_PAGES))
        slices.append(pa.array([None if doc is None else body_anchor_hrefs(doc) for doc in documents], HREFS))
    return pa.concat_arrays(slices) if slices else pa.array([], HREFS)


def _hrefs_or_null(document: str | None) -> list[str] | None:
    return None if document is None else body_anchor_hrefs(document)


# Spark hands pages to a plain UDF a hundred at a time, to an Arrow UDF ten thousand at a time. The
# parser takes one page after the other, so the larger batches would only hold memory.
body_anchors = F.udf(_hrefs_or_null, HREFS_TYPE, useArrow=False)
