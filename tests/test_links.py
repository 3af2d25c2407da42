"""Link extraction: literal pages and a brute-force check over a real dump table."""

import os
import tracemalloc
import urllib.parse
import xml.parsers.expat

import pyarrow as pa
import pytest

from helpers import line_table
from quarry.functions.xml_anchors import anchors_of_batch
from quarry.operators import links as link_ops
from quarry.sources.graph_text import read_page_dump
from quarry.sources.lines import read_line_table

# Made-up dump lines for the test: valid pages, a user page, a malformed page and lines without a usable name.
PAGES = [
    'A:<html><a href="./Nav.html"/><div id="bodyContent"><div><a href="./B.html"/></div><a href="./C.html"/><a href="./B.html"/><a/></div><a href="./Foot.html"/></html>',
    "D:<html><p>time: noon</p></html>",
    'User~Z:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    'Broken:<html><div id="bodyContent"><a href="./A.html"></div></html>',
    "no colon",
    ":<html/>",
    'E:<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0//EN" "http://example.invalid/x.dtd"><html><div ID="x"/><DIV id="BODYCONTENT">&nbsp;<A href="./Caf%C3%A9.html">x</A><a href="./100%.html"/><a href="../x~y/F.html"/><a href="./A+B.html"/><a href="./User%7EX.html"/></DIV></html>',
    'G:<html><div id="bodyContent">&nbsp;<a href="./Q.html"/></div></html>',
    'A:<html><div id="bodyContent"><a href="./Z.html"/></div></html>',
]


def test_fixture_pages(spark):
    graph = {r["page"]: r["links"] for r in link_ops.link_graph(read_page_dump(line_table(spark, PAGES))).collect()}
    assert graph == {"A": ["B", "C"], "D": [], "E": ["100%", "A B", "Café", "F"]}
    reasons = sorted(r["reason"] for r in link_ops.page_dump_rejects(line_table(spark, PAGES)).collect())
    assert reasons == ["name", "name", "no_colon", "xml", "xml"]


def test_a_batch_is_parsed_a_page_at_a_time():
    page = '<html><div id="bodyContent"><a href="./B.html"/>' + "é" * 20_000 + "</div></html>"
    batch = pa.array([page, None, "<html>"] * 500)
    tracemalloc.start()
    found = anchors_of_batch(batch)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found.to_pylist() == [["./B.html"], None, None] * 500
    assert peak < 1_000_000 < batch.nbytes // 10
    assert anchors_of_batch(batch.slice(0, 0)).to_pylist() == []


def test_pages_reach_the_parser_in_small_batches(spark):
    plan = link_ops.link_graph(read_page_dump(line_table(spark, PAGES)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def _reference_links(html):
    parser = xml.parsers.expat.ParserCreate()
    stack, hrefs = [], []

    def start(name, attrs):
        body = name.lower() == "div" and attrs.get("id", "").lower() == "bodycontent"
        stack.append(body)
        if not body and name.lower() == "a" and any(stack) and "href" in attrs:
            hrefs.append(attrs["href"])

    parser.StartElementHandler = start
    parser.EndElementHandler = lambda name: stack.pop()
    try:
        parser.Parse(html, True)
    except xml.parsers.expat.ExpatError:
        return None
    out = []
    for h in hrefs:
        try:
            d = urllib.parse.unquote_plus(h, errors="strict")
            if "%" in h and any(
                not (len(part) >= 2 and all(c in "0123456789abcdefABCDEF" for c in part[:2])) for part in h.split("%")[1:]
            ):
                d = h
        except UnicodeDecodeError:
            d = h
        if d.startswith(".") and d.endswith(".html"):
            name = d.rsplit("/", 1)[-1][:-5]
            if name and "~" not in name:
                out.append(name)
    return sorted(set(out))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_link_graph_matches_brute_force_on_dump(spark, data_dir, which):
    path = os.path.join(data_dir, which, "page_dump.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {which} tables")
    lines = read_line_table(spark, path)
    got = {r["page"]: r["links"] for r in link_ops.link_graph(read_page_dump(lines)).collect()}
    want = {}
    for r in lines.collect():
        if ":" not in r["line"]:
            continue
        page, html = r["line"].split(":", 1)
        if not page or "~" in page:
            continue
        links = _reference_links(html)
        if links is None:
            continue
        if page not in want or links < want[page]:
            want[page] = links
    assert got == want
    assert len(got) > 10
