"""Main text of pages: exact inference against enumeration, held-out accuracy, and odd pages."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import main_text as ops
from quarry.llm.page_layouts import labelled_layouts, layout

# Made-up sentences for the test.
TEXTS = [" ".join(random.Random(k).choices(["river", "stone", "of", "the", "light,", "über", "night.", "one", "&", "moved"], k=3 + 7 * (k % 9))) + "." for k in range(60)]


@pytest.fixture(scope="module")
def model():
    return ops.fit_pages([ops.parse(layout(TEXTS[:40], random.Random(k))) for k in range(500)])


def test_marginals_equal_sums_over_all_answers():
    page = ops.parse("<div class=menu><a href=x>a</a><p>one</p></div><article><h1>two</h1><div id=c>three</div></article>")
    rng = np.random.default_rng(0)
    model = ops.Model(rng.normal(size=ops.FEATURES), rng.normal(size=(3, 2, 2)))
    trees = ops.forest([page])
    score = np.bincount(trees.feature_node, model.weights[trees.feature])
    total = np.zeros((2, len(page.parent)))
    for answers in itertools.product((0, 1), repeat=len(page.parent)):
        ties = sum(model.ties[trees.tie[i], answers[page.parent[i]], answers[i]] for i in range(1, len(answers)))
        weight = np.exp(np.dot(score, answers) + ties)
        total[0] += weight
        total[1] += weight * np.array(answers)
    assert np.exp(ops.marginals(trees, model)[0][:, 1]) == pytest.approx(total[1] / total[0])


def test_held_out_pages_are_read_right(model):
    pages = [ops.parse(layout(TEXTS[40:], random.Random(k))) for k in range(1000, 1300)]
    main = ops.extract(pages, model)
    right = 0
    for page, text in zip(pages, main, strict=True):
        right += text == ops.SPACE.sub(" ", "".join(t if page.label[b] else " " for b, t in page.texts)).strip()
    assert right / len(pages) > 0.95


def test_a_page_with_missing_tags_references_and_comments(model):
    page = """<!DOCTYPE html><title>t</title><script>var a="</p>";</script><body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
    <!-- ad --><div class="ad">Buy the stone now</div><article><h1>The  river &amp; light</h1><p>One <b>n</b>ight&#8230;<br>moved.<p>The light,\n of <i>the <a href=3>river</a></i>.
    <div class="comments"><p>The one light of the river.</p></div></article><footer>&copy; stone</footer>"""
    assert ops.extract([ops.parse(page)], model) == ["The river & light One night… moved. The light, of the river."]


def test_empty_null_and_long_pages(spark, model):
    long = "<article>" + "<p>The river moved the stone.</p>" * 20_000 + "</article>"
    rows = [(1, None), (2, ""), (3, "<nav><a href=1>Home</a></nav>"), (4, long), (5, "<" * 1000), (6, "</p></div></html>")]
    found = {r.id: r.text for r in spark.createDataFrame(rows, "id int, html string").select("id", ops.main_text(F.col("html"), model).alias("text")).collect()}
    assert [found[i] for i in (1, 2, 3, 6)] == [""] * 4
    assert found[4] == " ".join(["The river moved the stone."] * 20_000)
    assert spark.createDataFrame([], "html string").select(ops.main_text(F.col("html"), model)).collect() == []


def test_layouts_are_made_from_the_pages_given(spark):
    pages = spark.createDataFrame([(f"<p>{text}</p>",) for text in TEXTS] + [(None,), ("",), ("<br>",)], "html string")
    made = [r.html for r in labelled_layouts(pages, 30).collect()]
    assert 29 <= len(made) <= 30 and made == [r.html for r in labelled_layouts(pages.repartition(7), 30).collect()]
    assert ops.fit(labelled_layouts(pages)).weights.any()
    with pytest.raises(ValueError):
        ops.fit(pages.where("false"))
