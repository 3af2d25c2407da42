"""Labelled training pages, made from pages without labels.

The texts of real pages are set into new pages of many layouts: a main part
under one of the names that sites give it, with menus, adverts, comments and other parts
around and inside it. As the layout is known, so is the label of every element.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.main_text import LABEL, parse

# Elements that hold the main text, as tag and class.
MAIN = ["article", "article", "main", "section story", "div content", "div post body", "div entry text", "div article", "div"]
# Elements around it that hold links, and those that hold sentences.
LINKS = ["nav", "nav", "header", "div menu", "div navigation", "ul breadcrumb", "aside sidebar", "div related", "div share social", "div header top"]
NOTES = [
    "footer", "footer", "div ad", "div ad", "div advert banner", "div sponsored promo", "div cookie notice", "div consent", "aside", "form", "form search",
    "form login", "div newsletter signup", "div comments", "section comments", "div reader comment", "div footer copyright", "div sidebar widget",
]
# Other parts that sites put inside the main element.
INSIDE = ["div comments", "section reader comments", "div ad", "aside", "div share social", "form", "div related", "footer", "nav"]


def _element(name: str, inner: str, label: int | None = None) -> str:
    tag, *words = name.split()
    marks = (f' class="{" ".join(words)}"' if words else "") + ("" if label is None else f' {LABEL}="{label}"')
    return f"<{tag}{marks}>{inner}</{tag}>"


def layout(texts: list[str], rng: random.Random) -> str:
    """A page with a random layout around ``texts``, labelled as ``main_text.fit`` reads it."""

    def text() -> str:
        chosen = rng.choice(texts)
        if rng.random() < 0.3:
            chosen = " ".join(chosen.split()[: rng.randint(1, 12)])
        return escape(chosen)

    def links() -> str:
        items = [f'<a href="/x">{" ".join(text().split()[: rng.randint(1, 3)])}</a>' for _ in range(rng.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if rng.random() < 0.8 else " | ".join(items)

    def note() -> str:
        short = " ".join(text().split()[: rng.randint(3, 40)])
        return rng.choice([short, short, f"&copy; {short} &middot; {short}", f"<p>{text()}</p><p>{short}</p>", f"<h3>{short}</h3><p>{text()}</p>", f"<label>{short}</label><button>{short[:9]}</button>"])

    def part(label: int | None = None) -> str:
        return _element(rng.choice(LINKS), links(), label) if rng.random() < 0.5 else _element(rng.choice(NOTES), note(), label)

    def block() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{text()}</p>" if kind < 0.65 else f'<p>{text()} <a href="/y">{text()[:20]}</a> <b>{text()}</b></p>'
        if kind < 0.82:
            return f"<h2>{text()[:50]}</h2>"
        if kind < 0.9:
            return f"<ul><li>{text()}</li><li>{text()}</li></ul>"
        return rng.choice([f"<blockquote><p>{text()}</p></blockquote>", f"<table><tr><td>{text()}</td><td>{text()}</td></tr></table>", f"<pre>{text()}</pre>", f"<p><b>{text()}<br>"])

    blocks = [f"<h1>{text()[:60]}</h1>"] * (rng.random() < 0.8) + [block() for _ in range(rng.randint(1, 14))]
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        inner = rng.choice(INSIDE)
        blocks.insert(rng.randint(1, len(blocks)), _element(inner, links() if inner.split()[-1] in ("nav", "related", "social") else note(), 0))
    main = _element(rng.choice(MAIN), "".join(blocks), 1)
    body = [part() for _ in range(rng.randint(0, 3))] + [main] + [part() for _ in range(rng.randint(0, 3))]
    inner = "".join(body)
    return f"<html><head><title>x</title></head><body>{_element(rng.choice(['div', 'div page', 'div wrapper container']), inner) if rng.random() < 0.3 else inner}</body></html>"


def labelled_layouts(pages: DataFrame, most_pages: int = 800) -> DataFrame:
    """``html`` of labelled pages, one for each of up to ``most_pages`` distinct pages (``html``).

    Pages are chosen, and laid out, by a hash of their content. Pages without
    text give none. Hashes are ranked first, so only chosen pages are shuffled.
    """

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for html, seed in zip(*(batch.column(c).to_pylist() for c in ("html", "seed")), strict=True):
                texts = [text.strip() for _, text in parse(html).texts if text.strip()]
                if texts:
                    made.append(layout(texts, random.Random(seed)))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], names=["html"])

    seeded = pages.where("html <> ''").select("html", F.xxhash64("html").alias("seed"))
    last = seeded.select("seed").distinct().orderBy("seed").limit(most_pages).agg(F.max("seed")).first()[0]
    chosen = seeded.where(F.col("seed") <= F.lit(last).cast("bigint")).groupBy("seed").agg(F.min("html").alias("html"))
    return chosen.orderBy("seed").mapInArrow(lay_out, "html string")
