"""Main text of made-up pages, and of layouts that the models haven't seen."""

from __future__ import annotations

import os
import random
import re

from cardwatch.llm import pages
from tests.conftest import data_dir


def test_quotes_open_a_value_only_after_an_equals_sign():
    # Markup made up for the test.
    page = "<p><a href=x title=Bob's>Hello</a> world. I don't know. <b title='a>b' id = \"c>d\">Bold</b> <i a='>open</i> end"
    assert pages.blocks(pages.parse(page), set()) == ["Hello world. I don't know. Bold open end"]


def test_extracts_articles(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    known = {r.page_id: r.html for r in table.collect()}
    rng = random.Random(9)
    words = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet,"]) for _ in range(80)) for _ in range(20)]
    made = {1_000_000 + i: pages.layout(words, rng) for i in range(60)}
    # A page made up for the test in a layout of its own.
    made[2_000_000] = ("<body><div class='top-menu'><a href=/>Home</a> <a href=/x>News</a></div><div id=content><h1>A &amp; B</h1>"
                       "<p>First  long\n paragraph of this story, with <b>bold</b> words and more of them.<p>Second &lt;one&gt; of it, also with some words."
                       "</div><div class=comments><p>Nice story, I liked it a lot.</p></div><footer>&copy; Site</footer>")
    rows = [*((i, "u", p) for i, p in made.items()), (-1, None, None), (-2, "", "plain < text"), (-3, "", "<p")]
    found = {r.page_id: r for r in pages.extract_text(table.union(spark.createDataFrame(rows, table.schema))).collect()}
    assert len(found) == len(known) + len(rows) and found[-1].text == ""
    squeeze = lambda text: re.sub(r"\s+", "", text)
    right = 0
    for page_id, page in known.items():
        article = re.search(r"<article>(.*)</article>", page, re.S)[1]
        right += squeeze(found[page_id].text) == squeeze("".join(pages.blocks(pages.parse(article), set())))
    assert right == len(known)
    assert found[2_000_000].text == ("A & B\n\nFirst long paragraph of this story, with bold words and more of them.\n\n"
                                     "Second <one> of it, also with some words.")
    exact = 0
    for page_id in range(1_000_000, 1_000_060):
        root = pages.parse(made[page_id])
        other = {n for n in pages.describe(root)[0] if re.search(r"(^| )0( |$)", n.words)}
        exact += found[page_id].text == "\n\n".join(pages.blocks(root, other))
    assert exact >= 45, exact
