"""Main text of made-up pages."""

from __future__ import annotations

import random

import pytest

from sqlharbor.llm.html_extract import (Batch, blocks, extract_main_text, random_page, sample_words,
                                        train_labeller)

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a>b">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site.</p></div><main><article class="post">
<h1>Real title</h1><p>First <i>para</i>graph &amp;   more.<br>Next<p>Unclosed one
<aside class="sidebar"><p>Other news to read</p></aside><ul><li>A point</li></ul>
<form><label>Email</label><button>Send</button></form><script>var t="</p>";</script><p>Last words.</p>
<section class="comments"><h3>Comments</h3><article class="comment"><p>I like it a lot</p></article>
</section></article></main><footer>&copy; Site</footer>"""
MAIN = "Real title First paragraph & more. Next Unclosed one A point Last words."


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return train_labeller(["".join(rng.choices("aeinorst", k=5)) for _ in range(500)])


def test_extracts_the_article(spark, model):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<div><nav>", "x"),
                                   (4, PAGE * 1, "x")], "page_id long, html string, text string")
    got = extract_main_text(pages, model)
    assert got.columns == ["page_id", "text"]
    assert sorted(map(tuple, got.collect())) == [(1, MAIN), (2, ""), (3, ""), (4, ""), (4, MAIN)]
    assert extract_main_text(pages.limit(0), model).count() == 0
    assert sample_words(pages.limit(0), "html") == ["text"]


def test_quotes_inside_unquoted_attributes_lose_no_text(spark, model):
    odd = PAGE.replace("<p>First", "<p title=don't data-x = 'a > b'>First").replace(
        "<p>Last", """<p title=it's"so" hidden="no>">Last""")
    got = extract_main_text(spark.createDataFrame([(1, odd)], "page_id long, html string"), model)
    assert got.first()["text"] == MAIN


@pytest.mark.parametrize("page, texts", [
    ("""<p>a</p><p title="x>b</p><p>c</p>""", ["a", "b", "c"]),
    ("<p title='x>a</p>" * 200_001, ["a"] * 100_001),  # every other quote closes the one before
    ("a < b" + "<i" * 200_000, ["a < b" + "<i" * 200_000]),
    ("<p>a</p>" + "<!" * 200_000, ["a"]),
    ("x" + """<b c=\"""" * 200_001 + ">y</b>", ["xy"]),
], ids=["quote", "quotes", "tags", "declarations", "inline"])
def test_unclosed_quotes_and_tags(page, texts):
    """Time must grow with the length of the page only."""
    assert [text for _, text in blocks(page)] == texts


def test_held_out_layouts(model):
    rng = random.Random(77)
    made = [random_page(rng, ["some", "words", "here"]) for _ in range(300)]
    guessed = model.scores(Batch.of([page for page, _ in made])) > 0
    wanted = [bool(v) for _, labels in made for v in labels]
    assert (guessed == wanted).mean() > 0.99
