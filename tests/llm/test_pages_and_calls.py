"""Web pages and tool calls. All pages and chat turns are made up here."""

from __future__ import annotations

import json
import time

import pytest

from leadspark.llm.corpus import library_on_workers
from leadspark.llm.html_text import extract_text, main_text
from leadspark.llm.tool_calls import link_tool_calls


def test_main_text_of_article():
    page = """<html><head><title>x</title></head><body><nav><ul><li>Menu</ul></nav><header>Top</header><div class="cookie-notice">OK?</div>
      <article><h1>A &lt; B</h1><script>var a = "</p>";</script><p><b>one<br>two<p>three <i>f</i>our &amp
      five<div class="ad">Buy</div><ul><li>x<li>y</ul><section id="comments"><p>first!</p></section></article><footer>End"""
    assert main_text(page) == "A < B\none two\nthree four & five\nx\ny"


@pytest.mark.parametrize("icon", ['<svg class="i"/>', "<svg-icon>", "<title-bar>", "<svg><path/>", "<svg><text>label</text></svg>"])
def test_icons_hide_no_text(icon):
    assert main_text(f"<article><p>one</p>{icon}<p>two</p></article>") == "one\ntwo"


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar search"><article>{}</article><div class="sidebar"><article>teaser</article></div>',
    '<body><form id="page"><nav>Menu</nav><article>{}</article></form>', '<body class="widget"><form><div>{}</div></form><footer>End',
    '<div class="widget share"><main>{}</main></div><ol class="comment-list"><li><article>first!</article></ol>',
    '<div class="has-sidebar"><div>{}</div><div class="sidebar">x</div></div>', '<div id="comments"><article>{}</article></div>',
    '<article>{}<section class="comments"><article class="comment">first!</article></section></article>',
    '<article>{}</article><form class="search">Find</form>', '<div>{}</div><form>Find</form>'])
def test_marks_around_an_article_do_not_hide_it(page):
    assert main_text(page.format("<h1>Title</h1><p>The whole story.</p>")) == "Title\nThe whole story."


@pytest.mark.parametrize("name", ["market-share", "search-results", "related-work", "x data-x=it's"])
def test_names_of_topics_and_odd_attributes_hide_no_text(name):
    assert main_text(f"<article><p>one</p><p class={name}>two</p><div class='share-buttons'>like</div><p>three</p></article>") == "one\ntwo\nthree"


@pytest.mark.parametrize("piece", ["<p ", "<form>", "<div>", "</b><i>", "<!", "<script ", "<a x='", "<svg><p>", "<td><b>"])
def test_a_megabyte_of_broken_tags_is_read_in_a_moment(piece):
    start = time.process_time()
    assert main_text("<article><p>text</p></article>" + piece * ((1 << 20) // len(piece))).startswith("text")
    assert time.process_time() - start < 20


def test_wrapper_finds_text_without_article(spark):
    library_on_workers(spark)
    page = '<body><div class="box"><p>Hi</p></div><div class="story"><p>{0} first long line</p><p>{0} second long line</p></div></body>'
    rows = [(i, "http://a.example/x", page.format(i), 1) for i in range(5)] + [(9, None, None, 1), (10, "http://b.example", "", 1)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert found == {**{i: f"{i} first long line\n{i} second long line" for i in range(5)}, 9: "", 10: ""}


def test_wrapper_leaves_out_fixed_texts_and_serves_both_templates(spark):
    library_on_workers(spark)
    notice = "<p>Read more in our shop</p>"
    article = "<article><p>{0} is here, <i>and</i> it stays</p>" + notice + "<p>{0} ends</p></article>"
    plain = '<div class="box"><p>{0}</p></div><div class="story"><p>{0} first long line</p>' + notice + "<p>{0} second long line</p></div>"
    teaser = '<article>Teaser {0}</article><div class="story"><p>{0} has a long story outside</p><p>and {0} has a second long line</p></div>'
    rows = [(10 * k + i, f"http://{host}.example/{i}", page.format(f"n{i}"))
            for k, (host, page) in enumerate([("a", article), ("a", plain), ("b", teaser)]) for i in range(4)]
    rows += [(40 + i, "http://c.example/", article.format("copy")) for i in range(4)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k + i: text.format(f"n{i}") for i in range(4) for k, text in [
        (0, "{0} is here, and it stays\n{0} ends"), (10, "{0} first long line\n{0} second long line"),
        (20, "{0} has a long story outside\nand {0} has a second long line"),
        (40, "copy is here, and it stays\nRead more in our shop\ncopy ends")]}


def test_tool_calls_are_ordered_checked_and_linked(spark):
    library_on_workers(spark)
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    calls = [("c", "3", 1, "add", '{"a": 1.0}', "2"), ("c", "2", 2, "add", '{"a": "x"}', "1"), ("c", "1", 3, "add", '{"b":2, "a":1}', None),
             ("c", "1", 3, "add", '{"b":2, "a":1}', None), ("c", "8", 4, "add", "{", "9"), ("c", "9", 5, "add", '{"a": 1}', "8"),
             ("d", "1", 1, "sub", "{}", "7"), ("e", "1", 1, "add", "[" * 100_000, None), ("e", "2", 2, "add", '{"a":' * 400 + "1" + "}" * 400, None), (None, "1", 1, "add", "{}", None)]
    results = [("c", "1", "ü"), ("c", "3", "r"), ("d", "5", None)]
    found = link_tool_calls(spark.createDataFrame(calls, "conv_id string, call_id string, turn long, name string, arguments string, after string"),
                            spark.createDataFrame(results, "conv_id string, call_id string, content string"), schemas).collect()
    status = {(r.conv_id, r.place, r.call_id): r.status for r in found}
    assert status == {("c", 1, "1"): "ok", ("c", 2, "2"): "arguments.a: wrong type", ("c", 3, "3"): "ok", ("c", 4, "8"): "arguments: not JSON",
                      ("c", 5, "9"): "circular", ("d", 1, "1"): "unknown tool", ("d", 2, "5"): "no call",
                      ("e", 1, "1"): "arguments: not JSON", ("e", 2, "2"): "arguments.a: wrong type"}
    first = next(r.message for r in found if (r.conv_id, r.call_id) == ("c", "1"))
    assert first == '{"arguments":{"a":1,"b":2},"id":"1","name":"add","result":"ü"}' and json.loads(first)
