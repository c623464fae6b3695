"""Layout rules on small pages, and whole pages against their words in order."""

import re
from html.parser import HTMLParser

import pytest

from smolt.llm.html_text import visible_text


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("no tags  at\n all", "no tags at all"), ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<p>one<p>two <b>bold</b>, <i>x</i>y", "one\n\ntwo bold, xy"),
    ("<title>t</title><div>a</div><div>b <span>c</span></div>", "a\nb c"),
    ("<ul><li>a<li>b<ol start=9><li>c<li>d</ol></ul>e", "- a\n- b\n  9. c\n  10. d\n\ne"),
    ("<table><tr><th>name<th>n<tr><td>x<td>10<tr><td>long one<td>2</table>", "name      n\nx         10\nlong one  2"),
    ("<table><tr><td>漢字<td>a</td></tr><tr><td>b<br>c<td>d</table>after", "漢字  a\nb     d\nc\n\nafter"),
    ("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>", "in  ner  out"),
    ("<p hidden>no</p><p style='display: none'>no<b>no</b></p><p data-hidden=1>yes", "yes"),
    ("<script>if (a<b) '</p>'</script>a<!-- <p>no --> b<style>p{}</style>", "a b"),
    ("<pre>x  y\n  z</pre>w", "x  y\n  z\n\nw"), ("a &amp; b &lt;c&gt; &copy;&#233; &nope;", "a & b <c> ©é &nope;"),
    ("1 < 2 <a href='>'>link</a> <unclosed", "1 < 2 link"), ("</p></div>a</b>", "a"), ("<svg><text>no</text></svg>yes", "yes"),
    ("<dl><dt>t<dd>d<dt>u<dd>e</dl>", "t\n  d\nu\n  e"), ("<head><title>x</title><p>shown", "shown"), ("<td>lone", "lone"),
    ("<p title='the hidden truth'>a<p class=\"menu hidden lg\">b<p onclick=\"x.style='display:none'\">c", "a\n\nb\n\nc"),
    ("<p HIDDEN=''>no<p/hidden>no<p class=x style=\"color:red; Display : none !important;display:block\">no<p>yes", "yes"),
    ("<p style='display:none;display:block'>a<p style='x-display:none'>b<p hidden style='display:block'>c", "a\n\nb\n\nc"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>", "x=2"),
    ("<p>note<textarea>\none  <b>\ntwo</textarea>end", "note\none  <b>\ntwo\nend"),
    ("<ol title='a start=5'><li>a</ol>", "1. a"),
])
def test_layout(page, text):
    assert visible_text(page) == text


def test_deep_and_long_pages():
    """Made-up pages that would exhaust a recursive or backtracking reader."""
    assert visible_text("<div>" * 20000 + "x") == "x"
    assert visible_text("<b " * 50000) == ""
    assert visible_text("a " * 100000).count("a") == 100000


def test_one_long_cell_does_not_widen_all_rows():
    """A made-up table with a cell of 100,000 letters above 2,000 short rows."""
    text = visible_text("<table><tr><td>" + "x" * 100000 + "<td>end" + "<tr><td>ab<td>c<tr><td>a<td>d" * 1000 + "</table>")
    assert text.split("\n") == ["x" * 100000 + "  end", *["ab  c", "a   d"] * 1000]


class Words(HTMLParser):
    """Words outside the elements that are not shown."""

    def __init__(self, page):
        super().__init__()
        self.hidden, self.found = 0, []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style", "title")

    def handle_data(self, data):
        if not self.hidden:
            self.found.append(data)


def test_all_pages(spark, small):
    from smolt.llm.html_text import page_texts, render

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    texts = page_texts(spark, small).collect()
    assert len(texts) == len(pages)
    for row in texts:
        if not re.search(r"<[^>]*\Z", pages[row.page_id]):  # a page cut off inside a tag is read differently
            shown = re.sub(r"(?m)^ *- ", "", row.text)
            assert "".join(shown.split()) == "".join("".join(Words(pages[row.page_id]).found).split())
    odd = spark.createDataFrame([(1, None, "a"), (1, "<p>x", "b"), (1, "<p>x", "b")], "page_id long, html string, text string")
    assert sorted(r.text for r in render(odd).collect()) == ["", "x", "x"]
    assert render(odd.limit(0)).collect() == []
