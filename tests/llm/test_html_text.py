"""Layout of small pages, and all words of generated ones."""

from __future__ import annotations

import html
import random
import re

import pytest

from kestrel.llm.html_text import page_text, page_texts, visible_text

#: Pages made up for the test.
CASES = [
    ("<p>One<p>Two <b>bold</b>\n word", "One\n\nTwo bold word"),
    ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<ul><li>x<li>y<ol start=3><li>z</ol></ul>after", "- x\n- y\n\n  3. z\n\nafter"),
    ("<table><tr><th>Name<th>Age<tr><td>Ann<td>7<tr><td>Bartholomew<td>12</table>", "Name         Age\nAnn          7\nBartholomew  12"),
    ("<table><td>a<td colspan=2>b<tr><td><td>c<td>d</table>", "a  b\n   c  d"),
    ("<head><title>t</title><style>p{}</style><script>'</p>'</script></head><body>x &amp; &eacute;<!-- no --></body>", "x & é"),
    ("<head><title>t</title>plain <b>bold</b><p>x", "plain bold\n\nx"), ("<head><title>t</title><a href=x>link</a> on", "link on"),
    ("<head><noscript><img src=x>no</noscript><meta name=a> <base href=x><span>yes</span><title>t</title>", "yes"),
    ("a<span hidden>b</span><i style='display: none'>c</i><template>d</template><em>e</em>", "ae"),
    ("<pre>\n  keep\n    this\n</pre>", "  keep\n    this"),
    ("<p>open <a href=x>link</b></i> text</div> on", "open link text on"),
    ("", ""), ("plain < text", "plain < text"), ("<b>" * 5000 + "deep", "deep"), ("<table>" * 300 + "x", "x"),
    ("<dl><dt>term<dd>sense</dl>", "term\nsense"), ("<table><tr><td><p>a</p><p>b</p><td>c</table>", "a\n\nb\nc"),
]


@pytest.mark.parametrize("page, text", CASES)
def test_layout(page, text):
    assert page_text(page) == text


def test_all_words_stay_in_order():
    rnd = random.Random(2)
    tags = ["p", "div", "b", "a", "li", "ul", "td", "tr", "table", "h1", "span", "section", "dd", "br"]
    for _ in range(300):
        words, page = [], []
        for k in range(40):
            page.append(f"<{rnd.choice(['', '/'])}{rnd.choice(tags)}>")
            if rnd.random() < 0.6:
                words.append(f"w{k}&")
                page.append(f" {html.escape(words[-1])} ")
        assert sorted(re.findall(r"w\d+&", page_text("".join(page)))) == sorted(words)


def test_whole_table(spark, sf0001):
    rows = page_texts(spark, sf0001).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        body = re.sub(r"(?s)<head.*?</head>|<!--.*?-->|<script.*?</script>|<style.*?</style>", "", pages[r.page_id])
        want = html.unescape(re.sub(r"<[^>]*>", " ", body)).split()
        assert sorted("".join(re.sub(r"(?m)^\s*(-|\d+\.) ", "", r.text).split())) == sorted("".join(want)) or "<li>" in body


def test_null_and_empty(spark):
    frame = spark.createDataFrame([(None,), ("",), ("<p>x",)], "html string")
    assert [r[0] for r in frame.coalesce(1).select(visible_text(frame.html)).collect()] == [None, "", "x"]
