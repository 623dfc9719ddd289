"""Extraction from made-up pages."""

import pytest

from gridcast.llm.extraction import extracted, main_text

LONG = "A sentence that belongs to the article and says enough to be told from a menu. " * 3


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("<p></p>", ""), ("no tags at all", "no tags at all"),
    ("<p>a &amp; b&nbsp;&lt;c&#x3e;\n\t d</p>", "a & b <c> d"),
    ("<article><h1>Title</h1><p>Sh<b>or</b>t.<br>one<p>Unclosed <i>text</article><footer>(c) Somebody</footer>",
     "Title\nShort. one\nUnclosed text"),
    ('<script>var t = "</p><p>not text</p>";</script><p>Text.</p><style>p{}</style>', "Text."),
    ("<article>cut off in the middle of a wo", "cut off in the middle of a wo"),
    ("</div></p></x>stray ends</b>", "stray ends"),
])
def test_small_pages(html, text):
    assert main_text(html) == text


def test_only_the_article_of_a_page_without_telling_tags():
    links = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(20))
    page = (f"<body><div><ul>{links}</ul></div><div id=x><h2>News</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div>"
            f"<div class='reader-comments'><p>{LONG}</p></div><div class=cookieNotice>{LONG}</div><form>{LONG}</form></body>")
    assert main_text(page) == "\n".join(["News", LONG.strip(), "Yes.", LONG.strip()])


def test_headers_and_names():
    page = (f"<body class='has-sidebar'><header><p>{LONG}</p></header><main><header><h1>Title</h1></header><p>{LONG}</p>"
            f"<span class='ad'>Buy</span><p hidden>secret</p></main></body>")
    assert main_text(page) == f"Title\n{LONG.strip()}"


def test_long_page_is_whole():
    page = "<article>" + "".join(f"<p>{LONG}{i}</p>" for i in range(20_000)) + "</article>"
    found = main_text(page).split("\n")
    assert len(found) == 20_000 and found[-1].endswith(" 19999")


def test_column_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>", "x"), (1, "<p>one</p>", "x"), (2, None, None)], "page_id int, html string, text string")
    found = pages.select("page_id", extracted("html").alias("main")).collect()
    assert sorted(map(tuple, found)) == [(1, "one"), (1, "one"), (2, "")]
    assert pages.limit(0).select(extracted("html")).count() == 0
