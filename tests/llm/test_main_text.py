"""Article extraction on small invented pages."""

from __future__ import annotations

import pytest

from lendscope.llm.main_text import extract_main_text, main_text

PROSE = "Several words of a longer paragraph that tells a story about nothing at all."
MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Menu {i}</a></li>" for i in range(6)) + "</ul></nav>"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("just words", "just words"), ("<nav>only a menu</nav>", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class='ad'>Buy this now.</div>"
     f"<article><h1>A &amp; B</h1><p>{PROSE}<p>x\n  <b>y</b>z<br>w</article><footer>&copy; someone</footer>", f"A & B {PROSE} x yz w"),
    (f"<body>{MENU}<article><h1>Short</h1><p>One.</p></article><footer>Long footer text {PROSE}</footer></body>", "Short One."),
    (f"<body><div><a href=x>one</a> <a href=y>two</a> <a href=z>three</a></div><div><div><p>{PROSE}</p><p>{PROSE}</p></div>"
     f"<div><p>{PROSE}</p><p>End.</p></div></div></body>", f"{PROSE} {PROSE} {PROSE} End."),
    (f"<article><p>{PROSE}</p><div id='comments'><p>{PROSE}</p></div></article>", PROSE),
    (f"<article><p>{PROSE}</p><script>var t='</p>';</script><!-- no --><p>a < b &lt; c</p></article>", f"{PROSE} a < b < c"),
    (f"<div class='post overflow-hidden'><p>{PROSE}</p></div>", PROSE), (f"<div style='overflow:hidden'><p>{PROSE}</p></div>", PROSE),
    (f"{MENU}<div class='content has-sidebar' data-x='display:none'><p>{PROSE}</p><div class='wide sidebar'>Other news.</div></div>", PROSE),
    (f"<div class='modal'><p>{PROSE}</p><p>{PROSE}</p></div><div hidden>Not seen.</div>", f"{PROSE} {PROSE}"),
    (f"<p>{PROSE}</p><div hidden><p>Not seen.</p></div><div style='color:red; display: none'>Nor this.</div>", PROSE),
    (f"<div class='ad'>{PROSE}</div><article><h1>Short</h1><p>One.</p></article>", "Short One."),
    (f"<main><div class='search'><article><p>{PROSE}</p></article></div></main>", PROSE),
    (f"<article><p>{PROSE}</p></article><div class='comments'><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div>", PROSE),
    (f"<div><p>{PROSE}</p></div><ol class='comment-list'><li><article class='comment'><p>{PROSE}</p><p>{PROSE}</p></article></ol>", PROSE),
    (f"<article><p>{PROSE}</p><div class='comments-area'><p>{PROSE}</p><p>{PROSE}</p></div></article>", PROSE),
    (f"<article><p>{PROSE}</p><div class='ad-box'>Buy.</div><div id=relatedPosts><a href=x>More</a></div><p>End.</p></article>", f"{PROSE} End."),
    (f"<div class='post comments-open tag-search'><p>{PROSE}</p></div><div class='site-footer'>Imprint</div>", PROSE),
    (f"<div class='comment-page'><h1>Title</h1><p>{PROSE}</p></div>", f"Title {PROSE}"),
    (f"<p title=it's>{PROSE}</p><p title = \"it's > that\" it's>End.</p><p class=\"x>Loose.</p>", f"{PROSE} End. Loose."),
    ("<p>open <b>tags <i>stay", "open tags stay"), ("<div title='a>b'>in</div><!-- never closed", "in"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_rows(spark):
    rows = [(1, "u", "<p>é x</p>", "a"), (None, None, None, None), (1, "u", "<p>é x</p>", "a"), (3, "v", "<p>" + "ab " * 200_000, "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r[0] or 0, r[3]) for r in got.collect()) == [(0, 0), (1, 3), (1, 3), (3, 599_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
