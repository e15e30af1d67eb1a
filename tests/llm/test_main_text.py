from hypothesis import given
from hypothesis import strategies as st

from strata.llm.main_text import common_lines, lines, main_text, page_texts

FRAME = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
    '<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- x --><div class="ad">Buy</div><div id="cookie-notice">We use</div>'
)


def test_article_without_its_frame():
    page = FRAME + (
        "<header><p>Site</p></header><main><article><header><h1>Head &amp; line</h1></header><p><b>One<br>two&nbsp; \n three<p>Four"
        '<form>mail <input></form><aside>Side</aside><p>A &lt;tag&gt; <a href="x>y">link</a>s</p></article>'
        '<section class="user comments"><p>First!</p></section></main><footer>&copy; me</footer></body>'
    )
    assert main_text(page, []) == "Head & line\nOne two three\nFour\nA <tag> links"
    assert main_text(page, list(range(20))) == main_text(page, [])  # shared lines of an article stay
    assert main_text("", []) == "" and main_text("plain  text", []) == "plain text"
    assert main_text("<p>cut <b", []) == "cut <b"


def test_shared_lines_outside_articles_go():
    page = "<div>Top line</div><div>Story</div><div>Bottom line</div>"
    assert lines(page) == [("Top line", "open"), ("Story", "open"), ("Bottom line", "open")]
    assert main_text(page, [0, 2]) == "Story"
    assert main_text(page, [0, 1, 2]) == "Top line\nStory\nBottom line"  # a copy of its neighbour


def longest(a, b):
    if not a or not b:
        return 0
    return 1 + longest(a[1:], b[1:]) if a[0] == b[0] else max(longest(a[1:], b), longest(a, b[1:]))


@given(st.permutations(range(7)), st.permutations(range(9)))
def test_common_lines_are_longest(a, b):
    left, right = common_lines(a, b)
    assert [a[i] for i in left] == [b[j] for j in right]
    assert left == sorted(left) and right == sorted(right) and len(left) == longest(a, b)


def test_nearest_pages_are_compared(spark):
    open_page = "<div>Menu {h}</div><div>{t}</div><div>Contact {h}</div>"
    rows = [(i, f"http://{h}.example/x/{i}?q", open_page.format(h=h, t=f"Story {i}"), "n") for h in "ab" for i in range(40) if (i % 2 == 0) == (h == "a")]
    rows += [(100, None, None, "n"), (101, "http://alone.example/", "<div>Menu</div>", "n"), (102, "no url", "<p>x</p>", "n"), (103, "http://e.example/", "", "n")]
    rows += [(104, "http://c.example/1", "<p>Same</p><p>Both</p>", "n")] * 2 + [(105, "http://c.example/2", "<p>Same</p><p>Both</p>", "n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.url, r.text) for r in page_texts(pages).collect())
    expected = [(i, u, f"Story {i}") for i, u, _, _ in rows[:40]] + [(100, None, ""), (101, "http://alone.example/", "Menu"), (102, "no url", "x")]
    expected += [(103, "http://e.example/", "")] + [(i, u, "Same\nBoth") for i, u, _, _ in rows[-3:]]
    assert got == sorted(expected)
    assert page_texts(pages.limit(0)).count() == 0
