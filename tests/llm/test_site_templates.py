"""All pages and URLs in these tests are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.page_outline import outline
from shoptrail.llm.site_templates import extract_main_text
from tests.builders import collect_by_key, make_df
from tests.llm.corpus import prose


def text_of(markup):
    blocks, _, boilerplate_indices, _ = outline(markup)
    return " ".join(
        block for i, block in enumerate(blocks) if i not in boilerplate_indices
    )


def extracted(spark, pages, **options):
    pages_df = make_df(
        spark,
        "page_id INT, url STRING, html STRING",
        [(i, *page) for i, page in enumerate(pages)],
    )
    texts = collect_by_key(extract_main_text(pages_df, **options), "page_id", "text")
    return [texts[i] for i in range(len(pages))]


def make_unlabelled_page(page_number, *paragraphs):
    """Build a page with no semantic markup and an ad that rotates with the page number."""
    return f"""
        <div class=c{page_number}><div>Welcome to the gazette</div><div>Offer {page_number % 3} ends soon</div></div>
        <div class=k>{"".join(f"<p>{text}</p>" for text in paragraphs)}<div>Tell a friend</div></div>
        Printed on recycled pixels<div>All rights reserved</div>"""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a<b>b</b>c<br>d\n\t e</p><p> f&nbsp;&amp;amp; &#x1F600; &lt;p&gt;",
            "abc d e f &amp; 😀 <p>",
        ),
        (
            "<title>t</title><style>p{}</style>a<script>x='</p><p>no'</SCRIPT >b<!-- <p>no -->c<!-- open",
            "abc",
        ),
        ("""<p title="a>b" data-x='<p>'>1 < 2 > 0</p>""", "1 < 2 > 0"),
        (
            "<ul><li class=ad>no<li>one<li>two</ul><table><tr><td class=ad>no<td>three</table>",
            "one two three",
        ),
        (
            "<p class=notice>no<p>yes <span class=ad>no<span>no</span>no</span> too</div></p>",
            "yes too",
        ),
        (
            "<header><h1>Site</h1></header><nav>no</nav><p>yes</p><form>no</form><footer>no</footer>",
            "yes",
        ),
        (
            "<form><div class='x-sidebar'><h1>Head</h1><p>yes</p><div id=sidebar>no</div></div></form>",
            "Head yes",
        ),
        (
            "no<article><header><h1>Head</h1></header><p>yes<article>a longer comment</article></article>",
            "Head yes",
        ),
        (
            "<main><h1>Head</h1><article><p><a href=x>a link</a></p></article><div>no</div></main>",
            "Head a link",
        ),
        (
            "<div><a href=a>Home</a> | <a href=b>News</a></div><div><p>yes</p></div><div hidden>no</div>",
            "yes",
        ),
        (
            "<div class=a><h1>Head</h1><p>story</div><div class=b><p>no</div><div class=a>more",
            "Head story more",
        ),
        (
            "<p>a longer notice</p><main><div><h1>Head</h1><div><p>yes</div></div><div><p>no</div></main>",
            "Head yes",
        ),
        (
            "<body class=has-sidebar><h2 id=social-life>yes</h2><div class=comment-list><p>no, not me</div>",
            "yes",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert text_of(markup) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <article> <h1> <li> <nav> </body> a ' = <!-- &".split()
        )
    )
)
def test_block_indices_are_in_bounds_for_arbitrary_markup(tokens):
    blocks, subtrees, boilerplate_indices, _ = outline("".join(tokens))
    assert all(0 <= first <= last < len(blocks) for _, first, last, _ in subtrees)
    assert set(boilerplate_indices) <= set(range(len(blocks)))


def test_deeply_nested_and_unclosed_markup_parses_in_linear_time():
    assert text_of("<div>a" * 20_000) == " ".join("a" * 20_000)
    assert text_of("a" + "<b c='" * 100_000) == "a"


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_removes_repeated_boilerplate_per_host_without_markup_hints(request, session):
    shared_sentence = "Our reporters share this sentence."
    articles = [prose(i, 30) for i in range(12)]
    page_paragraphs = [
        [article, shared_sentence] if i % 2 else [article]
        for i, article in enumerate(articles)
    ]
    url_prefixes = ("https://news.example/", "HTTP://user@NEWS.example:8080?page=")
    pages = [
        (f"{url_prefixes[i % 2]}{i}", make_unlabelled_page(i, *paragraphs))
        for i, paragraphs in enumerate(page_paragraphs)
    ]
    other_pages = [
        (url, "<div>All rights reserved</div>")
        for url in ("https://law.example/", None, None, None)
    ]
    texts = extracted(
        request.getfixturevalue(session), pages + other_pages, use_markup=False
    )
    assert texts == [*map(" ".join, page_paragraphs), *["All rights reserved"] * 4]


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate(spark):
    page_paragraphs = [[prose(i, 30)] for i in range(8)]
    page_paragraphs += [[prose(100, 30)]] * 60 + [
        [prose(200, 30), f"Update {i}"] for i in range(8)
    ]
    pages = [
        (f"https://news.example/{i}", make_unlabelled_page(i, *paragraphs))
        for i, paragraphs in enumerate(page_paragraphs)
    ]
    assert extracted(spark, pages) == list(map(" ".join, page_paragraphs))
