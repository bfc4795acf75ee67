"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, override_broadcast_limit, collect_rows
from tests.llm.corpus import make_pages_df, generate_prose
from wordloom.llm import dom, jobs
from wordloom.llm.html_extraction import extract_main_text
from wordloom.llm.wrappers import Slot, extract_articles, match_trees

LEGAL_BOILERPLATE = generate_prose(999, 400)

# In these layouts, boilerplate can only be detected by comparing pages.
NON_SEMANTIC_LAYOUTS = [
    "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{legal}</p></div>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<p>Follow us for more.<td>{legal}</table>",
    "{sometimes}<div><div><h1>{title}</h1></div><div class=k7>{body}<div class=q>Print</div></div>"
    "<div class=z>{replies}</div></div><div>{legal}</div>",
    "<h1>The site</h1><div id=c><h1>{title}</h1>{sections}<ul>{menu}</ul></div><p>{legal}",
    "<div>{menu}</div><div class=t><h1>{title}</h1>{divs}</div><div class=u>{varying}</div>",
    "<div class=c1>{varying}</div><div class=c2><h1>{title}</h1>{body}</div><div id=c3>{replies}",
    "<div class=b>{varying}</div><div class=b><h1>{title}</h1>{body}</div><div class=b>{replies}",
    "<div id=p{number}><h1>{title}</h1>{body}<h3>Your views</h3><ul><li>{varying}</ul></div>",
    "<div><h1>{title}</h1>{wrapped}</div><div><p>{legal}</div>",
]
SEMANTIC_LAYOUTS = [
    "<header><h1>The site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    "<p>{varying}</header>{body}<div class='box ad-slot'>{varying}</div><form>Your name<input>"
    "</form><section id=readerComments>{replies}</section></article></main><aside>{legal}</aside>",
    "<form><div class='page has-sidebar'><div role=dialog>{legal}</div><div class=x><h1>{title}"
    "</h1>{body}<p hidden>{varying}</div><div class=sidebar>{legal}</div></div></form>",
]


def page(layout: str, page_id: int) -> tuple[str, str]:
    """Render a page and return its HTML and the expected article text."""
    title = generate_prose(1000 + page_id, 5)
    paragraphs = [generate_prose(100 * page_id + n, 30) for n in range(1 + page_id % 4)]
    replies = (generate_prose(5000 + 10 * page_id + n, 25) for n in range(page_id % 7))
    markup = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        divs="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        number=page_id,
        wrapped="".join(f"<div><p>{paragraph}</div>" for paragraph in paragraphs),
        sections="".join(
            f"<section><p>{paragraph}</section>" for paragraph in paragraphs
        ),
        menu="".join(
            f"<li><a href=/>{generate_prose(7000 + page_id + n, 2)}</a>"
            for n in range(9)
        ),
        replies="".join(f"<div class=r><p>{reply}</div>" for reply in replies),
        sometimes="<div><p>We are closed on Monday.</p></div>" * (page_id % 2),
        varying=generate_prose(3000 + page_id, 9),
        legal=LEGAL_BOILERPLATE,
    )
    return markup, " ".join(" ".join([title, *paragraphs]).split())


def extract_texts(pages: list[str]) -> list[str]:
    return extract_articles(list(map(dom.parse, pages)))


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS + SEMANTIC_LAYOUTS)
def test_extracts_articles_from_pages_with_shared_layout(layout):
    pages, articles = zip(*(page(layout, page_id) for page_id in range(12)))
    assert extract_texts(pages) == list(articles)


@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
@pytest.mark.parametrize("numbers", [[6], [6] * 5, [6] * 9 + [7]])
def test_extracts_articles_from_single_and_duplicate_pages(layout, numbers):
    pages, articles = zip(*(page(layout, page_id) for page_id in numbers))
    assert extract_texts(pages) == list(articles)


def test_preserves_headline_and_paragraph_shared_by_two_articles():
    texts = [generate_prose(seed, 12) for seed in range(2)]
    pages = [
        f"<article><h1>Update</h1><p>{text}<p>More soon.</article>" for text in texts
    ]
    assert extract_texts(pages) == [f"Update {text} More soon." for text in texts]


def test_handles_multiple_layouts_per_site():
    layouts = [NON_SEMANTIC_LAYOUTS[0], *SEMANTIC_LAYOUTS]
    pages, articles = zip(
        *(page(layouts[page_id % 3], page_id) for page_id in range(15))
    )
    assert extract_texts(pages) == list(articles)


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;&amp;amp; AT&T",
            "a&b <i> é😀 &amp; AT&T",
        ),
        (
            "<p><b>un<i>broken</b><br>next<p> spaced\n\tout </p>",
            "unbroken next spaced out",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            "text",
        ),
        (
            "<article>a<p>b</p>c<ul><li>d<li>e <a href=x>f</a></ul>g</article>",
            "a b c d e f g",
        ),
        ("<![what]><p>1 < 2</div></span>", "1 < 2"),
        ("<nav>only a menu</nav><div class=comments><p>and a reply</div>", ""),
        pytest.param("<div>" * 5000 + "deep<script>x</script>", "deep", id="deep"),
        pytest.param("<div>w</div>" * 5000, " ".join("w" * 5000), id="wide"),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert extract_texts([markup, markup]) == [text, text]


FRAGMENTS = (
    "<p> </p> <div> </div> <a\thref> </a> <nav> <h1> <li> <td> <form> <!-- <![ &# < x y"
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS.split(" "))).map("".join), min_size=1)
)
def test_malformed_html_returns_one_text_per_page(pages):
    assert len(extract_texts(pages)) == len(pages)


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    def build_tree(markup):
        return Slot("body", 0, [((), dom.parse(markup)[1])])

    a = build_tree("<div><p></div><div><h1></h1><p></div><table></table>")
    b = build_tree("<table></table><div><h1></h1><p></div>")
    assert match_trees(a, b, {}) == (4, [(1, 1)])


def test_handles_skewed_host_and_edge_case_rows(spark, like_a_cluster):
    rows, expected = [], []
    for i in range(90):
        markup, article = page(NON_SEMANTIC_LAYOUTS[1], i)
        url = f"{'https://Big' if i % 2 else 'http://user@big'}.example/{i}"
        rows.append((i, url, markup))
        expected.append((i, url, article))
    long_text = generate_prose(1, 100_000).replace("\n", " ")
    edge_cases = [
        (-1, None, f"<p>{long_text}", long_text),
        (-2, "no host", None, ""),
        (-3, "//a.example", "", ""),
    ]
    rows += [row[:3] for row in edge_cases * 2] + [(None, "//a.example", "<p>no id")]
    expected += [(page_id, url, text) for page_id, url, _, text in edge_cases]
    pages = make_pages_df(spark, rows)
    pages_with_conflicting_columns = pages.withColumns(
        dict.fromkeys(["host", "text", "cohort"], pages["page_id"])
    )
    with override_broadcast_limit(spark, 0):
        assert_same_rows(
            extract_main_text(pages_with_conflicting_columns, cohort_pages=20), expected
        )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_page_texts_job_returns_article_element_text(spark, medium_dir):
    expected = []
    for page_id, url, markup in collect_rows(
        jobs.read_corpus_table(spark, medium_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_dir), expected)
