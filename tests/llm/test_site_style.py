"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from billweave.llm import queries
from billweave.llm.markup_hints import labels_advert
from billweave.llm.page_outline import outline
from billweave.llm.site_style import extract_main_text
from tests.llm.corpus import random_words, table, with_conflicting_columns

TAGS = "a div h1 label li p script span svg td".split()
HTML_FRAGMENTS = [
    *(
        f"<{tag}{attributes}>"
        for tag in TAGS
        for attributes in ("", "/", " hidden", " class=ad", " href=/")
    ),
    *(f"</{tag}>" for tag in TAGS),
    *("word", " ", "\n", "<", ">", '"', "<!--", "-->", "&#", "1234567", "&amp;"),
]


def extract_page_texts(spark, pages, **options) -> list[str]:
    rows = [(page_id, *page, 0) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string, text int", rows)
    )
    return [
        text
        for _, text in sorted(
            extract_main_text(pages_df, **options).select("page_id", "text").collect()
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p>f &amp;amp; &#233;&nbsp;&lt;p&gt;",
            ["a bc d e", "f &amp; é <p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></div>e < f", ["a", "b", "c", "d", "e < f"]),
        (
            '<p title="1 > 0">a<span hidden>b<span>c</span>d</span>e<button>f</button><svg/>g',
            ["aeg"],
        ),
        (
            '<table><tr><td>a<td>b<tr><td style="display: none">c</table>d<p class="cut',
            ["a", "b", "d"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        (f"&#{'0' * 5000}65; &#{'1' * 5000}; &#{'0' * 5000};", ["A � �"]),
        (
            "a<a hidden href=/>b</a>c<a style='display:none'>d<a href=/>e</a><label>f</label>",
            ["ace"],
        ),
        (
            'a<script src=/js/>b = 1</script>c<script src="/js/"/>d<script async/>e',
            ["acde"],
        ),
    ],
    ids=[
        "inline",
        "raw text",
        "unclosed",
        "hidden",
        "table",
        "deep",
        "long references",
        "hidden links",
        "slashes",
    ],
)
def test_outline_extracts_text_blocks(html, blocks):
    assert [block for _, block in outline(html).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_valid_tree_and_trimmed_blocks(fragments):
    page = outline("".join(fragments), labels_advert)
    assert all(
        container.parent < index for index, container in enumerate(page.containers)
    )
    assert all(block and block == " ".join(block.split()) for _, block in page.blocks)


def test_removes_inline_ads_and_keeps_other_labelled_spans(spark):
    html = "<p>One <span class=textAd>Buy <span>this</span> now</span> two <span class=comment>three</span></p>"
    html += "<ins class=adsbygoogle><div>Buy</div></ins><div>Four</div>"
    assert extract_page_texts(spark, [("https://lone.test/", html)]) == [
        "One two three\n\nFour"
    ]


def test_style_tree_removes_site_boilerplate_without_markup_hints(spark):
    rng = Random(0)
    boilerplate = " ".join(random_words(rng, 80))
    pages = []
    articles = []
    for page_id in range(12):
        title, body = (" ".join(random_words(rng, count)) for count in (4, 30))
        article = f"<div><h1>{title}</h1><p>{body}</p><p>Thanks for reading.</p></div>"
        sidebar = f"<div><p>{boilerplate}</p><div>{title}</div></div>"
        html = f"<div><div>{boilerplate}</div>{article}{sidebar}</div><p>Visit {page_id}</p>"
        pages.append((f"https://one.test/{page_id}", html))
        articles.append(f"{title}\n\n{body}\n\nThanks for reading.")
    pages.append(
        (
            "https://two.test/",
            f"<div><div>{boilerplate}</div><div>More</div><ul><li><a href=/>Home</a></ul></div>",
        )
    )
    assert extract_page_texts(spark, pages, markup_hints=False) == [
        *articles,
        f"{boilerplate}\n\nMore",
    ]


def test_removes_unlabelled_comments_and_keeps_repeated_article_table_cells(spark):
    rng, pages, articles = Random(1), [], []
    for page_id in range(6):
        title, first, second, comment = (
            " ".join(random_words(rng, count)) for count in (4, 60, 20, 30)
        )
        table_html = f"<table><tr><th>Year<td>{2000 + page_id}</table>"
        html = f"<div class=a><h1>{title}</h1>{first}{table_html}</div><div class=a>{second}</div><div>{comment}</div>"
        pages.append((f"https://one.test/{page_id}", html))
        articles.append(
            "\n\n".join([title, first, "Year", str(2000 + page_id), second])
        )
    assert extract_page_texts(spark, pages) == articles


def test_handles_single_page_sites_duplicates_and_edge_cases(spark):
    labelled_html = """<body class=sidebar><form><header><h1>Site</h1></header><div id=cookieNotice>Cookies</div>
        <div class=with-sidebar><article><header><h1>Title</h1></header><p>Text</p><div class=ad>Buy</div>
        <table><tr><td>Cell</table><form>Sign up</form></article><aside>Also</aside>
        <section id=comments><article>A comment that is much longer than all the rest of the page</article></section>
        </div><footer>End</footer></form>"""
    duplicate = ("https://copies.test/", "<div>Same</div>")
    long_text = "word " * 200_000
    pages = [
        ("https://lone.test/", labelled_html),
        duplicate,
        duplicate,
        ("https://copies.test/2", duplicate[1]),
    ]
    pages += [(None, None), ("", ""), (None, long_text)]
    assert extract_page_texts(spark, pages) == [
        "Title\n\nText\n\nCell",
        "Same",
        "Same",
        "Same",
        "",
        "",
        long_text.strip(),
    ]
    assert extract_page_texts(spark, []) == []


def test_page_texts_returns_article_text_for_each_page(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.page_texts(spark, data_dir)
        .join(queries.read(spark, data_dir, "pages"), "page_id")
        .collect()
    )
    assert rows
    for row in rows:
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )
