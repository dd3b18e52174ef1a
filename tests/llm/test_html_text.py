"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.html_blocks import extract_blocks
from ordermill.llm.html_text import with_main_text
from tests.llm.texts import get_query_plan, with_conflicting_columns
from tests.support import collect_column, create_df, read_rows

GOOD = (
    "The mill is on the edge of the town, and it was built to grind corn for the farms. "
    * 3
)
GOOD = GOOD.strip()
NEAR_GOOD = (
    "It is open to the public in the summer, and there is a small shop in the yard."
)
KEYWORDS = (
    "flour grain wheel water stone history museum tickets parking events weddings café"
)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/shop">Shop</a></ul>'


def extract_paragraphs(spark, *pages: str | None) -> list[list[str]]:
    texts = collect_column(
        with_main_text(create_df(spark, "html string", zip(pages))), "text"
    )
    return [text.split("\n\n") if text else [] for text in texts]


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def test_classifies_blocks_by_density_and_context_without_semantic_markup(spark):
    cases = {
        to_html_paragraphs(GOOD, "Between.", GOOD): [GOOD, "Between.", GOOD],
        LINKS
        + to_html_paragraphs("Among links.")
        + LINKS
        + to_html_paragraphs(GOOD): [GOOD],
        to_html_paragraphs(GOOD, KEYWORDS, "After keywords."): [GOOD],
        to_html_paragraphs(GOOD, NEAR_GOOD)
        + LINKS
        + to_html_paragraphs(NEAR_GOOD)
        + LINKS: [GOOD, NEAR_GOOD],
        f"<div>Log in</div><h1>Title</h1><div>{to_html_paragraphs(GOOD, 'End.')}</div><div>© us</div>": [
            "Title",
            GOOD,
            "End.",
        ],
        f"<div>{to_html_paragraphs(GOOD)}</div><div>{NEAR_GOOD}</div>": [GOOD],
        f'<p><a href="/next">{GOOD}</a></p>': [],
        LINKS + to_html_paragraphs(NEAR_GOOD): [NEAR_GOOD],
        to_html_paragraphs("Only this."): [],
    }
    assert extract_paragraphs(spark, *cases) == list(cases.values())


def test_removes_boilerplate_elements_containing_prose(spark):
    tags = [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "script",
        "style",
        "noscript",
        "template",
    ]
    attrs = [
        "class='cookie-notice'",
        "id=comments",
        'class="box ad"',
        'role="navigation"',
    ]
    attrs += ["hidden", 'style="display: none"', 'CLASS="left_sidebar"']
    attrs += ["id=cookieBanner", "class=sideBar"]
    boilerplate = [f"<{tag}><p>No. {GOOD}</p></{tag}>" for tag in tags]
    boilerplate += [
        f"<div {attr}><div>No.</div><p>No. {GOOD}</p></div>" for attr in attrs
    ]
    pages = [
        f'<div class="has-sidebar">{part}<p>{GOOD}</p>{part}</div>'
        for part in boilerplate
    ]
    assert extract_paragraphs(spark, *pages) == [[GOOD]] * len(pages)


def test_extracts_only_article_element_when_it_contains_most_prose(spark):
    article = (
        '<header><h1><a href="/self">Title</a></h1></header>'
        f'{to_html_paragraphs("Hi.", KEYWORDS)}<div class="advert">{GOOD}</div>{to_html_paragraphs("Bye.")}{LINKS}'
        f'<section class="comments"><article>{GOOD}</article></section>'
    )
    page = f"<form><main>{to_html_paragraphs(GOOD)}<article>{article}</article></main></form>"
    longer_page = page.replace("</header>", f"</header>{to_html_paragraphs(GOOD)}")
    assert extract_paragraphs(spark, longer_page, page) == [
        ["Title", GOOD, "Hi.", KEYWORDS, "Bye."],
        [GOOD, "Title", "Hi.", KEYWORDS, "Bye."],
    ]


def test_teaser_with_semantic_markup_does_not_replace_main_content(spark):
    content = f"<div><h1>Title</h1>{to_html_paragraphs(GOOD, GOOD)}</div>"
    paragraphs = ["Title", GOOD, GOOD]
    summary = f"Next: {NEAR_GOOD}"
    teaser = f"<article>{summary}</article>"
    cases = {
        content + teaser: [*paragraphs, summary],
        f"<main>{teaser}{content}</main>": [summary, *paragraphs],
        f"<main>Welcome.</main>{content}": ["Welcome.", *paragraphs],
        f'{content}<div class="entry-content">{summary}</div>': [*paragraphs, summary],
        content + teaser * 10: paragraphs + [summary] * 10,
        to_html_paragraphs(NEAR_GOOD) * 3 + LINKS + teaser: [NEAR_GOOD] * 3 + [summary],
        f"<article>{content}</article>{teaser}<p>No. {GOOD}</p>": [
            *paragraphs,
            summary,
        ],
        f"<main>{teaser * 10}</main><p>No. {GOOD}</p>": [summary] * 10,
    }
    assert extract_paragraphs(spark, *cases) == list(cases.values())


def test_block_rules_apply_inside_and_around_article_markup(spark):
    cases = {
        f"<article><p>{GOOD}</p>{LINKS}<p>{KEYWORDS}</p>{LINKS}</article>": [GOOD],
        f"<article><p>{GOOD}</p>{LINKS}<p>{NEAR_GOOD}</p>{LINKS}</article>": [
            GOOD,
            NEAR_GOOD,
        ],
        f"<article>{LINKS}<p>{KEYWORDS}</p>{LINKS}</article>": [KEYWORDS],
        f'<div>Log in</div><h1>Title</h1><div class="entry-content">{GOOD}</div>': [
            "Title",
            GOOD,
        ],
    }
    assert extract_paragraphs(spark, *cases) == list(cases.values())


def test_keeps_article_inside_wrapper_with_boilerplate_class(spark):
    content = f'<h1>Title</h1>{to_html_paragraphs(GOOD, GOOD)}<div class="sidebar">No. {GOOD}</div>'
    pages = [
        f'<div class="layout sidebar-right">{content}</div>',
        f'<form id="page"><div class="content-sidebar-wrap">{LINKS}{content}',
        f'<article class="post comments-open">{content}</article><p>No. {GOOD}</p>',
    ]
    assert extract_paragraphs(spark, *pages) == [["Title", GOOD, GOOD]] * len(pages)


def test_long_boilerplate_is_not_treated_as_content_wrapper(spark):
    boilerplate = to_html_paragraphs(*[f"No. {GOOD}"] * 5)
    pages = [
        f'<p>{GOOD}</p><div id="comments">{boilerplate}</div>',
        f'<p>{GOOD}</p><div id="comments"><h1>Comments</h1>{boilerplate}</div>',
        f'<div class="banner"><h1>Site</h1>{boilerplate}</div><article>{GOOD}</article>',
    ]
    assert extract_paragraphs(spark, *pages) == [[GOOD]] * len(pages)


def test_removes_comment_sections_identified_only_by_heading(spark):
    body = to_html_paragraphs(GOOD, GOOD)
    comment = f"<div><p>No. {GOOD}</p></div>"
    cases = {
        f"{body}<h3>2 Comments</h3>{comment}{comment}": [GOOD, GOOD],
        f"{body}<div><h2>Kommentare (1)</h2>{comment}</div>{body}": [GOOD] * 4,
        f"{body}<section><h2><b>Comments:</b></h2>{comment}</section>": [GOOD, GOOD],
        f"{body}<h2>Comments</h2>{body}": [GOOD, GOOD, "Comments", GOOD, GOOD],
        f"<h1>10 comments on milling</h1>{body}": [
            "10 comments on milling",
            GOOD,
            GOOD,
        ],
    }
    assert extract_paragraphs(spark, *cases) == list(cases.values())


def test_decodes_entities_and_collapses_whitespace(spark):
    body = (
        "<p title='a>b'> 1 &lt;b&gt;\n &amp;amp;&#x1F600;&nbsp; <b>bo<i>ld<br>on</p>"
        "<!-- <p>no</p> -->"
        '<script>var end = "</article>";</script>x < y<BR> <br/>last'
    )
    assert extract_paragraphs(spark, f"<article>{body}") == [
        ["1 <b> &amp;😀 bold on", "x < y", "last"]
    ]


def test_decodes_oversized_and_invalid_character_references():
    assert (
        extract_blocks(f"&#{'0' * 9000}65;&#{'9' * 9000};&#xD800;")[0][0]
        == "A\ufffd\ufffd"
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&;!-", "<p", "</p>", "<a href", "<script", "<!--"])
    )
)
def test_arbitrary_markup_yields_non_empty_normalised_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, *_ in extract_blocks("".join(fragments))
    )


def test_handles_edge_case_and_large_pages(spark):
    pages = [
        None,
        "",
        "<a " * 100_000,
        "<div>" * 50_000,
        "<article>" + "<p>x" * 30_000,
        GOOD,
        GOOD,
    ]
    assert extract_paragraphs(spark, *pages) == [
        [],
        [],
        [],
        [],
        ["x"] * 30_000,
        [GOOD],
        [GOOD],
    ]
    assert extract_paragraphs(spark) == []
    conflicting_df = with_conflicting_columns(
        create_df(spark, "html string", [(GOOD,)]), "text", "blocks", "labels"
    )
    (row,) = with_main_text(conflicting_df).collect()
    assert (row.text, row.blocks, len(row)) == (
        GOOD,
        "mine",
        len(conflicting_df.columns),
    )


def test_extract_page_texts_returns_article_text_without_shuffle(
    spark, medium_shop, capsys
):
    def extract_article(page: str) -> str:
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", body)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    result_df = queries.extract_page_texts(spark, medium_shop)
    assert "Exchange" not in get_query_plan(result_df, capsys)
    texts = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(medium_shop, "pages")
    }
    actual = {row.page_id: (row.text, row.n_chars) for row in result_df.collect()}
    assert actual == {page_id: (text, len(text)) for page_id, text in texts.items()}
