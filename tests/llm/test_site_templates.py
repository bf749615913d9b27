"""Main-text extraction. The sites, comments and malformed markup are synthetic test data."""

import pytest

from lanebook.llm.html_tree import Page
from lanebook.llm.site_templates import extract_main_text
from tests.llm.corpora import prose, with_colliding_columns
from tests.support import collect_rows, table

QUOTE = "A sentence that several articles quote."


def make_pages_df(spark, rows):
    return with_colliding_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def make_article_lines(page_id: int) -> list[str]:
    return [prose(page_id, 40), *[QUOTE] * (page_id % 3 == 0), prose(100 + page_id, 30)]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup, so its template is only detectable by frequency."""
    return (
        f'<div id="x{page_id}"><div>Welcome to the site</div><div>Offer {page_id % 2} of the week</div></div>'
        f"<div><div>{to_html_paragraphs(make_article_lines(page_id))}<div>Tell a friend</div></div>"
        f"<div>{prose(-1, 300)}</div></div>"
    )


# Maps the HTML of a standalone page to its expected main text.
SINGLE_PAGE_CASES = {
    "<html><head><title>No</title><style>p{}</style></head><body class='has-sidebar'>"
    "<header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>Accept</div>"
    "<main><article><header><h1>Fish &amp; chips</h1></header><p>One  <b>bo</b>ld\n&nbsp;word"
    "<p hidden>No<div class=ad>Buy</div><script>var t='</p>'</script><!-- <p>No</p> -->"
    "<ul><li>caf&eacute; &#8364;5<li><a href='a>b'>&lt;b&gt;</a></ul><form>Search</form>"
    "<section id=comments><article>First!</article></section></article>"
    f"<aside><article>{prose(1, 90)}</article></aside></main><footer>Imprint</footer>": (
        "Fish & chips\nOne bold word\ncafé €5\n<b>"
    ),
    "<DIV><A>Home</A> | <A>News</A></DIV><H1>Title</H1><DIV><P>1 < 2</span></td><BR>end": (
        "Title\n1 < 2\nend"
    ),
    f"<form><nav>Home</nav><div>{to_html_paragraphs(make_article_lines(1))}</div></form>": "\n".join(
        make_article_lines(1)
    ),
    "<div class=sidebar-left><div class=sidebar>Tags</div><main>The text</main></div>": "The text",
    f"<article>{'<div>' * 5000}deep": "deep",
    f"<article>{to_html_paragraphs([prose(n, 50) for n in range(3000)])}": "\n".join(
        prose(n, 50) for n in range(3000)
    ),
    "<p>cut off<script>var a = 1": "cut off",
    f"<p>&#{'0' * 5000}65;&#{'1' * 5000};&#1114112;&#128512;": "A\ufffd\ufffd\U0001f600",
    "<nav>Only a menu</nav><article></article>": "",
    "plain text": "plain text",
    "": "",
    None: "",
}


@pytest.mark.parametrize("routes", ["spark", "as_if_large"])
def test_removes_per_host_boilerplate_and_preserves_articles(spark, request, routes):
    request.getfixturevalue(routes)
    site_pages = [
        (i, f"https://user@News.example:{i}/{i}", make_non_semantic_page(i))
        for i in range(12)
    ]
    duplicates = [site_pages[0]] * 30 + [
        (None, "//news.example/print", make_non_semantic_page(0) + "<p>Print view")
    ]
    offsite_pages = [
        (20, "http://other.example", make_non_semantic_page(1)),
        (21, None, make_non_semantic_page(1)),
    ]
    actual = collect_rows(
        extract_main_text(make_pages_df(spark, site_pages + duplicates + offsite_pages))
    )

    assert [(row[0], row[2]) for row in actual[:-3]] == [
        (i, "\n".join(make_article_lines(i))) for i in [*[0] * 30, *range(12)]
    ]
    assert all(row[3] > 1000 and row[4] == 0 for row in actual[:-3])
    assert all("Welcome to the site" in row[2] for row in actual[-3:-1])
    assert actual[-1][2] == "\n".join([*make_article_lines(0), "Print view"])


def test_extracts_single_page_text_using_markup(spark):
    rows = [
        (i, f"http://site{i}.example", html) for i, html in enumerate(SINGLE_PAGE_CASES)
    ]
    extracted_df = extract_main_text(make_pages_df(spark, rows))
    assert collect_rows(extracted_df, "page_id", "text") == [
        *enumerate(SINGLE_PAGE_CASES.values())
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(make_pages_df(spark, []))) == []


def test_digest_depends_on_structure_and_text_but_not_attributes():
    def compute_digest(html: str) -> int:
        return Page(html).elements[0].digest

    menu = "<ul><li>a</li><li>b</li></ul>"
    assert compute_digest(menu) == compute_digest(
        '<UL id="7">\n<li class=on><i>a</i><li> b</ul>'
    )
    different_menus = ["<ul><li>b<li>a</ul>", "<ol><li>a<li>b</ol>", "<ul><li>ab</ul>"]
    assert compute_digest(menu) not in map(compute_digest, different_menus)
