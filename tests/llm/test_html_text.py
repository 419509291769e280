import html
import re
import time

import pyarrow as pa
import pytest

from feedweir.llm.corpus import read_table
from feedweir.llm.html_text import extract_main_text, main_text
from feedweir.llm.queries import page_main_text
from tests.llm import layouts
from tests.llm.support import make_df, make_prose, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_paragraph(seed, count):
    return make_prose(seed, count).replace("\n", " ")


TITLE = "A made-up headline"
FIRST = make_paragraph(1, 90)
SECOND = make_paragraph(2, 60)
ARTICLE = [TITLE, FIRST, "More", "one", "two", "Quoted", SECOND, "End."]
BODY = f"""<h1>{TITLE}</h1><p>{FIRST}<h2>More</h2><ul><li>one<li>two</ul>
    <blockquote><p>Quoted</blockquote><p>{SECOND}</p><p>End.</p>"""
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_paragraph(n, 3)}</a>" for n in range(12))
    + "</ul>"
)
SIDEBAR = f"<h3>About</h3><p>{make_paragraph(3, 40)}</p>"
NOTE = make_paragraph(4, 30)


def make_comments_html(attributes: str) -> str:
    return "".join(
        f"<div {attributes}><b>reader{n}</b><p>{make_paragraph(n, 50)}</p></div>"
        for n in range(10, 19)
    )


LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOTE}</header><nav>{MENU}</nav>
        <main><article>{BODY}
        <aside>{SIDEBAR}</aside><form><p>{NOTE}<button>Go</button></form></article>
        <section id=comments><article>{make_comments_html("")}</article></section></main><footer>{NOTE}""",
    "named boxes": f"""<div class="page with-sidebar"><div id=topMenu>{MENU}</div>
        <div class=cookie-bar>{NOTE}</div>
        <div class=text>{BODY}<div class="ad-slot">{NOTE}</div></div>
        <div class=sidebar>{SIDEBAR}</div>{make_comments_html("class=comment")}</div>""",
    "generated names": f"""<div class=x1a>{MENU}</div><div class=q7z>{NOTE}</div>
        <div class=k2b>{BODY}
        {MENU}</div><div class=z9c>{SIDEBAR}</div><div class=m3d>{make_comments_html("class=r4e")}</div>""",
    "unnamed boxes": f"""<div><div>{MENU}</div><div><p>{NOTE}</p></div><div>{BODY}</div>
        <div>{SIDEBAR}</div><div>{make_comments_html("")}</div></div>""",
    "table in a form": f"""<form><table><tr><td>{MENU}<td>{BODY}<td>{SIDEBAR}
        <tr><td colspan=3>{NOTE}</table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<html><title>T</title><body>{LAYOUTS[layout]}").split("\n\n")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "wrap", ["<p>{}</p>", "<div class=t>{}</div>", "{}<br> <br>", "<div><p>{}</div>"]
)
def test_density_ratios_detect_article_without_semantic_markup(wrap):
    blocks = [FIRST, "Short.", SECOND]
    page = f"""<div>{MENU}</div><div>{NOTE}</div><div>{"".join(map(wrap.format, blocks))}</div>
        <div>{SIDEBAR}</div><div>{make_comments_html("")}</div>"""
    assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize("style", layouts.STYLES)
def test_removes_boilerplate_from_generated_pages(style):
    for seed in range(200):
        page, blocks = layouts.make_page(style, seed)
        assert main_text(page).split("\n\n") == blocks, seed


def test_preserves_tables_and_sections_within_article():
    page = f"""<article><header><h1>{TITLE}</h1></header><section><p>{FIRST}</section>
        <section><h2>More</h2><table><tr><th>a<td>1</table></section></article>"""
    assert main_text(page).split("\n\n") == [TITLE, FIRST, "More", "a", "1"]


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='a social'><header><h1>{0}</h1></header><div class=b>{1}</div></article>",
        "<div class='x has-sidebar'><h1>{0}</h1><div class=b>{1}</div></div>",
        "<main><p>{2}<article><h1>{0}</h1>{1}</article><p>{2}</main>",
        "<div><h1>{0}</h1>{1}</div><div><article><p>{2}</article><b>x</b><article><p>{2}</article>",
    ],
)
def test_short_article_keeps_headline_and_excludes_boilerplate(layout):
    page = f"<div><h1>The site</h1></div>{layout.format(TITLE, f'<p>{SECOND}<p>End.', NOTE)}"
    assert main_text(page).split("\n\n") == [TITLE, SECOND, "End."]


def test_strips_markup_and_decodes_html_entities():
    page = """<SCRIPT>a = "<p>no</p>"</script><!-- <p>no --><p title="a>b">  1 < 2 &amp;&#x41;
        <b>bo</b>ld<br>&lt;i&gt; <a href=x>link</a><span hidden>no<span>no</span>no</span>
        on&hellip;
        <p style="display: none">no<p>cut <a href="sho"""
    assert main_text(page) == "1 < 2 &A bold <i> link on…\n\ncut"


@pytest.mark.parametrize(
    "part", ["<div>", "</div>", "<a '", '<a b="', "<!--", "<p>x", "&", "<script>"]
)
def test_parses_malformed_html_in_linear_time(part):
    start_time = time.monotonic()
    main_text(part * 50_000)
    assert time.monotonic() - start_time < 20


def test_preserves_edge_case_long_and_duplicate_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000
    pages = [None, "", f"<nav>{MENU}</nav>", "plain text", "plain text", long_page]
    pages_df = with_conflicting_columns(
        make_df(spark, pa.schema({"html": pa.string()}), zip(pages)), "text"
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == [
        "",
        "",
        "",
        "plain text",
        "plain text",
        "\n\n".join([FIRST] * 5000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_full_article_from_every_sample_page(spark, data_root):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_rows(read_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_main_text(spark, data_dir)) == expected
