"""Test main-text extraction on synthetic HTML pages, some of them deliberately malformed."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.html_blocks import page_blocks
from gangway.llm.main_text import with_main_text
from gangway.llm.queries import extract_main_text
from tests.helpers import get_query_plan, values
from tests.llm.texts import add_conflicting_columns

ENGLISH_PARAGRAPH = (
    "The ferry left the harbour at dawn, and by the time it had passed the lighthouse most of the "
    "passengers were asleep on the benches of the upper deck."
)
GERMAN_PARAGRAPH = (
    "Das Wetter schlug am Nachmittag um, und die Mannschaft hatte mit den Wellen so viel zu tun, "
    "dass sich niemand mehr um das Gepäck auf dem Deck kümmerte."
)
KEYWORD_SPAM = " ".join(["cheap ferry tickets harbour deals"] * 6)
NAV_LINKS = '<div><a href="/a">Home</a> | <a href="/b">All timetables</a></div>'

CASES = {
    "short blocks between good ones stay": (
        f"{NAV_LINKS}<div><p>{ENGLISH_PARAGRAPH}</p><h2>Later</h2><p>It rained.</p><p>{GERMAN_PARAGRAPH}</p></div>{NAV_LINKS}",
        [ENGLISH_PARAGRAPH, "Later", "It rained.", GERMAN_PARAGRAPH],
    ),
    "short blocks between bad ones go": (
        f"{NAV_LINKS}<p>Sign in</p>{NAV_LINKS}<p>{ENGLISH_PARAGRAPH}</p>",
        [ENGLISH_PARAGRAPH],
    ),
    "the nearer neighbour decides": (
        f"{NAV_LINKS}<div>Tuesday</div><div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</p><p>The end.</p></div>"
        f"<div>Made by Example</div>{NAV_LINKS}",
        ["Title", ENGLISH_PARAGRAPH, "The end."],
    ),
    "long blocks need stop words": (
        f"<div>{ENGLISH_PARAGRAPH}</div><div>{KEYWORD_SPAM}</div><div>{GERMAN_PARAGRAPH}</div>",
        [ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH],
    ),
    "link density": (
        f'<p>{ENGLISH_PARAGRAPH} <a href="/x">More</a></p><p><a href="/y">{GERMAN_PARAGRAPH}</a> More</p>',
        [f"{ENGLISH_PARAGRAPH} More"],
    ),
    "furniture goes however well it reads": (
        f'<header><p>{GERMAN_PARAGRAPH}</p></header><div class="cookie-notice">{GERMAN_PARAGRAPH}</div><p>{ENGLISH_PARAGRAPH}</p>'
        f'<aside>{GERMAN_PARAGRAPH}</aside><form><p>{GERMAN_PARAGRAPH}</p></form><div role="dialog">{GERMAN_PARAGRAPH}</div>'
        f'<ol id="userComments"><li><article>{GERMAN_PARAGRAPH}</article></ol><footer>{GERMAN_PARAGRAPH}</footer>',
        [ENGLISH_PARAGRAPH],
    ),
    "an article keeps its short and odd blocks": (
        "<p>Teaser</p><article><header><h1>Title</h1><p>By Example</p></header><p>One.</p><div "
        f'class="ad">Buy</div><p>Two.</p><div>{KEYWORD_SPAM}</div>{NAV_LINKS}<p>See</p>{NAV_LINKS}</article>',
        ["Title", "One.", "Two.", KEYWORD_SPAM],
    ),
    "a teaser is not the article": (
        f"<div><article>Next story</article></div>{NAV_LINKS}<div><p>{ENGLISH_PARAGRAPH}</p></div>",
        [ENGLISH_PARAGRAPH],
    ),
    "a wrapper is no furniture": (
        f'<form><div class="sidebar-layout"><h1>Title</h1><p class="has-ads">{ENGLISH_PARAGRAPH}</div></form>',
        ["Title", ENGLISH_PARAGRAPH],
    ),
    "a page of only short paragraphs": (
        f"{NAV_LINKS}<div><h1>Title</h1><p>Closed today.</p></div><div>Imprint</div>",
        ["Title", "Closed today."],
    ),
    "scripts, styles and hidden text": (
        f'<title>T</title><style>p{{}}</style><p>{ENGLISH_PARAGRAPH}<script>x="</p>"</script><!-- <p>c -->'
        f'<button>Go</button></p><p hidden>{GERMAN_PARAGRAPH}</p><p style="display: none">{GERMAN_PARAGRAPH}</p>',
        [ENGLISH_PARAGRAPH],
    ),
    "references, white space and inline markup": (
        "<main><p> caf&eacute;&#33;\n\t&lt;b&gt;&nbsp;&amp;amp; un<i>sure</i><br>a<br> <br>b",
        ["café! <b> &amp; unsure a", "b"],
    ),
    "unclosed and stray tags": (
        f'<NAV><UL><LI><A HREF=/>Home</NAV></b></div><P><B>{ENGLISH_PARAGRAPH}<P>1 < 2<P>{GERMAN_PARAGRAPH}<a href="',
        [ENGLISH_PARAGRAPH, "1 < 2", GERMAN_PARAGRAPH],
    ),
    "plain text": (ENGLISH_PARAGRAPH, [ENGLISH_PARAGRAPH]),
    "only furniture": (f"<nav>{ENGLISH_PARAGRAPH}</nav>{NAV_LINKS}", []),
}


@pytest.fixture(scope="module")
def extracted(documents_of):
    pages_df = documents_of(source for source, _ in CASES.values()).toDF(
        "page_id", "html"
    )
    return dict(zip(CASES, values(with_main_text(pages_df), "text")))


@pytest.mark.parametrize("case", CASES)
def test_block_classification_rules(extracted, case):
    assert extracted[case] == "\n\n".join(CASES[case][1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> </table> <a> </a> <article> <nav/> <br> <svg> "
            "<script> <![ <! <!-- <? </ < > & &#x &#99999999999; word \n".split(" ")
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block.text.strip() == block.text for block in page_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "fault", ["<a ", "<!--", '<a b="', "</", "<![", "<", "<script>", "9"]
)
def test_repeated_malformed_markup_parses_in_linear_time(fault):
    assert (
        page_blocks(f"<p>{ENGLISH_PARAGRAPH}</p>&#{fault * 200_000}")[1].text
        == ENGLISH_PARAGRAPH
    )


def test_edge_case_rows_and_very_large_pages(documents_of):
    large_page = f"<p>{ENGLISH_PARAGRAPH}</p><p>Yes.</p>" * 10_000
    sources = [
        None,
        "",
        " ",
        ENGLISH_PARAGRAPH,
        ENGLISH_PARAGRAPH,
        large_page,
        "<div>" * 50_000 + ENGLISH_PARAGRAPH,
    ]
    pages_df = documents_of([(None, ENGLISH_PARAGRAPH), *enumerate(sources)]).toDF(
        "page_id", "html"
    )
    result = with_main_text(
        add_conflicting_columns(pages_df, "text", "row", "blocks", "labels")
    )
    assert result.columns == ["page_id", "html", "text", "row", "blocks", "labels"]
    expected = [
        ENGLISH_PARAGRAPH,
        "",
        "",
        "",
        ENGLISH_PARAGRAPH,
        ENGLISH_PARAGRAPH,
        "\n\n".join([ENGLISH_PARAGRAPH, "Yes."] * 10_000),
        ENGLISH_PARAGRAPH,
    ]
    assert values(result, "text", "blocks") == [(text, "blocks") for text in expected]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_full_articles_without_shuffle(spark, small_dir):
    result = extract_main_text(spark, small_dir)
    expected = set()
    for page in pd.read_parquet(f"{small_dir}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.add((page.page_id, page.url, text, len(text)))
    assert set(result.collect()) == expected
    assert "Exchange" not in get_query_plan(result)
