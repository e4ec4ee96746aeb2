"""Test the minimum cut against brute force, and main text extraction on synthetic pages."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakepub.llm.html_blocks import extract_blocks
from lakepub.llm.main_text import GraphCutCosts, extract_main_text
from lakepub.llm.min_cut import find_min_cut
from lakepub.runtime import create_local_dataframe
from tests.llm.corpora import generate_text

FIRST, SECOND, OTHER = (generate_text(seed, 70) + "." for seed in range(3))
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
UNMARKED_NAV_HTML = f"<div><ul>{LINKS}</ul></div>"
UNMARKED_NAV_HTML += f"<div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>"
PAGES = {
    f"""<!DOCTYPE html><html><head><title>{OTHER}</title><style>p {{}}</style>
    <script>var t = "</p>";</script><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul>{LINKS}</ul></nav><div id="cookieNotice"><p>{OTHER}</div><!-- <p>no</p> -->
    <article class="post tag-social"><header><h1>A &amp; B</h1><p>By someone</header>
    <p><b>{FIRST}<br><p> caf&eacute;\n &#x41;<i>b</i>c<br>d <div class="ad">{OTHER}</div>
    <p><a href="/">Only a link</a><p>{SECOND}<p hidden>{OTHER}<form><p>{OTHER}</p></form>
    <section class="comments"><article><p>{OTHER}</p></article></section></article>
    <aside><p>{OTHER}</p></aside><div><p>{OTHER}</p></div><footer>&copy; {OTHER}</footer>""": (
        f"A & B\n\n{FIRST}\n\ncafé Abc d\n\nOnly a link\n\n{SECOND}"
    ),
    UNMARKED_NAV_HTML: f"{FIRST}\n\nYes.\n\n{SECOND}",
    f"<nav>{LINKS}</nav><article><p>Hi</article><footer>{OTHER}": "Hi",
    f"""<form><nav>{LINKS}</nav><div class="sidebar-layout"><article><h1>Framed</h1><p>{FIRST}
    <div id="comments"><article><p>{OTHER}</article></div></article><p>{OTHER}</div></form>""": (
        f"Framed\n\n{FIRST}"
    ),
    f"<main><article><h1>Brief</h1><p>Hi</article><div><p>{OTHER}</div></main>": "Brief\n\nHi",
    f'<main><h1>Above</h1><div class="post"><p>{FIRST}<p>{SECOND}</div><p>{OTHER}</main>': (
        f"Above\n\n{FIRST}\n\n{SECOND}"
    ),
    f'<div id="content"><p>{FIRST}<p>End.</div><div><p>{OTHER}</div>': f"{FIRST}\n\nEnd.",
    f'<div><h1 class="post-title">Named</h1><p>{FIRST}</div>': f"Named\n\n{FIRST}",
    f"<div><p>{FIRST}</div><aside><article><h1>A teaser</h1><p>Read on</article></aside>": FIRST,
    f"</div></p>{FIRST}<![odd]>": FIRST,
    f"<nav>{LINKS}</nav>": "",
    "<article>" + "<div>" * 3000 + "<p>again" * 20_000: "\n\n".join(["again"] * 20_000),
    "": "",
    None: "",
}


def pages(spark, html_docs):
    rows = [(page_id, None, html) for page_id, html in enumerate(html_docs)]
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


@given(st.lists(st.integers(-6, 6), min_size=2, max_size=7), st.data())
def test_min_cut_minimizes_cost_then_selected_node_count(terminals, data):
    node_strategy = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(st.tuples(node_strategy, node_strategy, st.integers(0, 5)))
    )

    def compute_cost(labels):
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(
            weight for weight, label in zip(terminals, labels) if label
        ), sum(labels)

    expected = min(product([False, True], repeat=len(terminals)), key=compute_cost)
    assert tuple(find_min_cut(terminals, edges)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <svg> </svg> <b> <nav> <![ <!-- < &# x".split()
        )
    )
)
def test_malformed_html_yields_no_empty_blocks(fragments):
    assert all(block[0] for block in extract_blocks("".join(fragments)))


def test_extracts_full_article_text(spark):
    actual = extract_main_text(pages(spark, PAGES)).orderBy("page_id").collect()
    assert [row.text for row in actual] == list(PAGES.values())


def test_short_block_is_dropped_without_smoothness_costs(spark):
    unsmoothed = extract_main_text(
        pages(spark, [UNMARKED_NAV_HTML]),
        costs=GraphCutCosts(adjacent=0, same_parent=0),
    )
    assert unsmoothed.first().text == f"{FIRST}\n\n{SECOND}"


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    edge_case_cols = {
        "page_id": F.lit(None).cast("long"),
        "text": F.lit(1),
        "blocks": F.lit(2),
    }
    input_pages = pages(spark, ["<main>a</main>"] * 2).withColumns(edge_case_cols)
    actual = extract_main_text(input_pages, keep=["page_id", "text", "blocks"])
    assert actual.collect() == [(None, 2, "a", 1, 1)] * 2
    assert extract_main_text(input_pages.limit(0)).count() == 0
