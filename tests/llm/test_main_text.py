"""Article extraction tests. All pages in this file, including malformed ones, are synthetic."""

import random
import time
from itertools import combinations, product

import pytest

from tallyfit.llm import main_text
from tallyfit.llm.min_cut import find_source_side
from tallyfit.llm.page_blocks import parse_blocks
from tallyfit.sources.tables import read_table, create_local_df
from tests.llm.odd_rows import prose, with_conflicting_columns

A, B, C, OTHER = (f"{prose(seed, 45)}." for seed in range(4))
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
READER_COMMENTS = (
    "<h3>Two readers say</h3>" + f"<div><div>A reader</div><p>{OTHER}</p></div>" * 2
)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
LAYOUTS = {
    "semantic": f"""<header><p>Site name</p><nav><ul>{MENU}</ul></nav></header>
        <div class="cookie-notice"><p>{OTHER}</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{A}</p><div class=ad>{OTHER}</div>
        <p>Short.</p><aside><p>{OTHER}</p></aside><p>{B}</p><form><label>{OTHER}</label></form>
        <p>{C}</p><footer>Filed under news</footer></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <p>{OTHER}</p><footer><p>{OTHER}</p></footer>""",
    "named divs": f"""<body class="has-sidebar"><form><div id="header">{OTHER}</div>
        <div class="layout-with-sidebar"><div class="post-content category-social"><h1>Title</h1>
        <div>{A}</div><div>Short.</div><div>{B}<br>{C}</div></div>
        <div class="sideBar"><p>{OTHER}</p></div></div>
        <div class="commentList">{OTHER}</div></form>""",
    "bare divs": f"""<div><ul>{MENU}</ul></div><div><div>Sign up today</div></div>
        <div><div><h1>Title</h1><p>{A}<p>Short.<p>{B}<p>{C}</div></div>
        <div><ul>{MENU}</ul><div>© 2024 Example | All rights reserved.</div></div>""",
    "table": f"""<table><tr><td><a href=a>Home</a><br><a href=b>News</a><td><h2>Title</h2>
        <p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p><tr><td>© Example</table>""",
    "unnamed prose around it": f"""<div class=x1><p>{OTHER}</p></div><div class=x2>
        <div class=x3><div><h1>Title</h1></div><div>{BODY}</div></div><div class=x4>{READER_COMMENTS}</div>
        <div class=x5><h3>About us</h3><p>{OTHER}</p><p>{OTHER}</p></div></div><p>{OTHER}</p>""",
    "remarks within main": f"<main><div><h1>Title</h1>{BODY}</div><div>{READER_COMMENTS}</div></main>",
    "teasers as articles": f"""<article><h1>Title</h1>{BODY}</article>
        <div><article><h2>Next</h2><p>{OTHER}</p></article><article>{OTHER}</article></div>""",
    "cut by an advert": f"""<div class=x1><h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p></div>
        <div class=x2><p>{OTHER}</p></div><div class=x1><p>{C}</p></div><div>{READER_COMMENTS}</div>""",
    "sections": f"""<section id=a><h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p></section>
        <section id=b><p>{C}</p></section><div>{READER_COMMENTS}</div>""",
    "lead apart from the body": f"""<div><div><h1>Title</h1><p>{A}</p></div>
        <div><p>Short.</p><p>{B}</p><p>{C}</p></div></div><div>{READER_COMMENTS}</div>""",
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav>": "",
    A: A,
    f"<title>No</title><script>a = '</p><p>{B}'</script><p>{A}<!-- <p>{B} -->": A,
    f"<p>{A}</p><style>{B}": A,
    f"<p>{A}</p><p style='visibility: hidden'>{B}</p>": A,
    "<h1>A headline and nothing else</h1>": "A headline and nothing else",
    f"</div></p><p title='a>b'>{A}<svg><text>{B}</text></svg><p hidden>{B}</p><a href='": A,
    "<article>a<b>b</b> &amp;amp; &#233;&#x41;&nbsp;\n c < d<br>e</article>": "ab &amp; éA c < d e",
    f"<article>&#{'9' * 5000};</article>": "\ufffd",
    "<article>" + "<p>again</p>" * 20_000: " ".join(["again"] * 20_000),
    "<div>" * 20_000 + A: A,
}


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return main_text.fit_block_weights(read_table(spark, small_dir, "pages"))


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string, text string")
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-9, 9) for _ in range(8)]
    pairs = rng.choices([*combinations(range(8), 2)], k=11)
    edges = [(*pair, rng.randint(0, 6)) for pair in pairs]

    def compute_cost(labels) -> tuple[int, int]:
        cut_capacity = sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )
        return cut_capacity - sum(
            gain for gain, selected in zip(terminals, labels) if selected
        ), sum(labels)

    assert tuple(find_source_side(terminals, edges)) == min(
        product([False, True], repeat=8), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    for model in (weights, tuple(main_text.PRIOR_WEIGHTS.values())):
        assert (
            main_text.extract_article_text(LAYOUTS[layout], model)
            == f"Title {A} Short. {B} {C}"
        )


def test_article_includes_paragraphs_in_plain_sibling_divs(weights):
    intro = f"<div><h1>Title</h1><p>{A} {B} {C}</p></div>"
    shared_div = f"<div><p>{B}</p><p>{C}</p></div>"
    assert (
        main_text.extract_article_text(intro + shared_div, weights)
        == f"Title {A} {B} {C} {B} {C}"
    )
    separate_divs = f"<div><p>{B}</p></div>" * 12
    assert (
        main_text.extract_article_text(intro + separate_divs, weights)
        == f"Title {A} {B} {C}" + f" {B}" * 12
    )


def test_ambiguous_block_is_classified_by_its_neighbours(weights):
    block = "<div>A few words</div>"
    article_html = f"<div>{A}</div>{block}<div>{B}</div>"
    assert (
        main_text.extract_article_text(article_html, weights) == f"{A} A few words {B}"
    )
    assert (
        main_text.extract_article_text(
            f"<ul>{MENU}</ul>{block}<ul>{MENU}</ul>", weights
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", '<a b="c ', "<!--", "<script>", "</p>", "&#"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_extract_handles_edge_case_pages(spark):
    rows = [(i % 3 or None, html, "old") for i, html in enumerate(EDGE_CASE_PAGES)]
    docs = pages(spark, rows * 2)
    actual = main_text.extract(docs, main_text.fit_block_weights(docs))[
        "html", "text"
    ].collect()
    assert len(actual) == 2 * len(EDGE_CASE_PAGES) and set(actual) == set(
        EDGE_CASE_PAGES.items()
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    prior = main_text.fit_block_weights(pages(spark, []))
    assert prior == tuple(main_text.PRIOR_WEIGHTS.values())
    assert main_text.extract(pages(spark, []), prior).collect() == []


def test_random_markup_yields_words_in_order_without_duplicates():
    tags = "div p h1 article section li td button svg a main form".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        "<hr>",
        "<b hidden>",
    ]
    rng = random.Random(0)
    prior = tuple(main_text.PRIOR_WEIGHTS.values())
    for _ in range(3000):
        html = "".join(
            rng.choice([*fragments, "</b>", *[f" {n} "] * 12]) for n in range(40)
        )
        positions = [
            int(word) for word in main_text.extract_article_text(html, prior).split()
        ]
        assert positions == sorted(set(positions))
