"""Tests for HTML block parsing, the linear-chain CRF and text extraction on synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_rows
from wagebasket.llm import queries
from wagebasket.llm.crf import LinearChainCRF, compute_pair_marginals
from wagebasket.llm.html_blocks import parse_page
from wagebasket.llm.html_extraction import (
    generate_synthetic_pages,
    extract_main_text,
    sample_pages,
    train_extractor,
    train_weakly_supervised,
)
from wagebasket.llm.html_features import extract_block_features

PAGE_SCHEMA = "page_id long, url string, html string"
TAG_SOUP = r"</?(p|a|li|td|tr|h1|h2|div|svg|b)( hidden| id=ad)?/?>|[x <&!\[]"

TITLE = "River town opens its new bridge"
FIRST_PARAGRAPH = "After six years of work the bridge opened on Monday, and hundreds came to walk across it."
SECOND_PARAGRAPH = "The mayor said that the old ferry will keep running in summer, mostly for visitors."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>What comes next</h2><p>{SECOND_PARAGRAPH}</p><p>So be it.</p>"
MAIN_TEXT = "\n".join(
    [TITLE, FIRST_PARAGRAPH, "What comes next", SECOND_PARAGRAPH, "So be it."]
)
NAV_LINKS = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/sport">Sport</a>'
)
COMMENT_TEXT = (
    "I have lived here for forty years and never thought that I would see the day. " * 6
)

LAYOUTS = [
    f"""<header><h1><a href="/">The Courier</a></h1><p>News since 1901</p>
    <nav>{NAV_LINKS}</nav></header>
    <main><article>{ARTICLE_HTML}<footer>Filed under towns</footer></article>
    <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
    <aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; The Courier</footer>""",
    f"""<body class="has-sidebar"><div id="cookieBar">We use cookies to count our readers.</div>
    <div class="top-menu">{NAV_LINKS}</div><div class="post-body">
    {ARTICLE_HTML.replace("<h2>", '<div class="ad-slot"><p>Boats at half price, today.</p></div><h2>')}
    </div>
    <div class="comment-list"><div class="content"><p>{COMMENT_TEXT}</p></div></div>
    <form><p>Get our letter every morning.</p><input><button>Go</button></form>""",
    f"""<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div>
    <div><h3>3 Comments</h3><p>{COMMENT_TEXT}</p></div></div><div>All rights reserved.</div>""",
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td>&copy; The Courier</table>",
    f"""<form id="page"><nav>{NAV_LINKS}</nav><article>
    {ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")}
    <div class="comments"><p>{COMMENT_TEXT}</p></div></article></form>""",
    f"<div>{NAV_LINKS}</div><div>{ARTICLE_HTML.replace('<p>', '').replace('</p>', '<br>')}</div>",
    f"""<div class="topnav">{NAV_LINKS}</div><div>{ARTICLE_HTML}<div class="commentlist">{COMMENT_TEXT}</div></div>
    <div>{f'<article><h3><a href="/">Next</a></h3><p>{SECOND_PARAGRAPH}</p></article>' * 3}</div>""",
    ARTICLE_HTML,
]

# Hand-labelled cases: the HTML inserted into the article, and the text it should add to the output.
THIRD_PARAGRAPH = "Shops on the far bank expect twice as many customers, and rents have begun to rise."
AD_TEXT = "Boats at half price, only today."
INSERTED_BLOCK_CASES = [
    (
        f'<section id="social-impact"><h2>Effects</h2><p>{THIRD_PARAGRAPH}</p></section>',
        f"Effects\n{THIRD_PARAGRAPH}",
    ),
    (
        f'<section id="legal-background"><p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></section>',
        f"{THIRD_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    (
        f'<section id="social-impact"><p>{THIRD_PARAGRAPH}</p></section>',
        THIRD_PARAGRAPH,
    ),
    (
        f'<div id="rail-history"><h2>Rail history</h2><p>{THIRD_PARAGRAPH}</p></div>',
        f"Rail history\n{THIRD_PARAGRAPH}",
    ),
    (f'<div class="commentary"><p>{THIRD_PARAGRAPH}</p></div>', THIRD_PARAGRAPH),
    (f'<div class="popularity"><p>{THIRD_PARAGRAPH}</p></div>', THIRD_PARAGRAPH),
    (
        '<p>It is a <span class="legal-term">toll road</span>, too.</p>',
        "It is a toll road, too.",
    ),
    (
        '<p>See the <a class="related" href="/">old plan</a> too.</p>',
        "See the old plan too.",
    ),
    ('<pre>x = 1 <span class="comment"># metres</span></pre>', "x = 1 # metres"),
    (
        f'<p>{THIRD_PARAGRAPH} <span class="advert">{AD_TEXT}</span></p>',
        THIRD_PARAGRAPH,
    ),
    (
        f'<p>{THIRD_PARAGRAPH}<span class="advert">{AD_TEXT}</span> {FIRST_PARAGRAPH}</p>',
        f"{THIRD_PARAGRAPH} {FIRST_PARAGRAPH}",
    ),
    (f'<span class="advert">{AD_TEXT}</span>', None),
    (f'<ins class="adsbygoogle">{AD_TEXT}</ins>', None),
    (f'<cookie-banner role="dialog"><p>{COMMENT_TEXT[:77]}</p></cookie-banner>', None),
    ("<cookie-banner>This site remembers you. <b>Accept</b></cookie-banner>", None),
    (f'<div class="acme-ad-728"><p>{AD_TEXT}</p></div>', None),
    (f'<div class="wp-social-icons">{NAV_LINKS}</div>', None),
    (f'<div id="fb-comments"><h3>Comments</h3><p>{COMMENT_TEXT}</p></div>', None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_weakly_supervised(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p><i>f</div>g</p>h<hr>i",
            ["a bc d", "e", "fg", "h", "i"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;&eacute; 1 < 2",
            ["<b> &amp; 😀 é 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>c --><style>p{}</style>a',
            ["a"],
        ),
        (
            '<p hidden>x<p>a<span style="display: none">x</span><noscript><p>x</noscript>b',
            ["ab"],
        ),
        (
            '<p title="a>b">a<![odd]>&#' + "9" * 5000 + ";",
            ["a\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=range(6),
)
def test_parses_html_into_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@settings(max_examples=500, deadline=None)
@given(st.lists(st.from_regex(TAG_SOUP, fullmatch=True)))
def test_parser_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert len(extract_block_features(page)[0]) == len(page.blocks)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng, size = np.random.default_rng(seed), 6
    emissions = rng.normal(size=size)
    transitions = rng.normal(size=(size, 2, 2))
    scores = transitions + emissions[:, None, None] * [0, 1]
    path_weights, expected = {}, np.zeros_like(scores)
    for labels in product((0, 1), repeat=size):
        path = range(size), (0, *labels[:-1]), labels
        path_weights[labels] = np.exp(scores[path].sum())
        expected[path] += path_weights[labels]
    crf = LinearChainCRF(dict(zip("abcdef", emissions.tolist())), transitions.tolist())
    assert tuple(crf.decode("abcdef", range(size))) == max(
        path_weights, key=path_weights.get
    )
    marginals = compute_pair_marginals(
        np.concatenate([scores[:2], scores]), np.array([2, size])
    )
    assert marginals[2:] == pytest.approx(expected / sum(path_weights.values()))


def test_extracts_same_text_from_every_layout(spark, model):
    pages = spark.createDataFrame(
        [(n, None, page) for n, page in enumerate(LAYOUTS)], PAGE_SCHEMA
    )
    expected = [(n, None, MAIN_TEXT) for n in range(len(LAYOUTS))]
    assert_same_rows(extract_main_text(pages, model), expected)


def test_separates_content_from_boilerplate_despite_misleading_names(spark, model):
    rows, expected = [], []
    for page_id, (layout, (snippet, text)) in enumerate(
        product(LAYOUTS[:3], INSERTED_BLOCK_CASES)
    ):
        rows.append(
            (page_id, snippet, layout.replace("<p>So be it", f"{snippet}<p>So be it"))
        )
        added_text = f"{text}\n" if text else ""
        expected.append(
            (page_id, snippet, MAIN_TEXT.replace("So be it", f"{added_text}So be it"))
        )
    actual = collect_rows(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA), model)
    )
    assert [row[:2] for row in actual if row not in expected] == []


def test_trains_on_long_labelled_pages_within_byte_limit(spark):
    articles = [
        [f"{FIRST_PARAGRAPH} {page} {i}." for i in range(1400)] for page in range(5)
    ]
    rows = [
        (f"<nav>{NAV_LINKS}</nav><p>{'<p>'.join(lines)}", "\n".join(lines))
        for lines in articles
    ]
    labelled = spark.createDataFrame(rows * 2, "html string, main_text string")
    assert min(len(html) for html, _ in rows) > 2**17
    assert sample_pages(labelled, 4, 2**30).count() == 4
    assert sample_pages(labelled, 9, 300_000).count() == 2
    texts = extract_main_text(labelled, train_extractor(labelled), keep=["main_text"])
    assert all(expected == actual for expected, actual in collect_rows(texts))


def test_held_out_accuracy(spark, model):
    pages = generate_synthetic_pages(spark, 300, seed=10**6)
    pairs = collect_rows(extract_main_text(pages, model, keep=["main_text"]))
    expected, actual = (
        {(page, block) for page, text in enumerate(texts) for block in text.split("\n")}
        for texts in zip(*pairs)
    )
    assert len(expected & actual) > 0.97 * max(len(expected), len(actual))


def test_handles_edge_case_rows(spark, model):
    long_page = "<div>" * 5000 + f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "u", long_page),
    ]
    texts = ["", "", MAIN_TEXT, MAIN_TEXT, "\n".join([FIRST_PARAGRAPH] * 20_000)]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert_same_rows(
        extract_main_text(pages, model), [(*r[:2], t) for r, t in zip(rows, texts)]
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, medium):
    expected = []
    for page_id, url, source in collect_rows(
        queries.read_table(spark, medium, "pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium), expected)
