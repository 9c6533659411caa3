"""Tests for leaf block parsing, labeller gradients, and main text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, replace

from offercast.llm import block_labeller, lstm, queries
from offercast.llm.extraction import MainTextExtractor
from offercast.llm.html_blocks import join_block_text, parse_leaf_blocks
from offercast.operators.small_tables import constant_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_sorted_rows

# A synthetic article and reader comment, embedded in synthetic page layouts.
TITLE = "Bridge delayed"
FIRST_PARAGRAPH = (
    "The committee met on Tuesday to discuss the bridge, and asked for more studies."
)
SECOND_PARAGRAPH = "Residents have waited for nearly a decade, and many say that they have lost all patience."
COMMENT = "I think this is a terrible idea, and the council should be ashamed of how long it takes."
LAYOUTS = [
    f"""<header><h1>News</h1><nav><a href="/">Home</a></nav></header><main><article>
    <header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<aside>{COMMENT}</aside><p>{SECOND_PARAGRAPH}</p>
    <section class="comments"><article><p>{COMMENT}</article></section></article>
    <form><label>Email</label><input></form></main><aside><p>{COMMENT}</aside><footer>Imprint""",
    f"""<div id="top"><a href="/">Home</a> <a href="/n">News</a></div>
    <div class="cookie-banner">We use cookies to improve your experience.</div>
    <div id="mainContent"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy shoes today</div>
    <p>{SECOND_PARAGRAPH}</p></div><div id="comments"><h3>3 comments</h3><div><p>{COMMENT}</p></div></div>
    <div class="site-footer">&copy; 2020 News</div>""",
    f"""<div class="x1"><a href="/">Home</a> | <a href="/s">Sport</a></div>
    <div class="x2"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
    <div class="x3"><h3>Comments</h3><div><b>Ann says:</b><p>{COMMENT}</p></div>
    <div><b>Bob says:</b><p>{COMMENT}</p></div></div><div class="x4">Copyright 2020 News</div>""",
    f"""<table><tr><td><a href="/">Home</a><br><a href="/s">Sport</a>
    <td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td class="footer">&copy; 2020</table>""",
]
MENU = "<nav><a href=/>Home</a></nav>"
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEASER = f"<article><h1>Other story</h1><p>{COMMENT}</p></article>"
LAYOUTS += [
    f"""<div class="has-sidebar">{MENU}<article>{ARTICLE.replace("h1", "h2")}</article>
    <aside><p>{COMMENT}</p></aside></div><footer>Imprint""",
    f"""<form>{MENU}<div class="content">{ARTICLE}</div><div class="sidebar"><p>{COMMENT}</div>""",
    f"{MENU}<article>{ARTICLE}</article><aside>{TEASER * 3}</aside><footer>Imprint",
    f"""{MENU}<article>{ARTICLE}</article><section id="comments"><h1>Comments</h1>
    {f"<article><p>{COMMENT}</p></article>" * 30}</section>""",
    f"""<site-header>News of the day</site-header><cookie-banner>We use cookies.</cookie-banner>
    <article>{ARTICLE}</article><site-footer>Imprint and more</site-footer>""",
]


def make_pages_df(spark, html_pages):
    rows = [(n, None, page) for n, page in enumerate(html_pages)]
    return constant_table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def extractor(spark, small_dir):
    return MainTextExtractor.fit(queries.table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c&amp;lt; &#233;&nbsp;\n d<p><i>e<br>f",
            ["a bc&lt; é d", "e", "f"],
        ),
        (
            "<title>t</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- c -->",
            ["ab"],
        ),
        (
            "</div>a < b<![if x]><![bogus[ c ]]><ul><li>d<li>e</ul>f",
            ["a < b", "d", "e", "f"],
        ),
        ("<p>a<button><div>press</div></button>b<svg><text>c</svg>", ["ab"]),
        ("<div>a<select><option>b</div>c", ["a", "c"]),
        (f"a</p>b&#{'9' * 5_000};c", ["a", "b\N{REPLACEMENT CHARACTER}c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<p>So <math><mi>x</mi><annotation>y</annotation></math> is <o:p>odd",
            ["So x is odd"],
        ),
        ("<b><p>a</b>b<i class=x>c<p>d", ["ab", "c", "d"]),
    ],
    ids="inline unread broken controls unclosed stray deep unknown misnested".split(),
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


def test_dropping_leaf_block_preserves_separators_between_neighbours():
    blocks = parse_leaf_blocks(
        "<p>a<i id=x>1</i>, b<i id=x>2</i> <i id=y>c</i><p><i id=x>3</i><p>d"
    )
    assert (
        join_block_text(blocks, (not block.text.isdigit() for block in blocks))
        == "a, b c\nd"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    blocks = [
        parse_leaf_blocks(LAYOUTS[1]),
        [],
        parse_leaf_blocks("<p>one"),
        parse_leaf_blocks(LAYOUTS[3]),
    ]
    batch = block_labeller.Batch.of(blocks, {"<div": 0, ">p": 1, "ad": 2})
    labels = rng.choice([0, 1, np.nan], batch.lengths.sum())
    widths = (
        block_labeller.PATH_WIDTH,
        block_labeller.WORD_WIDTH,
        block_labeller.NUM_SHAPE_FEATURES,
    )
    shapes = {
        name: w.shape for name, w in lstm.init_weights(sum(widths), 5, rng).items()
    }
    shapes |= {
        "paths": (widths[0], 3),
        "words": (widths[1], block_labeller.WORD_BUCKETS),
    }
    weights = {name: rng.normal(size=shape) / 3 for name, shape in shapes.items()}

    def compute_loss(params: dict) -> float:
        logits = lstm.compute_logits(
            params,
            lstm.forward_steps(params, batch.inputs(params), batch.lengths),
            len(labels),
        )
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in block_labeller.loss_gradients(weights, batch, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + d}) for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_batched_logits_match_reference_lstm():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1, 7])
    weights = lstm.init_weights(4, 5, rng)
    inputs = rng.normal(size=(lengths.sum(), 4))

    def run_lstm(rows: np.ndarray, direction: int) -> np.ndarray:
        hidden = np.zeros(5)
        cell = np.zeros(5)
        outputs = []
        for row in rows:
            *gates, candidate = np.split(
                np.append(row, hidden) @ weights["gates"][direction], 4
            )
            forget_gate, input_gate, output_gate = (
                1 / (1 + np.exp(-2 * gate)) for gate in gates
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            outputs.append(hidden @ weights["output"][direction, :, 0])
        return np.array(outputs)

    sequences = np.split(inputs, np.cumsum(lengths)[:-1])
    expected = [run_lstm(rows, 0) + run_lstm(rows[::-1], 1)[::-1] for rows in sequences]
    logits = lstm.compute_logits(
        weights, lstm.forward_steps(weights, inputs, lengths), len(inputs)
    )
    assert logits == pytest.approx(np.concatenate(expected))


def test_extracts_exact_article_text_from_every_page(spark, sample_dir):
    def extract_article(page: str) -> tuple[str, int]:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        return text, len(text)

    input_rows = to_sorted_rows(queries.table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, *extract_article(page)) for page_id, url, page in input_rows
    ]
    assert to_sorted_rows(queries.extract_main_texts(spark, sample_dir)) == expected


def test_generalises_to_unseen_layouts(spark, extractor):
    actual = to_sorted_rows(
        extractor.extract(make_pages_df(spark, LAYOUTS)).select("page_id", "text")
    )
    assert actual == [
        (n, f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}")
        for n in range(len(LAYOUTS))
    ]


# The last two cases combine boilerplate names with names not seen in training.
WRAPPERS = [
    ('<div class="layout has-sidebar">', ""),
    ('<div class="no-sidebar">', ""),
    ('<form id="aspnetForm">', ""),
    ("", ' class="post category-legal"'),
    ("", ' class="post tag-social comments-open"'),
    ('<div class="sticky-footer offcanvas-menu"><section id="modalRoot">', ""),
    ('<app-shell class="cookie-wall-off">', ' class="recipe cookies popular"'),
]


@pytest.mark.parametrize(("wrapper", "names"), WRAPPERS)
def test_wrappers_with_boilerplate_names_do_not_affect_extraction(
    spark, sample_dir, extractor, wrapper, names
):
    pages_df = queries.table(spark, sample_dir, "pages")
    wrapped_html = replace("html", lit("<body>"), lit(f"<body>{wrapper}"))
    wrapped_html = replace(wrapped_html, lit("<article>"), lit(f"<article{names}>"))
    texts = pages_df.select(
        extractor.main_text("html"), extractor.main_text(wrapped_html)
    ).collect()
    assert all(text and text == wrapped_text for text, wrapped_text in texts)


def test_inline_ads_are_removed_and_other_inline_elements_do_not_split_sentences(
    spark, extractor
):
    insertions = {
        '<span class="ad">Buy shoes today</span>': "",
        '<ins class="advertisement">Cheap flights, <b>book</b> now</ins>': "",
        '<span style="display: none">filler for search engines</span>': "",
        '<span class="weekday">wet</span> <a class="glossary" href="/g">Shrove</a>': "wet Shrove ",
        "<math><mi>x</mi><mo>+</mo><mn>1</mn></math>": "x+1 ",
        "<tool-tip>last</tool-tip>": "last ",
    }
    page = f"{MENU}<article>{ARTICLE}</article>"
    html_pages = [page.replace("Tuesday", f"{markup} Tuesday") for markup in insertions]
    texts = [
        text
        for _, text in to_sorted_rows(
            extractor.extract(make_pages_df(spark, html_pages))["page_id", "text"]
        )
    ]
    article_text = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert texts == [
        article_text.replace("Tuesday", f"{inline_text}Tuesday")
        for inline_text in insertions.values()
    ]


@pytest.mark.parametrize("depth", [300, 20_000])
def test_detects_boilerplate_at_any_nesting_depth(spark, extractor, depth):
    page = (
        "<div>" * depth
        + f"<nav><p>{COMMENT}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</article>"
    )
    result = extractor.extract(
        make_pages_df(spark, [f"{page}<footer><p>{SECOND_PARAGRAPH}</footer>"])
    )
    assert result.first().text == f"{TITLE}\n{FIRST_PARAGRAPH}"


def test_handles_edge_cases_and_very_long_pages(spark, extractor):
    lines = generate_text(300_000, seed=0).split("\n")
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(lines)}</article><footer>End"
    pages_df = make_pages_df(
        spark,
        [None, "", "<script>1</script>", "<nav><a href=/>Home</a></nav>", long_page],
    )
    pages_df = with_conflicting_columns(
        pages_df.union(pages_df.withColumn("page_id", lit(None))), "text n_chars"
    )
    expected = [("", 0)] * 8 + [("\n".join(lines), len("\n".join(lines)))] * 2
    assert (
        to_sorted_rows(extractor.extract(pages_df).select("text", "n_chars"))
        == expected
    )


def test_empty_input_returns_no_rows_and_trains_usable_labeller(spark):
    extractor = MainTextExtractor.fit(make_pages_df(spark, []), layouts=400)
    assert extractor.extract(make_pages_df(spark, [])).count() == 0
    assert (
        FIRST_PARAGRAPH
        in extractor.extract(make_pages_df(spark, LAYOUTS[:1])).first().text
    )
