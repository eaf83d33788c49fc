import html
import re

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import bilstm, queries
from footfall.llm.html_blocks import read_page, skim_page
from footfall.llm.main_text import fit_block_labeller, leaf_sequences, main_text
from footfall.llm.page_examples import generate_example
from tests.helpers import make_df, rows
from tests.llm.corpus import with_clashing_columns

# A synthetic article and three page layouts for it, none resembling any page in the corpus.
ARTICLE_BLOCKS = [
    "Harbour bridge reopens after repairs",
    "The old harbour bridge opened again on Monday, after two years in which its deck was replaced "
    "and its towers were given a fresh coat of paint.",
    "Traffic was light.",
    "Engineers said that the structure should now last for another fifty years, provided that "
    "heavy lorries keep to the new ring road as planned.",
]
READER_COMMENT = (
    "I crossed it this morning and it looks much better than before, well done to all."
)
LAYOUTS = {
    "elements": """<header><h1>The Gazette</h1><nav><a href=/>Front page</a></nav></header>
        <div id=cookie-banner>This site stores cookies on your device. <button>Fine</button></div>
        <main><article><h1>{0}</h1><p>{1}<div class=advert>Cheap flights all year round</div>
        <p>{2}<p>{3}</article><section id=comments><h2>Your views</h2>
        <article class=comment><p>{remark}</article></section></main>
        <aside><h2>Elsewhere</h2><p>Our weather desk expects a wet and windy week.</aside>
        <form><p>Get our weekly letter.<input></form><footer><p>Printed in town.</footer>""",
    "names": """<div id=topMenu><a href=/>Front page</a> <a href=/s>Sport</a></div>
        <div class="wrap has-sidebar"><div class=post-content><h2>{0}</h2>{1}<br><br>{2}<br><br>{3}
        </div><div class=sidebar><p>Our weather desk expects a wet and windy week.</p></div>
        <div class=comments><div class=comment><p>{remark}</p></div></div></div>
        <div class=site-footer>Printed in town.</div>""",
    "neither": """<div class=a1><ul><li><a href=/>Front page</a><li><a href=/s>Sport</a>
        <li><a href=/w>Weather</a></ul></div>
        <div class=a2><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>
        <div class=a3><h3>Elsewhere</h3><ul><li><a href=/1>A wet and windy week ahead</a>
        <li><a href=/2>Ferry fares to rise</a></ul></div><div class=a4>&copy; The Gazette</div>""",
}


def extract_text_blocks(source):
    return [leaf.text for leaf in read_page(source).leaves]


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return queries.read_corpus_table(spark, f"{data_root}/sf0.1", "pages")


@pytest.fixture(scope="module")
def labeller(pages):
    return fit_block_labeller(pages)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a <B>bo</b>ld\n\t&amp;&nbsp;&#x263A; &lt;p&gt;<P>next",
            ["a bold & ☺ <p>", "next"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<div title='a>b'>x<ul><li>y<li>z</ul>1 < 2<br>w</div>",
            ["x", "y", "z", "1 < 2", "w"],
        ),
        ("<b><p>a</b>b</div></p><svg/>c<select><option>d</select>", ["ab", "c"]),
        ("\ufeff<!DOCTYPE html>a<script>never closed", ["a"]),
        ('a<a href="cut off', ["a"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("", []),
    ],
)
def test_parses_malformed_html_into_text_blocks(source, expected):
    assert extract_text_blocks(source) == expected
    assert skim_page(source)[1] == "\n".join(expected)


@pytest.mark.parametrize(
    "opener", ["<div>", "<span>", "<!--", "<a b='", "</b>", "<li>", "<"]
)
def test_parses_pathological_markup_in_one_pass(opener):
    assert extract_text_blocks("<p>first</p>" + opener * 50_000)[0] == "first"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = leaf_sequences(
        [generate_example(ARTICLE_BLOCKS, seed)[0] for seed in range(3)]
    )
    initial_weights = bilstm.init_weights(sequences.measures.shape[1], rng)
    weights = {
        name: rng.normal(0, 0.3, array.shape) for name, array in initial_weights.items()
    }
    logits, backward = bilstm.forward(weights, sequences)
    grad_logits = rng.normal(size=len(logits))
    for name, gradient in backward(grad_logits).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed_logits, _ = bilstm.forward(
            weights | {name: weights[name] + step}, sequences
        )
        assert (perturbed_logits - logits) @ grad_logits == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_leaf_logit_uses_bidirectional_context_and_ignores_other_pages(labeller):
    def get_middle_logit(prev_tag, next_tag, *other_pages):
        sources = [
            f"<{prev_tag}>a</{prev_tag}><p>b<p>c<p>d</p><{next_tag}>e</{next_tag}>",
            *other_pages,
        ]
        return bilstm.forward(
            labeller.weights, leaf_sequences(list(map(read_page, sources)))
        )[0][2]

    baseline = get_middle_logit("div", "div")
    assert get_middle_logit("div", "div", "", "<p>x" * 9) == pytest.approx(
        baseline, abs=1e-4
    )
    assert abs(get_middle_logit("footer", "div") - baseline) > 1e-3
    assert abs(get_middle_logit("div", "footer") - baseline) > 1e-3


def test_extracts_corpus_articles_exactly(pages, labeller):
    for source, extracted in rows(pages.select("html", main_text("html", labeller))):
        parts = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        assert extracted == "\n".join(filter(None, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_from_unseen_layouts(labeller, layout):
    source = LAYOUTS[layout].format(*ARTICLE_BLOCKS, remark=READER_COMMENT)
    sources = pa.array(
        [source, f"<div class='sidebar-left menu-closed'>{source}</div>"]
    )
    extracted = labeller.extract(sources[: 1 if layout == "neither" else 2])
    assert set(extracted.to_pylist()) == {"\n".join(ARTICLE_BLOCKS)}


def test_labeller_accuracy_on_held_out_synthetic_pages(labeller):
    examples = [
        generate_example([*ARTICLE_BLOCKS, READER_COMMENT], seed)
        for seed in range(10**6, 10**6 + 200)
    ]
    held_out, labels = zip(*examples, strict=True)
    assert (
        np.mean(np.concatenate(labeller.label(held_out)) == np.concatenate(labels))
        >= 0.98
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav><a href=/>Home</a></nav><article>{f'<p>{ARTICLE_BLOCKS[1]}' * 5_000}</article>"
    sources = [(None,), ("",), ("<script>x</script>",), (long_page,), (long_page,)]
    pages_df = with_clashing_columns(make_df(spark, "html string", sources))
    expected = [("",)] * 3 + [("\n".join([ARTICLE_BLOCKS[1]] * 5_000),)] * 2
    assert rows(pages_df.select(main_text("html", labeller))) == expected


def test_empty_pages_table_returns_no_rows(spark, pages, tmp_path):
    pages.limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.page_articles(spark, str(tmp_path))
    assert (result_df.columns, rows(result_df)) == (
        ["page_id", "url", "text", "n_chars"],
        [],
    )
