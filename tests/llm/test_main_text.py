"""Tests for HTML parsing, sum-product inference against enumeration, and extraction on synthetic held-out pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from itemflow.llm.dom import parse_page
from itemflow.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from itemflow.llm.page_trees import PageTrees
from itemflow.llm.tree_field import Forest, TreeField
from tests.llm.corpus import make_prose

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int) -> tuple[str, str]:
    """Generate (HTML, main text). Even seeds use semantic tags; odd seeds mark only comments and ads, by attribute."""
    rng = random.Random(seed)
    nav, article, aside, footer = (
        ("nav", "article", "aside", "footer") if seed % 2 == 0 else ["div"] * 4
    )

    def make_text(max_words: int) -> str:
        return make_prose(rng.getrandbits(30), rng.randint(1, max_words))

    lines = [make_text(8), *(make_text(80) for _ in range(rng.randint(2, 8)))]
    links = (
        "<ul>"
        + "".join(f'<li><a href="/">{make_text(3)}</a>' for _ in range(5))
        + "</ul>"
    )
    body = (
        f'<h1>{lines[0]}</h1><p>{lines[1]}<div class="ad">{make_text(30)}</div><p>'
        + "<p>".join(lines[2:])
    )
    sections = [
        f"<{nav}>{links}</{nav}><{article}>{body}</{article}>",
        f'<div id="comments"><div><p>{make_text(200)}</p></div></div>',
        f"<{aside}><p>{make_text(20)}</p>{links}</{aside}><{footer}>{make_text(10)}</{footer}>",
    ]
    return "".join(sections), "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark) -> TreeField:
    edge_cases = [(None, "no page"), ("<p>no label", None), ("", ""), page(0)]
    return fit_content_model(
        spark.createDataFrame([*map(page, range(300)), *edge_cases], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p> a\n&amp;&nbsp;<b>b</b>c<br>d &#233; &lt;p&gt;<p>e",
            ["a & bc d é <p>", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->seen',
            ["seen"],
        ),
        (
            '<div hidden><p>a</div><p style="display: none">b</p><select><option>c</select>d',
            ["d"],
        ),
        ("<div>a<p><b>b</div>c</b></span>d<hr>e", ["a", "b", "cd", "e"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        ("a < b <![if x]> c", ["a < b c"]),
        pytest.param(
            f"a&#{'1' * 5000};b&#xD800;", ["a\ufffdb\ufffd"], id="impossible characters"
        ),
    ],
)
def test_parses_visible_text_into_blocks(html, texts):
    assert parse_page(html).texts == texts


@given(
    st.lists(
        st.sampled_from(
            "< > / ! [ - & ; x p li td a div script <p> </p> <div> </div> <li> <b> </b>".split()
        )
    )
)
def test_arbitrary_markup_produces_valid_tree(fragments):
    parsed = parse_page("".join(fragments))
    trees = PageTrees.of([parsed])
    assert (
        trees.is_text.sum() == len(parsed.texts)
        and np.isfinite(trees.forest().features).all()
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([0, 0, 0, 1, 1, 4, 6, 6])
    levels = [np.array(level) for level in ([0, 6], [1, 2, 7], [3, 4], [5])]
    forest = Forest(parent, rng.integers(0, 2, 8), rng.normal(size=(8, 3)), levels)
    crf = TreeField(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(product((0, 1), repeat=8)))
    edge_scores = crf.edge_weights[forest.kind, states[:, parent], states] * (
        parent != np.arange(8)
    )
    weights = np.exp(
        states @ forest.features @ crf.node_weights + edge_scores.sum(axis=1)
    )
    assert crf.marginals(forest) == pytest.approx(weights @ states / weights.sum())


def test_extracts_main_text_from_held_out_pages(spark, model):
    rows = extract_main_text(
        spark.createDataFrame(list(map(page, range(1000, 1200))), LABELLED_SCHEMA),
        model,
    ).collect()
    assert np.mean([row.text == row.main_text for row in rows]) >= 0.98


def test_extracts_complete_main_text_from_edge_case_pages(spark, model):
    lines = [make_prose(seed, 30) for seed in range(5000)]
    long_page = "<nav><a href=x>Home</a></nav><article><p>" + "<p>".join(lines)
    deep_page = ("<div>" * 5000 + page(2)[0], page(2)[1])
    pages = [
        (None, ""),
        ("", ""),
        ("<<<", None),
        page(4),
        page(4),
        (long_page, "\n".join(lines)),
        deep_page,
    ]
    pages_df = spark.createDataFrame(pages, LABELLED_SCHEMA).withColumn(
        "text", lit("extra")
    )
    rows = extract_main_text(pages_df, model).collect()
    assert len(rows) == len(pages) and all(
        row.main_text in (row.text, None) for row in rows
    )
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_labels_only_pages_with_article_markup(spark):
    labelled_df = label_by_markup(
        spark.createDataFrame([page(2), page(3), (None, None)], LABELLED_SCHEMA)
    )
    assert [row.main_text for row in labelled_df.collect()] == [page(2)[1], None, None]


def test_untrained_model_keeps_all_visible_text(spark):
    untrained_model = fit_content_model(spark.createDataFrame([], LABELLED_SCHEMA))
    pages_df = spark.createDataFrame([("<nav>a</nav><p>b",)], "html string")
    assert extract_main_text(pages_df, untrained_model).first() == ("a\nb",)
