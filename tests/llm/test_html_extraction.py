"""HTML extraction tests. All pages are synthetic, and some have deliberately malformed markup."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.dom import parse_page
from fleetledger.llm.html_extraction import ContentModel, NodeFeatures, Forest
from tests.llm.texts import generate_text, with_clashing_columns
from tests.support import collect_dicts, table

PAGE_SCHEMA = "page_id long, html string, wanted string"
HTML_FRAGMENTS = [*"<>/=\"'&#! x", "<p>", "</p>", "<li>", "<h1>", "<article>", "<a "]

LAYOUTS = {
    "plain": "<nav>{menu}</nav><div class=ad>{0}</div><article>{main}</article><footer>{1}",
    "rich": (
        "<header><h1>{0}</h1>{menu}</header><div id=cookie-notice><p>{1}</div><main>"
        "<article>{main}<aside>{2}</aside><div class='ad slot'>{3}</div>"
        "<section class=comments>{comments}</section></article></main>"
        "<form><label>{4}</label><button>Send</button></form><footer>&copy; {5}</footer>"
    ),
    "classes": (
        "<form><div class='page has-sidebar'><div id=menu>{menu}</div><div class=post>{main}</div>"
        "<div id=comments>{comments}</div><div class=sidebar><p>{0}</div></div></form>"
    ),
    "anonymous": "<div>{menu}</div><div>{0}</div><div>{main}</div><div>&copy; {1}</div>",
    "table": "<table><tr><td>{menu}<td>{main}<tr><td>&copy; {0}</table>",
    "named after its sidebar": "<nav>{menu}</nav><main class=sidebar-left>{main}</main><aside>{0}",
    "in a section": "<section class=sidebar-right><article>{main}</article><aside>{0}</section>",
    "with a state": (
        "<article class='post comments-open'>{main}</article><div id=comments>{comments}</div>"
    ),
    "joined names": (
        "<article>{main}<div class=adSlot><p>{0}.</div><div id=cookieBanner><p>{1}.</div>"
        "<div class=commentlist>{comments}</div></article>"
    ),
}


def make_page(rng, layout):
    title = generate_text(rng, 4)
    blocks = [
        generate_text(rng, length) + "." for length in (60, 1, rng.randint(5, 90), 30)
    ]
    html = LAYOUTS[layout].format(
        *(generate_text(rng, 9) for _ in range(6)),
        main=f"<h1>{title}</h1>" + "".join(f"<p>{block}</p>" for block in blocks),
        menu="<ul>"
        + "".join(f"<li><a href=x>{generate_text(rng, 1)}</a>" for _ in range(5))
        + "</ul>",
        comments="".join(
            f"<article><p>{generate_text(rng, 70)}.</p></article>" for _ in range(8)
        ),
    )
    return html, "\n\n".join([title, *blocks])


def extract_node_texts(html):
    return [node.text for node in parse_page(html) if node.text]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(page_id, *make_page(rng, "plain")) for page_id in range(40)]
    return ContentModel.train(
        table(spark, PAGE_SCHEMA, [*rows, rows[0], (None, None), (1, "<main>")])
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_weakly_supervised_model_generalizes_to_other_layouts(model, layout):
    pages, expected = zip(
        *(make_page(random.Random(seed), layout) for seed in range(100, 120))
    )
    assert model.main_texts(pages) == list(expected)


@pytest.mark.parametrize(
    "opening",
    [
        "<article><header><h1>Title</h1></header>",
        "<main><header><h1>Title</h1></header>",
        "<div class=post><div class=post-header><h1>Title</h1></div>",
    ],
)
def test_keeps_article_header_and_drops_site_header(model, opening):
    body = generate_text(random.Random(0), 40) + "."
    page = f"<div class=main-header><h1>Site</h1></div>{opening}<p>{body}"
    assert model.main_texts([page]) == [f"Title\n\n{body}"]


@pytest.mark.parametrize(
    ("html", "link_chars"),
    [("<a href=/news/>news</a>", 4), ("<a href='x'/>news", 0), ("<a href=x />news", 0)],
)
def test_trailing_slash_in_unquoted_url_does_not_self_close_tag(html, link_chars):
    assert parse_page(html)[-1].link_chars == link_chars


def test_explicit_labels_override_prior(spark):
    def make_row_excluding_title(seed):
        html, expected = make_page(random.Random(seed), "plain")
        return seed, html, expected.partition("\n\n")[2]

    trained_model = ContentModel.train(
        table(spark, PAGE_SCHEMA, map(make_row_excluding_title, range(30))), "wanted"
    )
    _, html, expected = make_row_excluding_title(99)
    assert (
        trained_model.main_texts([html])
        == [expected]
        != ContentModel().main_texts([html])
    )


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    model = ContentModel(rng.normal(size=len(NodeFeatures())), rng.normal(size=(2, 2)))
    forest = Forest.of([parse_page("<div><p>a<p>b</div><nav>c</nav>"), parse_page("d")])
    states = np.array(list(itertools.product((0, 1), repeat=len(forest.parents))))
    children = np.flatnonzero(forest.parents >= 0)
    parent_states = states[:, forest.parents[children]]
    child_states = states[:, children]
    potentials = np.exp(
        states @ forest.features @ model.weights
        + model.coupling[parent_states, child_states].sum(1)
    )
    probs = potentials / potentials.sum()
    expected_edge_counts = [
        [probs @ ((parent_states == a) & (child_states == b)).sum(1) for b in (0, 1)]
        for a in (0, 1)
    ]

    marginals, edge_counts = model.infer(forest)

    assert marginals == pytest.approx(probs @ states)
    assert edge_counts == pytest.approx(np.array(expected_edge_counts))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n b<br>c<P>d<b>e</b>f", ["a b c", "def"]),
        ("<p><b>open<br><p>next</p>tail", ["open", "next", "tail"]),
        ("&amp;lt; &#233;&#x41; &copy; AT&T 1 < 2", ["&lt; éA © AT&T 1 < 2"]),
        (
            '<title>t</title><script>a="</p><p>"</SCRIPT><style>p{}</style>x<!-- <p> -->y',
            ["xy"],
        ),
        ('<a title="a > b">link</a></div></p>', ["link"]),
        (
            "<p hidden>a</p><div style='display: none'><p>b</div><svg><text>c</text></svg>d",
            ["d"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
        ("<div>a</p>b</br>c</div>", ["a", "b c"]),
        ("<script src=/code/>hidden()</script>a", ["a"]),
        ("<![odd]>a<?pi?><!-- never closed <p>b", ["a"]),
        pytest.param("a &#" + "9" * 5_000, ["a �"], id="endless-number"),
    ],
)
def test_parses_text_blocks(html, blocks):
    assert extract_node_texts(html) == blocks


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extraction_handles_arbitrary_markup(fragments):
    (text,) = ContentModel().main_texts(["".join(fragments)])
    assert text == text.strip()


def test_extraction_handles_edge_case_pages(spark, model):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        (1, None, ""),
        (1, "", ""),
        (None, "<nav><a href=x>only a menu</a></nav>", ""),
        (2, f"<article><p>{long_text}</article>", long_text),
        (3, "<article>" + "<div>" * 3_000 + "<p>Deep.", "Deep."),
        (4, "<a " * 100_000, ""),
        (
            5,
            "<article><p>Same.<p>Same.<p>See <a href=x>this</a>.",
            "Same.\n\nSame.\n\nSee this.",
        ),
    ]
    extracted = collect_dicts(
        model.extract(with_clashing_columns(table(spark, PAGE_SCHEMA, rows)))
    )
    assert [row["text"] for row in extracted] == [expected for _, _, expected in rows]
