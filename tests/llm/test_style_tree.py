"""Tests for main text extraction on synthetic sites with known article text."""

import random
import re
from collections import defaultdict
from html import unescape
from urllib.parse import urlsplit

import pytest

from spotgrid.llm import queries
from spotgrid.llm.outline import Outline, Role
from spotgrid.llm.style_tree import extract_main_text, flag_noisy_nodes
from spotgrid.workspace import create_small_df
from tests.building import rows
from tests.llm.corpora import prose, with_conflicting_columns
from tests.llm.plain_style_tree import extract_main_texts


def pages(spark, records):
    return create_small_df(spark, "page_id long, url string, html string", records)


def make_paragraphs(seed: int) -> list[str]:
    return [prose(100 * seed + line, 15) for line in range(2 + seed % 3)] + ["The end."]


def make_unlabelled_page(page_id: int, article: list[str]) -> str:
    """Build a page with no semantic markup identifying the article."""
    notice = f"<div>{prose(1, 12)}</div>" if page_id % 2 else ""
    teasers = "".join(
        f'<li><a href="/{n}">{prose(n, 6)}</a>' for n in range(page_id, page_id + 4)
    )
    return (
        f'<html><body><div>Daily Words</div>{notice}<div><div class="b"><p>{"<p>".join(article)}'
        f'<div class="c">Tell a friend</div></div><div class="d"><ul>{teasers}</ul></div></div>'
        f"<div><div>{prose(2, 300)}</div><div>Served in {page_id} ms</div></div>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "a <b>b</b>c<br>d\n&nbsp; e<p>&lt;p&gt; &amp;amp; &#x1F600;",
            ["a bc d e", "<p> &amp; 😀"],
        ),
        (
            '<title>t</title><SCRIPT>a="</p>"</script ><!-- <p>c --><style>p{}</style>x',
            ["x"],
        ),
        ("<p title='a>b' x=\"c>d\">1 < 2 <3", ["1 < 2 <3"]),
        ("<p>one<p>open<div>next</div></span>tail", ["one", "open", "next", "tail"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ('<p hidden>a<p>b<i style="display: none">c</i><svg/>d', ["bd"]),
        ("<p>d<button><div>e</button>f", ["d", "f"]),
        ("<b><p>one</b> block</p><script>never closed <p>x", ["one block"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;<a href='cut", ["\ufffdA"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_parses_text_blocks_from_edge_case_markup(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_only_anchors_with_href_count_as_link_text():
    blocks = Outline("<a name=top><p>plain<p><a HREF=x>link</a> text").blocks
    assert [block.linked for block in blocks] == [0, 4]


def test_query_extracts_each_article(spark, medium_data):
    expected = []
    for page_id, url, html in rows(queries.read_input(spark, medium_data, "pages")):
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", html)[1])
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.html_extraction(spark, medium_data)) == expected


def test_entropy_removes_unlabelled_boilerplate_per_site(spark):
    articles = [make_paragraphs(min(page_id, 14)) for page_id in range(20)]
    site_pages = [
        (n, f"https://Words.example/{n}", make_unlabelled_page(n, articles[n]))
        for n in range(20)
    ]
    other_site_page = (20, "https://other.example/", f"<div>{prose(2, 300)}</div>")
    actual = rows(
        extract_main_text(pages(spark, [*site_pages, other_site_page])),
        "page_id",
        "text",
    )
    assert actual == [*enumerate(map("\n\n".join, articles)), (20, prose(2, 300))]


@pytest.mark.parametrize(
    ("styles", "presentation", "is_removed"), [(1, 0.0, True), (9, 0.8, False)]
)
def test_subtree_with_varied_presentation_is_not_flagged_as_noise(
    styles, presentation, is_removed
):
    def make_node(parent: int, content: float | None = None, size: float = 0.0) -> dict:
        fields = {"parent": parent, "content": content, "size": size, "declared": None}
        return fields | {"styles": styles, "presentation": presentation}

    nodes = [
        make_node(-1),
        make_node(0, 1.0, 900),
        make_node(0),
        make_node(2, 0.0, 90),
        make_node(2, 1.0, 10),
    ]
    assert flag_noisy_nodes(nodes, 0.35) == [False, False, is_removed, True, is_removed]


def story(seed: int) -> list[str]:
    return [prose(1000 + 10 * seed + line, 20) for line in range(3)]


TEASERS = "".join(f"<article><p>{prose(seed, 40)}</article>" for seed in (1, 2))
# Misleading markup as (HTML, expected main text) templates, formatted with paragraphs from story().
MISLEADING_LAYOUTS = {
    "notice": (
        "<article><p>{0}<p>We use cookies.<p>{1}<p>{2}</article>",
        "{0}|{1}|{2}",
    ),
    "teasers": (TEASERS + "<article><p>{0}<p>{1}<p>{2}</article>", "{0}|{1}|{2}"),
    "sections": (
        "<article><p>{0}<section id=related-work><h2>Related work</h2><p>{1}</section>"
        "<section id=social-impact><p>{2}</section></article>",
        "{0}|Related work|{1}|{2}",
    ),
    "short-story": (TEASERS + "<div><p>{0}<p>{1}<p>{2}</div>", "{0}|{1}|{2}"),
    "titled-teaser": (
        f"<article><h1>Picks</h1>{prose(3, 200)}</article><div>{{0}}</div>",
        "{0}",
    ),
    "span": (
        "<article><p>{0} <span class=share-price>{1}</span> {2}</article>",
        "{0} {1} {2}",
    ),
    "unnamed-comment": (
        "<article><h1>{0}</h1><p>{1} {2}</article><div>{2}!</div>",
        "{0}|{1} {2}",
    ),
}


@pytest.fixture(scope="module")
def misleading_sites(spark):
    records = [
        (page_id, f"https://{host}.example/", html.format(*story(page_id)))
        for host, (html, _) in MISLEADING_LAYOUTS.items()
        for page_id in range(30)
    ]
    return rows(extract_main_text(pages(spark, records)))


@pytest.mark.parametrize("host", MISLEADING_LAYOUTS)
def test_site_statistics_override_misleading_markup(misleading_sites, host):
    actual = [
        text for _, url, text in misleading_sites if url == f"https://{host}.example/"
    ]
    expected_template = MISLEADING_LAYOUTS[host][1].replace("|", "\n\n")
    assert actual == [
        expected_template.format(*story(page_id)) for page_id in range(30)
    ]


@pytest.mark.parametrize(
    "name", ["ad", "related-posts", "siteFooter", "comment_list", "sidebar-2"]
)
def test_boilerplate_detection_requires_full_class_name_match(name):
    nodes = Outline(
        f'<div class="wide {name}"></div><div class="{name}-history"></div>'
    ).nodes
    assert [node.role for node in nodes[1:]] == [Role.FURNITURE, None]


def test_style_tree_extracts_articles_when_boilerplate_is_unlabelled(
    spark, medium_data
):
    records = rows(queries.read_input(spark, medium_data, "pages"))
    boilerplate_pattern = '(?<=[</])(nav|footer|div class="ad")(?=>)'
    unlabelled_df = pages(
        spark,
        [(*page, re.sub(boilerplate_pattern, "div", html)) for *page, html in records],
    )
    expected = rows(
        queries.html_extraction(spark, medium_data), "page_id", "url", "text"
    )
    assert len(
        set(rows(extract_main_text(unlabelled_df))) & set(expected)
    ) >= 0.95 * len(records)


def generate_random_site(seed: int) -> list[str]:
    """Generate pages from one nested template with fixed, rotating, unique and optional parts."""
    layout_rng = random.Random(seed)
    content_rng = random.Random(-seed)

    def make_renderer(depth: int):
        if depth == 0 or layout_rng.random() < 0.3:
            markup = layout_rng.choice(
                ["<p>{}</p>"] * 3 + ["<h1>{}</h1>", "<p><a href=x>{}</a></p>"]
            )
            pool_size = layout_rng.choice([1, 1, 3, 10**6, 10**6])
            base_seed = layout_rng.randrange(10**9)
            word_count = layout_rng.randint(1, 40)
            return lambda: markup.format(
                prose(base_seed + content_rng.randrange(pool_size), word_count)
            )
        tag = layout_rng.choice(["div", "div", "section", "article", "aside", "form"])
        class_name = layout_rng.choice(["a", "b", "c", "d", "ad"])
        include_prob = layout_rng.choice([0.5, 1, 1])
        children = [make_renderer(depth - 1) for _ in range(layout_rng.randint(1, 4))]

        def render_element() -> str:
            inner_html = "".join(
                child() for child in children if content_rng.random() < include_prob
            )
            return f"<{tag} class={class_name}>{inner_html}</{tag}>"

        return render_element

    renderers = [make_renderer(3) for _ in range(4)]
    return [
        "".join(render() for render in renderers)
        for _ in range(layout_rng.choice([1, 2, 5, 25]))
    ]


def test_query_matches_reference_style_tree(spark, medium_data, tmp_path):
    records = [
        page[1:] for page in rows(queries.read_input(spark, medium_data, "pages"))
    ]
    records += [
        (f"//{seed}.example", html)
        for seed in range(1, 41)
        for html in generate_random_site(seed)
    ]
    records = [
        (i, re.sub("^//", "http://", url), html)
        for i, (url, html) in enumerate(records)
    ]
    sites, expected = defaultdict(dict), {}
    for page_id, url, html in records:
        sites[urlsplit(url).netloc.lower()][page_id] = html
    for site in sites.values():
        expected.update(zip(site, extract_main_texts(list(site.values()))))
    pages(spark, records).write.parquet(f"{tmp_path}/pages.parquet")
    assert (
        dict(rows(queries.html_extraction(spark, str(tmp_path)), "page_id", "text"))
        == expected
    )


def test_extracts_main_text_from_edge_case_pages(spark):
    labelled_html = (
        '<form><div class="page has-sidebar"><header><p>Site</header>'
        '<div id="cookieBar">Agree?</div>'
        "<article><header><h1>Title</h1></header><p>The whole story, <span class=ad>buy</span>"
        "told at length.</article><aside>More</aside>"
        '<section class="comments"><article>First!</article></section>'
        "<div>Stray</div></div></form><form>Search</form>"
    )
    paragraphs = [prose(seed, 10) for seed in range(10_000)]
    cases = [
        (None, None, labelled_html, "Title\n\nThe whole story, told at length."),
        (1, "http://a.example/", None, ""),
        (2, "no host", "", ""),
        (3, "http://b.example/", "<div>Twice</div>", "Twice"),
        (3, "http://b.example/", "<div>Twice</div>", "Twice"),
        (3, "http://b.example/again", "<div>Twice</div><aside>New</aside>", "Twice"),
        (4, "http://c.example/", "<nav>Only a menu</nav>", ""),
        (5, "http://d.example/", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert rows(result_df) == [(page_id, url, text) for page_id, url, _, text in cases]


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(pages(spark, []))) == []
