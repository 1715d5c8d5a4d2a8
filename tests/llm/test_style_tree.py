"""Tests that main text is extracted intact and site templates are detected without markup hints."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm.main_text import NodeImportance, main_text
from basketlift.llm.page_tree import parse_page
from basketlift.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_without_style_tree(html: str) -> str:
    return main_text(parse_page(html), {}, 0.5)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            "yes",
        ),
        ("<P>a\n <b>b</b>c<br>d", "a bc\nd"),
        (
            "<p>1 &lt; 2 &amp;amp; 3 < 4 &eacute;&#x1F600;&nbsp;x",
            "1 < 2 &amp; 3 < 4 é😀 x",
        ),
        ("<p>x</p><p> </p><p title='a>b'>y", "x\ny"),
        (
            "<ul><li>one<li>two<ol><li>three</ol>four</ul><table><tr><td>a<td>b</table>",
            "one\ntwo\nthree\nfour\na\nb",
        ),
        (
            "<header><h1>Site</h1></header><nav>Home</nav><div class='cookieNotice'>OK?</div><p>story<footer>c",
            "story",
        ),
        (
            "<p>teaser<article><header><h1>T</h1></header><p>see <a>this</a><ul><li><a>link</a>",
            "T\nsee this\nlink",
        ),
        (
            "<article><h1>T</h1><p>a<span class=ad>buy</span>b<aside>no</aside><p>c<form>no</form></article>",
            "T\nab\nc",
        ),
        (
            "<main><h1>T</h1><p>a</p><div id=comments><article><p>a far longer remark</article></div></main>",
            "T\na",
        ),
        (
            "<div class='with-sidebar'><h1>T</h1><p>the story</p><div class=sidebar>no</div></div>",
            "T\nthe story",
        ),
        (
            "<form><div><a>Home</a> <a>Shop</a></div><div><h1>T</h1><p>the whole story</div>",
            "T\nthe whole story",
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>yes<button>no</button><svg/><select><option>no</select>!",
            "yes!",
        ),
        (
            "<article><p><a href=x>a link</a><p class=lead><a href=y>and another</a></article>",
            "a link\nand another",
        ),
        ("<p>teaser<main><h1>T</h1><article>story</article></main>", "T\nstory"),
        (
            "<article><h1>T</h1><section id=social-history><h2 id=related-work>a</h2><p>b</article>",
            "T\na\nb",
        ),
        (
            "<article><h1>T</h1><h2 id=cookies>Cookies</h2><p>bake<div class='x ad-slot-2'>no</div>",
            "T\nCookies\nbake",
        ),
        ("<p>Its <span class=share-price>42 euro</span> price", "Its 42 euro price"),
        (
            "<nav>Home</nav><article class='post category-social'><h2>T</h2><p>story</article>",
            "T\nstory",
        ),
        (
            "<form><nav>Home</nav><article><h2>T</h2><p>story</article></form><footer>a long legal line",
            "T\nstory",
        ),
        (
            "<form><nav>Home</nav><div><h2>T</h2><p>the story</div></form>",
            "T\nthe story",
        ),
        (
            "<article><h1>T</h1><p>a<section><h2>Comments</h2><ol><li><article>nice</article></ol></section>",
            "T\na",
        ),
        (
            "<article><h2>T</h2><section><p>a</p><article><p>a far longer remark</article></section>",
            "T\na",
        ),
        (
            "<article><div><article><h2>T</h2><p>wrapped twice</article></div></article>",
            "T\nwrapped twice",
        ),
        ("plain text</div></p>", "plain text"),
        ("<p>cut <script>var x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_single_page_extraction_uses_markup_heuristics(html, text):
    assert extract_without_style_tree(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<,>,</,/>,<!--,-->,<div,<p,<a,<li,<td,<svg,</div>,</p>,id=ad,",=,&,x, '.split(
                ","
            )
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalised_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_without_style_tree("".join(fragments)).splitlines()
    )


def test_unmarked_template_is_removed_by_entropy_per_host(table, spark_settings):
    rng = random.Random(0)
    slogan = generate_text(rng, 40)
    ads = [generate_text(rng, 15) for _ in range(3)]
    articles = [
        f"{generate_text(rng, 30)}\nA line that every story has\n{generate_text(rng, 30)}"
        for _ in range(40)
    ]
    articles += [articles[0]] * 15

    def render_page(page_id: int, article: str) -> str:
        body = article.replace("\n", "<p>")
        return f"<div>{slogan}</div><div><div class=x1>{ads[page_id % 3]}</div>{body}</div><div>Visit {page_id}</div>"

    base_urls = ["https://Big.example", "http://me@big.example:80"]
    rows = [
        (page_id, f"{base_urls[page_id % 2]}/{page_id}", render_page(page_id, article))
        for page_id, article in enumerate(articles)
    ]
    pages = table(
        PAGES_SCHEMA, *rows, (-1, "http://other.example/", f"<div>{slogan}</div>")
    )
    for broadcast_threshold in ("10m", "-1"):
        with spark_settings(
            {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            actual = dict(extract_main_text(pages).select("page_id", "text").collect())
        assert actual == dict(enumerate(articles)) | {-1: slogan}


def test_small_section_template_is_removed_regardless_of_host_size(
    table, spark_settings
):
    # Synthetic pages that share a synthetic legal notice.
    rng = random.Random(0)
    legal_notice = "<div class=legal>No part of this story may be copied</div>"
    articles = [generate_text(rng, 30) for _ in range(6)]
    section_pages = [
        (page_id, f"<article><p>{articles[page_id]}</p>{legal_notice}</article>")
        for page_id in (*range(6), 0)
    ]
    rows = [
        (page_id, host, html)
        for host in ("//large", "//small")
        for page_id, html in section_pages
    ]
    filler_rows = [
        (None, "//large", f"<div>{generate_text(rng, 5)}</div>") for _ in range(2000)
    ]
    expected = sorted((page_id, host, articles[page_id]) for page_id, host, _ in rows)
    for broadcast_threshold in ("10m", "-1"):
        with spark_settings(
            {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            actual = extract_main_text(
                table(PAGES_SCHEMA, *rows, *filler_rows)
            ).collect()
        assert len(actual) == len(rows) + len(filler_rows)
        assert sorted(row for row in actual if row.page_id is not None) == expected


def test_site_statistics_distinguish_short_article_from_long_unmarked_comments(table):
    rng = random.Random(0)
    articles = [
        f"{generate_text(rng, 4)}\n{generate_text(rng, 300 if page_id else 3)}"
        for page_id in range(12)
    ]

    def render_page(article: str) -> str:
        comments = "".join(f"<div>{generate_text(rng, 100)}</div>" for _ in range(9))
        return f"<div><div><div><h1>{article.replace('\n', '</h1><p>')}</div></div><div>{comments}</div></div>"

    pages = table(
        PAGES_SCHEMA,
        *(
            (page_id, "//host", render_page(article))
            for page_id, article in enumerate(articles)
        ),
    )
    assert dict(extract_main_text(pages).select("page_id", "text").collect()) == dict(
        enumerate(articles)
    )


TEMPLATES = {
    "marked": "<header>{site}<nav>{menu}</nav></header><main><article><h1>{title}</h1>{body}<div class=ad>{offer}</div>"
    "</article><section id=comments>{remarks}</section></main><aside>{teaser}</aside><footer>{site}</footer>",
    "unmarked": "<div class=a><h1>{site}</h1>{menu}</div><div class=b><div class=c><h1>{title}</h1>{body}<div class=d>"
    "{site}</div></div><div class=e>{remarks}</div></div><div class=f>{teaser}</div><div class=g>{offer}</div>",
    "tabular": "<table><tr><td>{site}<tr><td>{menu}<td><h2>{title}</h2>{body}<tr><td>{remarks}</table>",
    "untitled": "<div class=a>{menu}</div><div class=b><p>{title}{body}</div><div class=c>{remarks}</div>{site}",
    "classed": "<div>{site}</div><div class=a><h1>{title}</h1>{classed_body}</div><div>{menu}</div>",
}


def test_extracts_articles_from_every_template_despite_duplicates(table):
    rng, rows, expected = random.Random(0), [], []
    for host, template in TEMPLATES.items():
        articles = [
            [generate_text(rng, 50) for _ in range(rng.randrange(2, 9))]
            for _ in range(15)
        ]
        site_fields = {
            "site": generate_text(rng, 12),
            "menu": "".join(
                f"<a href=/>{word}</a> " for word in generate_text(rng, 6).split()
            ),
        }
        for title, *lines in [
            *articles,
            *[[generate_text(rng, 50) for _ in range(12)]] * 4,
        ]:
            html = template.format(
                title=title,
                body="".join(f"<p>{line}</p>" for line in lines),
                classed_body="".join(f"<div class=p>{line}</div>" for line in lines),
                remarks="".join(
                    f"<div class=r><p>{generate_text(rng, 30)}</div>"
                    for _ in range(rng.randrange(6))
                ),
                **site_fields
                | {"offer": generate_text(rng, 10), "teaser": generate_text(rng, 40)},
            )
            rows.append((len(rows), f"//{host}", html))
            expected.append("\n".join([title, *lines]))
    actual = extract_main_text(table(PAGES_SCHEMA, *rows)).collect()
    assert {row.url for row in actual if row.text != expected[row.page_id]} == set()


def test_numbers_headings_and_duplicate_articles_are_not_treated_as_boilerplate(table):
    # Synthetic sports reports, plus one synthetic article that appears three times on a host with varying ads.
    rng = random.Random(0)
    reports = [
        [
            generate_text(rng, 4),
            f"Final score {page_id % 7} to {page_id}",
            "Line-up",
            str(page_id % 2),
        ]
        for page_id in range(30)
    ]
    report_template = "<article><h1>{}</h1><div class=x><p class=result>{}<h2 id=team>{}</h2><table><tr><td class=num>{}"
    rows = [
        (page_id, "//sport", report_template.format(*lines))
        for page_id, lines in enumerate(reports)
    ]
    duplicate_template = "<div class=ad>{}</div><article><h1>Title</h1><div class=body>the one story</div></article>"
    rows += [
        (page_id, "//mirror", duplicate_template.format(page_id // 2))
        for page_id in (30, 31, 32)
    ]
    expected = [*map("\n".join, reports), *["Title\nthe one story"] * 3]
    assert [
        row.text
        for row in extract_main_text(table(PAGES_SCHEMA, *rows))
        .orderBy("page_id")
        .collect()
    ] == expected


def test_class_name_hint_applies_only_when_node_repeats_across_site(table):
    rng = random.Random(0)
    texts = [(generate_text(rng, 60), generate_text(rng, 10)) for _ in range(4)]
    template = "<main><h1>T</h1><p>{}</p><div class=related-news>{}</div></main>"
    rows = [
        (page_id, "//site" if page_id else "//lone", template.format(*page_texts))
        for page_id, page_texts in enumerate(texts)
    ]
    expected = [
        "\n".join(["T", *texts[0]]),
        *(f"T\n{article}" for article, _ in texts[1:]),
    ]
    assert [
        row.text
        for row in extract_main_text(table(PAGES_SCHEMA, *rows))
        .orderBy("page_id")
        .collect()
    ] == expected


def reference_style_tree(htmls: list[str]) -> dict[int, NodeImportance]:
    """Build one host's style tree in plain Python from each node's layout and text on every distinct page."""
    layouts = defaultdict(list)
    lines = defaultdict(list)
    tree = {}
    for nodes, blocks in map(parse_page, set(htmls)):
        for node_idx, node in enumerate(nodes):
            layouts[node.key].append(tuple(node.layout))
            lines[node.key] += {
                text for owner_idx, text in blocks if owner_idx == node_idx
            }
    for key, node_layouts in layouts.items():
        log_base, n_chars = len(node_layouts) + 2, sum(map(len, lines[key]))
        text_entropy = sum(
            len(line) * math.log(lines[key].count(line), log_base)
            for line in lines[key]
        ) / max(n_chars, 1)
        layout_entropy = -sum(
            count / len(node_layouts) * math.log(count / len(node_layouts), log_base)
            for count in Counter(node_layouts).values()
        )
        tree[key] = NodeImportance(
            1 - text_entropy,
            layout_entropy,
            len(set(node_layouts)),
            n_chars / len(node_layouts),
        )
    return {
        key: importance for key, importance in tree.items() if len(layouts[key]) > 1
    }


def test_style_tree_and_extracted_text_match_reference_implementation(table):
    rng, rows = random.Random(1), []
    for host, template in TEMPLATES.items():
        for _ in range(25):
            body = "".join(
                f"<p>{generate_text(rng, rng.choice([1, 30]))}</p>"
                for _ in range(rng.randrange(1, 4))
            )
            fields = {
                name: generate_text(rng, 1)
                for name in ("site", "menu", "offer", "teaser", "remarks")
            }
            html = template.format(
                title=generate_text(rng, 9), body=body, classed_body=body, **fields
            )
            rows += [
                (len(rows) + copy_idx, f"//{host}", html)
                for copy_idx in range(rng.choice([1, 1, 3]))
            ]
    reference_trees = {
        host: reference_style_tree(
            [html for _, url, html in rows if url == f"//{host}"]
        )
        for host in TEMPLATES
    }
    tree = build_site_style_tree(table(PAGES_SCHEMA, *rows))
    actual = {(host, node): stats for host, node, _, *stats in tree.collect()}
    assert actual == {
        (host, key): pytest.approx(importance, abs=1e-8)
        for host in reference_trees
        for key, importance in reference_trees[host].items()
    }
    texts = dict(
        extract_main_text(table(PAGES_SCHEMA, *rows), tree)
        .select("page_id", "text")
        .collect()
    )
    assert texts == {
        page_id: main_text(parse_page(html), reference_trees[url[2:]], 0.5)
        for page_id, url, html in rows
    }


def test_importance_scores_are_scaled_entropies(table):
    articles = ["a", "<p>b", "c", "<p>d", "e", "<p>f"]
    pages = table(
        PAGES_SCHEMA,
        *(
            (1, "//host", f"<div>same</div><div>{article}</div>")
            for article in articles
        ),
    )
    tree = (
        build_site_style_tree(pages)
        .orderBy("content", "n_layouts")
        .select("content", "presentation", "n_layouts")
    )
    assert [value for row in tree.collect() for value in row] == pytest.approx(
        [1 - math.log(6, 8), 0, 1, 1, 0, 1, 1, math.log(2, 8), 2]
    )


def test_edge_case_rows_and_column_name_collisions(table):
    long_text = generate_text(random.Random(0), 300_000)
    duplicate_row = (5, "http://copies.example", "<div>the only story</div>")
    rows = [
        (1, None, "<p>a"),
        (None, "no url", "<p>b"),
        (2, "http://x", None),
        (3, "http://x", ""),
        *[duplicate_row] * 9,
    ]
    rows.append((4, "http://x", "<div>" * 5000 + long_text))
    pages = table(PAGES_SCHEMA, *rows).selectExpr(
        "*", "1 AS host", "2 AS site", "3 AS text"
    )
    actual = extract_main_text(pages).orderBy("page_id")
    assert actual.columns == ["page_id", "url", "host", "site", "text"]
    expected = ["b", "a", "", "", long_text, *["the only story"] * 9]
    assert [row[2:] for row in actual.collect()] == [(1, 2, text) for text in expected]


def test_empty_input(table):
    assert extract_main_text(table(PAGES_SCHEMA)).collect() == []
