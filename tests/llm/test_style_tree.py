"""Tests for main-text extraction on synthetic sites."""

import random

import pytest

from scoregap.llm.markup import outline_page
from scoregap.llm.style_tree import (
    extract_main_text,
    find_noisy_branches,
    outline_pages,
    build_site_style_tree,
    with_page_branches,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import SYLLABLES, generate_prose, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_entropy_removes_boilerplate_without_semantic_markup(spark):
    rng = random.Random(1)
    slogans = [generate_prose(rng, 2) for _ in range(2)]
    rows = []
    expected = []
    for page_id in range(90):
        paragraphs = [generate_prose(rng, 2) for _ in range(rng.randint(1, 6))] + [
            "A line that every article ends with."
        ]
        article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        footer = f"<div>{'All rights reserved. ' * 9}<div>#{page_id}</div></div>"
        html = f"<div>Home News Shop</div><div><div>{slogans[page_id % 2]}</div><div>{article}</div></div>{footer}"
        rows.append(
            (
                page_id,
                f"http://{'Big' if page_id % 2 else 'big'}.example/{page_id}",
                html,
            )
        )
        expected.append(" ".join(paragraphs))
    rows.append((90, "http://other.example/", "<div>Home News Shop</div>"))
    actual = collect_sorted_rows(
        extract_main_text(
            add_conflicting_columns(
                table(spark, rows, PAGES_SCHEMA), "text", "site", "blocks"
            )
        )
    )
    assert [row[2] for row in actual] == [*expected, "Home News Shop"]


def test_article_element_keeps_repeated_tables_but_drops_repeated_divs(spark):
    html = "<article><div>Story {} of many</div><p>As ever<table><tr><th>Yes</table><div>Pass it on</div></article>"
    pages_df = table(
        spark,
        [(page_id, "x://site/", html.format(page_id)) for page_id in range(5)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "text") == [
        (f"Story {n} of many As ever Yes",) for n in range(5)
    ]


def test_page_joins_only_its_own_branches_when_host_has_many(spark):
    rng = random.Random(2)
    html = "<div class={}>Sign up today</div><div>{}</div>"
    rows = [
        (
            page_id,
            "x://site/",
            html.format(SYLLABLES[page_id % 16], generate_prose(rng, 9)),
        )
        for page_id in range(16 * 32)
    ]
    outlines_df = outline_pages(table(spark, rows, PAGES_SCHEMA))
    branches_df = find_noisy_branches(build_site_style_tree(outlines_df))
    assert branches_df.count() == 16
    assert collect_sorted_rows(
        with_page_branches(outlines_df, branches_df).selectExpr("size(branches)")
    ) == [(1,)] * len(rows)


def test_entropies_match_hand_computed_values(spark):
    pages = [
        f"<div>same</div><div>{'ab'[i % 2]}</div><div><h{i % 2 + 1}>x{i}</div>"
        for i in range(4)
    ]
    tree_df = build_site_style_tree(
        outline_pages(
            table(spark, [(1, "x://site/", html) for html in pages], PAGES_SCHEMA)
        )
    )
    actual = collect_sorted_rows(
        tree_df.filter("characters > 0"),
        "characters",
        "presentation",
        "content",
        "importance",
    )
    assert actual == [
        pytest.approx(node)
        for node in [(4, 0, 0.5, 0.5), (8, 0.5, 1, 1), (16, 0, 0, 0)]
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<title>t</title><script>'</p>'</script><!-- <p>x --><p>a", "a"),
        ("a<b>b</b>c<br>d &amp;lt; &#233;&nbsp;", "abc d &lt; é"),
        ("<P title='a > b'>1 < 2</P></div><ul><li>x<li>y</ul>", "1 < 2 x y"),
        (
            "<header>h</header><nav>n</nav><div class='top-ad'>a</div><p>body<aside>s</aside><form>f</form>",
            "body",
        ),
        (
            "<article><header><h1>T</h1></header><p>b<footer>f</footer></article><div>else</div>",
            "T b",
        ),
        (
            "<main><p>post<section id=comments><article>a reply that is long</article></section></main>",
            "post",
        ),
        (
            "<form><div class=has-sidebar><main>b</main><div class=cookieBar>c</div></div></form>",
            "b",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x/>Shop</a></div><div>See <a href=/y>this</a></div>",
            "See this",
        ),
        (
            "<p class=ad>buy<p>shown<span hidden>not</span><table><tr><td>a<td>b</table>",
            "shown a b",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_single_page_text_from_markup_alone(html, text):
    blocks, _ = outline_page("site", html, {})
    assert (
        " ".join(
            block_text for _, block_text, is_boilerplate in blocks if not is_boilerplate
        )
        == text
    )


def test_handles_nulls_duplicates_and_edge_case_pages(spark):
    long_text = "🙂 word " * 300_000 + "end"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, None, "plain"),
        *[(4, "x://twin/", "<nav>n</nav><p>copy")] * 3,
    ]
    rows += [
        (5, "x://long/", f"<p>{long_text}"),
        (6, "x://deep/", "<div>" * 5000 + "bottom"),
        (None, "x://cut/", "a<b c='"),
    ]
    texts = ["", "", "plain", "copy", "copy", "copy", long_text, "bottom", "a"]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert (
        collect_sorted_rows(extract_main_text(table(spark, rows, PAGES_SCHEMA)))
        == expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0
