"""Test wrapper induction and main-text extraction on synthetic sites."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import table
from tests.llm.corpus import collect_by_id, pages, generate_text, without_broadcasts
from txnrisk.llm import queries, wrappers
from txnrisk.llm.html_tree import parse_html
from txnrisk.llm.main_text import extract_main_text, learn_wrappers

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
# The same article in four site layouts. The last two have no semantic tags or descriptive class names.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1>"
    "<p>{extra}</header>{body}<div class='ad-slot'>{extra}</div><form>{extra}</form></article>"
    "<section id=comments><article>{extra} {extra} {extra}</article></section></main><aside>{extra}</aside>",
    "named": "<form id=page><div class='with-sidebar'><div class=cookieNotice>{extra}</div><div class='post post-{n}'>"
    "<h1>{title}</h1>{body}<p hidden>{extra}</div><div class=sidebar>{extra}</div></div></form>",
    "opaque": "<div class=a><ul>{menu}</ul></div><div class=b><div class=c><h1>{title}</h1></div><div class=d>{body}"
    "<div class=e>Thanks for reading</div><ul class=f>{menu}</ul></div><div class=g>{extra}</div></div>"
    "<div class=h>" + "The same long legal text stands on every page. " * 60 + "</div>",
    "bare": "<div><a href=/>Home</a> <a href=/{n}>Next</a></div><div><h1>{title}</h1>{body}</div><div>{extra}</div>",
}


def make_site_page(layout, page_number):
    title = generate_text(4, page_number)
    paragraphs = [
        generate_text(40, f"{page_number} {n}") for n in range(1 + page_number % 4)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    markup = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        body=body,
        extra=generate_text(8, -page_number - 1),
        n=page_number,
    )
    return (
        f"https://{layout}.example/{page_number}",
        markup,
        "\n\n".join([title, *paragraphs]),
    )


SITE_PAGES = [
    make_site_page(layout, page_number)
    for layout in LAYOUTS
    for page_number in range(8)
]


def wrapper_from_html(markup):
    return wrappers.wrapper_of(parse_html(markup)[0])


def test_query_extracts_article_blocks(spark, small_dir):
    rows = collect_by_id(queries.page_main_text(spark, small_dir))
    for page in table(small_dir, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert rows[page.page_id] == (page.page_id, page.url, text, len(text))


def test_extracts_article_from_every_layout_without_broadcasts(spark):
    pages_df = pages(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(SITE_PAGES)],
    )
    with without_broadcasts(spark):
        assert dict(extract_main_text(pages_df).select("url", "text").collect()) == {
            url: text for url, _, text in SITE_PAGES
        }


def test_wrappers_are_independent_of_partitioning_and_max_nodes_preserves_text(spark):
    pages_df = pages(
        spark,
        [
            (page_id, url, markup)
            for page_id, (url, markup, _) in enumerate(SITE_PAGES[:16])
        ],
    )
    assert collect_by_id(learn_wrappers(pages_df.coalesce(1))) == collect_by_id(
        learn_wrappers(pages_df.repartition(7))
    )
    texts = extract_main_text(pages_df, learn_wrappers(pages_df, max_nodes=3)).select(
        "url", "text"
    )
    assert dict(texts.collect()) == {url: text for url, _, text in SITE_PAGES[:16]}


def test_learns_wrappers_from_all_pages_regardless_of_page_size_or_layout_count(spark):
    rows, expected = [], []
    for host, n_pages, n_links in (
        ("large.example", 4, 2_100),
        ("varied.example", 40, 100),
    ):
        for page_number in range(n_pages):
            class_names = (
                generate_text(5, f"{page_number} {n}").replace(" ", "")
                for n in range(n_links)
            )
            menu = "".join(f"<div class={name}>Link</div>" for name in class_names)
            _, markup, text = make_site_page("opaque", page_number)
            rows.append(
                (
                    len(rows),
                    f"https://{host}/{page_number}",
                    f"{markup}<nav>{menu}</nav>",
                )
            )
            expected.append(text)
    pages_df = pages(spark, rows)
    page_counts = [
        (row.host, wrappers.loads(row.wrapper).seen.pages)
        for row in learn_wrappers(pages_df, lanes=1).collect()
    ]
    assert (
        set(page_counts) == {("large.example", 4), ("varied.example", 40)}
        and page_counts.count(("varied.example", 40)) > 1
    )
    assert [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == expected


def test_align_generalises_mismatches_to_optional_nodes_repeated_groups_and_variable_slots():
    first = wrapper_from_html(
        "<h1>Shop</h1><p>Sale</p><dl><dt>a<dd>b<dt>c<dd>d</dl><ul><li>x</ul>"
    )
    merged = wrappers.align(
        first, wrapper_from_html("<h1>Shop</h1><dl><dt>e<dd>f</dl><ul><li>y<li>z</ul>")
    )
    assert merged.expression() == (
        "<body><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl><ul>(<li>#text</li>)+</ul></body>"
    )
    headline = merged.children[0].children[0]
    item = merged.children[3].children[0].children[0]
    assert (headline.seen.constant is None, item.seen) == (False, (2, 3, 0, None))
    assert wrappers.loads(wrappers.dumps(merged)).expression() == merged.expression()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <B>b</B>c&nbsp;&amp;lt; &#x41;\n d<p>e<br>f<br> <br>g",
            ["a bc &lt; A d", "e f", "g"],
        ),
        (
            "<script>x='</p>'</script><!-- <p>no --><p title='a>b'>1 < 2</div></p>3<style>p{}",
            ["1 < 2", "3"],
        ),
        (
            "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";<p class='never closed",
            ["A\N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["inline", "raw", "overlong"],
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_html(markup)[1]] == blocks


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<span hidden>x<span>y</span>z</span> <i class=ad>x</i> <b style='display: none'>x</b>b",
            ["a b"],
        ),
        (
            "<p>a <svg><g><text>x</text><path d='1'/></g></svg> b <button><div>Copy</div></button> c",
            ["a b c"],
        ),
        (
            "<p><my-term>a</my-term> b <math><mi>c</mi></math> <input> d</p>",
            ["a b c d"],
        ),
        ("<my-card>a</my-card><my-card>b</my-card>", ["a", "b"]),
        (
            "<p>a <img hidden> b<span hidden>never closed<p>c<li>d<i hidden>x</li>e",
            ["a b", "c", "d", "e"],
        ),
        ("<p>a <!--> b <!---> c <!-- x --!> d", ["a b c d"]),
    ],
    ids=[
        "hidden",
        "controls",
        "unknown inline",
        "unknown blocks",
        "unclosed",
        "short comments",
    ],
)
def test_skips_non_content_elements_without_splitting_sentences(markup, blocks):
    assert [block.text for block in parse_html(markup)[1]] == blocks


def test_boilerplate_like_names_keep_text_and_slash_in_attribute_does_not_close_tag(
    spark,
):
    markups = [
        "<article class='post tag-social category-search'><h2>One</h2><p>Two</article><div>Elsewhere</div>",
        "<article><h2 id=search-methods>One</h2><div class=overflow-hidden><p id=9ad2>Two</div></article>",
        "<article><h1>One</h1><p>Two</p><aside data-from=/a/b/>Advert</aside><div id=ad2>Advert</div></article>",
    ]
    result = extract_main_text(
        pages(
            spark, [(page_id, None, markup) for page_id, markup in enumerate(markups)]
        )
    )
    assert [row.text for row in result.collect()] == ["One\n\nTwo"] * len(markups)


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> <td> <br> <svg> </svg> <my-tag> </my-tag> x y".split()
tag_soup = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)


@given(tag_soup, tag_soup, tag_soup)
def test_match_wrapper_keeps_each_block_exactly_once(first, second, markup):
    def text_slots(node):
        return (
            [node]
            if node.tag == wrappers.TEXT
            else [slot for child in node.children for slot in text_slots(child)]
        )

    host_wrapper = wrappers.loads(
        wrappers.dumps(
            wrappers.align(wrapper_from_html(first), wrapper_from_html(second))
        )
    )
    block_numbers = [
        n
        for slot in text_slots(
            wrappers.match_wrapper(host_wrapper, wrapper_from_html(markup))
        )
        for n in wrappers.collect_block_numbers(slot)
    ]
    assert sorted(block_numbers) == list(range(len(parse_html(markup)[1])))


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(10, seed) for seed in range(20_000)]
    expected = [
        (None, None, None, ""),
        (1, "https://a.example/", "", ""),
        (
            2,
            "https://a.example/",
            "<nav>Only a menu</nav><footer>and a footer</footer>",
            "",
        ),
        (3, "no host", "Plain\ttext", "Plain text"),
        (4, "https://deep.example/", "<div>" * 5_000 + "deep", "deep"),
        (
            5,
            "https://long.example/",
            "".join(f"<p>{text}" for text in paragraphs),
            "\n\n".join(paragraphs),
        ),
        *[
            (
                6,
                "https://copies.example/",
                "<h1>Same</h1><p>on every page",
                "Same\n\non every page",
            )
        ]
        * 4,
    ]
    actual = (
        extract_main_text(pages(spark, [row[:3] for row in expected]))
        .orderBy("page_id")
        .collect()
    )
    assert actual == [(page_id, url, text) for page_id, url, _, text in expected]
    assert extract_main_text(pages(spark, [])).collect() == []
