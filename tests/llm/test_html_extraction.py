"""Tests for HTML main-text extraction. All pages are synthetic, some deliberately malformed."""

import html
import re
from itertools import repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, wrappers
from quayside.llm.dom import parse_page
from quayside.llm.html_extraction import extract_main_text, induce_wrappers
from tests.llm.corpus import generate_text, get_sample_dir, with_clashing_columns
from tests.support import assert_rows, create_df, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"

# In the first two layouts, notices can only be identified as boilerplate by comparing pages.
LAYOUTS = {
    "bare": "<div>{notice}</div><div>{menu}</div><h1>{title}</h1>{body}<div>Our imprint</div>",
    "inside": "<div class=a1>{menu}</div><div class=b><h1>{title}</h1><p class=x>{notice}</p>{body}"
    "</div><div class=c><div class=d>{other}</div></div>",
    "labelled": "<form><header>{other}</header><div class='page with-sidebar'><div id=post-{no}>"
    "<h1>{title}</h1><div class=text>{body}<div class=ad-slot>{other}</div></div></div>"
    "<div id=comments><article>{comments}</article></div><aside>{other}</aside></div></form>",
    "unlabelled": "<main><header><h1>{title}</h1><div>{other}</div></header>{body}<div class=k>"
    + "<div class=m><b>reader {no}</b> 1 May<p>{comments}</div>" * 2
    + "<div class=n><h3><a href=/>{other}</a></h3><p>{other}</div>" * 3,
    "hashed": "<div class=c1><p>{notice}</div><div class=c2><h1>{title}</h1></div>"
    "<div class='c3 e4ad71'>{body}</div><div class=ad2>{other}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}<tr><td>{notice}</table>",
}


def make_page(site, page_id):
    blocks = [generate_text(f"block {page_id} {i}", 30) for i in range(2 + page_id % 4)]
    blocks += ["A line that many articles have."] * (page_id % 3 > 0)
    tags = ["p", "h2" if page_id % 2 else "p", "blockquote", "p", "p", "p"]
    fields = {
        "title": generate_text(page_id, 4),
        "body": "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks)),
        "menu": " ".join(
            f"<a href='/{word}'>{word}</a>"
            for word in generate_text(-page_id, 5).split()
        ),
        "notice": generate_text(site, 40),
        "other": generate_text(f"other {page_id}", 12),
        "comments": generate_text(f"comments {page_id}", 500),
    }
    expected_text = "\n\n".join([fields["title"], *blocks])
    return (
        page_id,
        f"http://{site}.invalid/{page_id}",
        LAYOUTS[site].format(no=page_id, **fields),
    ), expected_text


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P> a\n <b>b</b>c<br>d<p>&lt;i&gt;&#233;&amp;amp;", ["a bc d", "<i>é&amp;"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<div title='a>b'>1 < 2<div>in</div>after</span></p></div>",
            ["1 < 2", "in", "after"],
        ),
        (
            "a<svg><text>x</text></svg>b<svg/>c<select><option>x</select><p>d<a href='",
            ["abc", "d"],
        ),
    ],
)
def test_parse_page_extracts_text_blocks(markup, blocks):
    assert parse_page(markup).blocks == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<div> </div> <p> </p> <li> <td> </ul> <b> <h1> x y".split())
    )
)
def test_each_block_maps_to_exactly_one_slot_for_any_nesting(fragments):
    page = parse_page("".join(fragments))
    assert "".join(page.blocks) == "".join(
        fragment for fragment in fragments if fragment in "xy"
    )
    assert sorted(sum(page.slots, [])) == list(range(len(page.blocks)))
    assert len(list(wrappers.build_tree(page.shape, repeat(0)).slots())) == len(
        page.slots
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left_tree, right_tree = (
        wrappers.build_tree(parse_page(markup).shape, repeat(0))
        for markup in (
            "<div>x</div><div><h1>x</h1><p>x</div><nav>x</nav>",
            "<nav>x</nav><div><h1>x</h1><h2>x</h2><p>x</div>",
        )
    )
    matched_nodes = [
        node
        for node, _ in wrappers.match_trees(left_tree, right_tree)[1]
        if node.children
    ]
    assert sorted(node.tag for node in matched_nodes) == ["body", "div", "h1", "p"]
    merged_tree = wrappers.merge(left_tree, right_tree)
    assert [node.tag for node in merged_tree.children[2].children] == ["h1", "h2", "p"]


def test_templates_learned_across_partitions_apply_to_unseen_pages(spark, configure):
    rows, texts = zip(
        *(make_page(site, page_id) for site in LAYOUTS for page_id in range(1, 25))
    )
    pages_df = create_df(spark, PAGE_SCHEMA, *rows).repartition(6)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    extracted_df = extract_main_text(
        pages_df, induce_wrappers(pages_df.filter("page_id % 2 = 0"))
    )
    assert_rows(
        extracted_df, [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    )


def assert_extracted_texts(spark, cases):
    rows = [
        (page_id, f"http://site.invalid/{page_id}", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    extracted_df = extract_main_text(
        create_df(spark, PAGE_SCHEMA, *rows).repartition(3)
    )
    assert_rows(
        extracted_df.select("page_id", "text"),
        list(enumerate(text for _, text in cases)),
    )


def test_learns_all_layouts_of_site_with_thousands_of_nodes(spark):
    pages = (make_page("bare", page_id) for page_id in range(0, 2700, 3))
    cases = [
        (f"<section class=kind{i // 3}x>{row[2]}</section>", text)
        for i, (row, text) in enumerate(pages)
    ]
    assert_extracted_texts(spark, cases)


def test_learns_template_in_container_with_over_1000_nodes(spark):
    cases = []
    for page_id in range(4):
        sections = [
            (f"Part {i} of {page_id}", generate_text(f"{page_id} {i}", 10))
            for i in range(300 + page_id)
        ]
        body = "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections)
        markup = f"<div><div>{generate_text('notice', 40)}</div>{body}<div>Our imprint</div></div>"
        cases.append((markup, "\n\n".join(sum(sections, ()))))
    assert_extracted_texts(spark, cases)


def make_bare_page(title, body):
    fields = {
        "notice": generate_text("notice", 40),
        "menu": "",
        "title": title,
        "body": f"<p>{body}</p>",
    }
    return LAYOUTS["bare"].format(**fields), f"{title}\n\n{body}"


@pytest.mark.parametrize(
    ("n_copies", "edit"), [(45, "edit{}"), (495, "edit{}"), (45, "")]
)
def test_heavily_duplicated_article_is_not_treated_as_boilerplate(
    spark, n_copies, edit
):
    words = generate_text("copied", 90).split()
    edited_bodies = (
        [*words[: i % 90], edit.format(i), *words[i % 90 :]] for i in range(n_copies)
    )
    duplicate_pages = [
        make_bare_page("A popular title", " ".join(filter(None, body)))
        for body in edited_bodies
    ]
    unique_pages = [
        make_bare_page(generate_text(i, 4), generate_text(f"body {i}", 90))
        for i in range(5)
    ]
    assert_extracted_texts(spark, duplicate_pages + unique_pages)


def test_preserves_page_specific_text_in_boilerplate_slot(spark):
    bodies = [generate_text(f"body {i}", 90) for i in range(30)]
    typical_pages = [
        (make_bare_page("The site's name", body)[0], body) for body in bodies
    ]
    assert_extracted_texts(
        spark,
        [
            *typical_pages,
            make_bare_page("A title of its own", generate_text("own", 90)),
        ],
    )


def test_short_articles_sharing_long_notice_are_not_treated_as_duplicates(spark):
    bodies = [generate_text(f"body {i}", 12) for i in range(10)]
    assert_extracted_texts(
        spark, [(make_bare_page("The site's name", body)[0], body) for body in bodies]
    )


def test_wrappers_are_independent_of_partitioning(spark):
    rows = [
        (page_id, "http://a.invalid/", make_page(site, page_id)[0][2])
        for site in LAYOUTS
        for page_id in range(12)
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, *rows)
    single_partition_rows, multi_partition_rows = (
        induce_wrappers(pages_df.repartition(n)).collect() for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


def test_handles_edge_case_rows(spark):
    article = "<nav>Menu</nav><article><h1>Title</h1><p>😀 text</article>"
    long_text = generate_text(1, 200_000)
    cases = [
        (1, "http://a.invalid/", None, ""),
        (2, "http://a.invalid/", "", ""),
        (3, "http://a.invalid/", "<footer>Only furniture</footer>", ""),
        (None, None, article, "Title\n\n😀 text"),
        *[(4, "http://copies.invalid/", article, "Title\n\n😀 text")] * 5,
        (
            5,
            "http://long.invalid/",
            "<p>" + long_text.replace(" ", "<p>"),
            long_text.replace(" ", "\n\n"),
        ),
        (6, "http://deep.invalid/", "<div>" * 5000 + "deep", "deep"),
        (7, "no host", "plain text", "plain text"),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, *(case[:3] for case in cases))
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(extract_main_text(pages_df), expected)
    assert_rows(extract_main_text(create_df(spark, PAGE_SCHEMA)), [])


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article_text(markup):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    _, pages = run_sql(get_sample_dir(), "SELECT page_id, html FROM pages")
    extracted_df = queries.page_main_text(spark, get_sample_dir()).select(
        "page_id", "text"
    )
    assert_rows(
        extracted_df,
        [(page_id, extract_article_text(markup)) for page_id, markup in pages],
    )
