import html
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricmill.llm import html_extraction, wrappers
from metricmill.llm.article import extract_article_blocks
from metricmill.llm.html_extraction import extract_main_text, infer_wrappers
from metricmill.llm.html_tree import parse_page
from metricmill.llm.queries import main_texts
from metricmill.operators import joins
from tests.llm.support import (
    PAGES_SCHEMA,
    collect_by_key,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

# Synthetic page layouts. Each page gets a different story, advert and comments.
MARKED_LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{title}
        </header>{story}<aside>{advert}</aside><footer>Tags</footer></article>
        <section id=comments><article>{comments}</article></section></main><footer>Bye</footer>""",
    "named boxes": """<div class='page has-sidebar'><div id=menu>{links}</div><div class=cookieBar>
        We use cookies.</div><div class=post>{title}<div class=ad-slot>{advert}</div>
        <div class=entry>{story}</div></div><div class=comment-list>{comments}</div>
        <div class=sidebar><p>{advert}</p></div></div><form>Your name<input></form>""",
    "one form": "<form><div>{links}</div><div>{title}{story}</div><div>{advert}</div></form>",
    "table": "<table><tr><td>{links}<td>{title}{story}<td>{advert}<tr><td>Small print</table>",
    "bare boxes": """<div><div>{links}</div><div><div>{title}{story}</div><div><h3>Readers</h3>
        {comments}</div></div><div>All rights reserved.</div></div>""",
    "split story": """<div class=x>{links}</div><div class=y>{title}<div class=z>{story}</div>
        <div class=w>{comments}</div></div>""",
}
# This boilerplate can only be distinguished from the article by comparing several pages.
UNMARKED_LAYOUTS = {
    "notice inside": "<div>{title}<div>Please subscribe today.</div>{story}<div>Bye</div></div>",
    "flat": "<div>A long welcome that is the same on every page.</div>{title}{story}<div>Bye</div>",
}


def make_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Return a page's HTML source and its expected article blocks."""
    blocks = [
        generate_text(100 * seed + i, 30 if i else 4) for i in range(4 + seed % 3)
    ]
    comments = (
        f"<div><b>Reader</b><p>{generate_text(-seed - i, 70)}</p></div>"
        for i in range(seed % 4)
    )
    source = layout.format(
        title=f"<h1>{blocks[0]}</h1>",
        story="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="".join(
            f"<a href=/{i}>{generate_text(seed + i, 2, 'bb')}</a> | " for i in range(5)
        ),
        advert=generate_text(seed, 15, "bb"),
        comments="".join(comments),
    )
    return source, blocks


def induce_wrapper(*sources: str) -> wrappers.Term:
    serialized = (
        wrappers.dumps(wrappers.build_page_wrapper(parse_page(source)))
        for source in sources
    )
    return reduce(wrappers.generalize, map(wrappers.loads, serialized))


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<div id=top>Shop</div><h1>Ann</h1><div class=book>A</div>",
        "<div id=top>Shop</div><div id=new>!</div><h1>Bo</h1>"
        + "<div class=book>B</div>" * 3,
    )
    assert str(wrapper) == "[div.top[TEXT] div.new[TEXT]? h1[SLOT] div.book[SLOT]+]"


def make_single_host_df(frame, sources):
    return frame(
        [(i, f"http://a.org/{i}", source) for i, source in enumerate(sources)],
        PAGES_SCHEMA,
    )


@pytest.mark.parametrize("fetches", [1, 2])
def test_wrapper_stays_small_with_high_cardinality_class_names(frame, fetches):
    class_names = [
        generate_text(seed // fetches, 3).replace(" ", "") for seed in range(300)
    ]
    pages_df = make_single_host_df(
        frame,
        (f"<div class={name}>{name} {i}</div>" for i, name in enumerate(class_names)),
    )
    wrapper = wrappers.loads(infer_wrappers(pages_df).first().wrapper)
    assert (
        wrapper.pages == wrapper.children[0].pages == 300
        and str(wrapper) == "[div.*[SLOT]]"
    )


def page_with_heading_id(seed: int) -> tuple[str, list[str]]:
    heading = generate_text(-seed - 1, 3, "bb")
    section = f"<h2 id={heading.replace(' ', '-')}>{heading}</h2>{{story}}"
    source, blocks = make_page(
        UNMARKED_LAYOUTS["notice inside"].replace("{story}", section), seed
    )
    return source, [blocks[0], heading, *blocks[1:]]


def test_large_host_retains_template_with_unique_heading_ids(frame):
    sources, articles = zip(*map(page_with_heading_id, range(2000)), strict=True)
    actual = collect_sorted_rows(
        extract_main_text(make_single_host_df(frame, sources)), "page_id", "text"
    )
    assert actual == list(enumerate(map("\n".join, articles)))


@pytest.mark.parametrize("name", MARKED_LAYOUTS | UNMARKED_LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(name):
    pages = [
        make_page((MARKED_LAYOUTS | UNMARKED_LAYOUTS)[name], seed) for seed in range(12)
    ]
    wrapper = induce_wrapper(*(source for source, _ in pages[:6]))
    assert [extract_article_blocks(parse_page(s), wrapper) for s, _ in pages] == [
        b for _, b in pages
    ]


@pytest.mark.parametrize("name", MARKED_LAYOUTS)
def test_extracts_article_from_single_or_duplicated_page(name):
    source, blocks = make_page(MARKED_LAYOUTS[name], 3)
    assert extract_article_blocks(parse_page(source), None) == blocks
    assert (
        extract_article_blocks(parse_page(source), induce_wrapper(*[source] * 5))
        == blocks
    )


def make_long_page(
    seed: int, num_children: int, row_template: str, with_notice: bool = False
) -> tuple[str, list[str]]:
    """Build a container with a headline, then link rows and ten paragraphs in identical plain markup."""
    blocks = [generate_text(100 * seed + i, 12 if i else 4) for i in range(11)]
    links = [
        f"<a href=/>{generate_text(seed + i, 3, 'bb')}</a>"
        for i in range(num_children - 11 - with_notice)
    ]
    rows = map(
        row_template.format,
        [*links, *["Please subscribe today."] * with_notice, *blocks[1:]],
    )
    return f"<div><h1>{blocks[0]}</h1>{''.join(rows)}</div>", blocks


@pytest.mark.parametrize("row", ["<div>{}</div>", "<tr><td>{}</tr>", "<p>{}</p>"])
def test_extraction_is_independent_of_link_row_count(row):
    for num_children in (20, 48, 49, 51, 500):
        source, blocks = make_long_page(1, num_children, row)
        assert extract_article_blocks(parse_page(f"<article>{source}"), None) == blocks


@pytest.mark.parametrize(
    "sizes", [[48] * 4, [49] * 4, [30, 48, 49, 70], [5000, 4000, 6000]]
)
def test_removes_boilerplate_regardless_of_sibling_count(sizes):
    pages = [
        make_long_page(seed, size, "<div>{}</div>", True)
        for seed, size in enumerate(sizes)
    ]
    wrapper = induce_wrapper(*(source for source, _ in pages))
    assert [extract_article_blocks(parse_page(s), wrapper) for s, _ in pages] == [
        b for _, b in pages
    ]


@pytest.mark.parametrize("depth", [100, 1500])
@pytest.mark.parametrize("name", ["semantic", "named boxes", "notice inside"])
def test_removes_boilerplate_inside_deeply_nested_unclosed_divs(name, depth):
    layout = "<div>" * depth + (MARKED_LAYOUTS | UNMARKED_LAYOUTS)[name]
    pages = [make_page(layout, seed) for seed in range(4)]
    wrapper = induce_wrapper(*(source for source, _ in pages))
    assert [extract_article_blocks(parse_page(s), wrapper) for s, _ in pages] == [
        b for _, b in pages
    ]


def test_article_end_tag_closes_unclosed_descendants():
    source = f"<article><h1>Title</h1>{'<div>Text' * 2000}</article><div>Other</div><footer>Bye"
    assert extract_article_blocks(parse_page(source), None) == [
        "Title",
        *["Text"] * 2000,
    ]


def test_handles_markup_entities_and_whitespace():
    source = """<TITLE>t</TITLE><script>var s = "</p><p>no";</script><style>p {}</style>
        <!-- <p>no -->
        <article><P title="a>b">Fish &amp;amp;\n chi<b>ps</b>&nbsp;&#x21; 1 < 2<br>next<p hidden>no
        <ul><li>one<li><a href=x>two</a> and more</ul></span></div><p>cut <i"""
    expected = ["Fish &amp; chips ! 1 < 2", "next", "one", "two and more", "cut"]
    assert extract_article_blocks(parse_page(source), None) == expected


HTML_FRAGMENTS = "<div>,</div>,<p>,</p>,<h1>,<li>,<article>,<a href>,<br>,<!--,<,&,x,y,<p id=ad>".split(
    ","
)


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=70).map(" ".join),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_and_extraction_tolerate_malformed_html(sources):
    wrapper = induce_wrapper(*sources)
    assert all(
        all(extract_article_blocks(parse_page(source), wrapper)) for source in sources
    )


def test_large_host_is_aligned_by_tree_reduction(frame):
    pages = [make_page(UNMARKED_LAYOUTS["notice inside"], seed) for seed in range(30)]
    pages_df = frame(
        [(i, f"http://a.org/{i}", source) for i, (source, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    wrappers_df = infer_wrappers(pages_df.union(pages_df), fan_in=4)
    assert wrappers.loads(wrappers_df.first().wrapper).pages == 30
    expected = [(i, "\n".join(blocks)) for i, (_, blocks) in enumerate(pages)]
    assert (
        collect_sorted_rows(extract_main_text(pages_df, wrappers_df), "page_id", "text")
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_host_is_salted_when_wrappers_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(html_extraction, "TEXTS_PER_SLICE", 10)
    columns = "id", "'http://a.org/' AS url", "'<p>Story ' || id AS html"
    pages_df = spark.range(0, 80, 1, 8).selectExpr(*columns)
    extracted_df = extract_main_text(pages_df.hint("merge"), infer_wrappers(pages_df))
    rows = extracted_df.select(
        "id", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [(i, f"Story {i}") for i in range(80)]
    assert len({row.task for row in rows}) > 1


def test_edge_case_rows(frame):
    paragraphs = [generate_text(seed, 5) for seed in range(20_000)]
    sources = [
        None,
        "",
        "<nav>menu</nav>",
        "plain",
        "<div>" * 5000 + "deep",
        "<p>".join(paragraphs),
    ]
    rows = [
        (i, f"http://site{i % 2}.org", source, 0, 0) for i, source in enumerate(sources)
    ]
    pages_df = frame(
        rows + [(None, None, "<p>lone", 0, 0)] * 2,
        f"{PAGES_SCHEMA}, text int, wrapper int",
    )
    expected = [
        *enumerate(["", "", "", "plain", "deep", "\n".join(paragraphs)]),
        *[(None, "lone")] * 2,
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_sample_articles(spark, sample_dir):
    rows_by_id = collect_by_key(main_texts(spark, sample_dir), "page_id")
    for row in read_sample_rows(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", row["html"], re.S)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert rows_by_id[row["page_id"]][1:] == (row["url"], text, len(text))
