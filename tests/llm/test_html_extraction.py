"""Tests for the maximum-subarray scan and main text extraction, using synthetic HTML pages."""

import random
from itertools import accumulate, combinations

import pytest

from churnledger.llm import html_extraction
from churnledger.llm.html_extraction import TokenWeights, best_region, main_text
from churnledger.llm.practice_pages import generate_synthetic_pages
from tests.llm.corpora import generate_text
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
LAYOUTS = [
    "<header>{0}</header><nav>{menu}</nav><article>{body}</article><footer>{1}</footer>",
    '<div id="cookieBar"><p>{0}</div><main><article>{body}<div class="share-tools">{0}</div>'
    '</article><section id="comments"><article><p>{1}<p>{1}<p>{1}</article></section></main>',
    '<form><div class="page has-sidebar"><div>{menu}</div><div class="story">{body}</div>'
    '<div class="sidebar"><p>{0}</p></div></div></form>',
    "<table><tr><td>{menu}<td><div>{body}</div></table><div><div>{2}</div></div>",
    '<div class="a">{0}</div><div class="b">{body}{menu}</div><div><div><p>{0}</div></div>',
    "<article>{body}<article><p>{1}</article></article><div><article><p>{1}<p>{1}</article></div>",
    '<div><a name="top">{body}<div><a href="/">{2}</a></div></div><div><p>{1}<p>{1}</div>',
]


def generate_page(seed, layout):
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text(rng.random(), n) for n in (3, 40, rng.randint(1, 60), 30, 1)
    )
    body = f"<h1>{title}</h1><p>" + '</p><div class="ad">Buy now</div><p>'.join(
        paragraphs
    )
    boilerplate = (generate_text(rng.random(), num_words) for num_words in (15, 90, 5))
    html = layout.format(*boilerplate, menu=MENU, body=body + "</p>")
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def weights(spark):
    return html_extraction.fit(generate_synthetic_pages(spark))


def extract_texts(spark, sources, weights):
    pages = spark.createDataFrame(
        [(n, None, html) for n, html in enumerate(sources)], PAGES_SCHEMA
    )
    return [
        row[2]
        for row in collect_sorted_rows(
            html_extraction.extract_main_text(pages, weights)
        )
    ]


def test_best_region_matches_brute_force():
    rng = random.Random(1)
    for size in range(40):
        scores = [rng.randint(-5, 4) for _ in range(size)]
        sums = (sum(scores[a:b]) for a in range(size + 1) for b in range(a, size + 1))
        assert sum(scores[best_region(scores)]) == max(sums)


def test_trained_weights_extract_semantic_and_generic_layouts(spark, weights):
    sources, texts = zip(
        *(generate_page(n, LAYOUTS[n % len(LAYOUTS)]) for n in range(100, 170))
    )
    assert extract_texts(spark, sources, weights) == list(texts)


def test_extraction_requires_scan_and_weights_and_matches_brute_force(
    weights, monkeypatch
):
    pages = [generate_page(n, LAYOUTS[n % len(LAYOUTS)]) for n in range(200, 228)]

    def count_correct(weights):
        return sum(main_text(source, weights) == text for source, text in pages)

    def brute_force_search(scores):
        sums = [0, *accumulate(scores)]
        return slice(
            *max(
                combinations(range(len(sums)), 2), key=lambda r: sums[r[1]] - sums[r[0]]
            )
        )

    assert count_correct(weights) == len(pages) and count_correct(TokenWeights()) == 0
    monkeypatch.setattr(html_extraction, "best_region", brute_force_search)
    assert count_correct(weights) == len(pages)
    monkeypatch.setattr(html_extraction, "best_region", lambda scores: slice(None))
    assert count_correct(weights) < 0.75 * len(pages)


# A headline {0} and two paragraphs in markup that is misleading or common on real sites.
MISLEADING_LAYOUTS = [
    '{menu}<article class="post legal"><h2>{0}</h2><p>{1}<p>{2}</article><footer>{x}</footer>',
    '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article>'
    '<div class="sidebar"><p>{x}</div></div>',
    "<form><div>{menu}</div><div><h2>{0}</h2><p>{1}<p>{2}</div></form>",
    "<article><article><h1>{0}</h1><p>{1}<p>{2}</article></article>",
    "<main><h1>{0}</h1><p>{1}<p>{2}</main><article><h3>More</h3><p>{x}</article>",
    "<article><h2>More</h2><p>{x}</article><main><h2>{0}</h2><p>{1}<p>{2}</main>",
    '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>',
    '<article><h1>{0}</h1><p><span class="search-hit">{1}</span><p>{2}</article>',
    '<header><h1><a href="/">Site</a></h1><p>{x}</header><nav>{menu}</nav><main><article>'
    '<header class="entry-header"><h2><a href="/a">{0}</a></h2></header><div class="entry-content">'
    '<p>{1}<p>{2}</div><footer>Posted in news</footer></article><div id="comments"><h2>Replies</h2>'
    "<ol><li><article><p>{x} {x} {x} {x} {x} {x} {x} {x}</article></ol></div></main>",
    "<div><h1>Site</h1></div>{menu}<div><div><h2>{0}</h2><p>{1}<p>{2}</div></div><div>{x}</div>",
    '<div class="row"><div class="col">{menu}</div></div><div class="row"><div class="col">'
    '<h1>{0}</h1><p>{1}<p>{2}</div><div class="col"><h3>About</h3><p>{x}</div></div>',
    "<nav>{menu}</nav><h1>{0}</h1><p>{1}<p>{2}<footer><p>{x}</footer>",
    '<article><h1>{0}</h1><div class="share">{x}</div><div><div><p>{1}</div></div>'
    "<aside><p>{x}</aside><div><div><p>{2}</div></div></article>",
    "<article><h1>{0}</h1><table><tr><td>{1}<td>{2}</table></article><div>{x}</div>",
    '<div id="cookie-bar"><p>{x}</div><div><h1>{0}</h1>{1}<br>{2}</div><div id="foot">{x}</div>',
    '<article><h1>{0}</h1><p>{1}<blockquote><p>{2}</blockquote><section class="comments"><p>{x}',
]


@pytest.mark.parametrize(
    "layout", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS))
)
def test_extracts_article_despite_misleading_tags_and_classes(weights, layout):
    for sizes in ((5, 40, 30), (3, 12, 90), (9, 150, 2)):
        blocks = [generate_text(size, size) for size in sizes]
        source = "<html><body>" + layout.format(
            *blocks, menu=MENU, x=generate_text("other", 20)
        )
        assert main_text(source, weights) == "\n".join(blocks)


# Five text blocks in realistic layouts with a lead paragraph, sections, wrappers or tables.
FRAGMENTED_LAYOUTS = [
    '<nav>{menu}</nav><div class="post"><div class="post-top"><h1>{0}</h1><p>{1}</p></div>'
    '<div class="post-body"><p>{2}<p>{3}<p>{4}</div></div><footer>{x}</footer>',
    '<article><header><h1>{0}</h1><p>{1}</p></header><div class="body"><p>{2}<p>{3}<p>{4}</div>'
    "</article><aside>{x}</aside>",
    '<div><header><h1>{0}</h1><p>{1}</p></header><p>{2}<p>{3}<p>{4}</div><div class="footer">{x}'
    "</div>",
    "<article><div><div><h1>{0}</h1></div><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div>"
    "<div><p>{4}</div></div></article><div>{x}</div>",
    '{menu}<div id="content"><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div><div><p>{3}</div><div>'
    '<p>{4}</div></div><div id="footer">{x}</div>',
    '<main><h1>{0}</h1><div id="bodyContent"><div class="out"><p>{1}<div class="h"><h2>{2}</h2>'
    "</div><p>{3}<table><tbody><tr><td>{4}</table></div></div></main><footer>{x}</footer>",
    "<main><section><h1>{0}</h1><p>{1}</section><section><h2>{2}</h2><p>{3}</section><section>"
    "<p>{4}</section></main><footer>{x}</footer>",
    '<article><h1>{0}</h1><p>{1}<div class="highlight"><div><pre>{2}</pre></div></div><details>'
    "<summary>{3}</summary><p>{4}</details></article><div>{x}</div>",
    '<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div class="note"><p>{4}</div></article><section>'
    "<h2>Comments</h2><p>{x}</section>",
    "<table><tr><td>{menu}</td><td><font><b>{0}</b><br><br>{1}<br>{2}<br>{3}<br>{4}</font></td>"
    "</tr><tr><td>{x}</table>",
    '<header><h1>Site name</h1></header><nav>{menu}</nav><div class="entry"><h2>{0}</h2><p>{1}'
    "<p>{2}<p>{3}<p>{4}</div><footer>{x}</footer>",
    "<header><h1>Site name</h1><p>{x}</header><main><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}</main>",
    '<article><h1>{0}</h1><ol><li>{1}<li>{2}</ol><dl><dt>{3}<dd>{4}</dl><p class="share">{x}</p>'
    "</article>",
    '<div class="notice">{x}</div><article><h4>{0}</h4><p>{1}<p>{2}<p>{3}<p>{4}</article>'
    '<div class="comments"><div class="comment"><h3>Ann</h3><p>{x} {x} {x} {x} {x} {x}</div>'
    "</div>",
    "<main><h1>{0}</h1><p>{1}<article><p>{2}<p>{3}<p>{4}</article></main><footer>{x}</footer>",
]


@pytest.mark.parametrize(
    "layout", FRAGMENTED_LAYOUTS, ids=range(len(FRAGMENTED_LAYOUTS))
)
def test_extracts_full_article_split_across_containers(weights, layout):
    for sizes in ((5, 22, 60, 45, 30), (6, 12, 4, 90, 3), (4, 60, 80, 7, 50)):
        blocks = [generate_text(size, size) for size in sizes]
        source = "<html><body>" + layout.format(
            *blocks, menu=MENU, x=generate_text("other", 20)
        )
        assert main_text(source, weights) == "\n".join(blocks)


# A headline and three paragraphs, split into sections with no hints from tags or classes.
MULTI_SECTION_LAYOUTS = [
    "<div><h1>{}</h1><p>{}</p><section><p>{}</section><section><p>{}</section></div>{comments}",
    "<div><h1>{}</h1><p>{}</p><ul><li>{}<li>{}</ul></div>{comments}",
    '<div><h1>{}</h1><div class="k"><p>{}</div><div class="k"><p>{}<p>{}</div></div>{comments}',
    '<div><h1>{}</h1><div class="k"><p>{}<p>{}<p>{}</div></div>{comments}',
    "<main><div><h1>{}</h1><p>{}<p>{}<p>{}</div>{comments}</main>",
    "<main><div><h1>{}</h1><p>{}<p>{}</div><div><p>{}</div></main>{comments}",
]


def test_extracts_multi_section_article_and_excludes_longer_unmarked_comments(
    spark, weights
):
    blocks = [
        generate_text(f"block {num_words}", num_words) for num_words in (4, 12, 70, 30)
    ]
    comments = "".join(
        f'<div class="r"><p>{generate_text(f"reader {n}", 140)}</div>' for n in range(5)
    )
    sources = [
        f"<body><div><p>{generate_text(0, 20)}</div>{MENU}"
        + layout.format(*blocks, comments=f"<div>{comments}</div>")
        for layout in MULTI_SECTION_LAYOUTS
    ]
    assert extract_texts(spark, sources, weights) == ["\n".join(blocks)] * len(sources)


def test_training_on_labelled_pages_changes_extracted_text(spark, weights):
    def make_page(seed):
        story = generate_text(seed, 50)
        author = generate_text(-seed, 4)
        return (
            f"<article><p>{story}</p></article><address>{author}</address>",
            story,
            author,
        )

    labelled = [
        (html, f"{story}\n{author}")
        for html, story, author in map(make_page, range(1, 300))
    ]
    labelled += [(None, "x"), ("x", None)]
    train_df = spark.createDataFrame(labelled, "html string, main_text string")
    html, story, author = make_page(500)
    assert extract_texts(spark, [html], weights) == [story]
    assert extract_texts(spark, [html], html_extraction.fit(train_df)) == [
        f"{story}\n{author}"
    ]


CASES = {
    "<article><p>a&amp;b &lt;p&gt;\n\t c&#233;&nbsp;<b>d</b><i>e</i> <a>f</a>": "a&b <p> cé de f",
    "<ARTICLE><P><b>one<br><p>two<ul><li>three<li>four</ul>": "one\ntwo\nthree\nfour",
    '<main><p title="a > b">x<script>"</p>y"</script><!-- <p>z --> <style>p{}</style>w': "x w",
    "<article>1 < 2 <i hidden>no</i>yes<form><p>Join</form><p>end</i></div>": "1 < 2 yes\nend",
    "<article><svg/><p>kept</p><script>never closed <p>lost": "kept",
    "no markup at all": "no markup at all",
    "<nav><p>only a menu</p></nav>": "",
    "<article>&#" + "9" * 5000 + ";": "�",
    "<div>" * 50_000 + "deep" + '<a b="' * 20_000: "deep",
    "<article>" + "<p>long page" * 30_000: "\n".join(["long page"] * 30_000),
    "": "",
    None: "",
}


def test_handles_malformed_unusual_and_large_pages(spark, weights):
    assert extract_texts(spark, CASES, weights) == list(CASES.values())


@pytest.mark.parametrize(
    "rows", [[], [(None, "u", "<main>a"), (1, None, None), (1, None, None)]]
)
def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(
    spark, weights, rows
):
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "1 AS main_text"
    )
    expected = [(1, None, ""), (1, None, ""), (None, "u", "a")] if rows else []
    assert (
        collect_sorted_rows(html_extraction.extract_main_text(pages, weights))
        == expected
    )
