"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import math
import re

import pytest

from farelake.llm import queries
from farelake.llm.dom import parse_page
from farelake.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    build_site_style_tree,
)
from tests.compare import values
from tests.llm.corpus import run_corpus_sql, collect_sorted, pages, random_text


def texts(spark, crawl, config=PruningConfig()):
    return [
        row["text"]
        for row in collect_sorted(extract_main_text(pages(spark, crawl), config))
    ]


def article(seed):
    return [
        random_text(seed, 5),
        *(random_text(1000 * seed + n + 500, 40) for n in range(1 + seed % 4)),
    ]


def unlabelled_page(site, page_id, body):
    """Build a page with no semantic markup identifying the article."""
    menu = "".join(
        f"<li><a href='/{n}'>{random_text(site + n, 1)}</a>" for n in range(4)
    )
    teasers = "".join(
        f"<p><a href=/x>{random_text(9 * page_id + n + 0.5, 6)}</a>" for n in range(3)
    )
    article_html = f"<h2>{body[0]}</h2>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in body[1:]
    )
    banner = f"<div class=q>{random_text(site + 0.1, 12)}</div>" * (page_id % 2)
    return f"""<html><body>{banner}<div><ul>{menu}</ul></div>
        <div><div>{article_html}<div>{random_text(site + 0.2, 9)}</div></div><div>{teasers}</div></div>
        <div><p>{random_text(site + 0.3, 70)}<p>Visitor {page_id * 37} of {random_text(site, 8)}</div>"""


@pytest.mark.usefixtures("both_plans")
def test_entropy_alone_detects_boilerplate_per_site(spark):
    sites = [1] * 30 + [2] * 5
    bodies = [article(i) for i in range(len(sites))]
    # Boilerplate on one site can be valid article text on another.
    bodies[-1].append(random_text(1.3, 70))
    crawl = [
        (
            f"https://site{site}.test/{page_id}",
            unlabelled_page(site, page_id, bodies[page_id]),
        )
        for page_id, site in enumerate(sites)
    ]
    assert texts(spark, crawl, PruningConfig(furniture_weight=1)) == [
        "\n".join(b) for b in bodies
    ]


def section_page(section, body):
    """Return (url, html) for a page with a section-specific layout and unlabelled menu and footer."""
    menu = random_text(section + 0.1, 6)
    footer = random_text(section + 0.2, 12)
    article_html = "".join(f"<p>{paragraph}" for paragraph in body)
    inner_html = f"<div>{menu}</div><div>{article_html}</div><div>{footer}</div>"
    return (
        "http://large.test/",
        f"<div class='{random_text(section, 3)}'>{inner_html}</div>",
    )


@pytest.mark.usefixtures("both_plans")
@pytest.mark.parametrize(
    "sections", [[0] * 1000 + [1] * 4, [*range(250)] * 2], ids=["one", "all"]
)
def test_removes_boilerplate_from_rare_layouts(spark, sections):
    bodies = [article(i) for i in range(len(sections))]
    crawl = [section_page(section, body) for section, body in zip(sections, bodies)]
    assert texts(spark, crawl) == ["\n".join(body) for body in bodies]


def test_unique_layout_drops_links_and_keeps_text_even_when_duplicated(spark):
    crawl = [section_page(0, article(i)) for i in range(500)]
    for section in (1, 2, 2):
        url, markup = section_page(section, [random_text(section, 50)])
        crawl.append(
            (
                url,
                f"{markup}<ul class='{random_text(section, 3)}'><li><a href=/>Home</a></ul>",
            )
        )
    expected = [
        f"{random_text(n + 0.1, 6)}\n{random_text(n, 50)}\n{random_text(n + 0.2, 12)}"
        for n in (1, 2, 2)
    ]
    assert texts(spark, crawl)[500:] == expected


def test_computes_entropies_for_small_tree(spark):
    layouts = ["<p>aa", "<p>aa", "<p>bb<p>", "<p>cc<p><p>"]
    crawl = [
        ("http://a.test/", f"<div>{layout}</div><h2>same</h2>") for layout in layouts
    ]
    tag_by_node = {
        element.node: element.tag for element in parse_page(crawl[0][1]).elements
    }
    tree = {
        tag_by_node[row["node"]]: row
        for row in collect_sorted(build_site_style_tree(pages(spark, crawl)))
    }
    style_entropy = -sum(p * math.log(p, 4) for p in (1 / 2, 1 / 4, 1 / 4))
    assert tree["body"]["presentation"] == 0
    assert tree["div"]["presentation"] == pytest.approx(style_entropy)
    assert (tree["p"]["content"], tree["h2"]["content"]) == (1, 0)
    assert tree["body"]["content"] == pytest.approx(6 / 10)
    assert tree["div"]["importance"] == pytest.approx(0.1 * style_entropy + 0.9)


def test_preserves_duplicate_articles_and_shared_quotations(spark):
    def render_page(body):
        return f"<nav>{random_text(1, 4)}</nav><article><h2>Summary</h2><p>{'<p>'.join(body)}</article>"

    bodies = [article(1)] * 20 + [[*article(i), "A quotation."] for i in range(10)]
    crawl = [("http://hot.test/", render_page(body)) for body in bodies]
    crawl += [
        ("http://copies.test/", f"<div><h1>Title</h1><p>{random_text(2, 30)}</div>")
    ] * 3
    expected = ["\n".join(["Summary", *body]) for body in bodies] + [
        f"Title\n{random_text(2, 30)}"
    ] * 3
    assert texts(spark, crawl) == expected


def test_detects_comments_by_heading_without_dropping_article_sections(spark):
    article_text = random_text(1, 80)
    comment = random_text(2, 200)

    def render_section(title):
        return f"<div><h3>{title}</h3><div><p>{comment}</div></div>"

    expected = {
        f"<div><h1>a</h1><p>{article_text}</div>{render_section('3 Comments')}": [
            "a",
            article_text,
        ],
        f"<main><div><div><h1>a</h1></div><p>{article_text}</div>{render_section('Kommentare (2)')}": [
            "a",
            article_text,
        ],
        f"<div><h1>a</h1><p>{article_text}</div>{render_section('Part 2')}": [
            "a",
            article_text,
            "Part 2",
            comment,
        ],
        f"<div><h1>a</h1><p>{article_text}{render_section('Comments')}</div>": [
            "a",
            article_text,
            "Comments",
            comment,
        ],
        f"<div><h1>a</h1><p>by b</div>{render_section('Comments')}": [
            "a",
            "by b",
            "Comments",
            comment,
        ],
        f"<div><h1>Comments</h1><p>{article_text}</div>": ["Comments", article_text],
        render_section("Comments"): ["Comments", comment],
    }
    crawl = [(f"http://host{i}.test/", markup) for i, markup in enumerate(expected)]
    assert texts(spark, crawl) == ["\n".join(blocks) for blocks in expected.values()]


def test_handles_single_page_sites_and_markup_edge_cases(spark):
    semantic_html = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>a="</p>"</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">Accept</div>
        <form><div class="content-sidebar-wrap"><main><article class="post tag-ads">
        <header><h1>Head&shy;line</h1></header><!-- <p>old -->
        <p title="a>b">One <b>bo</b>ld<span class="ad">Buy</span>  word,
           <a href=x>a link</a>.<br>Next &amp;lt; &#x1F600;<p hidden>Unseen<ul><li>a<li>b</ul>
        <div class="share-bar">Share</div><footer>Filed</footer></article>
        <section id="comments"><article><p>First!</article></section></main>
        <aside>More</aside></div></form><form><p>Search<button>Go</button></form>
        <div role="navigation">Menu</div><div style="display: none">Off</div>"""
    expected = {
        semantic_html: "Head\xadline\nOne bold word, a link. Next &lt; 😀\na\nb",
        "loose<div>Unmarked offer</div><article><h1>a</h1></article><p>Unmarked reply": "a",
        "<h1>a</h1><article><p>long story</article><div>offer</div>": "a\nlong story",
        "<div>a long story</div><article>teaser</article>": "a long story\nteaser",
        "<h2 id=search>a</h2><pre>b <i class=comment># c</i></pre>": "a\nb # c",
        None: "",
        "": "",
        "<nav>only a menu": "",
        "plain 1 < 2 &#0; &#" + "9" * 5000 + ";": "plain 1 < 2 \ufffd \ufffd",
        "</div><P>a<DIV>b</P>c</div></b>d<script>never closed": "a\nbc\nd",
        "<table><tr><td>a<td>b<tr><td>c</table><h2>d</h3>e<svg/>f<a href='x": "a\nb\nc\nd\nef",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{random_text(1, 30)}" * 20_000: "\n".join([random_text(1, 30)] * 20_000),
    }
    crawl = [(f"http://host{i}.test/", markup) for i, markup in enumerate(expected)]
    assert texts(spark, crawl) == list(expected.values())


def test_page_main_text_matches_article_text(spark, source_dir):
    def extract_article_text(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    crawl = values(run_corpus_sql("SELECT page_id, url, html FROM pages", source_dir))
    expected = [
        (n, url, text := extract_article_text(markup), len(text))
        for n, url, markup in crawl
    ]
    assert values(queries.page_main_text(spark, source_dir)) == expected
