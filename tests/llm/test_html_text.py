import math
import random
import time

import pytest

from coldshelf.llm.html_text import (
    accumulate_subtree_counts,
    density,
    extract_main_text,
    main_text,
)
from coldshelf.llm.html_tree import parse_blocks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_words,
    with_conflicting_columns,
)

# All pages are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows had turned into a shallow lake."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, while the ferry kept running on a longer rope than it usually needs."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>a="</p>"</script></head><body>
        <header><h1>Site</h1><nav>{LINKS}</nav></header><div class="cookie-notice"><p>{SECOND_PARAGRAPH}</p></div><main><article>
        <header><h1>Flood</h1></header>{BODY}<div class="ad">Buy now</div><form><label>Mail</label></form></article>
        <section id="comments"><article>{BODY * 9}</article></section></main><aside>{BODY}</aside><footer>{FIRST_PARAGRAPH}""",
        f"Flood {TEXT}",
    ),
    "density alone": (
        f"""<div>{LINKS}</div><div>Free delivery today</div><div><div><h1>Flood</h1><div>{BODY}<p>End.</p></div></div>
        <div><h3>More</h3>{LINKS}</div></div><div>Made by us. <a href="/">Imprint</a></div>""",
        f"Flood {TEXT} End.",
    ),
    "split article": (
        f'{LINKS}<div><div class="a">{BODY * 2}</div><div>{LINKS}</div><div class="b">{BODY * 2}</div></div>',
        " ".join([TEXT] * 4),
    ),
    "sections and lists": (
        f"<article><h1>T</h1><section>{BODY * 2}</section><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>{LINKS}",
        f"T {TEXT} {TEXT} a b c d",
    ),
    "page inside a form": (
        f'<form><div class="has-sidebar"><h1>T</h1>{BODY}</div></form>',
        f"T {TEXT}",
    ),
    "subtitled page inside a form": (
        f"<form>{LINKS}<div><h2>T</h2>{BODY}</div></form>",
        f"T {TEXT}",
    ),
    **{
        f"article with the class {name}": (
            f'{LINKS}<div class="{name}"><h2>T</h2>{BODY}</div><p>By us',
            f"T {TEXT}",
        )
        for name in ("post category-social", "content no-sidebar")
    },
    **{
        f"chapter with the id {name}": (
            f'<article><h1>T</h1>{BODY}<section id="{name}"><h2>S</h2><p>Short.</section>'
            f'<section id="comments"><h2>Comments</h2>{BODY}</section></article>',
            f"T {TEXT} S Short.",
        )
        for name in ("discussion", "side-effects", "related-work")
    },
    "suspect body of an article": (
        f'<article><h1>T</h1><p>By Kim</p><div class="text has-ads">{BODY}</div></article>',
        f"T By Kim {TEXT}",
    ),
    "long and short section": (
        f'{LINKS}<main><h1>T</h1><section id="a"><h2>A</h2>{BODY}<p>{FIRST_PARAGRAPH}</p></section><section id="b"><p>End.',
        f"T A {TEXT} {FIRST_PARAGRAPH} End.",
    ),
    "self-closed title": (
        f"<article><p>{FIRST_PARAGRAPH}</p><svg><title/><style /></svg><p>{SECOND_PARAGRAPH}</p></article>",
        TEXT,
    ),
    **{
        f"short post in <{post}> above comments like {comment}": (
            f"{LINKS}<{post}><h1>T</h1><p>Hello all.</p></{post.split()[0]}><div>{comment.format(BODY) * 3}</div>",
            "T Hello all.",
        )
        for post, comment in [
            ("article", "{}"),
            ('div class="post"', "{}"),
            ("div", "<div>{}</div>"),
            ("div", "<div><b>Kim</b>{}</div>"),
        ]
    },
    "notice above a tiny article": (
        f'<div class="cookie"><p>{TEXT}</p></div><div><h1>T</h1><p>Hi</div>',
        "T Hi",
    ),
    "tie": (
        "".join(f"<div>{f'<p>{word * 40}</p>' * 9}</div>{LINKS}" for word in "ab"),
        " ".join(["a" * 40] * 9),
    ),
    "inline markup": (
        '<article><p><b>un</b>broken <a href="/" title="a>b">link</a>,<br>a&amp;b &lt;i&gt; &#233;\n 1 < 2<!-- <p>x -->'
        "<p><b>open<p>last</article>",
        "unbroken link, a&b <i> é 1 < 2 open last",
    ),
    "hidden": (
        f'<div>{BODY}<p hidden>no</p><span style="display: none">no</span></div>',
        TEXT,
    ),
    "unclosed link": (f'<div><a href="/">Home</div><div>{BODY}</div>', TEXT),
    "plain text": ("just words", "just words"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
    "deep": ("<div>" * 30_000 + BODY, TEXT),
    "long": ("<article>" + BODY * 10_000, " ".join([TEXT] * 10_000)),
    "broken": (
        "</div></p><p>a&#" + "9" * 5000 + ';</b><![x]><a href="' + "<" * 50_000,
        "a\ufffd",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def generate_non_semantic_page(rng):
    """Return a random HTML page without semantic tags or class names, and its expected article text."""

    def generate_text(min_words, max_words):
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def wrap(content, tag="div"):
        return f'<{tag} class="c{rng.randrange(999)}">{content}</{tag}>'

    title = generate_text(3, 9)
    paragraphs = [generate_text(8, 90) for _ in range(rng.randint(1, 12))]
    heading = wrap(title, rng.choice(["h1", "h1", "h2"]))
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    article = wrap(
        heading + rng.choice([body, wrap(body), wrap("<br><br>".join(paragraphs))])
    )
    author = rng.choice(['<a href="/kim">Kim</a>', "<b>Kim</b>"])
    comments = wrap(
        "".join(
            wrap(f"{author}<p>{generate_text(5, 50)}</p>")
            for _ in range(rng.randrange(7))
        )
    )
    sidebar = f"<h3>About</h3><p>{generate_text(10, 40)}</p>{LINKS}"
    table_layout = f"<table><tr><td>{sidebar}<td>{article}{comments}</table>"
    layout = rng.choice(
        [
            table_layout,
            wrap(wrap(article + comments) + wrap(sidebar)),
            article + wrap(sidebar) + comments,
        ]
    )
    return wrap(LINKS) + wrap(generate_text(10, 30)) + layout + wrap(
        f"<p>{generate_text(5, 20)}</p>"
    ), " ".join([title, *paragraphs])


def test_text_density_alone_extracts_at_least_90_percent_of_articles_exactly():
    rng = random.Random(16)
    pages = [generate_non_semantic_page(rng) for _ in range(500)]
    assert sum(main_text(html) == expected for html, expected in pages) >= 0.9 * len(
        pages
    )


def test_densities_match_recursive_reference():
    rng, block_counts = random.Random(17), []

    def generate_block(depth):
        """Return random markup and its character, tag, link character and link tag counts."""
        block_counts.append(counts := [0, 1, 0, 0])
        if not depth or rng.random() < 0.3:
            n_plain_chars = rng.randint(1, 99)
            n_links = rng.randrange(3)
            n_bold = rng.randrange(3)
            counts[:] = (
                n_plain_chars + 4 * n_links + n_bold,
                1 + n_links + n_bold,
                4 * n_links,
                n_links,
            )
            return (
                f"<p>{'x' * n_plain_chars}{'<a href=/>link</a>' * n_links}{'<b>x</b>' * n_bold}</p>",
                counts,
            )
        markup, child_counts = zip(
            *(generate_block(depth - 1) for _ in range(rng.randint(1, 4)))
        )
        counts[:] = map(sum, zip(counts, *child_counts))
        return f"<div>{''.join(markup)}</div>", counts

    html, (page_chars, _, page_link_chars, _) = generate_block(5)
    expected = [
        c
        / t
        * math.log(
            c / (lc or 1) * t / (lt or 1),
            math.log(c / (c - lc) * lc + link_ratio * c + math.e),
        )
        for link_ratio in [page_link_chars / page_chars]
        for c, t, lc, lt in block_counts
    ]
    accumulate_subtree_counts(nodes := parse_blocks(html))
    assert len(block_counts) > 30 and [
        density(node, nodes[0]) for node in nodes[1:] if node.tag
    ] == pytest.approx(expected)


def test_many_sibling_articles_take_linear_time():
    def time_extraction(n_articles):
        start = time.process_time()
        main_text("<p>x</p>" * n_articles + f"<article>{BODY}</article>" * n_articles)
        return time.process_time() - start

    assert time_extraction(16_000) < 24 * time_extraction(2000)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, "<p>é😀"), (None, "<p>é😀")]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    actual = extract_main_text(pages).collect()
    assert [(row.text, row.n_chars) for row in actual] == [
        ("", 0),
        ("", 0),
        ("é😀", 2),
        ("é😀", 2),
    ]
    assert_extra_columns_preserved(actual)
    assert extract_main_text(pages.limit(0)).collect() == []
