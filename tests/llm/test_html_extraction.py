"""Tests for main text extraction and boilerplate removal on synthetic sites."""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from flowgravity.llm.html_blocks import (
    FRAME,
    PLAIN,
    STORY,
    Block,
    main_blocks,
    visible_blocks,
)
from flowgravity.llm.html_extraction import BoilerplateDetector, extract_main_text
from flowgravity.llm.queries import page_texts, read_table
from flowgravity.llm.repeated_runs import (
    TokenStream,
    build_suffix_array,
    remove_covered_words,
)
from tests.llm.corpus import edited, generate_text, table
from tests.support import rows, read_source_rows

SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "We keep small files on your machine so that this site can remember you."
)
SUBSCRIPTION_PROMPT = (
    "Support our work by joining the readers who pay a little every month."
)

MARKUP_CASES = {
    "<p>a &amp;  b&#33;&nbsp;&lt;i&gt;\n<b>c</b>d<br>e<br> <br>f<P>1 < 2": [
        "a & b! <i> cd e",
        "f",
        "1 < 2",
    ],
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<script>cut': [
        "yes"
    ],
    "<header>Site</header><nav>m</nav><article><header><h1>T</h1></header><p>a<aside>s</aside><p><a>b</a></article>": [
        "T",
        "a",
        "b",
    ],
    '<div class="cookieBanner">c</div><p>a</p><div id=comments><p>b</p></div><form>f</form><p hidden>h': [
        "a"
    ],
    "<form><div class=sidebar-left><article><h1>T</h1><p>a</p><div class=ad>x</div></article></div></form>": [
        "T",
        "a",
    ],
    '<div class="post has-comments"><p>a</p><div class=comment>b</div></div>': ["a"],
    "<main><p>more<article><h1>T</h1><p>a</article><div class=comments><article>long reply</article>": [
        "T",
        "a",
    ],
    "<ul><li><a>Home</a><li><a>News</a></ul><div><h1>Title</h1><p>the story itself</p></div><div>buy</div>": [
        "Title",
        "the story itself",
    ],
    "<p>a <span class=share>x</span>b<svg><text>y</text></svg> c<button>z</button></p></div></div>d": [
        "a b c",
        "d",
    ],
    '<article><h1>T</h1><section id="related-work"><p>a</section><h2 id="social-security">b</h2>'
    '<pre><span class="hljs-comment">c</span> <span class=comment>d</span></pre><p class="related-posts">x'
    '<div class="related-reading"><a>y</a></div><p class=ad-leaderboard>z</article>': [
        "T",
        "a",
        "b",
        "c d",
    ],
    "<nav><a>Home</a><div><h1>Title</h1><p>a menu that is never closed": [
        "Title",
        "a menu that is never closed",
    ],
    f"<h1>T</h1><p>short<div id=comments><p>{SUBSCRIPTION_PROMPT * 9}</div><footer>{COOKIE_NOTICE * 9}</footer>": [
        "T",
        "short",
    ],
    f"<article></article><div class=ad>{SUBSCRIPTION_PROMPT * 9}</div>": [],
    f"<main><h1>T</h1><article class=ad-supported>{SUBSCRIPTION_PROMPT * 9}</article></main>": [
        SUBSCRIPTION_PROMPT * 9
    ],
    f"<div class=article-header><h1>T</h1><p>by us</div><div>{SUBSCRIPTION_PROMPT}</div>": [
        "T",
        "by us",
        SUBSCRIPTION_PROMPT,
    ],
    f"<div class=main-header><h1>Site</h1><p>its motto</div><div>{SUBSCRIPTION_PROMPT}</div>": [
        SUBSCRIPTION_PROMPT
    ],
}
WRAPPER_TAGS = [
    'div class="post category-social"',
    'div class="content-sidebar-wrap"',
    'div id="social-history"',
    "form",
]


def extract_main_blocks(markup: str) -> list[str]:
    return main_blocks(visible_blocks(markup))


@pytest.mark.parametrize("markup", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_extracts_main_blocks_from_markup(markup):
    assert extract_main_blocks(markup) == MARKUP_CASES[markup]


@pytest.mark.parametrize("wrapper", WRAPPER_TAGS)
@pytest.mark.parametrize("title", ["", "Title"])
def test_keeps_article_inside_wrapper_with_boilerplate_name(wrapper, title):
    article = generate_text(random.Random(1), 60)
    inner = f"<h1>{title}</h1><p>{article}</p><div class=sidebar>{SUBSCRIPTION_PROMPT}</div><div id=comments>{COOKIE_NOTICE * 9}</div>"
    markup = f"<nav>Home</nav><{wrapper}>{inner}</{wrapper.split()[0]}><footer>{COOKIE_NOTICE}</footer>"
    assert extract_main_blocks(markup) == [title, article][not title :]


@pytest.mark.parametrize(
    ("markup", "story"),
    [
        (
            "<div><p>x<h1>T</h1><p><b>a<br><p>b<div><p>x</div><p class=ad>x<p>c</div><div><p>x</div>",
            "Tabc",
        ),
        ("<main><h1>T</h1><div><p>a<h2>b</h2></div><p>x</main>", "Tab"),
        ("<h1>T</h1><div>x</div><div><p>x</div>", ""),
        ("<body><h1>T</h1><p>x<p>x</body>", ""),
        ("<div><p>x<p>x</div>", ""),
        ("<article><h1>T</h1><p>x</article>", ""),
    ],
)
def test_story_zone_covers_title_and_following_paragraphs(markup, story):
    assert (
        "".join(block.text for block in visible_blocks(markup) if block.zone == STORY)
        == story
    )


def test_decodes_numeric_character_references_of_any_length():
    assert extract_main_blocks(
        f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;&#x{'f' * 5_000};"
    ) == ["a\ufffdbA\ufffd"]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "div ",
                "a='",
                '"',
                "<!--",
                "<h1>",
                "&#",
                "xD800;",
                "é",
                "\n",
            ]
        )
    )
)
def test_malformed_html_yields_non_empty_normalised_blocks(parts):
    assert all(
        block.encode() and block == " ".join(block.split())
        for block in extract_main_blocks("".join(parts))
    )


def test_deeply_nested_malformed_html_parses_without_hanging():
    assert extract_main_blocks(
        "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a b='" * 50_000
    ) == ["deep"]


@given(st.lists(st.integers(0, 2)), st.integers(1, 9))
def test_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    order, ranks = build_suffix_array(np.array(tokens, np.uint64), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )
    assert len(set(ranks)) == len({tuple(tokens[i : i + depth]) for i in order})


def test_suffix_array_handles_stream_too_long_for_packed_keys():
    tokens = np.random.default_rng(0).integers(1, 2**31, 2_200_000)
    order, _ = build_suffix_array(tokens.astype(np.uint64), 2)
    assert np.array_equal(
        order, np.argsort(tokens << 32 | np.append(tokens[1:], 0), kind="stable")
    )


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=5))
def test_ngrams_count_once_per_page_and_never_span_pages(pages):
    streams = [["|", "|", *page, "|", "|"] for page in pages]
    expected = Counter(
        ngram
        for page in streams
        for ngram in {tuple(page[i : i + 5]) for i in range(len(page) - 4)}
    )
    _, counts, _ = TokenStream(
        [[Block(" ".join(page), PLAIN, 0)] for page in pages], 5
    ).sightings()
    assert sorted(counts) == sorted(expected.values())


def generate_site_pages(
    rng: random.Random, host: str, num_pages: int, template: str
) -> list[tuple[str, str, str]]:
    """Return (url, markup, main text) for each generated page. Every fifth page quotes the same passage."""
    quote, pages = generate_text(rng, 30), []
    for i in range(num_pages):
        blocks = [generate_text(rng, rng.randint(9, 30)) for _ in range(3)] + [
            quote
        ] * (i % 5 == 0)
        markup = template.format(body="</p><p>".join(blocks), day=i)
        pages.append(
            (
                f"https://{rng.choice([host, host.upper()])}:8080/{i}",
                markup,
                "\n\n".join(blocks),
            )
        )
    return pages


@pytest.mark.parametrize("shard_pages", [256, 4])
def test_removes_per_host_boilerplate_regardless_of_shard_size(spark, shard_pages):
    rng = random.Random(5)
    plain_template = f"<div>{COOKIE_NOTICE}</div><p>{{body}}</p><div>Written and checked by our own staff on day {{day}}</div>"
    article = generate_text(rng, 50)
    long_text = generate_text(rng, 120_000)
    pages = [
        *generate_site_pages(rng, "soup.example.org", 40, plain_template),
        *generate_site_pages(
            rng,
            "marked.example.org",
            20,
            f"<article><p>{{body}} {SUBSCRIPTION_PROMPT}</p></article>",
        ),
        *[
            (
                "http://copies.example.org/",
                f"<p>{article}</p><footer>{i}</footer>",
                article,
            )
            for i in range(9)
        ],
        *[
            (
                "http://near.example.org/",
                f"<article>{article} {i}</article>",
                f"{article} {i}",
            )
            for i in range(9)
        ],
        (
            "http://other.example.org/",
            f"<p>{COOKIE_NOTICE}</p><p>{long_text}</p>",
            f"{COOKIE_NOTICE}\n\n{long_text}",
        ),
        *[
            (None, f"<p>{COOKIE_NOTICE}</p><p>{i}</p>", f"{COOKIE_NOTICE}\n\n{i}")
            for i in range(9)
        ],
        *[
            ("http://soup.example.org/", markup, "")
            for markup in (None, "", f"<div>{COOKIE_NOTICE}</div>")
        ],
    ]
    records = [
        (None, *pages[0]),
        (0, *pages[0]),
        *((key, *page) for key, page in enumerate(pages)),
    ]
    result_df = extract_main_text(
        table(spark, [row[:3] for row in records], SCHEMA), shard_pages=shard_pages
    )
    assert rows(result_df.select("page_id", "url", "text")) == [
        (key, url, text) for key, url, _, text in records
    ]


@pytest.mark.parametrize("shard_pages", [256, 16])
def test_removes_all_host_templates_but_keeps_duplicates_and_quotations(
    spark, shard_pages
):
    # The site, its notices and its articles are synthetic test data.
    rng = random.Random(6)
    *section_templates, rare_template, below_threshold, quote, reprinted, copied = (
        generate_text(rng, 20) for _ in range(8)
    )
    pages = []

    def add_page(template: str, *blocks: str, tag: str = "div") -> None:
        pages.append(
            (
                f"<div>{template}</div><{tag}><p>{'</p><p>'.join(blocks)}</p></{tag}>",
                "\n\n".join(blocks),
            )
        )

    for template in section_templates * 40 + [rare_template] * 10:
        add_page(template, generate_text(rng, 25))
    for article in [generate_text(rng, 25) for _ in range(9)]:
        for template in section_templates:
            add_page(template, article, below_threshold)
    for i in range(15):
        add_page(section_templates[i % 3], reprinted, f"Printed on day {i}")
        add_page(section_templates[0], copied)
        add_page("", generate_text(rng, 25), quote, tag="article")
    records = [
        (key, "http://sections.example.org/", *page) for key, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        table(spark, [row[:3] for row in records], SCHEMA), shard_pages=shard_pages
    )
    assert rows(result_df.select("page_id", "url", "text")) == [
        (key, url, text) for key, url, _, text in records
    ]


def test_untagged_articles_keep_rarely_shared_paragraph_and_drop_templates(spark):
    # The site, its notices and its articles are synthetic test data.
    rng = random.Random(8)
    *prompts, quote, widget_text = (generate_text(rng, 15) for _ in range(5))
    pages = []
    for key in range(180):
        title, *blocks = [
            f"Story {key}",
            generate_text(rng, 40),
            *[quote] * (key % 10 == 0),
            generate_text(rng, 40),
        ]
        widget = f"<div><p>{widget_text}</div>" * (key % 10 == 1)
        markup = f"<div><h1>{title}</h1><p>{'<p>'.join(blocks)}{widget}<p>{prompts[key % 3]}</div>"
        pages.append(
            (key, "//stories.example.org", markup, "\n\n".join([title, *blocks]))
        )
    result_df = extract_main_text(
        table(spark, [page[:3] for page in pages], SCHEMA), shard_pages=32
    )
    assert rows(result_df.select("page_id", "text")) == [
        (key, text) for key, _, _, text in pages
    ]


def test_near_duplicate_articles_keep_their_text(spark):
    rng = random.Random(7)
    article, pages = generate_text(rng, 200), []
    for host, tag, suffixes in (
        ("dated", "main", [f"Updated {day} May" for day in range(3)]),
        ("continued", "article", [generate_text(rng, 10) for _ in range(5)]),
        ("extended", "div", [generate_text(rng, 150) for _ in range(30)]),
    ):
        url = f"//{host}.example.org"
        pages += [
            (url, f"<{tag}><p>{article}<p>{suffix}</{tag}>", f"{article}\n\n{suffix}")
            for suffix in suffixes
        ]
    pages += [
        ("//edited.example.org", f"<p>{text}", text)
        for text in (edited(rng, article, 6) for _ in range(30))
    ]
    records = [(key, url, markup) for key, (url, markup, _) in enumerate(pages)]
    result_df = extract_main_text(table(spark, records, SCHEMA), shard_pages=8)
    assert rows(result_df.select("page_id", "text")) == [
        (key, page[2]) for key, page in enumerate(pages)
    ]


def brute_force_remove_repeats(
    pages: list[list[Block]], detector: BoilerplateDetector
) -> list[tuple[str, int]]:
    """Return (main text, removed word count) for each page of one host, using an index of all token n-grams."""
    streams = [defaultdict(lambda: [None, None]) for _ in pages]
    pages_by_ngram = defaultdict(set)
    for page, stream in zip(pages, streams):
        for block_index, block in enumerate(page):
            stream[block.zone] += [
                (block_index, i, word) for i, word in enumerate(block.text.split(" "))
            ] + [None, None]

    def get_ngrams(page: int) -> list[tuple[tuple, list[tuple]]]:
        starts = [
            (zone, i)
            for zone, zone_tokens in streams[page].items()
            for i in range(len(zone_tokens) - detector.run_length + 1)
        ]
        spans = [
            [(zone, i + offset) for offset in range(detector.run_length)]
            for zone, i in starts
        ]
        return [
            ((span[0][0], *((streams[page][z][i] or "\n")[-1] for z, i in span)), span)
            for span in spans
        ]

    def get_covered_positions(page: int, ngrams: set) -> set:
        return {
            position
            for ngram, span in get_ngrams(page)
            if ngram in ngrams
            for position in span
        }

    for page in range(len(pages)):
        for ngram, _ in get_ngrams(page):
            pages_by_ngram[ngram].add(page)
    min_pages = detector.pages_needed(len(pages))
    content_words = {}
    frequent = {
        ngram
        for ngram, page_ids in pages_by_ngram.items()
        if len(page_ids) >= min_pages[ngram[0]]
    }
    for page, stream in enumerate(streams):
        tokens = {
            (zone, i): token
            for zone in stream
            if zone != FRAME
            for i, token in enumerate(stream[zone])
        }
        uncovered = tokens.keys() - get_covered_positions(page, frequent)
        if 2 * len(uncovered) >= len(tokens):
            content_words[page] = frozenset(
                tokens[position][2] for position in uncovered if tokens[position]
            )

    def is_boilerplate(ngram: tuple) -> bool:
        distinct_contents = {
            content_words[page] for page in pages_by_ngram[ngram] & content_words.keys()
        }
        return ngram[0] == FRAME or len(distinct_contents) >= min(
            min_pages[ngram[0]], detector.template_pages
        )

    results = []
    boilerplate = set(filter(is_boilerplate, frequent))
    for page, blocks in enumerate(pages):
        covered_tokens, cleaned_blocks = {
            streams[page][zone][i]
            for zone, i in get_covered_positions(page, boilerplate)
        }, []
        for block_index, block in enumerate(blocks):
            mask = np.array(
                [
                    (block_index, *word) in covered_tokens
                    for word in enumerate(block.text.split(" "))
                ]
            )
            cleaned_blocks.append(
                block._replace(
                    text=remove_covered_words(block.text, mask, detector.run_length)
                )
            )
        num_removed = sum(
            len(before.text.split()) - len(after.text.split())
            for before, after in zip(blocks, cleaned_blocks)
        )
        results.append(("\n\n".join(main_blocks(cleaned_blocks)), num_removed))
    return results


@pytest.mark.parametrize("shard_pages", [256, 2])
def test_random_hosts_match_brute_force(spark, shard_pages):
    rng, input_rows, expected = random.Random(9), [], []
    for host, num_pages in enumerate([1, 2, 4, 6, 12, 25, 60, 70]):
        shared_texts, pages = [
            generate_text(rng, rng.randint(3, 14), "bb")
            for _ in range(max(num_pages // 6, 2))
        ], []
        for _ in range(num_pages):
            menu, notice, widget, quote, prompt = rng.choices(shared_texts, k=5)
            tag = (
                "article"
                if host == 3
                else rng.choice(["div", "div", "main", "article"])
            )
            body = f"<p>{generate_text(rng, rng.choice([9, 70, 90]))} {quote}<p class=social-feed>{widget}<p>{prompt} {shared_texts[0]}"
            title = "<h1>News</h1>" * (host == 7)
            pages.append(
                f"<nav>{menu}</nav><div>{notice}</div><{tag}>{title}{body}</{tag}>"
            )
        input_rows += [
            (len(input_rows) + i, f"//{host}.example.org", markup)
            for i, markup in enumerate(pages)
        ]
        expected += brute_force_remove_repeats(
            list(map(visible_blocks, pages)), BoilerplateDetector()
        )
    result_df = extract_main_text(
        table(spark, input_rows, SCHEMA), shard_pages=shard_pages
    )
    assert rows(result_df.select("page_id", "text", "repeated_words")) == [
        (key, *row) for key, row in enumerate(expected)
    ]


def test_sample_pages_keep_articles_and_drop_repeated_boilerplate(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<.*?>", "", block.replace("<br>", " "))).split()
            for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    result = page_texts(spark, data_dir).collect()
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_source_rows(data_dir, "pages")
    }
    assert {row.page_id: row.text for row in result} == expected
    assert (
        sum(row.repeated_words for row in result)
        > sum(row.framing_words for row in result)
        > 0
    )

    untagged_df = read_table(spark, data_dir, "pages").withColumn(
        "html", regexp_replace("html", "(</?)article", "$1div")
    )
    assert {
        row.page_id: row.text for row in extract_main_text(untagged_df).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(table(spark, [], SCHEMA))) == []
