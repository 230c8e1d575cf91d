"""Tests for main-text extraction. All pages, names and URLs are synthetic."""

import html
import re
import time
from random import Random

import pyarrow as pa
import pytest

from staylake.llm import extraction, queries
from staylake.llm.extraction import BoilerplateRule, extract_main_text
from staylake.llm.markup import Zone, extract_text_blocks
from staylake.llm.tables import read_table
from staylake.session import create_local_df
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_COLUMNS = {"page_id": "long", "url": "string", "html": "string"}


def generate_sentence(rng: Random, num_words: int = 12) -> str:
    return " ".join(generate_text(rng, num_words).split())


def extract_texts(
    spark, pages: list[str], rule: BoilerplateRule = BoilerplateRule(), hosts: int = 1
) -> list[str]:
    rows = [
        (i, f"https://site{i % hosts}.example/{i}", page)
        for i, page in enumerate(pages)
    ]
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(create_local_df(spark, rows, PAGE_COLUMNS), rule),
            "page_id",
            "text",
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<P>&lt;f&gt; &amp;amp; &#233;&nbsp;g",
            ["a bc d", "e", "<f> &amp; é g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">1 < 2 <span hidden>no</span>yes</div></i><img src=x/>!',
            ["1 < 2 yes", "!"],
        ),
        (
            "<svg/>a<svg><text>b</text></svg><table><tr><td>c<td>d</table>e<script>f",
            ["a", "c", "d", "e"],
        ),
        ("a&#" + "9" * 5000 + ";<p class='cut", ["a�"]),
    ],
)
def test_extracts_text_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a b="', "<!--", "<div>", "</p>", "<b>x", "<script ", "<p><b>", "<!"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_assigns_zones_to_blocks():
    page = (
        '<body class="has-sidebar"><header>a</header><form><main>b<article class="tag-cookies"><header>c</header>'
        '<section id="comments"><article>d</article></section></article></main>e</form>f'
    )
    expected_zones = [
        Zone.FURNITURE,
        Zone.MAIN,
        Zone.ARTICLE,
        Zone.FURNITURE,
        Zone.FURNITURE,
        Zone.UNMARKED,
    ]
    assert [block.zone for block in extract_text_blocks(page)] == expected_zones


@pytest.mark.parametrize(
    "rule", [BoilerplateRule(use_markup=False), BoilerplateRule(shard_pages=40)]
)
def test_detects_boilerplate_from_repetition_alone(spark, rule):
    rng = Random(1)
    ads = [generate_sentence(rng) for _ in range(3)]
    shared_paragraph = generate_sentence(rng, 30)
    footers = [generate_sentence(rng, 20) for _ in range(2)]
    boilerplate_suffix = generate_sentence(rng)
    articles = [
        [generate_sentence(rng, 3), *(generate_sentence(rng, 25) for _ in range(4))]
        for _ in range(160)
    ]
    for article in articles[:20]:
        article.append(shared_paragraph)
    articles[2] = articles[4] = articles[6]
    pages = [
        f"<div class=a><div>Home</div><div>All news</div></div><div class=b>{rng.choice(ads)}</div>"
        f"<div class=c><p>{'<p>'.join(article)} {boilerplate_suffix}</div><div class=d>{footers[i % 2]} page {i}</div>"
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, rule, hosts=2) == [
        "\n".join(article) for article in articles
    ]


@pytest.mark.parametrize(
    "rule",
    [
        BoilerplateRule(),
        BoilerplateRule(shard_pages=6),
        BoilerplateRule(shard_bytes=2000),
    ],
)
def test_removes_notices_repeated_across_host_shards(spark, rule):
    rng = Random(4)
    notices = [generate_sentence(rng) for _ in range(30)]
    articles = [
        (generate_sentence(rng, 3), generate_sentence(rng, 40)) for _ in range(60)
    ]
    pages = [
        f"<article><h1>{title}</h1><p>{body}</p><div class=n>{notices[i // 2]}</div></article>"
        for i, (title, body) in enumerate(articles)
    ]
    assert extract_texts(spark, pages, rule) == [
        "\n".join(article) for article in articles
    ]


def test_output_is_independent_of_shard_size(either_spark):
    rng = Random(5)
    snippets = [generate_sentence(rng, rng.randint(2, 20)) for _ in range(25)]
    shared_body = generate_sentence(rng, 40)

    def make_page(title: str) -> str:
        texts = [
            rng.choice(snippets) if rng.random() < prob else generate_sentence(rng)
            for prob in (0.3, 0.7, 0.9)
        ]
        return f"<h1>{title}</h1>" + "".join(
            f"<div class={name}>{text}</div>" for name, text in zip("abc", texts)
        )

    pages_by_url = {
        "//titled.example": [make_page(generate_sentence(rng, 3)) for _ in range(50)]
        + [None, "", "<br>"] * 4,
        "//one-title.example": [make_page("Site") for _ in range(40)] * 2,
        "//copies.example": [f"<h1>Title</h1><p>{shared_body}"] * 20,
        "//visits.example": [
            *(f"<h1>Title</h1><p>{shared_body}<div>visit {i}" for i in range(20)),
            *map(make_page, snippets),
        ],
        "": [make_page("Site") for _ in range(10)],
    }
    rows = [
        (i, url, page)
        for url, pages in pages_by_url.items()
        for i, page in enumerate(pages)
    ]
    pages_df = create_local_df(either_spark, rows, PAGE_COLUMNS)
    expected = collect_sorted_rows(extract_main_text(pages_df))
    for rule in (BoilerplateRule(shard_pages=7), BoilerplateRule(shard_bytes=900)):
        assert collect_sorted_rows(extract_main_text(pages_df, rule)) == expected


def test_data_shuffled_between_shards_is_much_smaller_than_text(spark):
    rng, rule = Random(6), BoilerplateRule()
    notice = generate_sentence(rng, rule.run_words + 2)
    rows = [(i, f"<p>{generate_sentence(rng, 5000)}<p>{notice}") for i in range(2)]
    pages_df = extraction._parse_pages(
        create_local_df(spark, rows, {"family": "long", "text": "string"})
    )
    table = pages_df.selectExpr(
        "*", "'site' AS host", "0L AS piece", "1L AS parts", "family AS article"
    ).toArrow()
    shards = [table[:1], table[1:]]
    tags = pa.concat_tables(extraction._run_tags(shard, rule) for shard in shards)
    assert table["lines"].nbytes < 0.7 * sum(len(text) for _, text in rows)
    assert tags["tags"].nbytes < 2 * 10_000
    shared_tags = extraction._shared_tags(tags)
    counts = pa.concat_tables(
        extraction._run_counts(shard, shared_tags[i : i + 1], rule)
        for i, shard in enumerate(shards)
    )
    assert sum(map(len, counts["runs"].to_pylist())) < 30
    assert extraction._run_totals(counts)["holders"].to_pylist() == [[2, 2, 2]] * 2


def test_removes_non_repeating_boilerplate_using_markup(spark):
    pages = [
        "<nav>menu</nav>motto<article><h1>Title</h1><p>Body</p><div class='ad-box'>buy</div></article><aside>more",
        "<ul><li><a href=/>Home</a></ul><div><p>one two three four <a href=/>five</a></div><article>teaser</article>",
        "<main><p>Body</p><form><label>Name</label></form><div class=comment-list><p>First!</div></main>notice",
    ]
    assert extract_texts(spark, pages, hosts=3) == [
        "Title\nBody",
        "one two three four five\nteaser",
        "Body",
    ]


def test_locates_unmarked_article_by_title(spark):
    page = (
        "<div class=q><p>Weather today</p></div><div class=r><section><h1>Title</h1><p>one two three four five six"
        "</section><section><p>seven</section></div><div class=s><div><p>Nice post</p></div></div>"
    )
    assert extract_texts(spark, [page]) == ["Title\none two three four five six\nseven"]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    body = generate_sentence(Random(2), 40)
    pages = [f"<h1>Title</h1><p>{body}</p><footer>visit {i}</footer>" for i in range(3)]
    assert extract_texts(spark, pages) == [f"Title\n{body}"] * 3


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(Random(3), 200_000)
    dup_row = (4, "http://a.example/", "<p>same page 😀")
    rows = [
        (1, "http://a.example/", None),
        (2, "http://b.example/", ""),
        dup_row,
        dup_row,
        (5, "http://a.example/", long_text),
    ]
    rows += [
        (None, None, "<p>no host<p>one"),
        (6, "::", "<p>no host<p>two"),
        (7, "http://b.example/", "<br>"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_local_df(spark, rows, PAGE_COLUMNS))
    )
    texts = [
        "",
        "",
        "same page 😀",
        "same page 😀",
        long_text,
        "no host\none",
        "no host\ntwo",
        "",
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert collect_sorted_rows(
        result_df, "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_exported_pages(spark, data_root):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(queries.page_texts(spark, data_dir), "page_id", "text")
        == expected
    )
