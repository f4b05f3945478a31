"""Main-text extraction tests. The pages are synthetic, and their malformed HTML is deliberate."""

import html
import random
import re

import pyarrow as pa
import pytest

from matchmart.llm import jobs
from matchmart.llm.containers import Page
from matchmart.llm.extraction import extract_main_text, find_host_paths
from tests.llm.corpus import make_random_text, make_table
from tests.support import assert_same_rows, read_records, collect_rows

FIRST = make_random_text(1, 40)
SECOND = make_random_text(2, 30)
CHATTER = make_random_text(3, 60)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<ul>" + "<li><a href='/x'>Elsewhere on this site</a>" * 30 + "</ul>"
LAYOUTS = [
    f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>
    <p>By someone</p></header>{BODY}<aside>{CHATTER}</aside><footer>Tags</footer></article>
    <section id=comments>{f"<article><p>{CHATTER}</p></article>" * 9}</section></main>""",
    f"""<div class="cookieNotice">{CHATTER}</div><div class="post tag-social"><h1>Title</h1>
    <div class=text><p>{FIRST}<div class="ad-slot">Buy</div><p>{SECOND}</div>{LINKS}
    <form><label>Mail</label><textarea><p>Hi</textarea></form></div>
    <div id=sidebar>{CHATTER}</div>""",
    f"""<form><div class="content-and-sidebar"><div><h1><a href=/>Title</a></h1>{BODY}
    <p style="display: none">Unseen</p><button>More</button></div></div></form>
    <div>Imprint</div>""",
    f"""<TABLE><TR><TD>{LINKS}<TD><H1>Title</H1>{FIRST}<BR> <BR>{SECOND}<TR><TD>Imprint</TABLE>""",
    f"""<div class=a><div class=b><h1>Title</h1><section><p>{FIRST}</section><section><p>{SECOND}
    </section></div><div class=c>{f"<div class=d><p>{CHATTER}</div>" * 2}</div></div>""",
]


def extract_page_text(markup):
    return Page(markup).main_text([])[0]


def make_pages_table(rows):
    ids, urls, markups = zip(*rows) if rows else ((), (), ())
    string_columns = {
        "url": pa.array(urls, pa.string()),
        "html": pa.array(markups, pa.string()),
    }
    return make_table(
        page_id=pa.array(ids, pa.int64()), **string_columns, text=string_columns["url"]
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_boilerplate_is_removed_from_each_layout(layout):
    assert extract_page_text(layout) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F3C6; &lt;i&gt; &am",
            "a &amp; b é\U0001f3c6 <i> &am",
        ),
        (
            "<p> one\n\t<b>t</b>wo<br>3 </p><p> </p><ul><li>4<li>5</ul>",
            "one two 3\n\n4\n\n5",
        ),
        ("<p><b>bold<br><p>next</i></div></p>tail", "bold\n\nnext\n\ntail"),
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->ok",
            "ok",
        ),
        (
            "<p title='a > b'>text<svg><text>no</text></svg><img alt=\"x\"> on<p",
            "text on",
        ),
        ("<p>seen<script>never closed<p>unseen", "seen"),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behavior(markup, expected):
    assert extract_page_text(markup) == expected


def test_handles_malformed_deeply_nested_and_long_html():
    rng = random.Random(0)
    fragments = "<p> </p> <div> </div> <li> <td> <h1> <svg> </svg> <form> <a </a> <!-- = ' \" > & x"
    for _ in range(2000):
        page = Page(" ".join(rng.choices(fragments.split(), k=30)))
        assert page.best_path() is None or page.main_text([page.best_path()])[0]
    assert extract_page_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert extract_page_text("<p>word" * 30_000).count("word") == 30_000


@pytest.mark.parametrize(
    "frame",
    [
        "<form id=page><div class=content>{}</div></form>",
        "<div class='layout sidebar-left'><article>{}</article><div class=sidebar>More</div></div>",
    ],
)
def test_article_without_h1_is_found_inside_page_wrapper(frame):
    markup = "<header><h1>Site</h1></header>" + frame.format(f"<h2>Title</h2>{BODY}")
    assert extract_page_text(markup) == f"Title\n\n{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (f"<div class=sidebar><h2>About</h2><div class=box>{BODY}</div></div>", ""),
        (f"<section id=comments><article>{BODY}</article></section>", ""),
        (f"<form class=signup><div class=content>{BODY}</div></form>", ""),
        (
            f"<div><p>Brief.</p></div><div class=sidebar><article>{BODY}</article></div>",
            "Brief.",
        ),
    ],
    ids=["sidebar", "comments", "form", "teaser"],
)
def test_boilerplate_does_not_replace_short_or_missing_article(markup, text):
    assert extract_page_text(markup) == text


def test_empty_container_falls_back_only_to_later_host_paths():
    page = Page(f"<div class=post></div><div class=story><p>{FIRST}</div>")
    post_path = "body > div.post"
    story_path = "body > div.story"
    assert page.main_text([post_path, story_path]) == (FIRST, story_path)
    assert page.main_text([post_path]) == ("", post_path)


def test_paths_omit_page_specific_identifiers():
    markup = '<body class=p7><div id=x class="Wide post-1234 tag-cats"><p>text</div>'
    assert Page(markup).best_path() == "body > div.post-*.wide"


def test_host_paths_override_misleading_page_path(spark, as_if_large):
    def make_markup(page_id, text):
        template = "story" if page_id > 2 else "faq"
        return f"<div class='{template} n{page_id}'><p>{text}</div><div class=box><p>{FIRST}</div>"

    texts = {page_id: make_random_text(page_id, 90) for page_id in range(12)} | {
        12: "Short.",
        13: "",
    }
    rows = [
        (page_id, f"https://News.example:80/{page_id}", make_markup(page_id, text))
        for page_id, text in texts.items()
    ]
    expected = [(page_id, url, texts[page_id]) for page_id, url, _ in rows]
    edge_cases = [
        ((20, "http://lone.example/", make_markup(20, "Short.")), FIRST),
        ((None, None, make_markup(21, CHATTER)), CHATTER),
        ((22, "http://news.example/other", BODY), f"{FIRST}\n\n{SECOND}"),
        *[((23, "not a url", None), "")] * 2,
        ((23, "http://news.example/", ""), ""),
    ]
    pages = spark.createDataFrame(
        make_pages_table(rows + [row for row, _ in edge_cases])
    ).coalesce(2)
    expected += [(*row[:2], text) for row, text in edge_cases]
    assert_same_rows(
        [row[:3] for row in collect_rows(extract_main_text(pages))], expected
    )
    expected_paths = ["body > div.*.story", "body > div.*.faq"]
    assert collect_rows(find_host_paths(pages)) == [("news.example", expected_paths)]


@pytest.mark.parametrize("teaser", ["", "<p>Read this next."], ids=["empty", "teaser"])
def test_articles_are_extracted_from_many_rare_templates(spark, as_if_large, teaser):
    templates = ["story"] * 20 + [f"kind{letter}" for letter in "abcdefghijkl"] * 2
    rows, expected = [], []
    for page_id, template in enumerate(templates):
        url = f"https://news.example/{page_id}"
        text = make_random_text(page_id, 90)
        teaser_markup = (
            "" if template == "story" else f"<div class=story>{teaser}</div>"
        )
        rows.append(
            (page_id, url, f"{teaser_markup}<div class={template}><p>{text}</div>")
        )
        expected.append((page_id, url, text, f"body > div.{template}"))
    pages = spark.createDataFrame(make_pages_table(rows)).coalesce(2)
    assert_same_rows(collect_rows(extract_main_text(pages)), expected)
    assert_same_rows(
        collect_rows(extract_main_text(pages, find_host_paths(pages))), expected
    )


def test_lower_ranked_path_is_used_only_when_top_path_is_empty(spark):
    page_texts = [(FIRST, "Teaser.")] * 20 + [("", SECOND)] * 2 + [("Short.", CHATTER)]
    markup = "<div class=story><p>{}</div><div class=faq><p>{}</div>"
    rows = [
        (page_id, "https://news.example/", markup.format(*texts))
        for page_id, texts in enumerate(page_texts)
    ]
    result = extract_main_text(
        spark.createDataFrame(make_pages_table(rows)).coalesce(2)
    )
    expected = [
        (page_id, story or faq) for page_id, (story, faq) in enumerate(page_texts)
    ]
    assert_same_rows(collect_rows(result.select("page_id", "text")), expected)


def test_article_is_not_truncated_to_lower_ranked_child_path():
    page = Page(f"<div class=story><p>Lead.<div class=quote><p>{FIRST}</div></div>")
    story_path = "body > div.story"
    quote_path = "body > div.story > div.quote"
    assert page.best_path() == quote_path
    assert page.main_text([story_path, quote_path]) == (f"Lead.\n\n{FIRST}", story_path)


def test_job_extracts_text_blocks_of_each_article(spark, data_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        block_words = (
            html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
            "body > article",
        )
        for page in read_records(data_dir, "pages")
    ]
    actual = collect_rows(
        jobs.page_main_texts(spark, data_dir).fillna("body > article")
    )
    assert_same_rows(actual, expected)
