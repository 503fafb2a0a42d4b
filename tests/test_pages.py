"""Tests for parsing reply counts from HTML. All markup is synthetic, and much of it is deliberately malformed."""

import random
import re
import time
from html.parser import HTMLParser

from pileon.functions import markup, tags
from pileon.functions.sql import literal
from pileon.operators.pages import COUNTER_ID_PREFIX, get_reply_counts_per_fetch
from pileon.queries.scoring import page_reply_counts
from pileon.sources.tables import Tables
from tests.comparing import assert_rows, data_dir
from tests.rows import make_df, page, read_landing_table

PARSE_CASES = [
    ('<span id="ID">1,204 replies</span>', 1204),
    ("<SPAN ID=ID>7&nbsp;replies</Span> 9", 7),
    ("<div class = 'a>5' id\n=\n'ID' hidden>7</div>", 7),
    ('<x-count class="a"id="ID">7</x-count>9', 7),
    ('<span id="ID"><span><span>1</span>2</span>3</span>4', 123),
    ('<span id="ID"><b class="w9" title="&#53;>">7</b></span>9', 7),
    ('<span id="ID">7&#160;&#xA0;&frac12;&sup2;</span>', 7),
    ('<span id="ID">&#49;&#x32;&#0051;&#52</span>', 1234),
    (f'<span id="ID">&#{"9" * 5000};&#{"0" * 5000}55;', 7),
    ("<div>" * 30_000 + '<b id="ID">7', 7),
    ('<span id="ID">&amp;#49;</span>', 49),
    ('<span id="ID">1<!-- 2 </span> -->3<br>4<img alt="5"></span>6', 134),
    ('<span id="ID">1 < 2 <3</span>', 123),
    ('<span id="ID">٣４7</span>', 7),
    ('<span id="ID">-000000000002147483647</span>', 2**31 - 1),
    ('<span id="ID">2147483648</span>', "overflow"),
    ('<span id="ID">Reply</span><span id="ID">7</span>', "no_digits"),
    ('<input id="ID" value="7">7', "no_digits"),
    ('<div><span id="ID"/>7</div>9', 7),
    ('<div><span id="ID">1</b>2</div>9', 12),
    ('<span><div id="ID">1</span>2</div>9', 12),
    ('<p id="ID">7<p>9', 7),
    ('<ul><li id="ID">1<ul><li>2</ul><li>9</ul>', 12),
    ('<table><tr><td id="ID">7<td>9</table>', 7),
    ("<table><tr><td><span id=ID>7<td>9</table>", 7),
    ("<p><span id=ID>7<p>9", 7),
    ("<p>9<div><span id=ID>1<div>2</div></span>9</div>", 12),
    ('<body><span id="ID">7</body>', 7),
    ('<div id="ID">7' + "<span>" * 30_000 + "</u>" * 30_000 + "</div>9", 7),
    ("<template><span id=ID>9</span></template><span id=ID>7</span>", 7),
    ("<div id=ID>7<template></div>9</template></div>", 7),
    ("<b id=ID>1<div>2</b>3</div>4", 1),
    ("<b>9<p id=ID>1</b>2</p>9", 12),
    ("<p><b>9<i id=ID>1</b>2</i>", 1),
    ("<p><b>9</p><span id=ID>7</b>9</span>", 7),
    ("<a id=ID>7<a>9</a></a>", 7),
    ("<h1 id=ID>7</h2>9", 7),
    ("<table id=ID>5<tr><td>7</td></tr></table>", 7),
    ("<div id=ID><table><td>2</td>1</table>3</div>", 123),
    ("<table><td><b id=ID>9</b></td><b id=ID>7</b></table>", 7),
    ("<td id=ID>9</td>", "no_element"),
    ('<svg><g id="ID"/><text>9</text></svg>', "no_digits"),
    ("<svg><a id=ID>7<b>9</b></a></svg>", 7),
    ("<svg><style/></svg><b id=ID>7</b>", 7),
    ('<svg><path d="M0 9"/></svg><b id=ID>7</b>', 7),
    ("<plaintext><b id=ID>9</b>", "no_element"),
    ('<!-- <b id="ID">9</b> --><b id="ID">7</b>', 7),
    ('<!--><b id="ID">7</b><!-- -->', 7),
    ('<!-- <b id="ID">9</b>', "no_element"),
    ('<script>if (a<b) "<b id=ID>9</b></scripts>"</SCRIPT ><b id="ID">7</b>', 7),
    ('<script>"<!--"</script><b id="ID">7</b><!-- -->', 7),
    (
        '<textarea><b id="ID">9</b></textarea><title><b id="ID">9</b></title>',
        "no_element",
    ),
    ("""<a title='<b id="ID">9</b>'>8</a><b id="ID">7</b>""", 7),
    ('<a title="<!--">8</a><b id="ID">7</b>', 7),
    (
        '<a data-id="ID">9</a><a title=" id=ID ">9</a><b id="ID-old">9</b><b id="ID0">9</b><b id=" ID">9',
        "no_element",
    ),
    ('<b id="other" id="ID">9</b><b id id="ID">9</b><b id="ID" id="other">7</b>', 7),
    ('<b id="ENCODED">7</b><b id="ID">9</b>', 7),
    ('<b id="ID"', "no_element"),
    ("", "no_element"),
    (None, "no_page"),
    ('<p class="filler">text &amp; <i>more</i></p>' * 30_000 + '<b id="ID">7</b>', 7),
]


def _substitute_element_id(html: str | None, status_id: int) -> str | None:
    element_id = f"{COUNTER_ID_PREFIX}{status_id}"
    return html and re.sub("ID(?!=)", element_id, html).replace(
        "ENCODED", element_id.replace("-", "&#45;")
    )


def _parse_pages(spark, pages: list[str | None]) -> list[int | str]:
    pages_df = make_df(
        spark,
        "post_pages",
        [page(n, html=_substitute_element_id(html, n)) for n, html in enumerate(pages)],
    )
    parsed_rows = sorted(get_reply_counts_per_fetch(pages_df).collect())
    return [
        row.reply_count if row.outcome == "ok" else row.outcome for row in parsed_rows
    ]


def _expected_parse_result(text: str | None) -> int | str:
    if text is None:
        return "no_element"
    digits = re.sub("[^0-9]", "", text)
    return (
        "no_digits"
        if not digits
        else "overflow" if int(digits) >= 2**31 else int(digits)
    )


def test_reply_count_parsing_matches_browser_behavior(spark):
    results = _parse_pages(spark, [html for html, _ in PARSE_CASES])
    assert [
        (html, actual)
        for (html, expected), actual in zip(PARSE_CASES, results)
        if actual != expected
    ] == []


def test_regex_fast_path_matches_tag_parser(spark):
    fragments = [
        *(
            '<span id="ID">',
            "<b ID=ID>",
            "<div id='ID' a>",
            '<p x="1"id=ID >',
            '<a data-id="ID">',
            '<i id="ID2">',
        )
        * 2,
        *(
            "<span>",
            "</span>",
            "</span>",
            "<b>",
            "</b>",
            "</B >",
            "<div>",
            "</div>",
            "<p>",
            "</p>",
            "<br>",
        )
        * 2,
        *(
            "1",
            "2",
            "3 x",
            "&#52;",
            "&#160;",
            "&amp;",
            "&nope5;",
            "&",
            "<",
            ">",
            '"',
            "'",
            "/",
            "=",
            "<a b=",
        ),
        *(
            "<!--",
            "-->",
            "--!>",
            "<!x",
            "</",
            "<?",
            "<script>",
            "</script>",
            "<title id=ID>",
            "</title>",
        ),
        *(
            "<table>",
            "<tr>",
            "<td>",
            "</td>",
            "</table>",
            "<template>",
            "</template>",
            "<svg>",
            "<g/>",
            "</svg>",
        ),
        *(
            "<a id=ID>8</a>",
            "<a>",
            "</a>",
            "<i>",
            "</i>",
            "<li>",
            "<h1>",
            "</h2>",
            "<button>",
        ),
        *('<span id="ID">4</span>', "<div id=ID><b>5</b>6</div>") * 2,
    ]
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(fragments, k=rng.randint(1, 10))) for _ in range(20_000)
    ]
    pages_df = make_df(
        spark,
        "post_pages",
        [page(n, html=_substitute_element_id(html, n)) for n, html in enumerate(pages)],
    )
    tag_parser_df = pages_df.selectExpr(
        "status_id",
        tags.extract_element_digits(
            "html", f"concat('{COUNTER_ID_PREFIX}', status_id)"
        ),
    )
    expected = [digits for _, digits in sorted(tag_parser_df.collect())]
    assert [
        html
        for html, actual, text in zip(pages, _parse_pages(spark, pages), expected)
        if actual != _expected_parse_result(text)
    ] == []


def test_pathological_pages_parse_within_time_limit(spark):
    formatting_tags, custom_tags = (
        "".join(map(tag.format, range(30_000))) for tag in ("<b class={}>", "<x-{}>")
    )
    pages = [
        f"<div>{formatting_tags}</div>{'<p>x' * 30_000}<span id=ID>7",
        f"{custom_tags}<span id=ID>7{custom_tags}{custom_tags.replace('<', '</') * 2}9",
        f"{'<template>' * 30_000}<b id=ID>9{'</template>' * 30_000}<b id=ID>7",
        f"{'<table><td><svg><style/>' * 30_000}<b id=ID>7{'<a b=' * 30_000}",
    ]
    start_time = time.monotonic()
    assert _parse_pages(spark, pages) == [7] * 4
    assert time.monotonic() - start_time < 30


class _CounterTextParser(HTMLParser):
    def __init__(self, html: str, element_id: str):
        super().__init__()
        self.wanted_id = element_id
        self.depth = 0
        self.text = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if self.depth:
            self.depth += 1
        elif self.text is None and ("id", self.wanted_id) in attrs:
            self.depth, self.text = 1, ""

    def handle_endtag(self, tag):
        self.depth = max(self.depth - 1, 0)

    def handle_data(self, data):
        if self.depth:
            self.text += data


def test_random_well_formed_pages_match_stdlib_parser(spark):
    rng = random.Random(1)

    def generate_html(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(
                [
                    "",
                    "",
                    "x",
                    "1",
                    "&#50;",
                    "&#x33;",
                    "&frac12;",
                    "&#8239;",
                    "<!-- 9 -->",
                ]
            )
        tag = rng.choice(["div", "span", "b", "section", "x-count", "em", "ul"])
        inner_html = "".join(generate_html(depth - 1) for _ in range(rng.randint(0, 3)))
        return (
            f"<{tag}{rng.choice(['', '', ' class=a9', ' id=ID'])}>{inner_html}</{tag}>"
        )

    pages = [generate_html(6) for _ in range(3000)]
    expected = [
        _CounterTextParser(
            _substitute_element_id(html, n), f"{COUNTER_ID_PREFIX}{n}"
        ).text
        for n, html in enumerate(pages)
    ]
    assert [
        html
        for html, actual, text in zip(pages, _parse_pages(spark, pages), expected)
        if actual != _expected_parse_result(text)
    ] == []


def test_stored_pages_match_stdlib_parser(spark):
    expected = set()
    for row in read_landing_table(data_dir("sf0.01"), "post_pages"):
        parser = row["html"] is not None and _CounterTextParser(
            row["html"], f"{COUNTER_ID_PREFIX}{row['status_id']}"
        )
        result = _expected_parse_result(parser.text) if parser else "no_page"
        count, outcome = (result, "ok") if isinstance(result, int) else (-42, result)
        expected.add((row["status_id"], row["fetched_at"], count, outcome))
    assert_rows(page_reply_counts(spark, data_dir("sf0.01")), list(expected))


def test_typical_pages_do_not_fall_back_to_tag_parser(spark):
    input_expr = f"concat('{COUNTER_ID_PREFIX}', status_id, ' ', html)"
    element_expr = f"regexp_extract({input_expr}, {literal(markup.PLAIN_ELEMENT)}, {markup.PLAIN_ELEMENT_GROUP})"
    assert (
        Tables(spark, data_dir("sf0.01"))["post_pages"]
        .where(f"{element_expr} = '{markup.FALLBACK_MARKER}'")
        .isEmpty()
    )
