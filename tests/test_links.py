"""Test link extraction against handwritten cases and the standard library's HTML parser."""

from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st

from feedstrata.functions.links import anchor_hrefs, decode_entities
from tests.comparing import evaluate_expression

# Synthetic pages, some intentionally malformed, mapped to their expected hrefs.
PAGES = {
    "<A HREF=a><a href='b'><a\nhref = \"c\"><a href=a>": ["a", "b", "c", "a"],
    '<a title="1 > 0" data-href="no" href="yes">': ["yes"],
    "<a title='href=\"no\"' xhref=no href=yes>": ["yes"],
    '<a class="x"href="tight"><a/href=slash><a href=dir/>': ["tight", "slash", "dir/"],
    '<a href=""><a href><a name=top><a href=" ">': [" "],
    "<link href=no><area href=no><abbr href=no></a href=no>": [],
    '<img alt="<a href=no>"><a href=yes>': ["yes"],
    "<!-- <a href=no> --><!--><a href=yes><!-- never closed <a href=no>": ["yes"],
    "<SCRIPT>'</scripted><a href=no>'</Script ><style><a href=no></style><a href=yes>": [
        "yes"
    ],
    '<a title="<!--" href=yes><p title="<script>"><a href=too>': ["yes", "too"],
    "1 < 2 <a href=it's> <3": ["it's"],
    '<a href=yes><a href="cut off>': ["yes"],
    "": [],
}

ENTITIES = {
    "a&amp;b&lt;&period;": "a&b<.",
    "&#46;&#x2e;&#X2E&#0000000046": "....",
    "&amp;lt; &#38;#46;": "&lt; &#46;",
    "?a=1&copy=2&copyright&copy.": "?a=1&copy=2&copyright©.",
    "&unknown; & &# &#x; &&amp;": "&unknown; & &# &#x; &&",
    "&#128512;&#150;&#xFEFF;": "😀–\ufeff",
    "&#0;&#xD800;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "\ufffd" * 4,
}


def test_extracts_hrefs_from_sample_pages(spark):
    assert (
        dict(zip(PAGES, evaluate_expression(spark, anchor_hrefs, PAGES), strict=True))
        == PAGES
    )


def test_entities_are_decoded_once_using_html_attribute_rules(spark):
    assert evaluate_expression(spark, decode_entities, ENTITIES) == list(
        ENTITIES.values()
    )


def test_large_and_malformed_pages_are_fully_parsed(spark):
    many_links = "".join(f"<a href={n}>" for n in range(50_000))
    many_attributes = "<a " + "x='1' " * 100_000 + "href=last>"
    unclosed_tags = "<a href=first>" + "<a <!-- <script " * 100_000
    hrefs = evaluate_expression(
        spark, anchor_hrefs, [many_links, many_attributes, unclosed_tags]
    )
    assert hrefs == [[str(n) for n in range(50_000)], ["last"], ["first"]]


def parse_hrefs(page: str) -> list[str]:
    tags = []
    parser = HTMLParser()
    parser.handle_starttag = lambda name, attributes: tags.append(
        (name, dict(attributes))
    )
    parser.feed(page)
    return [attrs["href"] for name, attrs in tags if name == "a" and attrs.get("href")]


values = st.one_of(
    st.lists(
        st.sampled_from(["x", "/", " ", ">", "'", "&amp;", "&#46;", "<a href=y>", "é"])
    ).map(lambda parts: '"' + "".join(parts) + '"'),
    st.sampled_from(["'single \" quoted'", "bare", "/a/b/", "a&amp;b"]),
)
attributes = st.dictionaries(
    st.sampled_from(["HRef", "title", "data-href"]),
    st.tuples(st.sampled_from(["=", " = ", "\n="]), values).map("".join),
).map(lambda attrs: "".join(f" {name}{value}" for name, value in attrs.items()))
start_tags = st.builds(
    "<{}{}>".format, st.sampled_from(["a", "A", "area", "img"]), attributes
)
html_fragments = st.one_of(
    start_tags,
    start_tags.map("<!-- {} -->".format),
    start_tags.map("<script>{}</script>".format),
    st.sampled_from(["</a>", "text", " < ", '"', "'", "<!DOCTYPE html>"]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(html_fragments, max_size=8).map("".join), min_size=20, max_size=20
    )
)
def test_hrefs_match_html_parser_on_generated_pages(spark, pages):
    assert evaluate_expression(spark, anchor_hrefs, pages) == [
        parse_hrefs(page) for page in pages
    ]
