import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringside.functions.markup import RowExtractor, BoundedCache, FieldSelector
from ringside.operators import extraction
from ringside.operators.extraction import Cell, TextField
from ringside.operators.fetches import usable_pages
from tests import plain
from tests.helpers import assert_rows_equal


def find(html, selector, attribute=None):
    return RowExtractor([FieldSelector(selector, attribute)])(html)[0][0]


# The malformed HTML is synthetic test data.
@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        ("<p> <i>Label:</i> 3 </p>", "p", [" ", " 3 "]),
        ("<p>a<!-- <b> -->b</p>", "p", ["a", "b"]),
        ("<p>1 < 2 &amp;&#x27;&nbsp;</p>", "p", ["1 < 2 &'\xa0"]),
        ("<DIV CLASS='b  a'>x</DIV><div class='a-b A'>y</div>", "div.a.b", ["x"]),
        ("<div><br><img src=x>t<b>3</b><b>4</b></div>", "b:nth-child(3)", ["3"]),
        ("<div><p>a<b>b<p>c</div>d", "div > p", ["a", "c"]),
        ("<ul><li>a<ul><li>b</li></ul>c</li></ul>", "li", ["a", "b", "c"]),
        ("<div><div><i>once</i></div></div>", "div i", ["once"]),
        ("<table><tr><td>x</table>", "table > tbody td", []),
        ("<script>'<p>no</p>'</script><style><p></style><p>yes", "p", ["yes"]),
        ("<script a='>'>x &amp; <b></SCRIPT>", "script", ["x &amp; <b>"]),
        ("<p title='a > b'>x</p>", "p", ["x"]),
        ("<svg><path d='1'/><g>x</g></svg>", "svg>g:nth-child(2)", ["x"]),
        ('<p>cut<a href="x>y', "p", ["cut"]),
        ("<p>cut<!-- open", "p", ["cut"]),
        ("<p>cut</", "p", ["cut"]),
        ("", "p", []),
    ],
)
def test_extracts_text_nodes(html, selector, texts):
    assert find(html, selector) == texts


def test_extracts_attributes():
    html = """<a HREF=/a/><a href='"b"' href=second><a data-href=no><a href>
        <a title="href=no" href = " ?x=1&amp;y=2&copy=3&#38;z ">"""
    assert find(html, "a", "href") == ["/a/", '"b"', "", " ?x=1&y=2&copy=3&z "]


def test_values_do_not_leak_between_pages_with_same_template():
    extractor = RowExtractor([FieldSelector("p"), FieldSelector("a", "href")])
    assert extractor("<p>1<a href=x></a>2</p>") == [(["1", "2"], ["x"])]
    assert extractor("<p><a></a>3</p>") == [(["3"], [])]


def test_deeply_nested_and_long_pages_are_fully_parsed():
    assert len(find("<div>x" * 50_000, "div div")) == 49_999
    assert len(find("<ul>" + "<li>x" * 50_000, "ul > li")) == 50_000


@pytest.mark.parametrize(
    "selector", ["a[href]", "a, b", "a + b", "a >", "#id", "p:first-child"]
)
def test_unsupported_selectors_raise_value_error(selector):
    with pytest.raises(ValueError, match="Unsupported"):
        RowExtractor([FieldSelector(selector)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.recursive(
        st.sampled_from(["", " ", "x", "&lt;", "<br>", "<!--<i>-->"]),
        lambda children: st.builds(
            lambda tag, classes, content: f"<{tag}{classes}>{''.join(content)}</{tag}>",
            st.sampled_from(["div", "I", "b"]),
            st.sampled_from(["", " class=a", ' class="b a"']),
            st.lists(children, max_size=4),
        ),
    ),
    st.sampled_from(
        ["div", "div i", "div > .a", "b.a.b *", "div *:nth-child(2) > i", ""]
    ),
)
def test_extractor_matches_stdlib_parser(html, selector):
    assert find(html, selector) == plain.Page(html).texts(selector)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (
            1,
            "http://h/a/",
            "<b>out</b><div><b> x </b><b>y</b><img src=p.png></div><tr><td>1<td>2",
        ),
        (2, "http://h/b/", "<div><b>z</b></div>"),
        (3, "http://h/c/", None),
    ]
    return spark.createDataFrame(rows, "page_id int, url string, html string")


def test_selector_attribute_scope_and_cells_are_configurable(pages):
    images_df = extraction.extract_links(pages, "img", "src")
    assert_rows_equal(images_df, [(1, 0, "p.png", "http://h/a/p.png")])
    texts_df = extraction.extract_texts(
        pages.drop("url"), {"in bold": "b"}, scope="div"
    )
    assert_rows_equal(
        texts_df,
        [(1, "in bold", 0, " x "), (1, "in bold", 1, "y"), (2, "in bold", 0, "z")],
    )
    cells_df = extraction.extract_table_cells(
        pages.drop("url"), "tr", {"b": Cell(2), "c": Cell(3)}
    )
    assert_rows_equal(cells_df, [{"page_id": 1, "row_pos": 0, "b": "2", "c": None}])


def test_flat_map_pages_applies_custom_function(pages):
    def count_tags(html):
        yield from (
            (tag, html.count(f"<{tag}>")) for tag in ("b", "td") if f"<{tag}>" in html
        )

    counts_df = extraction.flat_map_pages(
        pages.drop("url"), count_tags, "tag string, n int"
    )
    assert_rows_equal(counts_df, [(1, 0, "b", 3), (1, 1, "td", 2), (2, 0, "b", 1)])


def test_incomplete_pages_are_rejected_with_reason(pages):
    fields = extraction.text_field_pair("b", "div b") | {
        "note": TextField("i", required=False)
    }
    extracted_df = extraction.extract_fields(usable_pages(pages).drop("url"), fields)
    complete_df, rejected_df = extraction.split_complete(extracted_df, fields)
    assert_rows_equal(complete_df, [(1, "x", "y", None)])
    assert_rows_equal(rejected_df, [(2, "z", None, None, 1, "absent: b_2")])


def test_worker_memory_is_bounded_without_truncating_large_pages(spark):
    html_expr = "rpad(string(id), IF(id = 3999, 3000000, 10000), ' ') AS html"
    pages_df = spark.newSession().range(4000, numPartitions=1).selectExpr(html_expr)
    metrics_df = extraction.flat_map_pages(
        pages_df,
        lambda html: [(len(html), pa.total_allocated_bytes())],
        "n long, held long",
    )
    n_chars, peak_bytes = metrics_df.selectExpr("sum(n)", "max(held)").first()
    assert n_chars == 3999 * 10_000 + 3_000_000
    assert peak_bytes < 20 << 20


def test_cache_size_stays_bounded_with_long_keys():
    cache = BoundedCache(len, 4096)
    assert all(cache[str(n).ljust(100_000)] == 100_000 for n in range(100))
    assert sum(map(len, cache)) < 1_000_000
