"""Extract rows and columns from a DataFrame of HTML pages using selectors.

Every operator reads the ``html`` column, parses each page once in the task that scanned it, and
returns the other columns along with the extracted values. The HTML itself is never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ringside.functions import markup
from ringside.functions.markup import RowExtractor, FieldSelector
from ringside.functions.sql import names_where, pushdown_barrier, quote
from ringside.functions.text import strip
from ringside.functions.urls import resolve_url
from ringside.operators.columns import derive
from ringside.session import PYTHON_BATCH_BYTES, limit_arrow_batch_size

# Pickle the markup module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(markup)

# Convert results to Arrow in small batches so Python's garbage collector does not keep scanning them.
_PAGES_PER_BATCH = 64

# Extract this field alongside any links; see ``resolve_base_url``.
BASE_FIELD = {"base_url": FieldSelector("base", "href")}

# Filters parsed pages before they are exploded into rows, e.g. to keep the latest fetch of each.
PageFilter = Callable[[DataFrame], DataFrame]


class TextField(NamedTuple):
    """Selects the text node at zero-based ``index`` across all matches, including blank nodes."""

    selector: str
    index: int = 0
    required: bool = True


def text_field_pair(prefix: str, selector: str) -> dict[str, TextField]:
    """Return the fields ``<prefix>_1`` and ``<prefix>_2`` for a selector's first two text nodes."""
    return {
        f"{prefix}_1": TextField(selector, 0),
        f"{prefix}_2": TextField(selector, 1),
    }


def flat_map_pages(
    pages: DataFrame,
    rule: Callable[[str], Iterable[tuple]],
    schema: StructType | str,
    choose: PageFilter | None = None,
) -> DataFrame:
    """Apply ``rule`` to each page's HTML and explode the resulting rows, with a zero-based ``pos``.

    Null HTML produces no rows. ``rule`` must be a pure function of the HTML, because identical
    pages within a batch, such as those of a polled URL, share one call. ``limit_arrow_batch_size``
    keeps batches small, so worker memory does not depend on the number of pages. If the session's
    batch size is raised again before the DataFrame is evaluated, large batches are parsed and
    returned in slices.
    """
    limit_arrow_batch_size(pages.sparkSession)
    rows_type = ArrayType(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    arrow_type = to_arrow_type(rows_type)

    def parse(html: pa.Array) -> pa.Array:
        encoded = html.dictionary_encode()
        bodies = (body.as_py() for body in encoded.dictionary)
        chunks = [pa.array([], arrow_type)]
        while rows := [list(rule(body)) for body in islice(bodies, _PAGES_PER_BATCH)]:
            chunks.append(pa.array(rows, arrow_type))
        return pa.concat_arrays(chunks).take(encoded.indices)

    @arrow_udf(rows_type)
    def page_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            sizes = pc.binary_length(html).fill_null(0).to_numpy()
            _, starts = np.unique(
                (sizes.cumsum() - sizes) // PYTHON_BATCH_BYTES, return_index=True
            )
            for start, end in pairwise([*starts, len(html)]):
                yield parse(html[start:end])

    # Wrap the UDF in a generator so that filter pushdown cannot evaluate it a second time.
    parsed = pages.withColumn("_rows", explode(array(page_rows("html")))).drop("html")
    filtered = choose(parsed) if choose else parsed
    rows = filtered.selectExpr("*", "posexplode(_rows) AS (pos, _row)")
    return rows.selectExpr("* EXCEPT (_rows, _row)", "_row.*")


def extract_lists(
    pages: DataFrame,
    fields: Mapping[str, FieldSelector],
    rows: str = "",
    choose: PageFilter | None = None,
) -> DataFrame:
    """Add one array of raw strings per field.

    The result has one row per page. With a ``rows`` selector, it has one row per matching element,
    indexed by ``pos``, and the field selectors are scoped to that element.
    """
    schema = StructType([StructField(name, ArrayType(StringType())) for name in fields])
    extracted = flat_map_pages(
        pages, RowExtractor(list(fields.values()), rows), schema, choose
    )
    return extracted if rows else extracted.drop("pos")


def extract_fields(
    pages: DataFrame,
    fields: Mapping[str, TextField | FieldSelector],
    rows: str = "",
    choose: PageFilter | None = None,
) -> DataFrame:
    """Like ``extract_lists``, but a ``TextField`` yields one trimmed string, or null if missing."""
    selectors = {
        name: FieldSelector(field.selector) if isinstance(field, TextField) else field
        for name, field in fields.items()
    }
    aliases = {
        selector: f"_list_{n}"
        for n, selector in enumerate(dict.fromkeys(selectors.values()))
    }
    columns = {name: aliases[selector] for name, selector in selectors.items()}
    for name, field in fields.items():
        if isinstance(field, TextField):
            columns[name] = strip(f"get({columns[name]}, {field.index})")
    extracted = extract_lists(
        pages, {alias: selector for selector, alias in aliases.items()}, rows, choose
    )
    return derive(extracted, **columns).drop(*aliases.values())


def missing_fields_expr(fields: Mapping[str, TextField]) -> str:
    """Build a SQL array of the required field names that are null in an ``extract_fields`` row."""
    return names_where(
        (name, f"{quote(name)} IS NULL") for name in _required_field_names(fields)
    )


def is_complete(fields: Mapping[str, TextField]) -> str:
    """Build a SQL predicate that checks that an ``extract_fields`` row has all required fields."""
    not_null_checks = [
        f"{quote(name)} IS NOT NULL" for name in _required_field_names(fields)
    ]
    return f"({' AND '.join(not_null_checks) or 'true'})"


def with_reject_reason(rejects: DataFrame) -> DataFrame:
    """Replace the ``absent`` array of field names with ``n_absent`` and a readable ``reason``."""
    reason = "'absent: ' || array_join(absent, ', ')"
    return derive(rejects, n_absent="size(absent)", reason=reason).drop("absent")


def split_complete(
    extracted: DataFrame, fields: Mapping[str, TextField]
) -> tuple[DataFrame, DataFrame]:
    """Split extracted rows into complete rows and rejected rows annotated with a reason."""
    rejects = derive(
        extracted.where(f"NOT {is_complete(fields)}"),
        absent=missing_fields_expr(fields),
    )
    return extracted.where(is_complete(fields)), with_reject_reason(rejects)


def _required_field_names(fields: Mapping[str, TextField]) -> list[str]:
    return [name for name, field in fields.items() if field.required]


def resolve_base_url(extracted: DataFrame) -> DataFrame:
    """Resolve an extracted ``BASE_FIELD`` to the base URL for links, defaulting to the page URL."""
    declared_base = (
        f"IF(size(base_url) > 0, {resolve_url('url', 'get(base_url, 0)')}, NULL)"
    )
    return derive(
        extracted, base_url=pushdown_barrier(f"coalesce({declared_base}, url)")
    )


def extract_links(
    pages: DataFrame, selector: str = "a", attribute: str = "href"
) -> DataFrame:
    """Return ``pos``, ``href`` and ``url`` for each matching element that has the attribute.

    ``href`` is the raw attribute value. ``url`` is the absolute link and replaces the page's URL.
    """
    extracted = extract_lists(
        pages, {**BASE_FIELD, "_hrefs": FieldSelector(selector, attribute)}
    )
    links = resolve_base_url(extracted).selectExpr(
        "* EXCEPT (url, _hrefs)", "posexplode(_hrefs) AS (pos, href)"
    )
    return derive(links, url=pushdown_barrier(resolve_url("base_url", "href"))).drop(
        "base_url"
    )


def extract_texts(
    pages: DataFrame, fields: Mapping[str, str], scope: str = ""
) -> DataFrame:
    """Return one row per named selector and raw text node, with ``field``, ``pos`` and ``text``.

    A ``scope`` selector restricts extraction to the contents of the elements it matches.
    """
    selectors = {
        f"_texts_{n}": FieldSelector(f"{scope} {path}")
        for n, path in enumerate(fields.values())
    }
    id_columns = [quote(name) for name in pages.columns if name != "html"]
    value_columns = [col(alias).alias(name) for alias, name in zip(selectors, fields)]
    unpivoted = extract_lists(pages, selectors).unpivot(
        id_columns, value_columns, "field", "_texts"
    )
    return unpivoted.selectExpr(
        *id_columns, "field", "posexplode(_texts) AS (pos, text)"
    )


class Cell(NamedTuple):
    """Selects text node ``index`` of the cell at one-based ``position``, or of elements ``inside`` it."""

    position: int
    inside: str = ""
    index: int = 0


def extract_table_cells(
    pages: DataFrame,
    rows: str,
    columns: Mapping[str, Cell],
    choose: PageFilter | None = None,
) -> DataFrame:
    """Return ``row_pos`` and the named, trimmed cells for each HTML table row matching ``rows``."""
    fields = {
        name: TextField(f"td:nth-child({cell.position}) {cell.inside}", cell.index)
        for name, cell in columns.items()
    }
    return extract_fields(pages, fields, rows, choose).withColumnRenamed(
        "pos", "row_pos"
    )
