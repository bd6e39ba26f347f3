"""Small test corpora. All texts and chat turns are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, xxhash64

from ringside.functions.sql import quote
from ringside.llm.rows import row_key

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators add or use internally, plus some that need quoting.
CONFLICTING_COLUMNS = """key row doc SCORE size shard slot epoch is_cut n_words kept n_tokens token_ids decoded
    fingerprint component_id node words counts position digest _result_0 _salt form weight rank
    noise range borrowed preceding_text a.b odd`name""".split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ten-word sentences from synthetic words and stop words."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(tokens[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    )


LONG_TEXT = generate_text(0, 100_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two\nwords ",
    "ÄÖ İstanbul ẞ 漢字 😀😀 a\x00b  nbsp em \x1c\x85 ▁ �",
    "<|endoftext|> <s> </s> <unk> ${x} it's",
    "a a a a a a",
    "x" * 3000,
    LONG_TEXT,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case texts, duplicate rows and ids, and null sources and ids."""
    return [
        *make_documents(EDGE_CASE_TEXTS),
        *[make_document(-5, generate_text(1, 60))] * 2,
        make_document(-5, generate_text(2, 60), "books"),
        make_document(2**63 - 1, generate_text(3, 60), None),
        make_document(None, generate_text(3, 60), None),
        make_document(None, generate_text(4, 60), "books"),
    ]


def create_documents_df(spark: SparkSession, documents: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(documents, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {quote(name)}" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_added(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    """Assert that added columns come last, replace same-named columns and preserve the rest."""
    other_columns = [
        name for name in input_df.columns if name.lower() not in added_columns
    ]
    assert result_df.columns == [*other_columns, *added_columns]


def sort_by_seeded_hash(docs: DataFrame, seed: int = 0) -> list[Row]:
    """Sort distinct rows by their seeded key hash, the order used by sharding and mixing."""
    sort_key = xxhash64(lit(seed).cast("long"), row_key(docs, "doc_id")).alias("draw")
    return sorted(docs.select(sort_key, "*").collect())
