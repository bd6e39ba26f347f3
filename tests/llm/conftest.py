import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
