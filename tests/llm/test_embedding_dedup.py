import math

import duckdb
import numpy as np
import pytest

from ringside.llm import queries
from ringside.llm.embedding_dedup import SubspaceJoin, near_duplicate_vectors
from ringside.llm.sql import EMBEDDING_GROUPS
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import min_component_ids
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_near_duplicate_vectors(dimensions: int) -> np.ndarray:
    """Generate random vectors, neighbours around the threshold, a cluster, duplicates and a chain."""
    rng = np.random.default_rng(dimensions)
    base = rng.normal(size=(250, dimensions))
    neighbours = base + rng.uniform(0.2, 0.45, (250, 1)) * rng.normal(size=base.shape)
    cluster = base[0] + 0.2 * rng.normal(size=(200, dimensions))
    chain = base[1] + (0.25 * rng.normal(size=(40, dimensions))).cumsum(axis=0)
    return rng.permutation(
        np.r_[base, neighbours, cluster, cluster[:9].repeat(5, axis=0), chain]
    )


def test_query_matches_duckdb(spark, tmp_path):
    rows = list(enumerate(make_near_duplicate_vectors(64).tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
        )
        expected = conn.sql(EMBEDDING_GROUPS).to_arrow_table().to_pylist()
    assert 300 < sum(row["kept"] for row in expected) < 450
    assert_rows_equal(queries.embedding_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "dimensions, join",
    [
        (64, SubspaceJoin(cell_rows=100, tile_rows=150)),
        (7, SubspaceJoin(threshold=0.9, block_size=2, cell_rows=15, tile_rows=100)),
    ],
)
def test_subspace_join_finds_each_pair_once(spark, as_if_large, dimensions, join):
    vectors = make_near_duplicate_vectors(dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= join.threshold
    groups = min_component_ids(range(len(unit_vectors)), lambda a, b: adjacency[a, b])
    expected = [
        (n, int(adjacency[n].sum()) - 1, group, n == group)
        for n, group in enumerate(groups)
    ]
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_rows_equal(near_duplicate_vectors(df, join), expected)


def test_resolves_cosines_within_quantization_error_of_threshold(spark, as_if_large):
    """Use two tight clusters whose similarity is at the threshold, so all cross pairs are borderline."""
    rng = np.random.default_rng(0)
    axes = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    centres = np.array([axes[0], 0.95 * axes[0] + math.sqrt(1 - 0.95**2) * axes[1]])
    vectors = centres.repeat(120, axis=0) + 1e-7 * rng.normal(size=(240, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    assert 0.3 < adjacency[:120, 120:].mean() < 0.7
    df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = near_duplicate_vectors(df, SubspaceJoin(cell_rows=50, tile_rows=70))
    assert_rows_equal(
        result, [(n, int(adjacency[n].sum()) - 1, 0, n == 0) for n in range(240)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [
        *(((n, vector), (0, n, True)) for n, vector in enumerate(invalid_vectors)),
        ((20, [1e300, 1e300]), (3, 20, True)),
        ((21, [1e-300, 1e-300]), (3, 20, False)),
        ((21, [1e-300, 1e-300]), (3, 20, False)),
        ((None, [2.0, 2.1]), (3, 20, False)),
        ((None, [-1.0, 0.0]), (0, None, True)),
        ((22, [1.0, 1.0, 0.0]), (0, 22, True)),
        # These two have a cosine similarity of exactly 19 / 20.
        ((23, [1.0, 0.0, 0.0, 0.0, 0.0]), (1, 23, True)),
        ((24, [19.0, 5.0, 3.0, 2.0, 1.0]), (1, 23, False)),
        ((25, [19.0, -5.0, -3.0, -2.0, -1.000001]), (0, 25, True)),
    ]
    vectors = spark.createDataFrame([row for row, _ in cases], VECTOR_SCHEMA)
    result = near_duplicate_vectors(with_conflicting_columns(vectors))
    assert_rows_equal(result, [(row[0], *expected) for row, expected in cases])
    assert_rows_equal(near_duplicate_vectors(vectors.limit(0)), [])
