import pytest

from ringside.llm.mixing import Mixture, mix_sources
from ringside.llm.rows import number_duplicates, row_key
from ringside.llm.sharding import assign_shards
from ringside.llm.simhash import drop_near_duplicates
from tests.helpers import assert_rows_equal


def test_duplicates_are_numbered_consecutively_across_batch_boundaries(spark):
    counts = (1, 2, 1023, 1024, 1025, 2048, 2049)
    keys_df = spark.createDataFrame(
        [(n, None) for n in counts for _ in range(n)], "key int, size int"
    )
    assert_rows_equal(
        number_duplicates(keys_df),
        [(n, None, index) for n in counts for index in range(n)],
    )
    assert_rows_equal(number_duplicates(keys_df.limit(0)), [])


@pytest.mark.parametrize(
    "values",
    [
        ["NULL", "'null'", "''"],
        [
            "array('a, b')",
            "array('a', 'b')",
            "array('a', NULL)",
            "array(NULL, 'a')",
            "array()",
        ],
        [
            "array(array(1), array(2))",
            "array(array(1, 2))",
            "array(array())",
            "array(NULL)",
        ],
        [
            "map('a', 'b, c -> d')",
            "map('a', 'b', 'c', 'd')",
            "map('a', NULL)",
            "map('a', 'null')",
        ],
        ["struct('null', NULL)", "struct(NULL, 'null')", "struct(NULL, NULL)", "NULL"],
        ["timestamp'2019-04-06 13:30:00Z'", "timestamp'2019-04-06 14:30:00Z'"],
    ],
)
def test_only_equal_rows_share_a_key(spark, values):
    value_expr = f"array({', '.join(values)})[int(id % {len(values)})]"
    df = spark.range(2 * len(values)).selectExpr(
        "1 AS `doc.id`", f"{value_expr} AS key", "0 AS key"
    )
    keys_df = df.select(row_key(df, "doc.id"))
    assert_rows_equal(
        keys_df.groupBy("key").count().select("count"), [(2,)] * len(values)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: assign_shards(docs, 2),
        lambda docs: mix_sources(docs, Mixture([1])),
        drop_near_duplicates,
    ],
    ids=["sharding", "mixing", "deduplication"],
)
def test_distinct_rows_with_same_string_representation_do_not_collide(spark, operator):
    rows = [
        (1, "rain, snow", "en", "web"),
        (1, "rain", "snow, en", "web"),
        (None, "sun, null", None, "web"),
        (None, "sun", "null, null", "web"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    assert_rows_equal(operator(docs).select(docs.columns), rows)
