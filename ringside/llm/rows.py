"""Helpers for attaching operator results to input rows of any schema."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    conv,
    explode,
    expr,
    map_entries,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from ringside.functions.sql import quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize, get_shuffle_partitions

_COPIES_PER_BATCH = 1024


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once even if a filter also references it."""
    temp_col = _unused_column_name(df)
    return _flatten_struct(
        df.select("*", explode(array(struct_col)).alias(temp_col)), temp_col
    )


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build ``key``, a surrogate key that operators process in place of the full row.

    Keys sort by their ``id`` field, nulls last. A content hash distinguishes rows with null or
    duplicate ids, so only identical rows share a key.
    """
    row_id = col(quote(id_col))
    row_hash = _content_hash(struct("*"), df.schema)
    key = struct(
        row_id.isNull().alias("unnamed"), row_id.alias("id"), row_hash.alias("content")
    )
    return key.alias("key")


def seeded_draws(seed: int, id_col: str) -> list[Column]:
    """Return eight uniform integers in [0, 2^32) per row, reproducible in any language.

    Each is a group of eight hex digits from the SHA-256 of ``<seed>:<id>``. A null id is treated as
    an empty string.
    """
    digest = expr(f"sha2(concat_ws('', '{seed:d}:', string({quote(id_col)})), 256)")
    return [conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(8)]


def number_duplicates(keys: DataFrame) -> DataFrame:
    """Materialize narrow rows with a ``key`` and add ``copy``, a 0-based index among duplicates.

    Duplicates are counted before the shuffle and re-expanded in batches to avoid task skew.
    """
    return expand_duplicates(
        materialize(aggregate_by(keys, keys.columns, _copies="count(*)"), "keys")
    )


def expand_duplicates(key_counts: DataFrame) -> DataFrame:
    """Expand each materialized row with a ``key`` into ``_copies`` rows, indexed by ``copy``."""
    starts_expr = (
        f"explode(sequence({_COPIES_PER_BATCH}, _copies - 1, {_COPIES_PER_BATCH}))"
    )
    overflow = derive(
        key_counts.filter(f"_copies > {_COPIES_PER_BATCH}"), _start=starts_expr
    )
    overflow = overflow.repartition(
        get_shuffle_partitions(key_counts.sparkSession), "key", "_start"
    )
    batches = derive(key_counts, _start="0L").union(overflow)
    copy_expr = (
        f"explode(sequence(_start, least(_start + {_COPIES_PER_BATCH}, _copies) - 1))"
    )
    return derive(batches, copy=copy_expr).drop("_copies", "_start")


def apply_decisions(df: DataFrame, decisions: DataFrame, id_col: str) -> DataFrame:
    """Join each decision to its row in ``df`` on ``key``, adding the decision's other columns.

    Operators sort, count and link narrow keys, so the texts are only shuffled here: once, or twice
    if a row has so many decisions that the join needs salting.
    """
    temp_col = _unused_column_name(df)
    decisions = materialize(decisions, "decisions")
    # Any mismatch in join key types, even nullability, would add a cast and another shuffle.
    key = row_key(df, id_col).cast(decisions.schema["key"].dataType).alias("key")
    rows = df.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    results = decisions.select(
        "key", struct(*decisions.drop("key").columns).alias(temp_col)
    )
    return _flatten_struct(
        salted_join(results, rows, "key").select("row.*", temp_col), temp_col
    )


def _content_hash(value: Column, data_type: DataType) -> Column:
    """Hash a value of any type, accounting for null positions and string boundaries.

    Plain ``xxhash64`` skips nulls and rejects maps, and distinct rows can cast to the same string.
    """
    if isinstance(data_type, StructType):
        # Field names may be duplicated, so rename them all by position in a single cast.
        fields = StructType(
            [StructField(f"_{i}", field.dataType) for i, field in enumerate(data_type)]
        )
        content = transform(
            array(value.cast(fields)),
            lambda row: array(
                *(_content_hash(row[f.name], f.dataType) for f in fields)
            ),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        content = _content_hash(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType):
        content = transform(
            value, lambda item: _content_hash(item, data_type.elementType)
        )
    else:
        # Timestamp strings are ambiguous during the repeated hour at the end of DST.
        content = (
            value if isinstance(data_type, TimestampType) else value.cast("string")
        )
    return xxhash64(value.isNull(), content)


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_result_{i}") not in existing_names)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
