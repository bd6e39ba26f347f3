"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a
shuffle, which is not the case when one side is aggregated by the join key. These joins do not rely
on AQE.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import quote, quote_all
from ringside.operators.columns import derive
from ringside.workspace import (
    estimate_size_bytes,
    can_broadcast,
    get_shuffle_partitions,
)

# A key with fewer rows cannot cause a straggler, however small the average task is.
HOT_KEY_ROWS = 1_000

# A table this small cannot overload a task, so hot key detection is skipped.
ONE_TASK_BYTES = 3 << 20

# A key is hot if it has more than a quarter of an average task's rows.
_SPLITS_PER_TASK = 4

# Keys are counted in a sample that contains about this many rows of the smallest hot key.
_SAMPLED_ROWS = 32


def find_hot_keys(rows: DataFrame, on: str | Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, which is proportional to its row count.

    There are at most four hot keys, and eight salts in total, per shuffle partition.
    """
    if estimate_size_bytes(rows) < ONE_TASK_BYTES:
        return {}
    n_splits = _SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    min_count = min(_SAMPLED_ROWS, HOT_KEY_ROWS)
    sampled_keys = rows.selectExpr(f"{_key_hash(rows, on)} AS key").sample(
        min_count / HOT_KEY_ROWS, seed=0
    )
    frequent_keys = sampled_keys.rollup("key").count().filter(f"count > {min_count}")
    counts = dict(
        frequent_keys.orderBy("count", ascending=False).limit(n_splits + 1).collect()
    )
    split_size = max(counts.pop(None, 0) / n_splits, min_count)
    return {
        key: 2 ** math.ceil(math.log2(n / split_size))
        for key, n in counts.items()
        if n > split_size
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    A lookup table within Spark's broadcast threshold needs no shuffle and is joined directly.
    Otherwise, rows with hot keys are salted and only the matching lookup rows are replicated. The
    salt is derived from a row's content and input partition, so it is stable across task retries.
    Pass ``hot`` to reuse a result of ``find_hot_keys``. Set ``may_broadcast=False`` when Spark
    underestimates the lookup table's size, as it does after an ``explode``. Neither option changes
    the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies made for hot keys")
    if not may_broadcast:
        lookup = lookup.hint("merge")
    elif can_broadcast(lookup):
        return rows.join(lookup, _names(on), how)
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(lookup, _names(on), how)
    key_hash = _key_hash(rows, on)
    salt_count = _salt_count_expr("_key_hash", hot)
    salt = f"pmod(hash(spark_partition_id(), {quote_all(rows.columns)}), {salt_count})"
    salted = derive(derive(rows, _key_hash=key_hash), _salt=salt)
    replicated = derive(
        derive(lookup, _key_hash=key_hash),
        _salt=f"explode(sequence(0, {salt_count} - 1))",
    )
    # Spark's size estimate ignores the replication, so force a merge join to prevent a broadcast.
    joined = salted.join(replicated.hint("merge"), [*_names(on), "_salt"], how)
    return joined.drop("_key_hash", "_salt")


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash(rows: DataFrame, on: str | Sequence[str]) -> str:
    """Return SQL that hashes the join key, cast to its types in ``rows`` so both sides agree."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quote(name)} AS {types[name]})' for name in _names(on))})"


def _salt_count_expr(key_hash: str, hot: Mapping[int, int]) -> str:
    """Return SQL for a key's salt count. Counts are powers of two, so a few set lookups suffice."""
    keys_by_salt_count = defaultdict(list)
    for key, salt_count in hot.items():
        keys_by_salt_count[salt_count].append(f"{key}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_salt_count.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"
