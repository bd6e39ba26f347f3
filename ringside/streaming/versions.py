"""Track the latest row per key in streaming state, so each batch processes only its own keys."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ringside.functions.sql import literal, quote

_PandasBatches = Iterator[pd.DataFrame]
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_retract_stream(
    stream: DataFrame, key: str, time_col: str, tie_breaker_col: str
) -> DataFrame:
    """Emit each newer row for a key with ``sign`` 1, and retract the row it replaces with -1.

    ``time_col`` is a ``timestamp_ntz`` column and ``tie_breaker_col`` an integer column. Stale and
    duplicate rows emit nothing. Each task first drops its own superseded rows, so only a few rows
    are shuffled for a hot key.
    """
    versions = stream.selectExpr(
        f"{quote(key)} AS key",
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {quote(time_col)}) AS time",
        f"bigint({quote(tie_breaker_col)}) AS tie_breaker",
        f"to_json(struct(*), map('timestampNTZFormat', {literal(_MICROSECOND_TIMESTAMP_FORMAT)})) AS row",
    )

    def keep_latest_per_key(batches: _PandasBatches) -> _PandasBatches:
        for pdf in batches:
            yield pdf.sort_values(["time", "tie_breaker"]).drop_duplicates(
                "key", keep="last"
            )

    def update_state(
        _: tuple, batches: _PandasBatches, state: GroupState
    ) -> _PandasBatches:
        latest = max(
            tuple(row[1:]) for pdf in batches for row in pdf.to_numpy().tolist()
        )
        previous = [tuple(state.get)] if state.exists else []
        if all(latest > old for old in previous):
            state.update(latest)
            signed_rows = [(latest[-1], 1), *((old[-1], -1) for old in previous)]
            yield pd.DataFrame(signed_rows, columns=["row", "sign"])

    by_key = versions.mapInPandas(keep_latest_per_key, versions.schema).groupBy("key")
    changes = by_key.applyInPandasWithState(
        update_state,
        "row string, sign int",
        versions.schema[1:],
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(inline(array(from_json("row", stream.schema))), "sign")
