"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from ringside.functions.sql import quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's row count and total size in UTF-8 bytes."""

    max_rows: int
    max_bytes: int


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, int]]:
    """Sample distinct (full text, label) pairs in a seeded random order.

    Ids are sampled first, so only the sampled texts are shuffled. Labels other than 0 and 1 are
    ignored, as are ids that are null, have conflicting labels or have no matching document. Texts
    larger than a tenth of ``max_bytes`` are excluded.
    """
    texts = docs.selectExpr(
        f"{quote(id_col)} AS id", f"coalesce({quote(text_col)}, '') AS text"
    )
    raw_labels = labels.selectExpr(
        f"{quote(id_col)} AS id", f"double({quote(label_col)}) AS label"
    )
    avg_labels = aggregate_by(
        raw_labels.filter("label IN (0, 1)"), ["id"], label="avg(label)"
    )
    eligible = salted_join(
        texts.select("id"), avg_labels.filter("label IN (0, 1)"), "id"
    ).distinct()
    ids = eligible.orderBy(xxhash64(lit(seed), "id"), "id").limit(limits.max_rows)

    sampled = texts.filter(f"octet_length(text) <= {limits.max_bytes // 10}")
    sampled = (
        sampled.join(ids.hint("broadcast"), "id")
        .selectExpr("text", "int(label)")
        .distinct()
    )
    sampled = derive(
        sampled, draw=f"xxhash64({seed}L, text, label)", size="octet_length(text)"
    )
    sampled = materialize(sampled, "sample")

    sizes = (
        sampled.select("draw", "size").orderBy("draw").limit(limits.max_rows).collect()
    )
    running_bytes = accumulate(row.size for row in sizes)
    draws_in_budget = [
        row.draw
        for row, total in zip(sizes, running_bytes)
        if total <= limits.max_bytes
    ]
    if not draws_in_budget:
        return []
    rows = (
        sampled.filter(col("draw") <= draws_in_budget[-1])
        .select("draw", "text", "label")
        .collect()
    )
    return [(text, label) for _, text, label in sorted(rows)]
