"""Cluster similar sets using MinHash LSH banding (Broder, 1997) and exact Jaccard similarity.

Sets with a matching MinHash band share a bucket. Each bucket is split into pages; a task compares
the sets within a page and emits only a spanning forest of the similar pairs. In multi-page buckets,
sets still outside the bucket's largest cluster are then compared against every page. No pair that
shares a bucket is missed, yet a large group of similar sets takes only linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringside.functions.forest import merge_components
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.graphs import connected_components
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

_BUCKET_PAGE_KEY = ["bucket", "page"]
_ITEMS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. Two sets are similar if their Jaccard similarity is at least ``threshold``.

    They share a bucket with probability ``1 - (1 - similarity ** band_size) ** bands``, which by
    default is 99.9% at the threshold. ``page_size`` only affects performance.
    """

    threshold: float = 0.9
    bands: int = 12
    band_size: int = 8
    page_size: int = 256


def cluster_similar_sets(sets: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Label each ``node`` with its ``family``: the smallest node in its cluster of similar sets.

    Clusters are the connected components of the similarity graph. ``sets`` must be materialized,
    with one row per ``node`` (a bigint) holding its distinct ``items``. Dissimilar sets are never
    linked directly, and each empty set forms its own cluster.
    """
    entries = sets.filter("size(items) > 0").selectExpr(
        "node", f"{_lsh_buckets_expr(config)} AS bucket"
    )
    entries = materialize(entries, "buckets")
    bucket_sizes = aggregate_by(entries, ["bucket"], n="count(*)").filter("n > 1")
    bucket_sizes = materialize(
        derive(bucket_sizes, n_pages=f"ceil(n / {config.page_size})").drop("n"), "sizes"
    )
    paged = derive(
        salted_join(entries, bucket_sizes, "bucket"),
        page="pmod(hash(node, bucket), n_pages)",
    )

    def group_by_page(page_entries: DataFrame) -> DataFrame:
        members = "collect_list(struct(node, items))"
        return aggregate_by(
            page_entries.join(sets, "node"),
            [*_BUCKET_PAGE_KEY, "n_pages"],
            members=members,
        )

    def build_spanning_forests(pages: DataFrame) -> DataFrame:
        task = _make_spanning_forest_task(Fraction(str(config.threshold)))
        return pages.select("members").mapInArrow(task, "src bigint, dst bigint")

    def assign_clusters(edges: DataFrame) -> DataFrame:
        components = sets.select("node").join(
            connected_components(edges), "node", "left"
        )
        return materialize(
            components.selectExpr("node", "coalesce(component, node) AS family"), "sets"
        )

    clusters = assign_clusters(build_spanning_forests(group_by_page(paged)))
    if bucket_sizes.filter("n_pages > 1").isEmpty():
        return clusters
    multi_page_entries = materialize(
        paged.filter("n_pages > 1").join(clusters, "node"), "crowded"
    )
    replicated_minority = group_by_page(
        _minority_cluster_entries(multi_page_entries)
    ).selectExpr(
        "bucket", "explode(sequence(0, n_pages - 1)) AS page", "members AS visitors"
    )
    joined = (
        group_by_page(multi_page_entries)
        .hint("merge")
        .join(replicated_minority, _BUCKET_PAGE_KEY)
    )
    return assign_clusters(
        build_spanning_forests(derive(joined, members="members || visitors")).union(
            clusters
        )
    )


def _lsh_buckets_expr(config: LshConfig) -> str:
    minhash = "array_min(transform(items, item -> xxhash64(item, band, n)))"
    band_signature = f"transform(sequence(1, {config.band_size}), n -> {minhash})"
    return f"explode(transform(sequence(1, {config.bands}), band -> xxhash64({band_signature})))"


def _minority_cluster_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that do not belong to the largest cluster in their bucket."""
    counts = aggregate_by(entries, ["bucket", "family"], n="count(*)")
    largest_clusters = aggregate_by(
        counts, ["bucket"], largest="max(struct(n, family)).family"
    )
    joined = salted_join(entries, materialize(largest_clusters, "largest"), "bucket")
    return joined.filter("family != largest")


def _make_spanning_forest_task(threshold: Fraction) -> Callable:
    """Return a ``mapInArrow`` function that links each row's similar ``members``.

    It emits one edge from each non-root member to the root of its component.
    """

    def build_adjacency_matrix(items: pa.ListArray) -> np.ndarray:
        set_indices = items.value_parent_indices().to_numpy()
        blocks, offsets = np.divmod(
            items.flatten().dictionary_encode().indices, _ITEMS_PER_BATCH
        )
        intersection_sizes = np.zeros((len(items), len(items)), np.int64)
        for block in range(blocks.max() + 1):
            membership = np.zeros((len(items), offsets.max() + 1), np.float32)
            membership[set_indices[blocks == block], offsets[blocks == block]] = 1
            intersection_sizes += (membership @ membership.T).astype(np.int64)
        union_sizes = (
            np.add.outer(intersection_sizes.diagonal(), intersection_sizes.diagonal())
            - intersection_sizes
        )
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (row.values for batch in batches for row in batch["members"]):
            nodes = members.field("node").to_numpy()
            items = members.field("items")
            roots = nodes[
                merge_components(
                    np.arange(len(nodes)), *build_adjacency_matrix(items).nonzero()
                )
            ]
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    {"src": nodes[is_non_root], "dst": roots[is_non_root]}
                )

    return emit_edges
