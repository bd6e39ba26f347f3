"""Fuzzy deduplication with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance ``r`` differ by at most ``r // m`` bits in at least one of
their ``m`` segments. Each fingerprint therefore probes a segment index with a small Hamming ball
around each of its segments, and the candidates are verified on all 64 bits. No match is missed.

Only distinct fingerprints are searched, and each task emits only a spanning forest of its edges, so
a large group of duplicates is never expanded into pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ringside.functions.forest import merge_components
from ringside.functions.sql import pushdown_barrier, quote
from ringside.llm.groups import with_component_roots
from ringside.llm.rows import apply_decisions, row_key
from ringside.llm.texts import batch_slices, map_texts, split_passages_on_whitespace
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize, get_shuffle_partitions

_HASH_SEED = 42
_BUCKET_KEYS = ["segment", "bucket"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``segments`` and ``page_size`` only affect performance. Two 32-bit segments keep buckets sparse
    up to billions of texts. Oversized buckets are split into pages of about ``page_size`` entries.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    page_size: int = 512

    def __post_init__(self):
        if (
            min(
                self.shingle_words, self.page_size, self.segments, self.max_distance + 1
            )
            < 1
        ):
            raise ValueError(
                f"Sizes must be positive and the distance at least 0: {self}"
            )


def near_duplicate_groups(
    docs: DataFrame,
    rule: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Rows
    with null ids are matched normally; a component with only null ids has a null ``component_id``.
    Null texts and texts without words have fingerprint 0, so they form one group. Duplicate rows
    are preserved.
    """
    fingerprints = _compute_fingerprints(docs, rule, id_col, text_col)
    roots = materialize(
        _find_component_roots(fingerprints, rule).selectExpr(
            "fingerprint", "leader.id"
        ),
        "groups",
    )
    rows = fingerprints.selectExpr("key.id AS own_id", "fingerprint")
    return salted_join(rows, roots, "fingerprint").selectExpr(
        f"own_id AS {quote(id_col)}", "fingerprint", "id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the row.
    """
    roots = _find_component_roots(
        _compute_fingerprints(docs, rule, id_col, text_col), rule
    )
    root_keys = roots.filter("first_row = leader").selectExpr("leader AS key")
    return apply_decisions(docs, root_keys, id_col)


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8").item()


def _shingles(text: str, length: int) -> Iterator[Iterator[bytes]]:
    """Yield the ASCII-lowercased word shingles of a text, one iterator per passage.

    A text with at least one but fewer than ``length`` words produces a single shingle.
    """
    words, n_words = [], 0
    for passage in split_passages_on_whitespace(text):
        new_words = passage.encode().lower().split()
        words = words[max(len(words) - length + 1, 0) :] + new_words
        n_words += len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    if 0 < n_words < length:
        yield iter([b" ".join(words)])


def _compute_fingerprints(
    docs: DataFrame, rule: SimHash, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [fingerprint(text, rule.shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = map_texts(fingerprint_batch, text_col, "bigint").alias(
        "fingerprint"
    )
    return materialize(
        docs.select(row_key(docs, id_col), fingerprint_col), "fingerprints"
    )


def _find_component_roots(signed: DataFrame, rule: SimHash) -> DataFrame:
    """Return the smallest row key (``first_row``) and root key (``leader``) per ``fingerprint``."""
    distinct = aggregate_by(signed.toDF("key", "node"), ["node"], first_row="min(key)")
    nodes = materialize(distinct, "distinct")
    return with_component_roots(nodes, _build_edges(nodes, rule)).withColumnRenamed(
        "node", "fingerprint"
    )


def _build_edges(nodes: DataFrame, rule: SimHash) -> DataFrame:
    """Build edges that give the same connected components as all pairs within ``max_distance``."""
    # For each pair of buckets, only the one with the highest differing bit set needs to probe.
    probes = (
        nodes.selectExpr("node", f"inline(array({', '.join(_hamming_balls(rule))}))")
        .filter("node & highest = highest")
        .selectExpr("node", "segment", "(node ^ flips) & mask AS bucket", "flips")
    )
    entries = probes.filter("flips = 0").drop("flips")
    bucket_sizes = aggregate_by(
        entries, _BUCKET_KEYS, n_pages=f"ceil(count(*) / {rule.page_size})"
    )
    hot_buckets = materialize(bucket_sizes.filter("n_pages > 1"), "crowded")

    # The cost of a bucket is probes * pages, so it grows quadratically with bucket size.
    n_tiles = f"least(coalesce(n_pages * n_pages, 1), {4 * get_shuffle_partitions(nodes.sparkSession)})"
    pages = derive(
        _build_bucket_pages(entries, hot_buckets),
        tile=f"explode(sequence(0L, {n_tiles} - 1))",
    )
    probes = salted_join(probes.drop("flips"), hot_buckets, _BUCKET_KEYS, "left")
    probes = derive(probes, tile=f"pmod(hash(node), {n_tiles})").drop("n_pages")
    candidates = salted_join(
        probes, pages, [*_BUCKET_KEYS, "tile"], may_broadcast=False
    )
    matches = f"filter(members, other -> bit_count(node ^ other) BETWEEN 1 AND {rule.max_distance})"
    verified = candidates.selectExpr(
        "node", f"{pushdown_barrier(matches)} AS near"
    ).filter("size(near) > 0")
    return verified.mapInArrow(_spanning_forests, "src bigint, dst bigint")


def _hamming_balls(rule: SimHash) -> Iterator[str]:
    """Yield a SQL struct for each segment and each set of bit flips within its search radius."""

    def to_mask(bits) -> str:
        return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"

    for segment in range(rule.segments):
        bits = range(64 * segment // rule.segments, 64 * (segment + 1) // rule.segments)
        # A pair beyond the radius in every segment differs in more than max_distance bits.
        radius = (rule.max_distance - segment) // rule.segments
        for n_flips in range(radius + 1):
            for flips in combinations(bits, n_flips):
                yield f"""struct({segment} AS segment, {to_mask(bits)} AS mask,
                    {to_mask(flips)} AS flips, {to_mask(flips[-1:])} AS highest)"""


def _build_bucket_pages(entries: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Build the segment index: each bucket's fingerprints, paged into short ``members`` arrays."""
    paged = derive(
        salted_join(entries, hot_buckets, _BUCKET_KEYS, "left"),
        page="pmod(hash(node), n_pages)",
    )
    pages = aggregate_by(
        paged, [*_BUCKET_KEYS, "n_pages", "page"], members="collect_list(node)"
    )
    return materialize(pages.drop("page"), "pages")


def _spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        degrees = batch["near"].value_lengths().to_numpy()
        for row_slice in batch_slices(degrees):
            sources = batch["node"][row_slice].to_numpy().repeat(degrees[row_slice])
            endpoints = np.concatenate([sources, batch["near"][row_slice].flatten()])
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[
                merge_components(np.arange(len(nodes)), *np.split(node_indices, 2))
            ]
            yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)
