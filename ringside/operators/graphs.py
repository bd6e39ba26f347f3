"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most one iteration. Joins on a node use ``salted_join`` to spread hot keys across tasks.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringside.functions.forest import merge_components, relax_edges
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import find_hot_keys, salted_join
from ringside.sources.change_log import ChangeLog
from ringside.workspace import materialize, create_temp_dir, get_shuffle_partitions

_NO_BLOCK = -1
_BATCHES_PER_CHUNK = 100
_STEPS_PER_PASS = 10
_RESIDUAL_HISTORY_SIZE = 12


def shortest_depths(
    edges: DataFrame, start_nodes: DataFrame, block_edges: int = 500_000
) -> DataFrame:
    """Return each ``node`` reachable from the start nodes, with its minimum hop count as ``depth``.

    The edges, which should be materialized, are range-partitioned by source into blocks of at most
    about ``block_edges``. Each iteration reads only the blocks of nodes whose depth just improved,
    and traverses each path until it leaves its block. URLs sort by site and path, so a chain of
    hundreds of listing pages takes only a few iterations, and there is no depth limit. Only each
    block's source range is collected to the driver; a high-degree node spans several blocks.

    A block only receives candidate depths for its own source nodes. Nodes without outgoing edges,
    such as the URLs of a host that was never crawled, get their depth from a plain aggregation.
    """
    spark = edges.sparkSession
    n_blocks = edges.count() // block_edges + 1
    sources = materialize(
        edges.selectExpr("src", "true AS leads_on").distinct(), "sources"
    )
    edges = salted_join(edges, sources.withColumnRenamed("src", "dst"), "dst", "left")
    start_nodes = start_nodes.distinct().join(
        sources.withColumnRenamed("src", "node"), "node", "left"
    )
    blocks = derive(
        edges.repartitionByRange(n_blocks, "src", "dst"), block="spark_partition_id()"
    )
    blocks = materialize(blocks, "blocks", partition_by="block")
    ranges = sorted(
        aggregate_by(blocks, ["block"], low="min(src)", high="max(src)").collect()
    )
    if not ranges:
        return derive(start_nodes.select("node"), depth="0")
    seed_blocks, search_block = _make_block_tasks(
        *(np.array(column, object) for column in zip(*ranges))
    )

    # A candidate depth goes to every block holding its node's edges and is pending until expanded.
    schema = f"block int, node {dict(edges.dtypes)['src']}, depth int, pending boolean"
    depth_log = ChangeLog(
        spark,
        create_temp_dir(spark, "depths"),
        schema,
        _merge_depth_candidates,
        "block",
    )
    frontier = depth_log.commit(start_nodes.mapInArrow(seed_blocks, schema)).filter(
        "pending"
    )
    while active_ids := ", ".join(
        str(n) for (n,) in frontier.select("block").distinct().collect()
    ):
        active_blocks = blocks.filter(f"block IN ({active_ids})").groupBy("block")
        updates = active_blocks.cogroup(
            depth_log.look_up(frontier).groupBy("block")
        ).applyInArrow(search_block, schema)
        frontier = depth_log.commit(updates).filter("pending")
    return aggregate_by(depth_log.read(), ["node"], depth="min(depth)")


def _merge_depth_candidates(offers: DataFrame) -> DataFrame:
    """Keep the minimum depth per block and node, pending only if below all expanded depths."""
    pending = "NOT min(depth) <=> min(IF(pending, NULL, depth))"
    return aggregate_by(offers, ["block", "node"], depth="min(depth)", pending=pending)


def _make_block_tasks(
    block_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[Callable, Callable]:
    """Build two Arrow tasks: one routes start nodes to their blocks, the other searches a block."""

    def route_to_blocks(
        nodes: pa.Array,
        depths: np.ndarray,
        has_out_edges: np.ndarray,
        expanded_block: int = _NO_BLOCK,
    ) -> pa.Table:
        values = nodes.to_numpy(zero_copy_only=False)
        first = highs.searchsorted(values).clip(max=len(block_ids) - 1)
        counts = (lows.searchsorted(values, side="right") - first).clip(min=1)
        rows = np.arange(len(nodes)).repeat(counts)
        block = block_ids[
            first[rows] + np.arange(len(rows)) - rows.searchsorted(rows)
        ].astype(np.int32)
        block[~has_out_edges[rows]] = _NO_BLOCK
        pending = has_out_edges[rows] & (block != expanded_block)
        columns = [block, nodes.take(rows), depths[rows].astype(np.int32), pending]
        return pa.table(columns, ["block", "node", "depth", "pending"])

    def seed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_out_edges = np.asarray(batch["leads_on"].is_valid())
            yield from route_to_blocks(
                batch["node"], np.zeros(len(batch)), has_out_edges
            ).to_batches()

    def search_block(
        block_key: tuple[pa.Scalar], edges: pa.Table, offers: pa.Table
    ) -> pa.Table:
        columns = (edges["src"], edges["dst"], offers["node"])
        encoded = pa.concat_arrays(
            [column.combine_chunks() for column in columns]
        ).dictionary_encode()
        src, dst, candidates = np.split(
            encoded.indices.to_numpy(), [len(edges), 2 * len(edges)]
        )
        old_depths = np.full(len(encoded.dictionary), np.inf)
        old_depths[candidates] = offers["depth"]
        pending = candidates[offers["pending"].to_numpy()]
        new_depths = relax_edges(old_depths, pending, src, dst)
        improved = np.union1d(pending, np.flatnonzero(new_depths < old_depths))
        has_out_edges = np.ones(len(encoded.dictionary), bool)
        has_out_edges[dst] = edges["leads_on"].is_valid()
        nodes = encoded.dictionary.take(improved)
        return route_to_blocks(
            nodes, new_depths[improved], has_out_edges[improved], block_key[0].as_py()
        )

    return seed_blocks, search_block


def resolve_chains(pointers: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Resolve each ``src`` to the end of its pointer chain (``dst``) and count the ``hops``.

    Each ``src`` must have exactly one pointer. Both results are null for a cycle or a chain longer
    than ``max_hops``; without that limit the input must be acyclic. Uses pointer jumping, so each
    iteration doubles the distance covered.
    """
    within_limit = "true" if max_hops is None else f"hops <= {max_hops}"
    chains = derive(pointers, hops="1", ended="false")
    while not chains.filter(f"NOT ended AND {within_limit}").isEmpty():
        successors = chains.selectExpr(
            "src AS dst", "struct(dst, hops, ended) AS onward"
        )
        extended = salted_join(chains, successors, "dst", "left").selectExpr(
            "src",
            "coalesce(onward.dst, dst) AS dst",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        chains = materialize(extended, "chains")
    is_resolved = f"ended AND {within_limit}"
    return chains.selectExpr(
        "src",
        f"IF({is_resolved}, dst, NULL) AS dst",
        f"IF({is_resolved}, hops, NULL) AS hops",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component and the ``component_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is merged into the node
    with the lowest hash that any task finds it connected to, and the resulting self-loops are
    dropped. The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    mappings, edges = [], materialize(edges.select("src", "dst"), "edges")
    node_type = dict(edges.dtypes)["src"]
    for seed in count():
        ranked = derive(
            edges, src_rank=f"xxhash64({seed}, src)", dst_rank=f"xxhash64({seed}, dst)"
        )
        local_roots = ranked.mapInArrow(
            _make_local_roots_task(), f"src {node_type}, rank long, root {node_type}"
        )
        mapping = materialize(
            aggregate_by(local_roots, ["src"], root="min(struct(rank, root)).root"),
            "moves",
        )
        mappings.append(mapping)
        # Each join replaces one endpoint with its root and reverses the edge.
        for hot_keys in [find_hot_keys(edges, endpoint) for endpoint in ("src", "dst")]:
            joined = salted_join(edges, mapping, "src", hot=hot_keys)
            edges = joined.selectExpr("dst AS src", "root AS dst")
        edges = edges.filter("src != dst").selectExpr(
            "least(src, dst)", "greatest(src, dst)"
        )
        edges = materialize(edges.toDF("src", "dst").distinct(), "edges")
        if edges.isEmpty():
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        composed = salted_join(mapping, roots.toDF("root", "onward"), "root", "left")
        roots = materialize(
            composed.selectExpr("src", "coalesce(onward, root) AS root"), "roots"
        )
    components = aggregate_by(
        roots, ["root"], component="min(src)", component_size="count(*)"
    )
    return salted_join(roots, components, "root").selectExpr(
        "src AS node", "component", "component_size"
    )


def _make_local_roots_task() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a task that maps each node to its lowest-ranked connected node per bounded chunk."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("src", "dst") for batch in chunk]
            )
            endpoints = endpoints.dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [
                    batch[column]
                    for column in ("src_rank", "dst_rank")
                    for batch in chunk
                ]
            )
            order = ranks.argsort()
            roots = merge_components(
                np.arange(len(order)), *np.split(order.argsort()[endpoints.indices], 2)
            )
            nodes = endpoints.dictionary.take(order)
            yield pa.record_batch(
                {"src": nodes, "rank": ranks[order][roots], "root": nodes.take(roots)}
            )

    return find_local_roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    Duplicate edges add weight, and a dangling node distributes its score evenly over all nodes. The
    scores are then proportional to the solution of ``x = 1 + damping * inflow(x)``. If an
    estimate's residual is at most ``e`` at every node, each of its values is within a factor
    ``1 ± e`` of the solution, so the stopping criterion guarantees the error bound. After each pass
    the recent iterates are combined to minimise the residual, which roughly halves the step count.

    ``nodes`` must contain both endpoints of every edge. Nodes get numeric IDs first, and each step
    propagates only one value per edge; a node's earlier values are aggregated once per pass.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("PageRank needs a damping below 1 and a positive tolerance")
    node_ids = nodes.filter("node IS NOT NULL").selectExpr(
        "node", "monotonically_increasing_id() AS id"
    )
    node_ids = materialize(node_ids, "nodes")
    transitions = materialize(_transition_weights(node_ids, edges, damping), "flows")
    hot_keys = find_hot_keys(transitions, "id")
    # Unless hot keys need salting, partition by the join key to avoid a shuffle at every step.
    transitions = (
        transitions
        if hot_keys
        else transitions.repartition(
            get_shuffle_partitions(transitions.sparkSession), "id"
        )
    )
    transitions = transitions.sortWithinPartitions("id").persist()
    try:
        return node_ids.join(
            _iterate_scores(node_ids, transitions, hot_keys, tolerance), "id"
        ).select("node", "score")
    finally:
        transitions.unpersist()


def _iterate_scores(
    node_ids: DataFrame,
    transitions: DataFrame,
    hot_keys: dict[int, int],
    tolerance: float,
) -> DataFrame:
    """Return the ``score`` per ``id`` from the first materialized pass within the error bound."""
    # ``settled`` plus the residuals before r_i is the iterate whose residual is r_i.
    state, residual_df = node_ids.selectExpr(
        "id", "0D AS settled", "1D AS r_0"
    ), node_ids.selectExpr("id", "1D r")
    for first_step in count(1, _STEPS_PER_PASS):
        for step in range(first_step, first_step + _STEPS_PER_PASS):
            # A broadcast join would collect all nodes to the driver at every step.
            contributions = salted_join(
                transitions, residual_df, "id", hot=hot_keys, may_broadcast=False
            )
            contributions = aggregate_by(
                contributions, ["target"], r="sum(share * r)"
            ).toDF("id", "r")
            residual_df = materialize(contributions, "residuals")
            state = state.unionByName(
                residual_df.toDF("id", f"r_{step}"), allowMissingColumns=True
            )
        residual_cols = state.columns[2:][-_RESIDUAL_HISTORY_SIZE:]
        sums = {name: f"coalesce(sum({name}), 0D)" for name in state.columns[1:]}
        base_estimate = " + ".join(
            sums.pop(name) for name in state.columns[1 : -len(residual_cols)]
        )
        state = aggregate_by(state, ["id"], settled=base_estimate, **sums)
        state, estimate, residual = _extrapolate(state, residual_cols)
        max_residual, total = state.selectExpr(
            f"max(abs({residual}))", f"sum({estimate})"
        ).first()
        # Normalising by the total can double the error.
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            return state.selectExpr("id", f"({estimate}) / {total or 1.0!r}D AS score")


def _transition_weights(
    node_ids: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition weight (``share``) from each node ``id`` to its ``target``."""
    out_degrees = aggregate_by(edges, ["src"], degree="count(*)").join(
        node_ids.toDF("src", "id"), "src"
    )
    pairs = aggregate_by(edges, ["src", "dst"], n="count(*)")
    pairs = salted_join(
        pairs, out_degrees, "src", hot=find_hot_keys(edges, "src")
    ).drop("src")
    pairs = salted_join(
        pairs, node_ids.toDF("dst", "target"), "dst", hot=find_hot_keys(edges, "dst")
    )
    return pairs.selectExpr("id", "target", f"{damping!r}D * n / degree AS share")


def _extrapolate(
    state: DataFrame, residual_cols: list[str]
) -> tuple[DataFrame, str, str]:
    """Find the linear combination of iterates that minimises the residual.

    Return the materialized state and SQL expressions for that combination and its residual.
    """
    pairs = list(combinations_with_replacement(range(len(residual_cols)), 2))
    products = ", ".join(
        f"coalesce(sum({residual_cols[i]} * {residual_cols[j]}), 0D)" for i, j in pairs
    )
    state = materialize(state, "ranks")
    gram = np.zeros((len(residual_cols), len(residual_cols)))
    for (i, j), product in zip(
        pairs, state.selectExpr(f"array({products})").first()[0]
    ):
        gram[i, j] = gram[j, i] = product
    ridge = np.diag(1e-14 * gram.diagonal() + 1e-100)
    weights = np.linalg.solve(gram + ridge, np.ones(len(residual_cols)))
    weights /= weights.sum()

    def weighted_sum(factors: np.ndarray) -> str:
        return " + ".join(
            f"{name} * {f!r}D" for name, f in zip(residual_cols, factors.tolist())
        )

    return (
        state,
        f"settled + {weighted_sum(1 - weights.cumsum())}",
        weighted_sum(weights),
    )
