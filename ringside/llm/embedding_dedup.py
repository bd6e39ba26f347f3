"""Find near-duplicate vectors with an exact similarity join over subspaces.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
After a random rotation and a split into ``m`` blocks, the pigeonhole principle puts them within
``1/m`` of that distance budget in at least one block. Each block is therefore range-joined on a
grid, and the candidate pairs are verified exactly.

In each block's grid, a vector is assigned to its home cell and replicated to the higher-numbered
cells within its budget. Large cells are split into tiles of bounded size. A pair is counted only in
the first block where it is a candidate, so pairs are never shuffled for deduplication: a tile emits
only each vector's degree and a spanning forest. Identical vectors are deduplicated up front.

Vectors are shuffled as *codes*: their rotated coordinates quantized to 16 bits. Codes bound the
distances tightly enough to resolve nearly all candidates. Full-precision vectors are fetched only
for the rest, whose tiles are joined again, so even the ambiguous pairs are never materialized.

Grid resolution increases with the row count, which keeps tiles small but replicates each vector to
more cells. The total cost is therefore superlinear but subquadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ringside.functions.forest import merge_components
from ringside.functions.sql import quote
from ringside.llm.groups import with_component_roots
from ringside.llm.rows import with_struct_fields
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

# Rotated coordinates are quantized to this many steps per unit. Block distances are then exact even
# in single precision, so all tasks agree on the block that a pair belongs to.
_QUANTIZATION_STEPS = 1024

# Codes subdivide each step into this many ticks. The value is odd so that rounding to ticks and
# then to steps adds no error over rounding once.
_TICKS_PER_STEP = 31
_CODE_DTYPE = np.dtype("<i2")

_ROW_BATCH_SIZE = 128
_CELL_KEYS = ["dimensions", "block", "cell"]
_TILE_ASSIGNMENT_COLS = [*_CELL_KEYS, "tile", "node", "home", "anchor", "probe"]


@dataclass(frozen=True)
class SubspaceJoin:
    """Similarity join settings. Vectors match if their cosine similarity is at least ``threshold``.

    The other fields affect only performance: dimensions per block, target number of home vectors
    per grid cell, target number of vectors on each side of a tile, and the rotation seed.
    """

    threshold: float = 0.95
    block_size: int = 8
    cell_rows: int = 4096
    tile_rows: int = 16384
    seed: int = 0

    def __post_init__(self):
        if (
            abs(self.threshold) > 1
            or min(self.block_size, self.cell_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                f"The threshold must be a cosine and the sizes positive: {self}"
            )

    def budget(self, n_blocks: int) -> int:
        """Return the per-block squared distance limit, in steps, with a margin for rounding error."""
        radius = _QUANTIZATION_STEPS * math.sqrt((2 - 2 * self.threshold) / n_blocks)
        return math.ceil((radius + math.sqrt(self.block_size) + 0.01) ** 2)

    def code_bounds(self, n_dims: int) -> tuple[float, float]:
        """Return the maximum squared code distances for a definite match and for a possible match."""
        radius = (
            _QUANTIZATION_STEPS * _TICKS_PER_STEP * math.sqrt(2 - 2 * self.threshold)
        )
        error = math.sqrt(n_dims) + 0.01
        return (radius - error) * abs(radius - error), (radius + error) ** 2


def near_duplicate_vectors(
    vectors: DataFrame,
    config: SubspaceJoin = SubspaceJoin(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    ``n_links`` counts the other rows that match directly, by double-precision cosine similarity.
    Identical vectors match, including those of duplicate rows. ``component_id`` is the smallest id
    in the row's connected component, and ``kept`` is true if that is the row's own id. Vectors that
    are null, empty or zero, or contain a null or non-finite value, match nothing. Vectors of
    different lengths never match. A row with a null id is matched like any other, and is kept only
    if its component has no non-null id.
    """
    input_df = vectors.selectExpr(
        f"{quote(id_col)} AS id", f"{quote(vector_col)} AS vector"
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digest = "struct(xxhash64(1, vector) AS high, xxhash64(2, vector) AS low)"
    hashed = derive(input_df, digest=f"IF({is_valid}, {digest}, NULL)")
    deduplicated = aggregate_by(
        hashed.filter("digest IS NOT NULL"),
        ["digest"],
        vector="first(vector)",
        copies="count(*)",
        first_row="min(id)",
    )
    points = materialize(
        derive(deduplicated, node="monotonically_increasing_id()"), "points"
    )

    matches = materialize(_find_similar_vectors(points, config), "found")
    forest = matches.filter("node != root").selectExpr("node AS src", "root AS dst")
    degrees = aggregate_by(matches, ["node"], links="sum(links)")
    components = with_component_roots(points.drop("vector"), forest).join(
        degrees, "node", "left"
    )
    components = components.selectExpr(
        "digest", "leader", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    labelled = salted_join(
        hashed.drop("vector"), materialize(components, "groups"), "digest", "left"
    )
    return labelled.selectExpr(
        f"id AS {quote(id_col)}",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, id) AS component_id",
        "id <=> coalesce(leader, id) AS kept",
    )


def _find_similar_vectors(points: DataFrame, config: SubspaceJoin) -> DataFrame:
    """Return each tile's matched vectors: ``node``, match count ``links`` and component ``root``."""
    grid_depth = max(math.ceil(points.count() / config.cell_rows) - 1, 0).bit_length()

    @arrow_udf("code binary, cells array<struct<block int, cell bigint, home boolean>>")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_changes = np.flatnonzero(
                np.diff(batch.value_lengths(), prepend=0, append=0)
            )
            for start, end in pairwise(
                np.union1d(length_changes, range(0, len(batch), _ROW_BATCH_SIZE))
            ):
                yield _locate(batch[start:end], config, grid_depth)

    encoded = with_struct_fields(
        points.select("node", "copies", "vector"), assign_cells("vector")
    )
    encoded = materialize(derive(encoded, dimensions="size(vector)"), "located")
    cell_assignments = encoded.selectExpr(
        "node", "copies", "code", "dimensions", "inline(cells)"
    )
    code_matches = materialize(
        _match_tiles(_assign_tiles(cell_assignments, config.tile_rows), config),
        "matches",
    )
    full_vectors = encoded.select("node", "copies", "code", "vector")
    vector_matches = _match_tiles(
        code_matches.filter("doubtful")
        .select(_TILE_ASSIGNMENT_COLS)
        .join(full_vectors, "node"),
        config,
    )
    return (
        code_matches.union(vector_matches)
        .filter("links > 0")
        .select("node", "links", "root")
    )


def _match_tiles(assignments: DataFrame, config: SubspaceJoin) -> DataFrame:
    def match_tile(tile: pa.Table) -> pa.Table:
        return _match_tile(tile, config)

    base_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in assignments.select(_TILE_ASSIGNMENT_COLS).dtypes
    )
    tiles = assignments.groupBy(*_CELL_KEYS, "tile")
    return tiles.applyInArrow(
        match_tile, f"{base_schema}, links bigint, root bigint, doubtful boolean"
    )


def _assign_tiles(cell_assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell into a tile grid: home vectors by row, and all vectors by column.

    A vector is an ``anchor`` in every tile of its row and a ``probe`` in every tile of its column,
    so each anchor-probe pair occurs in exactly one ``tile``. Most cells have a single tile.
    """
    grid_shapes = aggregate_by(
        cell_assignments,
        _CELL_KEYS,
        n_rows=f"ceil(count_if(home) / {tile_rows})",
        n_columns=f"ceil(count(*) / {tile_rows})",
    )
    with_shape = salted_join(
        cell_assignments,
        materialize(grid_shapes.filter("n_rows > 0"), "cells"),
        _CELL_KEYS,
    )
    bucketed = derive(
        with_shape,
        row="pmod(hash(node), n_rows)",
        column="pmod(hash(1, node), n_columns)",
    )
    row_tiles = "sequence(row * n_columns, (row + 1) * n_columns - 1)"
    column_tiles = "sequence(column, (n_rows - 1) * n_columns + column, n_columns)"
    tiled = derive(
        bucketed,
        tile=f"explode(IF(home, array_union({row_tiles}, {column_tiles}), {column_tiles}))",
    )
    roles = {
        "anchor": "home AND tile DIV n_columns = row",
        "probe": "tile % n_columns = column",
    }
    return derive(tiled, **roles).drop("n_rows", "n_columns", "row", "column")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate(unit_vectors: np.ndarray, n_dims: int, seed: int) -> np.ndarray:
    """Zero-pad to ``n_dims``, then rotate with random sign flips and orthonormal Hartley transforms."""
    unit_vectors = np.pad(unit_vectors, [(0, 0), (0, n_dims - unit_vectors.shape[1])])
    for signs in np.random.default_rng(seed).choice([-1, 1], (3, n_dims)):
        spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
        unit_vectors = spectrum.real - spectrum.imag
    return unit_vectors


def _codes_to_steps(codes: np.ndarray) -> np.ndarray:
    return np.rint(codes / _TICKS_PER_STEP)


def _locate(
    list_array: pa.ListArray, config: SubspaceJoin, grid_depth: int
) -> pa.StructArray:
    """Quantize equal-length vectors and compute their home and replica cells in each block."""
    vectors = _rescale(_to_matrix(list_array))
    n_blocks = math.ceil(vectors.shape[1] / config.block_size)
    n_dims = n_blocks * config.block_size
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = np.rint(
        _QUANTIZATION_STEPS
        * _TICKS_PER_STEP
        * _rotate(unit_vectors, n_dims, config.seed)
    )
    blocks = _codes_to_steps(codes).reshape(-1, config.block_size)
    distribution = NormalDist(0, _QUANTIZATION_STEPS / math.sqrt(n_dims))

    # Expand candidate cells one axis at a time, pruning those that exceed the distance budget.
    source_idx = np.arange(len(blocks))
    remaining = np.full(len(blocks), float(config.budget(n_blocks)))
    cell, home_cell = np.zeros((2, len(blocks)), np.int64)
    for axis in range(min(grid_depth, config.block_size)):
        n_intervals = 2 ** len(range(axis, grid_depth, config.block_size))
        bin_edges = np.array(
            [distribution.inv_cdf(n / n_intervals) for n in range(1, n_intervals)]
        )
        home_cell = home_cell * n_intervals + bin_edges.searchsorted(blocks[:, axis])
        coord = blocks[source_idx, axis, None]
        remaining = (
            remaining[:, None]
            - (coord - coord.clip([-np.inf, *bin_edges], [*bin_edges, np.inf])) ** 2
        )
        cell = cell[:, None] * n_intervals + np.arange(n_intervals)
        reachable = (remaining >= 0) & (cell >= home_cell[source_idx, None])
        source_idx = source_idx[reachable.nonzero()[0]]
        cell = cell[reachable]
        remaining = remaining[reachable]

    block = (source_idx % n_blocks).astype(np.int32)
    is_home = cell == home_cell[source_idx]
    cells = pa.StructArray.from_arrays(
        [block, cell, is_home], ["block", "cell", "home"]
    )
    vector_offsets = np.arange(len(vectors) + 1)
    columns = {
        "code": pa.array(
            [code.tobytes() for code in codes.astype(_CODE_DTYPE)], pa.binary()
        ),
        "cells": pa.ListArray.from_arrays(
            source_idx.searchsorted(vector_offsets * n_blocks), cells
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _match_tile(tile: pa.Table, config: SubspaceJoin) -> pa.Table:
    """Range-join a tile's anchors and probes in its block, sweeping along the block's last axis.

    Without a ``vector`` column, match the pairs that the codes alone confirm, and flag vectors in
    ambiguous pairs as ``doubtful``. With a ``vector`` column, verify only the ambiguous pairs.
    """
    block = tile["block"][0].as_py()
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), _CODE_DTYPE).reshape(
        len(tile), -1
    )
    order = codes[:, (block + 1) * config.block_size - 1].argsort()
    tile, codes = tile.drop_columns("code").take(order), codes[order].astype(np.float64)
    coords = _codes_to_steps(codes).reshape(len(tile), -1, config.block_size)
    coords = coords.swapaxes(0, 1).astype(np.float32, order="C")
    node_ids, copies, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    anchors = np.flatnonzero(tile["anchor"])
    probes = np.flatnonzero(tile["probe"])
    block_sq_norms = (coords**2).sum(axis=2)
    code_sq_norms = (codes**2).sum(axis=1)
    budget = config.budget(len(coords))
    sweep = coords[block, :, -1]
    definite_bound, possible_bound = config.code_bounds(codes.shape[1])
    if has_vectors := "vector" in tile.column_names:
        vectors = _rescale(_to_matrix(tile["vector"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)

    def is_in_range(a: np.ndarray, b: np.ndarray, block: int) -> np.ndarray:
        scores = 2 * coords[block, a] @ coords[block, b].T
        scores -= block_sq_norms[block, b]
        return scores >= block_sq_norms[block, a, None] - budget

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    needs_verification = np.zeros(len(tile), bool)
    for start in range(0, len(anchors), _ROW_BATCH_SIZE):
        a = anchors[start : start + _ROW_BATCH_SIZE]
        b = probes[
            (sweep[probes] - sweep[probes].clip(sweep[a[0]], sweep[a[-1]])) ** 2
            <= budget
        ]
        pairs = is_in_range(a, b, block)
        b, pairs = b[has_candidate := pairs.any(axis=0)], pairs[:, has_candidate]
        # Deduplicate pairs that share a home cell, which occur once with each vector as the anchor.
        pairs &= ~is_home[b] | (node_ids[b] < node_ids[a, None])
        sq_distances = -2 * codes[a] @ codes[b].T
        sq_distances += code_sq_norms[b]
        sq_distances += code_sq_norms[a, None]
        pairs &= sq_distances <= possible_bound
        b, pairs = b[has_candidate := pairs.any(axis=0)], pairs[:, has_candidate]
        for earlier_block in range(block):
            pairs &= ~is_in_range(a, b, earlier_block)
        ambiguous_pairs = pairs & (sq_distances[:, has_candidate] > definite_bound)
        if has_vectors:
            cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            pairs = ambiguous_pairs & (cosines >= config.threshold)
        else:
            pairs &= ~ambiguous_pairs
            needs_verification[a] |= ambiguous_pairs.any(axis=1)
            needs_verification[b] |= ambiguous_pairs.any(axis=0)
        degrees[a] += pairs @ copies[b]
        degrees[b] += copies[a] @ pairs
        a_idx, b_idx = pairs.nonzero()
        roots = merge_components(roots, a[a_idx], b[b_idx])
    result_cols = {
        "links": degrees,
        "root": node_ids[roots],
        "doubtful": needs_verification,
    }
    return pa.table(
        {name: tile[name] for name in _TILE_ASSIGNMENT_COLS} | result_cols
    ).filter((degrees > 0) | needs_verification)
