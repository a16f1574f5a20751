"""Near-duplicate embedding detection with randomised binary codes (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to sign bits. With one stored correction factor,
the sign bits give an unbiased estimate of its inner product with any other vector, and an error
bound. Only pairs whose upper bound reaches the threshold are recomputed in double precision.

Large labels are first bucketed into cells by random-hyperplane LSH over several hash tables, so
the cost is roughly linear in the number of vectors rather than quadratic. Only codes are shuffled
to every cell: the sign bits, plus four bits per component for the query side of the estimate. Full
vectors go only to cells where they have a candidate match. Hyperplanes cannot split a large cluster
of near duplicates, so it is treated as a ball: its members are counted as mutually linked and
compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from truestars.llm.balls import Balls, normalize_vectors
from truestars.llm.batches import as_lists, as_matrix, as_struct
from truestars.llm.groups import UnionFind, assign_component_ids
from truestars.llm.tiles import compare_in_tiles
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

# Approximate cost of shuffling a code to one more cell, and the fixed overhead per cell, both
# measured in inner product estimates.
_TRANSFER_COST, _CELL_COST = 500, 200_000
_MAX_CELL_BITS = 40
_STRIP_ROWS = 256
_MIN_PROBES = 4
_VECTOR_SPACE_KEY = ("label", "dimensions")
_CELL_KEY = (*_VECTOR_SPACE_KEY, "table", "cell")
_INDEX_TYPE = "struct<code:binary,cells:array<bigint>>"
_MAX_QUANTIZATION_LEVEL = 15


@dataclass(frozen=True)
class CosineSearch:
    """Configuration of a search for pairs with a cosine similarity of at least `threshold`.

    A pair exactly at the threshold shares a cell with probability at least `recall`, and closer
    pairs are more likely to; a recall of 1 compares every pair within a label. The error bound is
    `deviations` standard deviations above the estimate. Each task holds at most two blocks of about
    `block_rows` vectors. Large near-duplicate clusters are detected in a sample of `probe_rows`
    vectors; a missed cluster costs more comparisons but is still searched like any other rows.
    """

    threshold: float = 0.98
    recall: float = 0.999
    deviations: float = 5.0
    block_rows: int = 4096
    probe_rows: int = 2048
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a uniformly random rotation determined by the seed."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            gaussian = np.random.default_rng([self.seed, 0]).normal(
                size=(dimensions, dimensions)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimensions] = q * np.sign(np.diag(r))
        return unit_vectors @ self._rotations[dimensions]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return packed sign bits and correction factors (each vector's cosine with its signs)."""
        rotated = self.rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(unit_vectors.shape[1])
        return np.packbits(rotated > 0, axis=1), np.minimum(factors, 1.0)

    def codes(self, unit_vectors: np.ndarray) -> pa.Array:
        """Pack each vector's sign bits, correction factor and 4-bit rotated components."""
        records = np.zeros(len(unit_vectors), _code_dtype(unit_vectors.shape[1]))
        rotated = self.rotate(unit_vectors)
        records["signs"], records["factor"] = self.encode(unit_vectors)
        records["step"] = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.zeros((len(unit_vectors), 2 * records["levels"].shape[1]), np.uint8)
        levels[:, : unit_vectors.shape[1]] = np.rint(
            rotated / records["step"][:, None] + _MAX_QUANTIZATION_LEVEL / 2
        )
        records["levels"] = levels[:, 0::2] << 4 | levels[:, 1::2]
        records["error"] = np.linalg.norm(
            _dequantize_vectors(records, unit_vectors.shape[1]) - rotated, axis=1
        )
        buffers = [None, pa.py_buffer(records.tobytes())]
        packed = pa.Array.from_buffers(
            pa.binary(records.itemsize), len(unit_vectors), buffers
        )
        return packed.cast(pa.binary())

    def margins(self, factors: np.ndarray, dimensions: int) -> np.ndarray:
        """Return the bound on underestimation for pairs at or above the threshold."""
        orthogonal_norm = math.sqrt(1 - self.threshold**2)
        rounding_error = 1e-4
        return (
            orthogonal_norm
            * self._reach(dimensions)
            * np.sqrt(1 - factors**2)
            / factors
            + rounding_error
        )

    def cell_plan(self, num_vectors: int) -> tuple[int, int]:
        """Return the cheapest (hash tables, hyperplanes per table) that meets the target recall."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        plans = [(1, 0)]
        for num_bits in range(1, _MAX_CELL_BITS + 1) if self.recall < 1 else ():
            miss_prob = max(1 - collision_prob**num_bits, 1e-12)
            plans.append(
                (math.ceil(math.log1p(-self.recall) / math.log(miss_prob)), num_bits)
            )

        def cost_per_vector(plan: tuple[int, int]) -> float:
            rows_per_cell = num_vectors / 2 ** plan[1]
            return plan[0] * (
                _TRANSFER_COST + rows_per_cell + _CELL_COST / rows_per_cell
            )

        return min(plans, key=cost_per_vector)

    def index(self, vectors: pa.Array, vector_counts: pa.Array) -> pa.Array:
        """Compute each vector's quantized `code` and its cell in each hash table."""
        log_counts = np.ceil(np.log2(vector_counts.to_numpy())).astype(int)
        shapes = np.column_stack([pc.list_value_length(vectors), log_counts])
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        chunks = []
        for shape_id, (dimensions, log_count) in enumerate(unique_shapes):
            unit_vectors = normalize_vectors(
                vectors.filter(pa.array(shape_ids == shape_id))
            )
            num_tables, num_bits = self.cell_plan(2 ** int(log_count))
            planes = np.random.default_rng([self.seed, 1]).normal(
                size=(dimensions, num_tables * num_bits)
            )
            hash_bits = (unit_vectors @ planes > 0).reshape(
                len(unit_vectors), num_tables, num_bits
            )
            cells = _matrix_to_lists(hash_bits @ (1 << np.arange(num_bits)))
            chunks.append(as_struct(code=self.codes(unit_vectors), cells=cells))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(shape_ids, kind="stable"))
        )

    def suspects(self, left: pa.Table, right: pa.Table | None) -> pa.Table:
        """Return `node` and `table` for each code in a tile that has a candidate match."""
        tile = left if right is None else pa.concat_tables([left, right])
        has_candidate = np.zeros(len(tile), bool)
        for a, b, _ in self._plausible(tile, len(left), right is None):
            has_candidate[a] = has_candidate[b] = True
        return tile.select(["node", "table"]).filter(pa.array(has_candidate))

    def link_tile(self, left: pa.Table, right: pa.Table | None) -> pa.Table:
        """Return each linked node's `root` within the tile and its linked row count as `links`.

        To avoid double counting, a pair is counted only in the first hash table where it shares a
        cell. Pairs within a ball are counted separately.
        """
        tile = left if right is None else pa.concat_tables([left, right])
        unit_vectors = normalize_vectors(tile["embedding"])
        earlier_cells = as_matrix(tile["earlier_cells"])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        union_find = UnionFind(nodes)
        link_counts = np.zeros(len(tile), np.int64)
        for a, b, is_candidate in self._plausible(tile, len(left), right is None):
            is_linked = is_candidate & (
                unit_vectors[a] @ unit_vectors[b].T >= self.threshold
            )
            for cells in earlier_cells.T:
                is_linked &= cells[a, None] != cells[b]
            link_counts[a] += is_linked @ copies[b]
            link_counts[b] += copies[a] @ is_linked
            a_matches, b_matches = np.nonzero(is_linked)
            union_find.link(a[a_matches], b[b_matches])
        link_counts = link_counts[np.argsort(nodes)]
        result = pa.table(
            {"node": union_find.nodes, "root": union_find.roots, "links": link_counts}
        )
        return result.filter(pa.array(link_counts > 0))

    def _plausible(
        self, tile: pa.Table, num_left_rows: int, is_self_join: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (left indices, right indices, candidate mask) for each batch of rows.

        A pair is a candidate if the upper bound on its similarity reaches the threshold.
        """
        dimensions = tile["dimensions"][0].as_py()
        records = np.frombuffer(
            b"".join(tile["code"].to_numpy()), _code_dtype(dimensions)
        )
        factors = records["factor"]
        ball_ids = tile["ball"].fill_null(-1).to_numpy()
        queries = _dequantize_vectors(records, dimensions)
        estimators = build_inner_product_estimators(
            records["signs"], factors, dimensions
        )
        cutoffs = self.threshold - self.margins(factors, dimensions)
        query_margins = records["error"] * self._reach(dimensions) / factors.min()
        for start in range(0, num_left_rows, _STRIP_ROWS):
            batch = np.arange(start, min(start + _STRIP_ROWS, num_left_rows))
            offset = start if is_self_join else num_left_rows
            is_candidate = (
                queries[batch] @ estimators[offset:].T + query_margins[batch, None]
                >= cutoffs[offset:]
            )
            is_candidate &= batch[:, None] < np.arange(offset, len(tile))
            is_candidate &= (ball_ids[batch, None] != ball_ids[offset:]) | (
                ball_ids[offset:] < 0
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            yield batch[rows], offset + np.flatnonzero(columns), is_candidate[
                np.ix_(rows, columns)
            ]

    def _reach(self, dimensions: int) -> float:
        """Bound the fraction of a randomly rotated error's norm that lies along one direction."""
        return min(1.0, self.deviations / math.sqrt(max(dimensions - 1, 1)))


def build_inner_product_estimators(
    signs: np.ndarray, factors: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build rows whose product with a rotated vector is an unbiased inner product estimate."""
    directions = np.unpackbits(signs, axis=1, count=dimensions) * 2.0 - 1
    return (directions / (factors[:, None] * math.sqrt(dimensions))).astype(np.float32)


def group_similar_embeddings(
    vectors_df: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Group near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label` and the cosine similarity of their embeddings
    reaches the threshold. `n_links` counts the other directly linked rows, `component_id` is the
    smallest id in the connected component, and the row with that id is kept. A row is never linked
    if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different lengths are never linked. Duplicate rows are all returned and
    are linked to each other. Rows with a null id are linked as usual but never kept.
    """
    embedding = col("embedding")
    hashed_df = vectors_df.select("vec_id", "label", embedding).withColumn(
        "digest", _digest(embedding)
    )
    distinct_df = (
        hashed_df.filter(col("digest").isNotNull())
        .groupBy("digest", "label", F.size(embedding).alias("dimensions"), embedding)
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    nodes_df = stage(distinct_df.withColumn("node", monotonically_increasing_id()))
    links_df = stage(_find_all_links(nodes_df, search))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        nodes_df, links_df.filter(col("node") != col("root"))
    )
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    lookup_df = stage(
        components_df.join(degrees_df, "node", "left").select(
            "digest", n_links, "component_id"
        )
    )

    # Give rows with a null digest their own non-matching join keys to avoid partition skew.
    join_key = coalesce("digest", concat_ws("", lit("-"), "vec_id")).alias("digest")
    joined_df = salted_join(
        hashed_df.select("vec_id", join_key), lookup_df, ["digest"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_all_links(nodes_df: DataFrame, search: CosineSearch) -> DataFrame:
    """Combine the links within balls (large clusters) with those found by the LSH search."""
    sample = nodes_df.orderBy("digest").limit(search.probe_rows).toArrow()["embedding"]
    min_cluster_size = max(
        _MIN_PROBES, search.block_rows * len(sample) / max(nodes_df.count(), 1)
    )
    balls = Balls.around_crowds(
        sample.combine_chunks(), search.threshold, min_cluster_size
    )
    if not balls.centres:
        return _search_links(nodes_df.withColumn("ball", lit(None).cast("int")), search)

    assigned_df = stage(
        nodes_df.withColumn("ball", arrow_udf(balls.membership, "int")("embedding"))
    )
    members_df = assigned_df.filter(isnotnull("ball"))
    ball_key = [*_VECTOR_SPACE_KEY, "ball"]
    totals_df = members_df.groupBy(*ball_key).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    ball_links_df = salted_join(
        members_df, stage(totals_df), ball_key, spread_by=["node"]
    ).select("node", "root", (col("rows") - col("copies")).alias("links"))
    return ball_links_df.union(_search_links(assigned_df, search))


def _search_links(nodes_df: DataFrame, search: CosineSearch) -> DataFrame:
    counts_df = stage(
        nodes_df.groupBy(*_VECTOR_SPACE_KEY).agg(count("*").alias("population"))
    )
    with_counts_df = salted_join(
        nodes_df, counts_df, _VECTOR_SPACE_KEY, spread_by=["node"]
    )
    index = arrow_udf(search.index, _INDEX_TYPE)("embedding", "population")
    indexed_df = stage(
        with_counts_df.withColumn("index", index).select("*", "index.*").drop("index")
    )
    code_columns = [*_VECTOR_SPACE_KEY, "node", "ball", "code"]
    codes_df = indexed_df.select(
        *code_columns, posexplode("cells").alias("table", "cell")
    )
    tile_options = {"block_rows": search.block_rows, "clique": "ball"}
    candidates_df = compare_in_tiles(
        codes_df, _CELL_KEY, search.suspects, "node long, table int", **tile_options
    )
    node_tables_df = stage(
        candidates_df.groupBy("node").agg(collect_set("table").alias("tables"))
    )

    exploded_df = stage(indexed_df.join(node_tables_df, "node")).withColumn(
        "table", explode("tables")
    )
    cell = get("cells", "table")
    earlier_cells = F.slice("cells", 1, col("table"))
    vectors_df = exploded_df.select(
        *code_columns,
        "copies",
        "embedding",
        "table",
        cell.alias("cell"),
        earlier_cells.alias("earlier_cells"),
    )
    schema = "node long, root long, links long"
    return compare_in_tiles(
        vectors_df, _CELL_KEY, search.link_tile, schema, **tile_options
    )


def _code_dtype(dimensions: int) -> np.dtype:
    byte_sizes = {"signs": -(dimensions // -8), "levels": -(dimensions // -2)}
    scalar_fields = [(name, np.float32) for name in ("factor", "step", "error")]
    return np.dtype(
        [
            *scalar_fields,
            *[(name, np.uint8, (size,)) for name, size in byte_sizes.items()],
        ]
    )


def _dequantize_vectors(records: np.ndarray, dimensions: int) -> np.ndarray:
    """Reconstruct approximate rotated vectors from their quantization levels."""
    levels = np.stack([records["levels"] >> 4, records["levels"] & 15], axis=2)
    centred = levels.reshape(len(records), -1)[:, :dimensions] - np.float32(
        _MAX_QUANTIZATION_LEVEL / 2
    )
    return centred * records["step"][:, None]


def _digest(embedding: Column) -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row cannot be linked."""
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    hashes = [F.hex(xxhash64(lit(seed), "label", embedding)) for seed in range(2)]
    return when(is_valid, concat_ws(":", *hashes))


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
