"""Tiled all-pairs comparison within each cell (blocking key), with bounded task size under skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

# Compares two blocks, or compares one block with itself if the second argument is None.
Comparison = Callable[[pa.Table, pa.Table | None], pa.Table]


def compare_in_tiles(
    rows: DataFrame,
    cell: Sequence[str],
    compare: Comparison,
    schema: str,
    block_rows: int,
    clique: str | None = None,
) -> DataFrame:
    """Apply `compare` so that each pair of rows in a cell is compared exactly once.

    A cell with more than `block_rows` rows is hash-partitioned into blocks by `node`, and each pair
    of blocks forms a tile. No rows are dropped, and row pairs are never materialized in a table.

    Rows with the same value in the `clique` column are known to match and need no comparison. The
    largest clique in a skewed cell gets dedicated blocks, which are paired only with non-clique
    blocks, so its cost is linear in its size.
    """
    clique_id = col(clique) if clique else lit(None).cast("int")
    skewed_cells = stage(_find_skewed_cells(rows, cell, clique_id, block_rows))
    if skewed_cells.isEmpty():
        paired = rows.withColumns(dict.fromkeys(["block", "partner"], lit(0)))
    else:
        joined = salted_join(rows, skewed_cells, cell, "left", spread_by=["node"])
        paired = _explode_block_pairs(
            joined.fillna({"open_blocks": 1, "clique_blocks": 0}), clique_id
        )
    tiles = paired.select(
        *rows.columns,
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
        (col("block") > col("partner")).alias("in_high_block"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        in_high_block = tile["in_high_block"]
        if tile["low_block"][0] == tile["high_block"][0]:
            return compare(tile, None)
        return compare(
            tile.filter(pc.invert(in_high_block)), tile.filter(in_high_block)
        )

    return tiles.groupBy(*cell, "low_block", "high_block").applyInArrow(
        compare_tile, schema
    )


def _find_skewed_cells(
    rows: DataFrame, cell: Sequence[str], clique_id: Column, block_rows: int
) -> DataFrame:
    """Return each skewed cell's `largest_clique` and its clique and non-clique block counts."""
    counts = rows.groupBy(*cell, clique_id.alias("clique")).count()
    largest = F.max(when(isnotnull("clique"), struct("count", "clique")))
    cell_sizes = counts.groupBy(*cell).agg(
        F.sum("count").alias("rows"), largest.alias("largest")
    )
    clique_size = zeroifnull("largest.count")
    return cell_sizes.filter(col("rows") > block_rows).select(
        *cell,
        col("largest.clique").alias("largest_clique"),
        ceil(clique_size / block_rows).alias("clique_blocks"),
        ceil((col("rows") - clique_size) / block_rows).alias("open_blocks"),
    )


def _explode_block_pairs(df: DataFrame, clique_id: Column) -> DataFrame:
    """Assign each row a `block` and replicate it per `partner`. Clique blocks are numbered last."""
    in_clique = clique_id == col("largest_clique")
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    clique_blocks = col("clique_blocks")
    block_id = when(in_clique, open_blocks + pmod(node_hash, clique_blocks))
    n_partners = when(in_clique, open_blocks).otherwise(open_blocks + clique_blocks)
    return df.filter(n_partners > 0).select(
        "*",
        block_id.otherwise(pmod(node_hash, open_blocks)).alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
