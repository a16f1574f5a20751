"""Allocate a budget across sources: exact targets, then whole blocks by the Sainte-Laguë method."""

import heapq
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, when


def allocate_capped_targets(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess over a cap to the other sources.

    If the caps of all weighted sources sum to less than the budget, the remainder is unallocated.
    """
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = is_active & (targets > caps)
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return targets


def capped_target_column(
    rows: DataFrame, budget: float, weight: Column, cap: Column
) -> Column:
    """Compute `allocate_capped_targets` as a column, collecting per-weight totals on each pass."""
    weighted = rows.filter(weight > 0)
    exceeds_cap = lit(False)
    prev_active_count = math.inf
    while True:
        groups = weighted.groupBy(exceeds_cap.alias("over"), weight.alias("weight"))
        totals = groups.agg(
            count("*").alias("rows"), F.sum(cap).alias("caps")
        ).collect()
        active_totals = [total for total in totals if not total.over]
        if not active_totals:
            return when(weight > 0, cap).otherwise(0).cast("double")
        remaining = float(budget - sum(total.caps for total in totals if total.over))
        share = (
            remaining
            * weight
            / math.fsum(total.weight * total.rows for total in active_totals)
        )
        active_count = sum(total.rows for total in active_totals)
        if active_count >= prev_active_count:
            return least(share, cap.cast("double"))
        exceeds_cap = share > cap
        prev_active_count = active_count


def sainte_lague(
    votes: np.ndarray, seats: int, limits: np.ndarray, group_sizes: np.ndarray | int = 1
) -> np.ndarray:
    """Allocate each seat to the highest quotient votes / (2 * seats held + 1), within `limits`.

    An entry can represent `group_sizes` sources with equal votes and limits, and receives their
    combined seats. Ties go to the earlier entry. Increasing `seats` never reduces an allocation.
    Guaranteed seats are allocated in bulk, so the runtime does not grow with the number of seats.
    """
    group_sizes = np.broadcast_to(group_sizes, votes.shape)
    limits = np.where(votes > 0, limits, 0) * group_sizes
    seats = min(seats, int(limits.sum()))
    guaranteed = allocate_capped_targets(
        max(seats - group_sizes.sum(), 0), votes * group_sizes, limits
    )
    allocated = (guaranteed // group_sizes).astype(np.int64) * group_sizes

    def get_priority(entry: int) -> tuple[float, int]:
        return -votes[entry] / (2 * (allocated[entry] // group_sizes[entry]) + 1), entry

    heap = [get_priority(entry) for entry in np.flatnonzero(allocated < limits)]
    remaining = seats - allocated.sum()
    heapq.heapify(heap)
    while remaining:
        _, entry = heapq.heappop(heap)
        increment = min(group_sizes[entry], remaining)
        allocated[entry], remaining = (
            allocated[entry] + increment,
            remaining - increment,
        )
        if allocated[entry] < limits[entry]:
            heapq.heappush(heap, get_priority(entry))
    return allocated


def shard_quotas(
    votes: np.ndarray,
    seats: int,
    limits: np.ndarray,
    num_shards: int,
    group_sizes: np.ndarray | int = 1,
) -> np.ndarray:
    """Return seat counts by entry and shard, with shard sizes differing by at most one seat.

    Quotas are differences between cumulative allocations, so every prefix of the shards is itself
    a valid apportionment and rounding errors never accumulate against a small source.
    """
    seats = min(seats, int((limits * group_sizes)[votes > 0].sum()))
    cumulative_seats = (seats * i // num_shards for i in range(num_shards + 1))
    return np.diff(
        np.column_stack(
            [sainte_lague(votes, n, limits, group_sizes) for n in cumulative_seats]
        )
    )
