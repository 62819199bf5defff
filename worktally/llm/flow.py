"""Allocate tokens from overlapping document pools to per-source quotas using min-cost max-flow.

Tokens flow from a supply node to each pool, from a pool to any source it belongs to, and from a source to its quota.
Each pass over a pool's documents is a separate edge with a higher cost per token than the previous pass, which makes
the repetition cost convex. The network has one node per pool and per source, regardless of the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping, Sequence

# Number of increasing cost steps per pass, so that pools competing for a quota are repeated about evenly.
STEPS_PER_PASS = 16

Pool = Source = Hashable


def route_tokens(
    pool_sizes: Mapping[Pool, int],
    pool_sources: Mapping[Pool, Sequence[Source]],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> dict[tuple[Pool, Source], int]:
    """Return the number of tokens allocated to each (pool, source) pair in a min-cost max-flow.

    Uses the successive shortest path algorithm. Only edges leaving the supply node have a cost, so a shortest path is
    any path to an unmet quota that starts with the cheapest unsaturated supply edge. A path may use reverse edges to
    reassign a pool's tokens from one of its sources to another.
    """
    unmet_quotas = defaultdict(int, quotas)
    flow: dict[Source, dict[Pool, int]] = defaultdict(lambda: defaultdict(int))
    supplied = dict.fromkeys(pool_sizes, 0)
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pool in list(supplied):
            while (
                capacity := pool_sizes[pool] * step // STEPS_PER_PASS - supplied[pool]
            ):
                path = _find_augmenting_path(pool, pool_sources, flow, unmet_quotas)
                if not path:
                    # Later augmentations cannot create a path from this pool, so skip it in the remaining steps.
                    del supplied[pool]
                    break
                reverse_edges = [
                    (next_pool, source)
                    for (_, source), (next_pool, _) in zip(path, path[1:])
                ]
                amount = min(
                    capacity,
                    unmet_quotas[path[-1][1]],
                    *(flow[source][next_pool] for next_pool, source in reverse_edges),
                )
                _add_flow(flow, path, amount)
                _add_flow(flow, reverse_edges, -amount)
                unmet_quotas[path[-1][1]] -= amount
                supplied[pool] += amount
    return {
        (pool, source): amount
        for source, pools in flow.items()
        for pool, amount in pools.items()
        if amount
    }


def _find_augmenting_path(
    start: Pool,
    pool_sources: Mapping[Pool, Sequence[Source]],
    flow: Mapping[Source, Mapping[Pool, int]],
    unmet_quotas: Mapping,
) -> list[tuple[Pool, Source]]:
    """Return the pool-to-source edges of a shortest path in the residual network (BFS), or ``[]`` if none exists."""
    queue = deque([(start, [])])
    seen_pools = {start}
    seen_sources = set()
    while queue:
        pool, path = queue.popleft()
        for source in pool_sources[pool]:
            if unmet_quotas[source] > 0:
                return [*path, (pool, source)]
            if source not in seen_sources:
                seen_sources.add(source)
                next_pools = [
                    next_pool
                    for next_pool, amount in flow[source].items()
                    if amount and next_pool not in seen_pools
                ]
                seen_pools.update(next_pools)
                queue.extend(
                    (next_pool, [*path, (pool, source)]) for next_pool in next_pools
                )
    return []


def _add_flow(
    flow: dict[Source, dict[Pool, int]],
    edges: Iterable[tuple[Pool, Source]],
    amount: int,
) -> None:
    for pool, source in edges:
        flow[source][pool] += amount
