"""Data mixture planning: per-source word targets and a min-cost flow that meets them.

Both operate on aggregate counts per source or membership pattern, never on individual documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourceSet = tuple[Source, ...]

# Number of times the per-word cost increases during one epoch over a membership pattern.
STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` and redistributing excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_budget * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter]:
    """Allocate words from patterns to sources, maximizing the total with minimal repetition.

    Each pattern releases capacity in steps of increasing cost, and edges from a pattern to its
    sources have zero cost. An augmenting path therefore costs the same as its step, so processing
    the steps in order is equivalent to the successive shortest paths algorithm.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH
            while pushed_flow := network.augment(pattern, capacity - supplied[pattern]):
                supplied[pattern] += pushed_flow
    return {source: network.flows[source] for source in quotas}


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.unmet = dict(quotas)
        self.flows: dict[Source, Counter] = defaultdict(Counter)
        # Sources with no path to an unmet quota. Later augmentations cannot create one.
        self._dead_ends: set[Source] = set()

    def augment(self, start: SourceSet, limit: int) -> int:
        """Push up to ``limit`` words along one augmenting path and return the amount pushed."""
        path = self._path_to_unmet_quota(start) if limit else []
        if not path:
            return 0
        # Each intermediate pattern reroutes flow from one source to the next source on the path.
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        end_source = path[-1][1]
        bottleneck = min(
            limit, self.unmet[end_source], *(self.flows[s][p] for p, s in reverse_edges)
        )
        for pattern, source in path:
            self.flows[source][pattern] += bottleneck
        for pattern, source in reverse_edges:
            self.flows[source][pattern] -= bottleneck
            if not self.flows[source][pattern]:
                del self.flows[source][pattern]
        self.unmet[end_source] -= bottleneck
        return bottleneck

    def _path_to_unmet_quota(self, start: SourceSet) -> list[tuple[SourceSet, Source]]:
        queue, visited = deque([([start], [])]), set()
        while queue:
            patterns, path = queue.popleft()
            for pattern in patterns:
                for source in pattern:
                    if source in visited or source in self._dead_ends:
                        continue
                    visited.add(source)
                    extended_path = [*path, (pattern, source)]
                    if self.unmet[source]:
                        return extended_path
                    queue.append((self.flows[source], extended_path))
        self._dead_ends |= visited
        return []
