"""An R-tree over count vectors, for exact Jaccard similarity joins within a single task.

Tokens are hashed into groups, and each set is represented as a vector of token counts per group. The overlap of two
sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box gives that bound for
every set in its subtree
(Zhang et al., An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes, ICDE 2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from postwright.llm.batches import lengths_to_offsets

NUM_GROUPS = 256
_FAN_OUT = 8


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether Jaccard similarity is at least `threshold_pct` percent. Accepts scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one vector per set: its size, followed by its token count in each group."""
    counts = np.array(
        [np.bincount(tokens % NUM_GROUPS, minlength=NUM_GROUPS) for tokens in sets],
        np.int32,
    )
    return np.column_stack([counts.sum(axis=1, dtype=np.int32), counts])


class CountTree:
    """An R-tree node with the bounding box of its points, bulk-loaded by splitting along the widest dimension."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        member_points = points[members]
        self.members = members
        self.lower = member_points.min(axis=0)
        self.upper = member_points.max(axis=0)
        self.children = []
        if len(members) > 1:
            ordered = members[
                np.argsort(member_points[:, np.argmax(self.upper - self.lower)])
            ]
            self.children = [
                CountTree(points, part)
                for part in np.array_split(ordered, min(_FAN_OUT, len(members)))
            ]

    def candidates(
        self,
        points: np.ndarray,
        probes: np.ndarray,
        threshold_pct: int,
        components: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed point with the lower-indexed probes that the overlap bound cannot prune.

        If `components` labels are given, a probe skips nodes that contain only its own connected component.
        Components may be merged during iteration.
        """
        probes = probes[probes < self.members.max()]
        if components is not None and not np.ptp(components[self.members]):
            probes = probes[components[probes] != components[self.members[0]]]
        minima = np.minimum(points[probes], self.upper)
        max_overlap = np.minimum(
            minima[:, 0], minima[:, 1:].sum(axis=1, dtype=np.int64)
        )
        probes = probes[
            is_similar(max_overlap, points[probes, 0], self.lower[0], threshold_pct)
        ]
        if len(probes):
            if not self.children:
                yield self.members[0], probes
            for child in self.children:
                yield from child.candidates(points, probes, threshold_pct, components)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold_pct: int,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each `indexed` set that has matches, with the earlier `probes` that meet the threshold, as indices.

    If the caller merges the `components` of the yielded matches, pairs within a component are skipped. One
    representative per component is then verified first, and the other members only if it does not match.
    """

    def verify_candidates(
        set_idx: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if len(candidates):
            token_mask[encoded_sets[set_idx]] = 1
            hits = token_mask[
                np.concatenate(
                    [encoded_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            token_mask[encoded_sets[set_idx]] = 0
            overlaps = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
            if len(
                matches := candidates[
                    is_similar(
                        overlaps, sizes[candidates], sizes[set_idx], threshold_pct
                    )
                ]
            ):
                yield set_idx, matches

    points = build_count_vectors(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    vocabulary, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(token_ids, lengths_to_offsets(sizes)[1:-1])
    token_mask = np.zeros(len(vocabulary), np.int64)
    for set_idx, candidates in CountTree(points, indexed).candidates(
        points, probes, threshold_pct, components
    ):
        if components is not None:
            representatives = np.unique(components[candidates], return_index=True)[1]
            yield from verify_candidates(set_idx, candidates[representatives])
            candidates = np.delete(candidates, representatives)
            candidates = candidates[components[candidates] != components[set_idx]]
        yield from verify_candidates(set_idx, candidates)
