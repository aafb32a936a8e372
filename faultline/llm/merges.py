"""Which tokens can stand side by side in byte-pair encoded text.

Pair encoding merges the best-ranked neighbours first.  A text's encoding is
the one way to cut it into tokens in which no merge ever crosses a cut, and
whether one does depends only on the two tokens at the cut.  That turns
encoding into a path search over token boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping


# Answers kept for pairs asked again; past this many they are found anew.
KNOWN_PAIRS = 200_000


class MergeRules:
    """``pairs``: (left, right) -> merged token; ``halves``: token -> (left, right).

    ``rank`` orders merges, least first; tokens without halves are atoms.
    """

    def __init__(self, pairs: Mapping[tuple[int, int], int], halves: Mapping[int, tuple[int, int]],
                 rank: Mapping[int, int]):
        self.pairs, self.halves, self.rank = pairs, halves, rank
        self.known: dict[tuple[int, int], bool] = {}

    def fits(self, left: int, right: int) -> bool:
        """True if ``left`` followed by ``right`` stays two tokens."""
        found = self.known.get((left, right))
        if found is None:
            if len(self.known) >= KNOWN_PAIRS:
                self.known.clear()
            found = self.known[left, right] = self._fits(left, right)
        return found

    def _fits(self, left: int, right: int) -> bool:
        # Back in time: the later-made of the two edge tokens is split, and each
        # pair that stood at the cut must not have been the next merge.
        never = 1 << 60
        left_until = right_until = never
        while True:
            merged = self.pairs.get((left, right))
            if merged is not None:
                rank = self.rank[merged]
                # Equal merges happen from left to right.
                if rank < left_until and rank <= right_until:
                    return False
            made_left = self.rank[left] if left in self.halves else -1
            made_right = self.rank[right] if right in self.halves else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self.halves[left][1]
            else:
                right_until, right = made_right, self.halves[right][0]
