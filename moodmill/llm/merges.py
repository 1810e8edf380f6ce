"""BPE merge lists and the lookahead required before a token is final.

Berglund and van der Merwe (2023), "Formalizing BPE tokenization", show that the lookahead is finite
for any merge list in which each token is created exactly once, before it is used.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

# A long piece is merged in windows that exceed the lookahead by this many bytes.
_STRIDE = 256


def required_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token so that further input cannot change it.

    Consider applying the merges in order to two continuations of a piece. Their tokens agree up to
    a frontier, initially the end of the known bytes. A merge moves the frontier back by the length
    of its left token, but only if its right token is at the frontier. `lookahead` maps each token
    to the furthest the frontier can have moved back while that token is at the frontier.
    """
    lookahead = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if left not in lookahead or right not in lookahead or left + right in lookahead:
            raise ValueError(
                f"The merge of {left} and {right} comes too early or repeats a token."
            )
        lookahead[left] = lookahead[left + right] = max(
            lookahead[left], lookahead[right] + len(left)
        )
    return max(lookahead.values())


class MergeList:
    """Encodes a piece of text as token ids, merging lowest rank first and leftmost on ties."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.lookahead = required_lookahead(merges)
        self._window = self.lookahead + max(_STRIDE, *map(len, ids))
        self._lengths = {token_id: len(token) for token, token_id in ids.items()}
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._results = [ids[left + right] for left, right in merges]

    def tokens(self, piece: bytes) -> list[int]:
        """Return the token ids of a complete piece."""
        if len(piece) < self._window:
            return self._merged(piece)
        stable, n_bytes = self.stable_tokens(piece)
        return stable + self._merged(piece[n_bytes:])

    def stable_tokens(self, prefix: bytes) -> tuple[list[int], int]:
        """Return the leading tokens of any piece starting with `prefix`, and their length in bytes.

        Processes one window at a time and leaves less than one window unconsumed.
        """
        stable, offset = [], 0
        while (end := offset + self._window) <= len(prefix):
            for token in self._merged(prefix[offset:end]):
                if offset + self._lengths[token] > end - self.lookahead:
                    break
                stable.append(token)
                offset += self._lengths[token]
        return stable, offset

    def _merged(self, window: bytes) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._results)
        tokens = [self._byte_ids[byte] for byte in window]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] = merged_id = self._results[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], merged_id), no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, tokens[index + 1]), no_merge_rank)
        return tokens
