"""Apply byte-level BPE merges to a batch of words, in rank order.

The words' bytes are concatenated into a doubly linked list of tokens, each identified by the position of its first
byte. An inverted index maps each merge rank to the positions of the token pairs it applies to. Each merge is
vectorised over all of its positions, and only the adjacent pairs are reindexed.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farmtally.llm.arrays import from_binary, to_binary
from farmtally.llm.tokenization import ID_TYPE

_NONE = -1


class MergeTable:
    """A BPE vocabulary whose ranks are also its token ids. Two tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = to_binary(
            np.fromiter(ranks.values(), ID_TYPE), np.arange(len(ranks) + 1)
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[lhs] << 32 | ranks[rhs], rank)
            for lhs, rhs, rank in splits
            if lhs in ranks and rhs in ranks
        ]
        keys, merge_ranks = zip(*sorted(pairs), (np.iinfo(np.int64).max, _NONE))
        self._pair_keys = np.array(keys)
        self._pair_ranks = np.array(merge_ranks, np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank (token id) that each pair merges into, or -1 if it cannot merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NONE
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value. A word in the vocabulary maps directly to its own id."""
        content, offsets = from_binary(words, np.uint8)
        # Insert a sentinel before and after every word so merges cannot cross word boundaries.
        tokens = _MergeReplay(
            self, np.insert(self.byte_ids[content], offsets, _NONE)
        ).run()
        starts = np.flatnonzero(tokens != _NONE)
        encoded = to_binary(
            tokens[starts].astype(ID_TYPE),
            starts.searchsorted(offsets + np.arange(len(offsets))),
        )
        return pc.coalesce(
            self._token_ids.take(pc.index_in(words, self._tokens)), encoded
        )


class _MergeReplay:
    def __init__(self, table: MergeTable, tokens: np.ndarray):
        positions = np.arange(len(tokens), dtype=np.int32)
        self._table = table
        self._tokens = tokens
        self._word = np.cumsum(tokens == _NONE, dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._pair_rank = np.full(len(tokens), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        self._index(positions[:-1], table.rank_of(tokens[:-1], tokens[1:]))

    def run(self) -> np.ndarray:
        """Apply all merges and return the id of the token starting at each position, or -1 if none starts there."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            left_pos = np.concatenate(self._positions.pop(rank))
            left_pos = left_pos[self._pair_rank[left_pos] == rank]
            if len(left_pos):
                self._merge(self._due(np.sort(left_pos), rank), rank)
        return self._tokens

    def _due(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that can merge in one batch while preserving left-to-right order within each word."""
        word_ids = self._word[left_pos]
        if not (word_ids[1:] == word_ids[:-1]).any():
            return left_pos
        # When pairs overlap, as in "aaa", merge only every other pair.
        indices = np.arange(len(left_pos))
        overlaps = np.append(False, self._next[left_pos[:-1]] == left_pos[1:])
        can_merge = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        # With non-monotonic ranks, a merge can create a lower-rank pair that must go first. Defer the rest of the word.
        merged = np.full(len(left_pos), rank)
        prev_ids = self._tokens[self._previous[left_pos]]
        next_ids = self._tokens[self._next[self._next[left_pos]]]
        new_ranks = self._table.rank_of(
            np.stack([prev_ids, merged, merged]), np.stack([merged, next_ids, merged])
        )
        preempts = ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        is_deferred = (
            np.append(
                _NONE, np.maximum.accumulate(np.where(preempts, word_ids, _NONE))[:-1]
            )
            == word_ids
        )
        self._index(left_pos[is_deferred], merged[is_deferred])
        return left_pos[can_merge & ~is_deferred]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self._next[left_pos]
        self._tokens[left_pos], self._tokens[right_pos], self._pair_rank[right_pos] = (
            rank,
            _NONE,
            _NONE,
        )
        self._next[left_pos] = next_pos = self._next[right_pos]
        self._previous[next_pos] = left_pos
        prev_pos = self._previous[left_pos]
        changed_pos = np.concatenate(
            [left_pos, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]]]
        )
        self._index(
            changed_pos,
            self._table.rank_of(
                self._tokens[changed_pos], self._tokens[self._next[changed_pos]]
            ),
        )

    def _index(self, left_pos: np.ndarray, ranks: np.ndarray) -> None:
        self._pair_rank[left_pos] = ranks
        order = ranks.argsort()
        left_pos = left_pos[order]
        ranks = np.append(_NONE, ranks[order])
        starts = np.flatnonzero(ranks[1:] != ranks[:-1])
        for rank, start, end in zip(
            ranks[starts + 1].tolist(), starts.tolist(), [*starts[1:].tolist(), None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(left_pos[start:end])
