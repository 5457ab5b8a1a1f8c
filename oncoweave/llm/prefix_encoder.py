"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text yields the same two tokens. Every prefix of a word therefore has exactly
one possible last token, the one that ends there and is compatible with the last token of the
preceding prefix. An automaton lists the tokens that end at each position, and backtracking through
the stored last tokens gives the word's token ids. Runtime is linear in the length of the word.

Words are passed as *symbols*, the ids of their individual bytes, concatenated into one array.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

# Encoding is vectorized across words up to this length. Longer words are too rare to benefit.
SHORT_WORD_LENGTH = 48
NO_MERGE_RANK = np.iinfo(np.int32).max
ID_BITS = 24


class SuffixAutomaton:
    """A trie of all tokens with suffix links (Aho and Corasick, 1975).

    After reading a prefix, ``longest[state]`` is the longest token that is a suffix of it.
    Following ``shorter[token]`` enumerates the remaining suffix tokens.
    """

    def __init__(self, vocab: dict[int, tuple[int, ...]], vocab_size: int):
        edges: dict[int, int] = {}
        depths, state_to_token = [0], {}
        for token, symbols in vocab.items():
            state = 0
            for depth, symbol in enumerate(symbols, 1):
                state = edges.setdefault(state << ID_BITS | symbol, len(depths))
                if state == len(depths):
                    depths.append(depth)
            state_to_token[state] = token
        suffix_links = [0] * len(depths)
        longest = [-1] * len(depths)
        for edge, state in sorted(edges.items(), key=lambda item: depths[item[1]]):
            parent, symbol = divmod(edge, 1 << ID_BITS)
            if parent:
                suffix_links[state] = self._follow(
                    edges, suffix_links, suffix_links[parent], symbol
                )
            longest[state] = state_to_token.get(state, longest[suffix_links[state]])
        self._edges = pd.Index(list(edges))
        self._link = np.array(suffix_links)
        self.longest = np.array(longest)
        self.shorter = np.full(vocab_size, -1)
        self.shorter[list(state_to_token.values())] = self.longest[
            self._link[list(state_to_token)]
        ]

    def advance_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        rows = np.arange(len(states))
        while rows.size:
            next_states[rows] = targets = (
                self._edges.get_indexer(states << ID_BITS | symbols[rows]) + 1
            )
            rows = rows[targets == 0]
            states = self._link[states[targets == 0]]
        return next_states

    def advance(self, state: int, symbol: int) -> int:
        return self._follow(*self._plain_tables, state, symbol)

    @cached_property
    def _plain_tables(self) -> tuple[dict[int, int], list[int]]:
        return {
            edge: state for state, edge in enumerate(self._edges, 1)
        }, self._link.tolist()

    @staticmethod
    def _follow(
        edges: dict[int, int], suffix_links: list[int], state: int, symbol: int
    ) -> int:
        while (state << ID_BITS | symbol) not in edges:
            state = suffix_links[state]
        return edges[state << ID_BITS | symbol]


class PrefixEncoder:
    """Encodes words using ``merges``: rows of (left id, right id, merged id) in priority order."""

    def __init__(self, merges: np.ndarray, vocab_size: int):
        left, right, merged = merges.T
        ranks = np.arange(len(merges))
        self._rank, self._left, self._right = np.full((3, vocab_size), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        max_child_rank = np.maximum(self._rank[left], self._rank[right])
        if (self._rank[merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "Each token must come from one merge, listed after those of its parts"
            )
        self._merges = pd.Index(left << ID_BITS | right)

        # Exclude unreachable tokens, whose own text encodes to something else.
        vocab = {token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()}
        for left_id, right_id, token in merges[
            self._all_compatible(left, right, ranks)
        ].tolist():
            if left_id in vocab and right_id in vocab:
                vocab[token] = vocab[left_id] + vocab[right_id]
        self._length = np.array(
            [len(vocab.get(token, ())) for token in range(vocab_size)]
        )
        self._automaton = SuffixAutomaton(vocab, vocab_size)

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts. Words must be non-empty."""
        ends = np.cumsum(lengths)
        starts = ends - lengths
        last_tokens = np.empty_like(symbols)
        is_short = lengths <= SHORT_WORD_LENGTH
        self._fill_side_by_side(
            last_tokens, symbols, starts[is_short], lengths[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            last_tokens[start:end] = self._last_tokens(symbols[start:end].tolist())

        is_token_end = np.zeros(len(symbols), bool)
        idx, word_starts = ends - 1, starts
        while idx.size:
            is_token_end[idx] = True
            idx = idx - self._length[last_tokens[idx]]
            idx, word_starts = idx[idx >= word_starts], word_starts[idx >= word_starts]
        return last_tokens[is_token_end].astype(np.int32), np.diff(
            np.cumsum(is_token_end)[ends - 1], prepend=0
        )

    def _fill_side_by_side(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        states = np.zeros_like(starts)
        for position in range(lengths.max(initial=0)):
            is_active = lengths > position
            starts = starts[is_active]
            lengths = lengths[is_active]
            states = states[is_active]
            idx = starts + position
            states = self._automaton.advance_all(states, symbols[idx])
            tokens = self._automaton.longest[states]
            while idx.size:
                last_tokens[idx] = tokens
                has_previous = self._length[tokens] <= position
                idx = idx[has_previous]
                tokens = tokens[has_previous]
                codes, pairs = pd.factorize(
                    last_tokens[idx - self._length[tokens]] << ID_BITS | tokens
                )
                incompatible = ~self._all_compatible(
                    *np.divmod(pairs, 1 << ID_BITS), NO_MERGE_RANK
                )[codes]
                idx = idx[incompatible]
                tokens = self._automaton.shorter[tokens[incompatible]]

    def _last_tokens(self, symbols: list[int]) -> list[int]:
        length = self._length.item
        shorter = self._automaton.shorter.item
        state, last_tokens = 0, []
        for symbol in symbols:
            state = self._automaton.advance(state, symbol)
            token = self._automaton.longest.item(state)
            while length(token) <= len(last_tokens) and not self._compatible(
                last_tokens[-length(token)], token
            ):
                token = shorter(token)
            last_tokens.append(token)
        return last_tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no higher-priority merge crosses the boundary between the two tokens.

        Merges at the boundary are undone in reverse order. Ties between equal merges go to the
        leftmost, hence the ``+ 1`` on the right.
        """
        rank, rank_limit = self._rank.item, NO_MERGE_RANK
        while (
            self._plain_merges.get(left << ID_BITS | right, NO_MERGE_RANK) >= rank_limit
        ):
            if rank(left) > rank(right):
                rank_limit = rank(left)
                left = self._right.item(left)
            elif rank(right) >= 0:
                rank_limit = rank(right) + 1
                right = self._left.item(right)
            else:
                return True
        return False

    def _all_compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Vectorized :meth:`_compatible`, considering only merges ranked below ``rank_limit``."""
        compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while rows.size:
            boundary_rank = self._merges.get_indexer(left << ID_BITS | right)
            incompatible = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            compatible[rows[incompatible]] = False
            is_active = ~incompatible & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            rows = rows[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._rank[left] > self._rank[right]
            rank_limit = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    @cached_property
    def _plain_merges(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._merges)}
