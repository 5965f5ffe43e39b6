"""Viterbi segmentation with a SentencePiece vocabulary, reusing work across common prefixes.

The best path to a position depends only on the preceding characters. The distinct words in a
chunk of texts are therefore stored in a trie, and each node's forward score is computed once for
all words in its subtree.

In a unigram model any piece may follow any other. A BPE model is decoded with the same recurrence
plus one constraint: two pieces may be adjacent only if applying BPE merges to their concatenation
yields the same two pieces. Exactly one path satisfies this throughout, and it matches BPE's output.
"""

import math
from collections.abc import Callable, Hashable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from failsift.llm.ragged import to_ragged_bytes, code_points, lengths_to_offsets

WORD_MARK = "▁"

# Larger chunks reuse more words and prefixes, but need more memory.
TRIE_CHUNK_BYTES = 4 << 20

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MEMO_ENTRIES = 500_000


class Vocabulary:
    """The pieces and word-boundary rules of a serialised unigram or BPE model."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self.ids = dict(zip(processor.id_to_piece(regular_ids), regular_ids))
        self.scores = dict(zip(self.ids, processor.get_score(regular_ids)))
        self.is_unigram = _offers_alternatives(processor)
        self._spans_words = any(
            WORD_MARK in piece.lstrip(WORD_MARK) for piece in self.ids
        )
        self._spans_lines = any("\n" in piece[:-1] for piece in self.ids)

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's token ids, using byte fallback or the unknown id if out of vocabulary."""
        if piece in self.ids:
            return [self.ids[piece]]
        byte_ids = self.processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        return (
            byte_ids
            if self.processor.is_byte(byte_ids[0])
            else [self.processor.unk_id()]
        )

    def marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise the texts and split them at word and line boundaries that no piece spans."""
        normalised = pa.array(
            [self.processor.normalize(text) for text in texts.to_pylist()]
        )
        data, offsets = to_ragged_bytes(normalised)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if not self._spans_lines:
            is_boundary[1:] |= data == ord("\n")
        if not self._spans_words:
            first, second, third = WORD_MARK.encode()
            marks = np.flatnonzero(data == first)
            marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
            is_boundary[marks[np.diff(marks, prepend=-4) > 3]] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(bounds, offsets), pa.int32()), words
        )

    def may_follow(self, piece: str, prev_piece: str) -> bool:
        """Return whether ``piece`` may follow ``prev_piece``, which is empty at a word's start."""
        if self.is_unigram:
            return True
        parts = list(prev_piece + piece)
        get_score = self.scores.get
        while len(parts) > 1:
            merge_scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            idx = merge_scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class Trie(NamedTuple):
    """Trie nodes in depth-first order. ``ranks`` holds each word's position in that order."""

    characters: str
    depths: np.ndarray
    is_terminal: np.ndarray
    ranks: np.ndarray


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from distinct, non-empty words.

    In sorted order, each word adds one node per character beyond its common prefix with the
    previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    chars = code_points(words.take(order))
    word_idx = chars.owners()
    position = np.arange(len(chars.values))
    depth = position - chars.offsets[word_idx] + 1
    prev_length = np.concatenate([[0], chars.lengths])[word_idx]
    is_mismatch = (depth > prev_length) | (
        chars.values != chars.values[position - prev_length]
    )
    mismatch_cumsum = lengths_to_offsets(is_mismatch)
    is_new = mismatch_cumsum[1:] > mismatch_cumsum[chars.offsets][word_idx]
    is_terminal = (depth == chars.lengths[word_idx])[is_new]
    node_chars = str(chars.values[is_new], "utf-32-le")
    return Trie(node_chars, depth[is_new], is_terminal, np.argsort(order))


class Lattice:
    """Viterbi decoder that finds the best segmentation of each word in a trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._prefixes = {
            piece[:end] for piece in vocabulary.ids for end in range(len(piece) + 1)
        }
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._steps = _MemoCache(self._step)
        self._endings = _MemoCache(self._pieces_ending)
        self._arcs = _MemoCache(self._arc)

    def token_counts(self, trie: Trie) -> Iterator[int]:
        """Yield each word's token count, in sorted word order, without backtracking."""
        return (count for _, _, _, count, _, _ in self._forward(trie))

    def encodings(self, trie: Trie) -> Iterator[bytes]:
        """Yield each word's token ids as little-endian int32 bytes, in sorted word order."""
        for node in self._forward(trie):
            reversed_ids = []
            while node:
                _, _, _, _, ids, node = node
                reversed_ids.append(ids)
            yield b"".join(reversed(reversed_ids))

    def _forward(self, trie: Trie) -> Iterator[tuple]:
        """Run the Viterbi forward pass depth-first and yield the terminal nodes.

        Each node is a tuple of (matcher state, best path score, last piece, path token count, last
        piece's ids, backpointer). Only the current branch is kept in memory.
        """
        transitions, neg_inf = self._steps, -math.inf
        branch = [("", 0.0, "", 0, b"", None)] * (trie.depths.max(initial=0) + 1)
        trie_nodes = zip(trie.characters, trie.depths.data, trie.is_terminal.data)
        for character, depth, is_terminal in trie_nodes:
            state, arcs = transitions[branch[depth - 1][0] + character]
            best_score = neg_inf
            for piece, length, score, n_ids, ids, may_follow in arcs:
                prev_node = branch[depth - length]
                if prev_node[1] + score > best_score and may_follow[prev_node[2]]:
                    best_score = prev_node[1] + score
                    branch[depth] = (
                        state,
                        best_score,
                        piece,
                        prev_node[3] + n_ids,
                        ids,
                        prev_node,
                    )
            if is_terminal:
                yield branch[depth]

    def _step(self, text: str) -> tuple[str, list]:
        """Return the next matcher state and its arcs.

        The state is the longest suffix of ``text`` that is a piece prefix, or its last character.
        """
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        return self._endings[text]

    def _pieces_ending(self, state: str) -> tuple[str, list]:
        suffixes = (state[start:] for start in range(len(state) - 1))
        pieces = [
            *(suffix for suffix in suffixes if suffix in self._vocabulary.ids),
            state[-1],
        ]
        return state, [self._arcs[piece] for piece in pieces]

    def _arc(self, piece: str) -> tuple[str, int, float, int, bytes, dict[str, bool]]:
        ids = self._vocabulary.ids_of(piece)
        score = self._vocabulary.scores.get(piece, self._unknown_score)
        may_follow = _MemoCache(partial(self._vocabulary.may_follow, piece))
        return (
            piece,
            len(piece),
            score,
            len(ids),
            np.array(ids, "<i4").tobytes(),
            may_follow,
        )


class _MemoCache(dict):
    """Memoises a function so that a cache hit costs one dict lookup. Cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


def _offers_alternatives(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which distinguishes unigram from BPE."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
