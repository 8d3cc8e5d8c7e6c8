"""A SentencePiece vocabulary loaded as a unigram model, and its segmentation lattice."""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from farelake.llm.aho_corasick import AhoCorasick
from farelake.llm.batches import split_buffer, sizes_to_offsets, texts_to_buffer

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

# Inserted between chunks so that one chunk's end node is not the next chunk's start node.
_SEPARATOR = 0xFF

# With at most this many chunks remaining, a Python loop is faster than a vectorised NumPy step.
SMALL_CHUNK_COUNT = 32


class PieceVocabulary:
    """The pieces of a SentencePiece model file and their log probabilities.

    Unigram models provide their own probabilities. BPE models only have ranks, so log probabilities
    are derived from Zipf's law and rounded to multiples of 1/16 to keep sums exact. No training is
    performed. If no path is given, the default model is loaded from the ``TOKENIZER_DIR``
    directory. Executors do not need access to the file.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        model = self.model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(ids)
        self.unknown_id = model.unk_id()
        self.is_control = np.array(model.is_control(ids))
        is_byte = np.array(model.is_byte(ids))
        is_special = (
            self.is_control | is_byte | model.is_unknown(ids) | model.is_unused(ids)
        )
        normal_ids = np.flatnonzero(~is_special)

        self.scores = np.array(model.get_score(ids), np.float32)
        if (self.scores == np.round(self.scores)).all():
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            self.scores[normal_ids] = (
                np.round(16 * np.log(zipf_weights / zipf_weights.sum())) / 16
            )
        self.unknown_score = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        # Fallback piece id for each byte of an out-of-vocabulary character.
        self.fallback = (
            np.flatnonzero(is_byte) if is_byte.any() else np.full(256, self.unknown_id)
        )

        self.sizes = np.array([len(piece.encode()) for piece in pieces], np.int32)
        self.is_character = np.array([len(piece) == 1 for piece in pieces])
        patterns = {
            pieces[piece_id].encode(): piece_id for piece_id in normal_ids.tolist()
        }
        self.matcher = AhoCorasick(patterns)
        # Whether two bytes can be adjacent within one piece or one character.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for pair in {pair for pattern in patterns for pair in pairwise(pattern)}:
            self.may_join[pair] = True

        surface_forms = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        surface_forms[self.unknown_id] = model.decode([self.unknown_id]).encode()
        for byte_value, piece_id in enumerate(np.flatnonzero(is_byte)):
            surface_forms[piece_id] = bytes([byte_value])
        adds_dummy_prefix = model.normalize("a").startswith(_SPACE)
        initial_forms = [
            text[1:] if adds_dummy_prefix and piece.startswith(_SPACE) else text
            for piece, text in zip(pieces, surface_forms)
        ]
        self._spellings = pa.array(surface_forms + initial_forms, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive offsets to bytes."""
        is_valid = (ids >= 0) & (ids < len(self.scores))
        ids = np.where(is_valid, ids, self.unknown_id)
        control_indices = np.flatnonzero(self.is_control.take(ids))
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self.scores)
        data, piece_offsets = texts_to_buffer(self._spellings.take(ids))
        return split_buffer(data, piece_offsets[offsets])


class Lattice:
    """A graph of all segmentations of a batch of texts into vocabulary pieces.

    Normalised texts are split at every byte boundary that no piece can span. The resulting chunks,
    mostly words, are independent, so they are deduplicated into a single buffer. Nodes are byte
    positions in that buffer. Edges are sorted by end node, then by descending length.
    """

    def __init__(self, texts: pa.Array, vocabulary: PieceVocabulary):
        normalised = [
            vocabulary.model.normalize(text)
            for text in texts.cast("binary").to_pylist()
        ]
        data, self.text_offsets = texts_to_buffer(
            pa.array(normalised, pa.large_binary())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_offsets] = True
        self.chunk_offsets = np.flatnonzero(is_boundary)
        chunks = split_buffer(data, self.chunk_offsets).dictionary_encode()

        distinct_data, offsets = texts_to_buffer(chunks.dictionary)
        buffer = np.insert(distinct_data, offsets[1:], _SEPARATOR)
        self._sizes = np.diff(offsets)
        self.origins = offsets[:-1] + np.arange(len(self._sizes))
        # End node of each chunk occurrence, in text order.
        self.goals = (self.origins + self._sizes).take(chunks.indices.to_numpy())
        self.n_nodes = len(buffer)
        self._shared_depth = int(
            np.sort(self._sizes)[::-1][SMALL_CHUNK_COUNT:].max(initial=0)
        )
        self._find_edges(buffer, vocabulary)

    def edges_in_order(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct nodes with one incoming edge each, excluding ``last_edges``.

        The order is topological: an edge follows all edges into its start node, and any longer
        edges into its end node.
        """
        nodes, remaining = self.origins, self._sizes
        for _ in range(self._shared_depth):
            nodes, remaining = nodes + 1, remaining - 1
            targets = nodes
            edges = self.first_edge.take(nodes)
            while len(
                active := np.flatnonzero(edges < self.first_edge.take(targets + 1))
            ):
                targets = targets.take(active)
                edges = edges.take(active)
                yield targets, edges
                edges = edges + 1
            nodes = nodes[remaining > 0]
            remaining = remaining[remaining > 0]

    def last_edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (edge, start, end) in order for the remaining edges of the few longest chunks."""
        is_long = self._sizes > self._shared_depth
        for origin, size in zip(self.origins[is_long], self._sizes[is_long]):
            start, stop = self.first_edge[
                [origin + self._shared_depth + 1, origin + size + 1]
            ]
            edges = slice(start, stop)
            yield from zip(
                range(start, stop), self.starts[edges].data, self.ends[edges].data
            )

    def _find_edges(self, buffer: np.ndarray, vocabulary: PieceVocabulary) -> None:
        last_positions, piece_ids = vocabulary.matcher.find_all(
            buffer, self.origins, self._sizes
        )
        sizes = vocabulary.sizes.take(piece_ids)

        # An out-of-vocabulary character gets a chain of fallback edges, one per byte.
        is_char_start = buffer >> 6 != 2
        is_known = np.zeros(self.n_nodes, bool)
        is_known[self.origins + self._sizes] = True
        is_known[
            (last_positions + 1 - sizes)[vocabulary.is_character.take(piece_ids)]
        ] = True
        unknown_positions = np.flatnonzero(
            ~is_known[is_char_start][np.cumsum(is_char_start) - 1]
        )
        insert_indices = np.searchsorted(
            last_positions, unknown_positions, side="right"
        )
        penalties = is_char_start[unknown_positions] * vocabulary.unknown_score

        self.ends = np.insert(last_positions, insert_indices, unknown_positions) + 1
        self.starts = self.ends - np.insert(sizes, insert_indices, 1)
        self.pieces = np.insert(
            piece_ids, insert_indices, vocabulary.fallback[buffer[unknown_positions]]
        )
        self.scores = np.insert(
            vocabulary.scores.take(piece_ids), insert_indices, penalties
        )
        self.first_edge = sizes_to_offsets(
            np.bincount(self.ends, minlength=self.n_nodes)
        )
