"""Encode texts as distinct sampled SentencePiece segmentations, and decode them.

If every segmentation's log probability is perturbed with Gumbel noise, the top k are a sample
without replacement (Kool et al., 2019). A* search finds them without enumerating the rest: a search
node is a set of segmentations with a common suffix, and its priority is the maximum perturbed score
in the set, which is sampled top-down from the set's total probability (Maddison et al., 2014).

The best member of an unexplored set is an ordinary sample from it, so A* descends directly to it.
These long random walks are vectorised across texts; only the branching between them runs per text.
"""

import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.llm.batches import (
    sizes_to_offsets,
    run_start_mask,
    configure_arrow_batch_size,
    iter_slices,
)
from farelake.llm.pieces import SMALL_CHUNK_COUNT, Lattice, PieceVocabulary

# The lattice and sampled paths use about 100 bytes of memory per byte of text.
_SLICE_BYTES = 1 << 19

_SAMPLE_FIELDS = """
    sample_rank int, piece_ids array<int>, log_probability double, log_inclusion double,
    round_trips boolean
"""


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for drawing ``samples`` segmentations in proportion to ``likelihood ** alpha``."""

    samples: int = 2
    alpha: float = 0.2
    seed: int = 0


def sample_segmentations(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    config: SamplingConfig = SamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and sampled segmentation, without a shuffle.

    The output contains the id column, followed by:

    - ``sample_rank``: the 1-based sampling order;
    - ``piece_ids``: the encoded text;
    - ``log_probability``: normalised over all segmentations of the text;
    - ``log_inclusion``: the log inclusion probability, for unbiased inverse probability weighting;
    - ``round_trips``: whether decoding reproduces the text. This is false only where the model's
      own normalisation is lossy.

    Sampling depends only on the id, text and seed, so it is deterministic across task retries,
    repartitioning and duplicate rows. A null id is a valid key. A text with fewer segmentations
    than requested returns all of them; a null or empty text has one empty segmentation. Long texts
    are not truncated, empty input returns no rows, and other columns are ignored.
    """
    configure_arrow_batch_size(documents.sparkSession)
    seeded_df = documents.select(
        col(id_column).alias("id"),
        coalesce(text_column, lit("")).alias("text"),
        xxhash64(lit(config.seed), id_column).alias("seed"),
    )
    schema = StructType([seeded_df.schema["id"], *StructType.fromDDL(_SAMPLE_FIELDS)])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                yield _encode(batch[row_slice], vocabulary, config)

    return seeded_df.mapInArrow(encode_batches, schema).withColumnRenamed(
        "id", id_column
    )


def decode_pieces(piece_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces are skipped, null or out-of-range ids map to the unknown piece, and invalid
    UTF-8 bytes become replacement characters.
    """

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return vocabulary.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        ).cast("binary")

    return when(
        piece_ids.isNotNull(), make_valid_utf8(decode_batch(piece_ids).cast("string"))
    )


def _encode(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, config: SamplingConfig
) -> pa.RecordBatch:
    lattice = Lattice(batch["text"], vocabulary)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    sampler = _PathSampler(lattice, seeds, config)
    samples = [
        (text_index, rank, *sample)
        for text_index, seed in enumerate(seeds.tolist())
        for rank, sample in enumerate(
            _search_top_paths(sampler, text_index, random.Random(seed), config.samples),
            1,
        )
    ]
    text_indices, ranks, paths, log_probabilities, log_inclusions = map(
        list, zip(*samples)
    )
    ids = lattice.pieces.take(np.concatenate(paths))
    offsets = sizes_to_offsets([len(path) for path in paths])

    # A model without byte fallback encodes a run of unknown characters as a single piece.
    is_repeated_unknown = (ids == vocabulary.unknown_id) & ~run_start_mask(ids)
    drop_indices = np.setdiff1d(np.flatnonzero(is_repeated_unknown), offsets)
    ids = np.delete(ids, drop_indices)
    offsets = offsets - np.searchsorted(drop_indices, offsets)

    original_texts = batch["text"].cast(pa.large_binary()).take(text_indices)
    columns = {
        "id": batch["id"].take(text_indices),
        "sample_rank": pa.array(ranks, pa.int32()),
        "piece_ids": pa.ListArray.from_arrays(offsets, ids),
        "log_probability": pa.array(log_probabilities, pa.float64()),
        "log_inclusion": pa.array(log_inclusions, pa.float64()),
        "round_trips": pc.equal(vocabulary.decode(ids, offsets), original_texts),
    }
    return pa.record_batch(columns)


class _PathSampler:
    """Exact sampler of lattice paths, using forward filtering and backward sampling."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, config: SamplingConfig):
        self.lattice = lattice
        weights = config.alpha * lattice.scores.astype(np.float64)
        totals = np.full(lattice.n_nodes, -np.inf)
        subtotals = np.empty_like(weights)
        totals[lattice.origins] = 0
        for nodes, edges in lattice.edges_in_order():
            path_weights = weights[edges] = totals.take(
                lattice.starts.take(edges)
            ) + weights.take(edges)
            totals[nodes] = subtotals[edges] = np.logaddexp(
                totals.take(nodes), path_weights
            )
        for edge, start, end in lattice.last_edges():
            weights[edge] += totals[start]
            totals[end] = subtotals[edge] = np.logaddexp(totals[end], weights[edge])
        end_totals = totals.take(lattice.ends)
        # Log probability and cumulative probability of each edge, conditional on its end node.
        self.log_shares = weights - end_totals
        self._shares_up_to = np.exp(subtotals - end_totals)
        self._drawn = [
            self._draw(_splitmix64(seeds + np.uint64(n))) for n in range(config.samples)
        ]

    def complete(
        self,
        text_index: int,
        position: int,
        node: int | None,
        sample_index: int,
        rng: random.Random,
    ) -> np.ndarray:
        """Sample the edges from a text's start to ``position`` (at ``node`` if inside a chunk)."""
        lattice, chunk_edges = self.lattice, []
        while (
            node is not None and lattice.first_edge[node] < lattice.first_edge[node + 1]
        ):
            edge = self._edge_into(node, rng.random())
            chunk_edges.append(edge)
            position = position - (node - lattice.starts[edge])
            node = lattice.starts[edge]
        last_positions, edges = self._drawn[sample_index]
        start, stop = last_positions.searchsorted(
            (lattice.text_offsets[text_index], position)
        )
        return np.concatenate(
            [edges[start:stop], np.array(chunk_edges[::-1], edges.dtype)]
        )

    def _edge_into(self, node: int, quantile: float) -> int:
        edge = self.lattice.first_edge[node]
        while quantile >= self._shares_up_to[edge]:
            edge += 1
        return edge

    def _draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample all chunks at once, returning each piece's last byte position and its edge."""
        lattice = self.lattice
        chunks_per_text = np.diff(
            np.searchsorted(lattice.chunk_offsets, lattice.text_offsets)
        )
        # Random values depend only on the seed and position in the text, not on the rest of the batch.
        keys = np.repeat(
            seeds.view(np.int64) - lattice.text_offsets[:-1], chunks_per_text
        )
        nodes = lattice.goals
        positions = lattice.chunk_offsets[1:]
        sampled_edges = np.full(lattice.text_offsets[-1], -1, np.int32)
        has_incoming_edges = np.diff(lattice.first_edge) > 0
        while len(nodes) > SMALL_CHUNK_COUNT:
            quantiles = _uniform(keys + positions)
            edges = lattice.first_edge.take(nodes)
            pending = np.flatnonzero(quantiles >= self._shares_up_to.take(edges))
            while len(pending):
                next_edges = edges[pending] = edges.take(pending) + 1
                pending = pending[
                    quantiles.take(pending) >= self._shares_up_to.take(next_edges)
                ]
            sampled_edges[positions - 1] = edges
            starts = lattice.starts.take(edges)
            active = np.flatnonzero(has_incoming_edges.take(starts))
            positions = (positions - (nodes - starts)).take(active)
            nodes = starts.take(active)
            keys = keys.take(active)
        for node, position, key in zip(nodes, positions, keys):
            chunk_start = lattice.chunk_offsets[
                lattice.chunk_offsets.searchsorted(position) - 1
            ]
            quantiles = _uniform(key + np.arange(chunk_start, position + 1))
            while position > chunk_start:
                edge = sampled_edges[position - 1] = self._edge_into(
                    node, quantiles[position - chunk_start]
                )
                position = position - (node - lattice.starts[edge])
                node = lattice.starts[edge]
        last_positions = np.flatnonzero(sampled_edges >= 0)
        return last_positions, sampled_edges.take(last_positions)


def _uniform(keys: np.ndarray) -> np.ndarray:
    return (_splitmix64(keys.view(np.uint64)) >> 11) * 2.0**-53


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    values = values * 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class _UnexploredPaths(NamedTuple):
    """All paths with the suffix ``tail``, which starts at text ``position`` and lattice ``node``."""

    tail: np.ndarray
    position: int
    node: int | None


class _AlternativePaths(NamedTuple):
    """All paths other than ``path`` with the suffix ``path[step:]``, which starts at ``position``.

    ``log_heads[i]`` is the log probability of the first i edges of the path, given the rest.
    """

    path: np.ndarray
    log_heads: np.ndarray
    step: int
    position: int

    @property
    def log_tail(self) -> float:
        return float(self.log_heads[-1] - self.log_heads[self.step])

    @property
    def log_mass(self) -> float:
        remaining_mass = -math.expm1(self.log_heads[self.step])
        return (
            self.log_tail + math.log(remaining_mass)
            if remaining_mass > 0
            else -math.inf
        )


def _search_top_paths(
    sampler: _PathSampler, text_index: int, rng: random.Random, n_samples: int
) -> list[tuple[np.ndarray, float, float]]:
    """Return the top paths by perturbed score as (path, log probability, log inclusion probability)."""
    frontier, top_paths, tiebreaker = [], [], count()

    def push(score: float, paths: _UnexploredPaths | _AlternativePaths) -> None:
        heapq.heappush(frontier, (-score, next(tiebreaker), paths))

    end = int(sampler.lattice.text_offsets[text_index + 1])
    push(_sample_gumbel(0.0, rng), _UnexploredPaths(np.empty(0, np.int32), end, None))
    while frontier and len(top_paths) < n_samples:
        cost, _, paths = heapq.heappop(frontier)
        if isinstance(paths, _UnexploredPaths):
            head = sampler.complete(
                text_index, paths.position, paths.node, len(top_paths), rng
            )
            path = np.concatenate([head, paths.tail])
            log_heads = np.concatenate([[0], sampler.log_shares.take(path).cumsum()])
            top_paths.append((path, float(log_heads[-1])))
            alternatives = _AlternativePaths(path, log_heads, len(head), paths.position)
            subsets = [(alternatives.log_mass, alternatives)]
        else:
            # One subset, sampled by probability mass, contains the best path and inherits its score.
            *subsets, (_, best) = sorted(
                _partition_alternatives(sampler, paths),
                key=lambda x: _sample_gumbel(x[0], rng),
            )
            push(-cost, best)
        for log_mass, subset in subsets:
            if log_mass > -math.inf:
                push(-np.logaddexp(cost, -_sample_gumbel(log_mass, rng)), subset)
    threshold = -frontier[0][0] if frontier else -math.inf
    return [
        (path, log_p, _log_inclusion_probability(log_p - threshold))
        for path, log_p in top_paths
    ]


def _partition_alternatives(
    sampler: _PathSampler, alternatives: _AlternativePaths
) -> Iterator[tuple[float, _UnexploredPaths | _AlternativePaths]]:
    """Partition paths by the edge before their common suffix, yielding (log mass, subset) pairs."""
    lattice, (path, log_heads, step, position) = sampler.lattice, alternatives
    node = lattice.ends[path[step - 1]]
    for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1]):
        start = lattice.starts[edge]
        start_position = position - int(node - start)
        if edge == path[step - 1]:
            same_edge_paths = _AlternativePaths(
                path, log_heads, step - 1, start_position
            )
            yield same_edge_paths.log_mass, same_edge_paths
        else:
            tail = path[step - 1 :].copy()
            tail[0] = edge
            yield alternatives.log_tail + sampler.log_shares[edge], _UnexploredPaths(
                tail, start_position, start
            )


def _sample_gumbel(location: float, rng: random.Random) -> float:
    return location - math.log(rng.expovariate(1) or math.ulp(0))


def _log_inclusion_probability(margin: float) -> float:
    """Return log P(score + Gumbel noise > threshold), where ``margin`` is score - threshold."""
    if margin < -30:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, 30))))
