"""SentencePiece subword sampling using forward-filtering backward-sampling (Kudo, 2018).

A text's lattice has a node at each byte boundary and an edge for each matching piece. The forward pass sums the
weights of all paths to each node. The backward pass then samples one edge at a time, selecting a path with
probability proportional to its weight. Each random value is a hash of the row key and byte position, so results
are independent of partitioning, batching and task retries.

If no piece contains a pair of adjacent bytes, every path goes through the node between them. Texts are split at
these nodes into chunks (usually words), so identical chunks share one forward pass and sampling is vectorised
across all chunks in a batch.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from sitelink.llm.batches import (
    to_binary_array,
    to_list_array,
    offsets,
    bounds_to_parent_indices,
    concat_ranges,
    splitmix64,
    shared,
    utf8_bytes,
    apply_arrow_udf,
)

_SPACE_MARK = "▁"


class PieceSampler:
    """Encode and decode text with subword sampling. Requires a SentencePiece model with byte fallback.

    A segmentation's probability is proportional to the product of its piece probabilities raised to the power
    `alpha`. Smaller values give more diverse samples; larger values approach the most likely segmentation. BPE
    model scores are ranks rather than probabilities, so their probabilities are estimated with Zipf's law.
    """

    def __init__(self, model_file: str, alpha: float = 0.5) -> None:
        self.vocabulary = Vocabulary(
            SentencePieceProcessor(model_file=model_file), alpha
        )
        self._shared = shared(self.vocabulary)

    def encode(self, text: Column | str, key: Column | str, seed: int = 0) -> Column:
        """Return the token ids of a sampled segmentation of the full text, deterministic given `key` and `seed`.

        The text is not normalised. Null text returns null and empty text returns an empty array. Null keys are
        treated like any other key.
        """
        broadcast_vocab = self._shared
        row_seed = xxhash64(lit(seed), key)
        return apply_arrow_udf(
            lambda texts, seeds: broadcast_vocab.value.sample(texts, seeds),
            "array<int>",
            text,
            row_seed,
        )

    def decode(self, ids: Column | str) -> Column:
        """Recover the exact text passed to `encode`. Null returns null; null, control and unknown ids are skipped."""
        broadcast_vocab = self._shared
        return make_valid_utf8(
            apply_arrow_udf(
                lambda id_lists: broadcast_vocab.value.spell(id_lists), "binary", ids
            ).cast("string")
        )


class _Lattice(NamedTuple):
    """Lattice edges sorted by last byte, longest first. Edges ending at byte i start at index `first_edge[i]`."""

    first_edge: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    cumulative_shares: np.ndarray


class Vocabulary:
    """The byte sequences and log weights of a model's pieces, with a trie for matching them in text."""

    def __init__(self, model: SentencePieceProcessor, alpha: float) -> None:
        ids = range(model.get_piece_size())
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_pieces.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]
        piece_bytes = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in regular_ids
        }
        fallback_bytes = {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        self.spellings = pa.array(
            [
                piece_bytes.get(piece) or fallback_bytes.get(piece, b"")
                for piece in [*ids, None]
            ]
        )

        scores = np.array([model.get_score(piece) for piece in regular_ids])
        if np.array_equal(scores, scores.round()):
            inverse_ranks = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks.sum())
        self.weights = np.full(len(ids), alpha * scores.min())
        self.weights[regular_ids] = alpha * scores
        self.is_character = np.array(
            [len(piece_bytes.get(piece, b"").decode()) == 1 for piece in ids]
        )

        transitions: dict[int, int] = {}
        piece_by_node = {}
        self.is_inner_pair = np.zeros(1 << 16, bool)
        for piece, encoded in piece_bytes.items():
            node = 0
            for byte in encoded:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece
            self.is_inner_pair[
                [left << 8 | right for left, right in zip(encoded, encoded[1:])]
            ] = True
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def sample(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        """Sample one segmentation per text. Non-empty texts are prefixed with a space, as in SentencePiece."""
        data, bounds = utf8_bytes(texts)
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_inner_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        distinct_data, distinct_bounds = utf8_bytes(chunks.dictionary)
        lattice = self._forward(distinct_data, distinct_bounds)

        row_indices = bounds_to_parent_indices(np.searchsorted(chunk_bounds, bounds))
        position, remaining = chunk_bounds[1:] - 1, np.diff(chunk_bounds)
        node = distinct_bounds[chunks.indices.to_numpy() + 1] - 1
        counter = (seeds.to_numpy() - bounds[:-1])[row_indices] + position
        piece_ending_at = np.full(len(data), -1, np.int32)
        while len(position):
            draw = splitmix64(counter.view(np.uint64)) / 2.0**64
            edge = lattice.first_edge[node]
            pending = np.flatnonzero(lattice.cumulative_shares[edge] < draw)
            while len(pending):
                edge[pending] += 1
                pending = pending[
                    lattice.cumulative_shares[edge[pending]] < draw[pending]
                ]
            piece_ending_at[position], length = (
                lattice.pieces[edge],
                lattice.lengths[edge],
            )
            active = np.flatnonzero(remaining > length)
            position, remaining, node, counter = (
                values[active] - length[active]
                for values in (position, remaining, node, counter)
            )

        ends = np.flatnonzero(piece_ending_at >= 0)
        ids = to_list_array(np.searchsorted(ends, bounds), piece_ending_at[ends])
        return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes and strip the leading space added during encoding."""
        empty_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        data, piece_bounds = utf8_bytes(
            self.spellings.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        decoded = to_binary_array(
            data,
            piece_bounds[offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
        )
        decoded = pc.replace_substring_regex(
            decoded.cast(pa.binary()), "^ ", "", max_replacements=1
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _edges(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each edge's last byte index, length and piece id. Out-of-vocabulary characters use byte fallback."""
        matches = []
        has_char_piece = np.zeros(len(data), bool)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = self.branches.get_indexer(nodes << 8 | data[positions]) + 1
            pieces = self.piece_at[nodes]
            length = len(matches) + 1
            ends = positions[pieces >= 0]
            pieces = pieces[pieces >= 0]
            matches.append((ends, np.full(len(ends), length, np.int32), pieces))
            has_char_piece[
                ends[self.is_character[pieces], None] - np.arange(length)
            ] = True
            active = np.flatnonzero((nodes > 0) & (positions + 1 < limits[positions]))
            positions = positions[active] + 1
            nodes = nodes[active]
        oov_positions = np.flatnonzero(~has_char_piece)
        fallback = (
            oov_positions,
            np.ones(len(oov_positions), np.int32),
            self.byte_pieces[data[oov_positions]],
        )
        positions, lengths, pieces = map(
            np.concatenate, zip(*reversed(matches), fallback)
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], lengths[order], pieces[order]

    def _forward(self, data: np.ndarray, bounds: np.ndarray) -> _Lattice:
        """Run the forward pass and build a lattice with cumulative probabilities over each node's incoming edges."""
        sizes = np.diff(bounds)
        targets, lengths, pieces = self._edges(data, np.repeat(bounds[1:], sizes))
        depths = concat_ranges(np.ones_like(sizes), sizes)[targets]
        # Edges at the start of a chunk use a trailing sentinel node as their source. Its log weight stays 0.
        sources = np.where(lengths == depths, len(data), targets - lengths)
        log_weight = _compute_forward_log_weights(
            sources, targets, self.weights[pieces], depths, len(data) + 1
        )

        cumulative_probs = np.exp(
            log_weight[sources] + self.weights[pieces] - log_weight[targets]
        )
        is_last = np.diff(targets, append=-1) != 0
        edges = np.flatnonzero(np.roll(is_last, 1))
        while len(edges := edges[~is_last[edges]] + 1):
            cumulative_probs[edges] += cumulative_probs[edges - 1]
        cumulative_probs[is_last] = 1
        return _Lattice(
            offsets(np.bincount(targets, minlength=len(data))),
            pieces,
            lengths,
            cumulative_probs,
        )


def _compute_forward_log_weights(
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depths: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Compute the log of the total path weight to each node, one depth at a time across all chunks."""
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    group_bounds = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    depth_bounds = np.flatnonzero(
        np.diff(depths[order[group_bounds[:-1]]], prepend=0, append=0)
    )
    log_weight = np.zeros(n_nodes)
    for start, stop in pairwise(depth_bounds):
        group_starts = group_bounds[start:stop]
        edges = slice(group_bounds[start], group_bounds[stop])
        path_log_weights = log_weight[sources[edges]] + weights[edges]
        log_weight[targets[group_starts]] = np.logaddexp.reduceat(
            path_log_weights, group_starts - edges.start
        )
    return log_weight
