"""Vectorized sampling of SentencePiece segmentations by forward filtering and backward sampling (Kudo, 2018).

A text's lattice splits into independent spans wherever two adjacent bytes do not occur together in any piece. Spans
are roughly word-sized and repeat as often as words, so the lattice and forward sums are computed once per distinct
span. A path is then sampled backwards for each occurrence independently.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplylake.llm import arrays

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
NONE = -1


class PieceLattice:
    """Lookup tables for encoding and decoding with a SentencePiece vocabulary.

    Args:
        surfaces: the bytes for each token id; empty for control tokens.
        log_probs: the log probability of each token id.
        byte_ids: the 256 byte-fallback ids, used for input that no piece covers.
    """

    def __init__(
        self, surfaces: list[bytes], log_probs: np.ndarray, byte_ids: list[int]
    ):
        self.surfaces = pa.array(surfaces, pa.binary())
        self.log_chances = log_probs
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._byte_ids = np.array(byte_ids, np.int32)
        fallback_ids = set(byte_ids)
        pieces = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if surface and piece_id not in fallback_ids
        }

        # Suffix links: every piece ending at a position is a suffix of the longest one and is reachable from it.
        self._shorter = np.full(len(surfaces), NONE, np.int32)
        for surface, piece_id in pieces.items():
            suffixes = (surface[start:] for start in range(1, len(surface)))
            self._shorter[piece_id] = next(
                (pieces[suffix] for suffix in suffixes if suffix in pieces), NONE
            )
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[
            [
                left << 8 | right
                for surface in pieces
                for left, right in zip(surface, surface[1:])
            ]
        ] = True
        self._trie = _DoubleArrayTrie(pieces)

    @classmethod
    def load(cls, model_path: str) -> "PieceLattice":
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are log probabilities. BPE scores only encode the merge order, so BPE pieces are assigned a Zipf
        distribution over that order. Like the merges themselves, this favours fewer and earlier pieces.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(len(model)))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text without loss"
            )
        special_mask = map(
            any, zip(model.is_control(ids), model.is_unknown(ids), model.is_unused(ids))
        )
        surfaces = [
            b"" if is_special else piece.replace(SPACE_MARKER, " ").encode()
            for piece, is_special in zip(model.id_to_piece(ids), special_mask)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls(surfaces, scores, byte_ids)

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability raised to the power ``alpha``.

        As in SentencePiece, non-empty texts are prefixed with a space. Each random draw depends only on the text's
        seed and the position within the text.
        """
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
        data, offsets = arrays.concat_text_bytes(
            pc.if_else(arrays.get_byte_lengths(texts) > 0, prefixed, b"")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = arrays.build_binary_array(data, boundaries).dictionary_encode()

        log_weights = self.log_chances * alpha
        longest, log_sums, last_nodes = self._filter_forward(
            *arrays.concat_text_bytes(spans.dictionary), log_weights
        )
        nodes = last_nodes[spans.indices.to_numpy()]
        ends = boundaries[1:]
        base_seeds = (arrays.hash_integers(seeds).view(np.int64) - offsets[:-1]).repeat(
            np.diff(boundaries.searchsorted(offsets))
        )

        sampled_ids = np.full(len(data), NONE, np.int32)
        while len(nodes):
            draws = (arrays.hash_integers(base_seeds + ends) >> 11) * 2.0**-53
            pieces = self._draw_last_pieces(
                nodes, draws, longest, log_sums, log_weights
            )
            sampled_ids[ends - 1] = pieces
            sizes = self._sizes[pieces]
            nodes, ends = nodes - sizes, ends - sizes
            active = np.flatnonzero(longest[nodes] != NONE)
            nodes = nodes[active]
            ends = ends[active]
            base_seeds = base_seeds[active]

        token_positions = np.flatnonzero(sampled_ids != NONE)
        token_offsets = np.searchsorted(token_positions, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, sampled_ids[token_positions], mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping one leading space. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(NONE).to_numpy()
        surfaces = self.surfaces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces)))
        ).fill_null(b"")
        data, offsets = arrays.concat_text_bytes(surfaces)
        joined = arrays.build_binary_array(
            data,
            offsets[
                arrays.sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        trimmed = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )
        return pc.if_else(ids.is_valid(), trimmed, None)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass. Each span has a start node, where no piece ends, and one node after each byte.

        Returns:
            The longest piece ending at each node, the log of the total weight of all paths to each node, and the last
            node of each span.
        """
        sizes = np.diff(offsets)
        first_nodes = offsets[:-1] + np.arange(len(sizes))
        matches = self._trie.longest_endings(data, np.repeat(offsets[1:], sizes))
        longest = np.full(len(data) + len(sizes) + 1, NONE, np.int32)
        longest[arrays.concat_ranges(first_nodes + 1, sizes)] = np.where(
            matches == NONE, self._byte_ids[data], matches
        )

        log_sums = np.zeros(len(longest))
        frontier = first_nodes + 1
        while len(frontier):
            nodes, pieces = frontier, longest[frontier]
            log_sums[nodes] = (
                log_sums[nodes - self._sizes[pieces]] + log_weights[pieces]
            )
            while len(
                active := np.flatnonzero((pieces := self._shorter[pieces]) != NONE)
            ):
                nodes, pieces = nodes[active], pieces[active]
                log_sums[nodes] = np.logaddexp(
                    log_sums[nodes],
                    log_sums[nodes - self._sizes[pieces]] + log_weights[pieces],
                )
            frontier = frontier[longest[frontier + 1] != NONE] + 1
        return longest, log_sums, first_nodes + sizes

    def _draw_last_pieces(
        self,
        nodes: np.ndarray,
        draws: np.ndarray,
        longest: np.ndarray,
        log_sums: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Sample the piece ending at each node, following suffix links until the cumulative probability exceeds its draw."""
        sampled_ids = longest[nodes]
        pending = np.flatnonzero(self._shorter[sampled_ids] != NONE)
        nodes = nodes[pending]
        draws = draws[pending]
        pieces = sampled_ids[pending]
        while len(pending):
            draws = draws - np.exp(
                log_sums[nodes - self._sizes[pieces]]
                + log_weights[pieces]
                - log_sums[nodes]
            )
            pieces = self._shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != NONE))
            pending = pending[active]
            nodes = nodes[active]
            draws = draws[active]
            pieces = pieces[active]
            sampled_ids[pending] = pieces
        return sampled_ids


class _DoubleArrayTrie:
    """Double-array trie of pieces. A child's index is its parent's base plus the next byte, checked via ``_parent``."""

    def __init__(self, pieces: dict[bytes, int]):
        children: dict[bytes, list[int]] = {}
        for prefix in sorted(
            {
                surface[:size]
                for surface in pieces
                for size in range(1, len(surface) + 1)
            }
        ):
            children.setdefault(prefix[:-1], []).append(prefix[-1])
        size = 512 + sum(
            next_bytes[-1] - next_bytes[0] + 1 for next_bytes in children.values()
        )
        self._base, self._parent, self._piece = np.zeros(size, np.int32), *np.full(
            (2, size), NONE, np.int32
        )

        nodes, next_free = {b"": 0}, 256
        for prefix, next_bytes in children.items():
            self._base[nodes[prefix]] = base = next_free - next_bytes[0]
            next_free = base + next_bytes[-1] + 1
            for byte in next_bytes:
                nodes[prefix + bytes([byte])] = base + byte
                self._parent[base + byte] = nodes[prefix]
        self._piece[[nodes[surface] for surface in pieces]] = list(pieces.values())

    def longest_endings(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte. A piece starting at byte ``i`` ends before ``limits[i]``."""
        longest = np.full(len(data), NONE, np.int32)
        has_next = limits > np.arange(1, len(data) + 1)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            children = self._base[nodes].astype(np.int64) + data[positions]
            matched = np.flatnonzero(self._parent[children] == nodes)
            positions = positions[matched]
            nodes = children[matched]
            pieces = self._piece[nodes]
            terminal = np.flatnonzero(pieces != NONE)
            longest[positions[terminal]] = pieces[terminal]
            active = np.flatnonzero(has_next[positions])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest
