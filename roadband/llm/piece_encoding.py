"""SentencePiece encoding via shortest-path search, and decoding.

A normalised text is composed with the model's lexicon to give a lattice of all matching pieces at every position, and
then lazily composed with the model's pair filter. The encoding is the shortest path in the tropical semiring. Every
path has a boundary between two bytes that no piece spans, so texts are split there, and the distinct segments of many
texts are searched in one vectorised batch.
"""

import operator
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadband.llm.arrays import (
    get_utf8_buffer,
    to_code_points,
    lengths_to_offsets,
    expand_counts,
)
from roadband.llm.frames import add_arrow_columns, column, iter_slices
from roadband.llm.piece_model import Lexicon, PairFilter, PieceModel, hash_to_slots

# Larger batches have a higher share of duplicate segments, which are encoded only once.
TEXT_BYTES_PER_BATCH = 2 << 20
LATTICE_BYTES = 1 << 18
MIN_ARCS_PER_BATCH = 32
PAIR_CACHE_BITS = 21

UNDECODABLE_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    ids_column: str = "ids",
    verify: bool = False,
) -> DataFrame:
    """Add the piece ids of each full text, matching the SentencePiece library's output without BOS or EOS tokens.

    With ``verify``, the ids are also decoded, and a ``round_trip`` column records whether the result equals the input.

    A null text gives null, and an empty text gives an empty array. Literal special tokens such as ``<s>`` are treated
    as ordinary text. Ties between shortest paths go to the longest last piece. Rows are encoded independently, so
    duplicate rows get the same ids and empty input gives an empty result. Added columns overwrite input columns of the
    same name.
    """
    encoder = PieceEncoder(model)

    def encode_batch(texts: pa.Array) -> list:
        ids = encoder.encode(texts)
        return (
            [ids, list(map(operator.eq, decode_ids(model, ids), texts.to_pylist()))]
            if verify
            else [ids]
        )

    schema = f"`{ids_column}` array<int>" + (", round_trip boolean" if verify else "")
    return add_arrow_columns(
        docs,
        column(text_column).cast("string"),
        encode_batch,
        schema,
        TEXT_BYTES_PER_BATCH,
    )


def decode_pieces(
    docs: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the decoded text of each array of piece ids.

    With byte fallback this inverts encoding, except that U+2581 decodes to a space. A null array gives null. Control
    pieces and null ids are skipped, out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte is
    replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> list[list]:
        return [decode_ids(model, ids)]

    return add_arrow_columns(
        docs, column(ids_column), decode_batch, f"`{text_column}` string"
    )


class PieceEncoder:
    """Encodes batches of texts, caching pair filter results."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.remembered: np.ndarray | None = None
        self.single_pairs: dict[tuple[int, int], bool] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        self.single_pairs.clear()
        segments, segment_offsets = _split_segments(
            self.model.normaliser.apply(texts), self.model.lexicon
        )
        distinct = segments.dictionary_encode()
        encoded = [
            self._encode_segments(chunk)
            for chunk in iter_slices(distinct.dictionary, LATTICE_BYTES)
            if len(chunk)
        ]
        paths = pa.concat_arrays(encoded or [pa.array([], pa.list_(pa.int32()))]).take(
            distinct.indices
        )
        ids = paths.flatten().to_numpy()
        offsets = paths.offsets.to_numpy()[segment_offsets]
        if not len(self.model.lexicon.byte_pieces):
            ids, offsets = _collapse_repeated_piece(
                self.model.lexicon.unknown, ids, offsets
            )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return the piece ids of each segment.

        Segments are concatenated into one array, each followed by a sentinel symbol that matches no arc. Lattice nodes
        are positions in that array.
        """
        lexicon = self.model.lexicon
        lengths = pc.utf8_length(segments).to_numpy()
        starts = lengths_to_offsets(lengths + 1)
        segment_indices, depths = expand_counts(lengths)
        positions = starts[segment_indices] + depths
        symbols = np.full(starts[-1], (1 << 21) - 1, np.int64)
        symbols[positions] = to_code_points("".join(segments.to_pylist()))

        node_depths = np.zeros(starts[-1], np.min_scalar_type(lengths.max()))
        node_depths[positions] = depths
        last_piece, predecessor = self._shortest_paths(
            *_build_lattice(lexicon, symbols, positions), node_depths, starts[:-1]
        )

        on_path = np.zeros(starts[-1], bool)
        nodes = starts[1:] - 1
        while len(nodes := nodes[predecessor[nodes] >= 0]):
            on_path[nodes], nodes = True, predecessor[nodes]
        piece_ends = np.flatnonzero(on_path)
        ids, id_counts = _apply_byte_fallback(
            lexicon, last_piece[piece_ends], symbols[piece_ends - 1]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(id_counts)[np.searchsorted(piece_ends, starts)], ids
        )

    def _shortest_paths(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        pieces: np.ndarray,
        node_depths: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece and the predecessor on the shortest path to each node.

        Arcs leaving the same depth have distinct targets, so they can be relaxed together. One state per node is
        enough: without a pair filter the last piece does not matter, and with one, only a single path to each node has
        finite cost.
        """
        lexicon = self.model.lexicon
        pair_filter = self.model.pair_filter
        order = np.argsort(node_depths[sources], kind="stable")
        sources, targets, pieces = sources[order], targets[order], pieces[order]
        distance = np.full(len(node_depths), np.inf, np.float32)
        distance[starts] = 0
        last_piece = np.full(len(node_depths), lexicon.unknown, np.int32)
        predecessor = np.full(len(node_depths), -1)

        depth_offsets = lengths_to_offsets(np.bincount(node_depths[sources]))
        num_batched_depths = (
            np.flatnonzero(np.diff(depth_offsets) >= MIN_ARCS_PER_BATCH).max(initial=-1)
            + 1
        )
        for arcs in map(slice, depth_offsets[:num_batched_depths], depth_offsets[1:]):
            src = sources[arcs]
            dst = targets[arcs]
            piece = pieces[arcs]
            new_distance = distance[src] + lexicon.weights[piece]
            if pair_filter:
                new_distance[~self._allowed(pair_filter, last_piece[src], piece)] = (
                    np.inf
                )
            improved = np.flatnonzero(new_distance < distance[dst])
            dst = dst[improved]
            distance[dst], last_piece[dst], predecessor[dst] = (
                new_distance[improved],
                piece[improved],
                src[improved],
            )

        # Only the tails of very long segments remain, and these are faster to relax one arc at a time.
        remaining_arcs = (
            values[depth_offsets[num_batched_depths] :]
            for values in (sources, targets, pieces)
        )
        for src, dst, piece in zip(*map(memoryview, remaining_arcs)):
            new_distance = distance[src] + lexicon.weights[piece]
            if new_distance < distance[dst] and (
                not pair_filter or self._allows(pair_filter, last_piece[src], piece)
            ):
                distance[dst], last_piece[dst], predecessor[dst] = (
                    new_distance,
                    piece,
                    src,
                )
        return last_piece, predecessor

    def _allows(self, pair_filter: PairFilter, left: int, right: int) -> bool:
        if (left, right) not in self.single_pairs:
            self.single_pairs[left, right] = self._allowed(
                pair_filter, np.array([left]), np.array([right])
            )[0]
        return self.single_pairs[left, right]

    def _allowed(
        self, pair_filter: PairFilter, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the allowed pairs. Each cache slot stores a pair's key with the result in the lowest bit."""
        if self.remembered is None:
            self.remembered = np.full(1 << PAIR_CACHE_BITS, -1, np.int64)
        keys = left.astype(np.int64) << 30 | right
        slots = hash_to_slots(keys, PAIR_CACHE_BITS)
        entries = self.remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            entries[misses] = self.remembered[slots[misses]] = keys[
                misses
            ] << 1 | pair_filter.allows(left[misses], right[misses])
        return (entries & 1).astype(bool)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> list[str | None]:
    flat_ids = id_lists.flatten()
    ids = flat_ids.fill_null(0).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.lexicon.unknown)
    emits_text = (
        flat_ids.is_valid().to_numpy(zero_copy_only=False) & ~model.is_control[ids]
    )
    offsets = lengths_to_offsets(emits_text)[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    ids = ids[emits_text]
    byte_strings = pc.binary_join(
        pa.ListArray.from_arrays(offsets, model.surfaces.take(ids)), b""
    ).to_pylist()

    texts, normaliser = [], model.normaliser
    for data, start, is_valid in zip(
        byte_strings, offsets, id_lists.is_valid().to_pylist()
    ):
        if (
            data
            and model.is_marked[ids[start]]
            and (normaliser.adds_prefix or normaliser.squeezes_spaces)
        ):
            data = data[1:]
        texts.append(_decode_utf8(data) if is_valid else None)
    return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return UNDECODABLE_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _split_segments(texts: pa.Array, lexicon: Lexicon) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever no piece can span. Return the zero-copy segments and each text's first segment index."""
    data, text_offsets = get_utf8_buffer(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~lexicon.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


def _build_lattice(
    lexicon: Lexicon, symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the source, target and piece of every arc. Out-of-vocabulary characters get an unknown-piece arc."""
    arcs = []
    states = np.zeros(len(positions), np.int32)
    length = 0
    while len(positions):
        states = lexicon.step(states, symbols[positions + length])
        length += 1
        pieces = np.where(states >= 0, lexicon.outputs[states], -1)
        if length == 1:
            pieces[pieces < 0] = lexicon.unknown
        matched = np.flatnonzero(pieces >= 0)
        active = np.flatnonzero(states >= 0)
        arcs.append((positions[matched], positions[matched] + length, pieces[matched]))
        positions = positions[active]
        states = states[active]
    return tuple(map(np.concatenate, zip(*arcs)))


def _apply_byte_fallback(
    lexicon: Lexicon, pieces: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown pieces with their UTF-8 byte pieces. Return the ids and the number of ids per input piece."""
    id_counts = np.ones(len(pieces), np.int64)
    is_unknown = pieces == lexicon.unknown
    if not len(lexicon.byte_pieces):
        return pieces, id_counts
    code_points = symbols[is_unknown]
    id_counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    ids = np.repeat(pieces, id_counts)
    utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ids == lexicon.unknown] = lexicon.byte_pieces[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return ids, id_counts


def _collapse_repeated_piece(
    piece: int, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != piece) | (ids[:-1] != piece)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
