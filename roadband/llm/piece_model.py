"""Compile a SentencePiece model file into three weighted transducers.

- The *normaliser* applies the model's character map, and optionally collapses spaces and adds a leading space.
- The *lexicon* is a trie that maps characters to pieces, with a byte fallback for unknown characters. In a unigram
  model, a piece's weight is its negative log probability.
- The *pair filter* uses the previous piece as its state. Byte-pair encoding (BPE) is greedy, so piece weights alone
  cannot reproduce it. However, a piece sequence is the BPE encoding of its text if and only if every adjacent pair is
  the encoding of that pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The filter gives
  all other pairs infinite weight, leaving a single finite-weight path. It has a billion arcs, so they are computed
  on demand.
"""

import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from roadband.llm.arrays import to_code_points
from roadband.llm.piece_normaliser import SPACE_MARKER, CharacterMap, Normaliser

DEFAULT_MODEL = "piece_bpe_32k.model"
PieceType = ModelProto.SentencePiece

# SentencePiece scores an unknown character this much below its rarest piece.
UNKNOWN_PENALTY = 10.0

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class IntHashMap:
    """A read-only, linear-probing hash table of non-negative integer keys and values, with vectorised lookups."""

    def __init__(self, entries: dict[int, int]) -> None:
        self.bits = max(len(entries) * 4, 4).bit_length()
        keys = [-1] * (1 << self.bits)
        values = [-1] * (1 << self.bits)
        for slot, (key, value) in zip(
            hash_to_slots(np.fromiter(entries, np.int64), self.bits).tolist(),
            entries.items(),
        ):
            while keys[slot] >= 0:
                slot = (slot + 1) % len(keys)
            keys[slot], values[slot] = key, value
        self.keys = np.array(keys, np.int64)
        self.values = np.array(values, np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = hash_to_slots(keys, self.bits)
        pending = np.arange(len(keys))
        stored_keys = self.keys[slots]
        while len(pending := pending[(stored_keys >= 0) & (stored_keys != keys)]):
            keys = keys[(stored_keys >= 0) & (stored_keys != keys)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            stored_keys = self.keys[slots[pending]]
        return self.values[slots]


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """A trie over the model's pieces.

    ``arcs`` maps a (state, code point) pair to the next state, and ``outputs`` holds each state's piece id, or -1.
    ``joinable`` flags the byte pairs that are adjacent in at least one piece. ``byte_pieces`` is empty if the model
    has no byte fallback.
    """

    arcs: IntHashMap
    outputs: np.ndarray
    weights: np.ndarray
    joinable: np.ndarray
    unknown: int
    byte_pieces: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.arcs[states.astype(np.int64) << 21 | symbols]


@dataclass(frozen=True, eq=False)
class PairFilter:
    """The BPE merge history of each piece, used to check whether two pieces can be adjacent.

    After ``k`` merges, a piece starts with ``heads[piece, k]`` and ends with ``tails[piece, k]``. ``scores[piece, k]``
    is the score of its next merge, or negative infinity once it is fully merged. ``merges`` maps a pair of piece ids
    to the id of the merged piece.
    """

    heads: np.ndarray
    tails: np.ndarray
    scores: np.ndarray
    merges: IntHashMap
    piece_scores: np.ndarray

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which BPE would never merge across the boundary between the two pieces.

        Replays the merges of both pieces, highest score first, with ties going to the leftmost merge.
        """
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            merged_id = self.merges[
                self.tails[left, left_step].astype(np.int64) << 32
                | self.heads[right, right_step]
            ]
            boundary_score = np.where(
                merged_id >= 0, self.piece_scores[merged_id], -np.inf
            )
            left_score = self.scores[left, left_step]
            right_score = self.scores[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            is_active, left_first = (
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf),
                left_score >= right_score,
            )
            state = (
                pending,
                left,
                right,
                left_step + left_first,
                right_step + ~left_first,
            )
            pending, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return allowed


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A compiled SentencePiece model.

    ``surfaces`` holds the decoded bytes of each piece id. ``is_control`` flags control pieces, which decode to
    nothing, and ``is_marked`` flags pieces that start a word.
    """

    normaliser: Normaliser
    lexicon: Lexicon
    pair_filter: PairFilter | None
    surfaces: pa.Array
    is_control: np.ndarray
    is_marked: np.ndarray


@cache
def load_piece_model(path: str | None = None) -> PieceModel:
    """Load and compile a BPE or unigram model file, defaulting to the BPE model in ``TOKENIZER_DIR``.

    Raises ``ValueError`` for models that have user-defined or unused pieces, or use the space marker as a word suffix.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    proto = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    trainer_spec = proto.trainer_spec
    normaliser_spec = proto.normalizer_spec
    piece_types = np.array([piece.type for piece in proto.pieces])
    if (
        trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer_spec.treat_whitespace_as_suffix
        or not normaliser_spec.escape_whitespaces
        or np.isin(piece_types, [PieceType.USER_DEFINED, PieceType.UNUSED]).any()
    ):
        raise ValueError(
            f"{path} needs a feature of SentencePiece that is not supported"
        )

    texts = [piece.piece.replace(SPACE_MARKER, " ") for piece in proto.pieces]
    scores = np.array([piece.score for piece in proto.pieces], np.float32)
    vocab = {
        texts[piece_id]: int(piece_id)
        for piece_id in np.flatnonzero(piece_types == PieceType.NORMAL)
    }
    unknown_id = int(np.argmax(piece_types == PieceType.UNKNOWN))
    byte_pieces = {
        int(texts[piece_id][3:5], 16): piece_id
        for piece_id in np.flatnonzero(piece_types == PieceType.BYTE)
    }

    if trainer_spec.model_type == TrainerSpec.BPE:
        pair_filter, reachable_vocab = _build_pair_filter(vocab, scores, unknown_id)
        weights = np.ones(len(scores), np.float32)
    else:
        pair_filter = None
        reachable_vocab = vocab
        weights = -scores
        weights[unknown_id] = (
            weights[piece_types == PieceType.NORMAL].max() + UNKNOWN_PENALTY
        )

    surfaces = [
        b"" if piece_type == PieceType.CONTROL else text.encode()
        for text, piece_type in zip(texts, piece_types)
    ]
    surfaces[unknown_id] = trainer_spec.unk_surface.encode()
    for byte, piece_id in byte_pieces.items():
        surfaces[piece_id] = bytes([byte])
    fallback_ids = np.array(
        [piece_id for _, piece_id in sorted(byte_pieces.items())], np.int32
    )
    character_map = (
        CharacterMap.read(normaliser_spec.precompiled_charsmap)
        if normaliser_spec.precompiled_charsmap
        else None
    )
    return PieceModel(
        Normaliser(
            character_map,
            normaliser_spec.remove_extra_whitespaces,
            normaliser_spec.add_dummy_prefix,
        ),
        Lexicon(
            *_build_trie(reachable_vocab),
            weights,
            _build_joinable_table(vocab),
            unknown_id,
            fallback_ids,
        ),
        pair_filter,
        pa.array(surfaces, pa.binary()),
        piece_types == PieceType.CONTROL,
        np.array([text.startswith(" ") for text in texts]),
    )


def _build_trie(vocab: dict[str, int]) -> tuple[IntHashMap, np.ndarray]:
    arcs, final_states = {}, {}
    for text, piece_id in vocab.items():
        state = 0
        for symbol in to_code_points(text).tolist():
            state = arcs.setdefault(state << 21 | symbol, len(arcs) + 1)
        final_states[state] = piece_id
    return IntHashMap(arcs), np.array(
        [final_states.get(state, -1) for state in range(len(arcs) + 1)], np.int32
    )


def _build_joinable_table(vocab: dict[str, int]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    byte_pairs = {
        pair for encoded in map(str.encode, vocab) for pair in zip(encoded, encoded[1:])
    }
    joinable[
        [first for first, _ in byte_pairs], [second for _, second in byte_pairs]
    ] = True
    # Never split before a UTF-8 continuation byte: it is part of the same character as the previous byte.
    joinable[:, 0x80:0xC0] = True
    return joinable.ravel()


def _build_pair_filter(
    vocab: dict[str, int], scores: np.ndarray, unknown_id: int
) -> tuple[PairFilter, dict[str, int]]:
    """Return the pair filter and the pieces reachable by merging their own characters. BPE emits no other pieces."""
    shape = len(scores), max(map(len, vocab))
    (heads, tails), next_scores = np.full((2, *shape), unknown_id, np.int32), np.full(
        shape, -np.inf
    )
    score_by_text = {text: float(scores[piece_id]) for text, piece_id in vocab.items()}
    merges, reachable_vocab = {}, {}
    for text, piece_id in vocab.items():
        if not all(character in vocab for character in text):
            raise ValueError(f"piece {text!r} holds a character that is no piece")
        for split_index in range(1, len(text)):
            if text[:split_index] in vocab and text[split_index:] in vocab:
                merges[vocab[text[:split_index]] << 32 | vocab[text[split_index:]]] = (
                    piece_id
                )
        parts = list(text)
        for step in range(len(text)):
            heads[piece_id, step], tails[piece_id, step] = (
                vocab[parts[0]],
                vocab[parts[-1]],
            )
            merge_scores = [
                score_by_text.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if max(merge_scores, default=-np.inf) == -np.inf:
                break
            best = merge_scores.index(max(merge_scores))
            next_scores[piece_id, step], parts[best : best + 2] = merge_scores[best], [
                parts[best] + parts[best + 1]
            ]
        if len(parts) == 1:
            reachable_vocab[text] = piece_id
    return (
        PairFilter(
            heads, tails, next_scores.astype(np.float32), IntHashMap(merges), scores
        ),
        reachable_vocab,
    )
