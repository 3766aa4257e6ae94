"""SentencePiece text normalisation, implemented as a deterministic transducer that runs before the lexicon."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadband.llm.arrays import get_utf8_buffer, lengths_to_offsets

SPACE_MARKER = "▁"


@dataclass(frozen=True, eq=False)
class CharacterMap:
    """Normalisation rules (e.g. NFKC) in the model file's format: a double-array trie over bytes, plus replacements.

    A byte transitions from a state to the unit ``state ^ byte`` if that unit's label equals the byte. When a unit ends
    a rule, the next state's entry in ``places`` is the offset of the null-terminated replacement in ``outputs``.
    """

    labels: np.ndarray
    targets: np.ndarray
    ends_rule: np.ndarray
    places: np.ndarray
    outputs: bytes

    @classmethod
    def read(cls, blob: bytes) -> "CharacterMap":
        trie_end = 4 + int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob[4:trie_end], "<u4").astype(np.int64)
        targets = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        return cls(
            units & 0x800000FF,
            targets,
            units & 0x100 != 0,
            units & 0x7FFFFFFF,
            blob[trie_end:],
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Rewrite each text from left to right, applying the longest matching rule at each position."""
        data, text_offsets = get_utf8_buffer(texts)
        text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))
        match_lengths = np.zeros(len(data), np.int32)
        output_offsets = np.zeros(len(data), np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        states = np.full(len(data), self.targets[0])
        length = 0
        while len(starts):
            units = states ^ data[starts + length]
            matches = self.labels[units] == data[starts + length]
            starts = starts[matches]
            units = units[matches]
            length = length + 1
            states = self.targets[units]
            ends_rule = self.ends_rule[units]
            match_lengths[starts[ends_rule]], output_offsets[starts[ends_rule]] = (
                length,
                self.places[states[ends_rule]],
            )
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]

        source = data.tobytes()
        match_starts = np.flatnonzero(match_lengths)
        rewritten = []
        match_offsets = lengths_to_offsets(match_lengths > 0)[text_offsets]
        for cursor, end, first, last in zip(
            text_offsets, text_offsets[1:], match_offsets, match_offsets[1:]
        ):
            parts = []
            for start in match_starts[first:last].tolist():
                if start >= cursor:
                    parts += (
                        source[cursor:start],
                        self.outputs[
                            output_offsets[start] : self.outputs.index(
                                0, output_offsets[start]
                            )
                        ],
                    )
                    cursor = start + match_lengths[start]
            rewritten.append(b"".join([*parts, source[cursor:end]]))
        return pa.array(rewritten, pa.string())


@dataclass(frozen=True)
class Normaliser:
    character_map: CharacterMap | None
    squeezes_spaces: bool
    adds_prefix: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for the lexicon, replacing space markers with spaces. Nulls become empty strings."""
        texts = texts.fill_null("").cast(pa.string())
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = self.character_map.apply(texts)
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self.adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.utf8_rtrim(texts, " ") if self.squeezes_spaces else texts
