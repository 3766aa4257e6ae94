"""Represent texts as multisets of word shingles and compute their exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadband.llm.arrays import lengths_to_offsets, splitmix64, expand_counts

MATMUL_BLOCK_COLUMNS = 2048


class Shingles(NamedTuple):
    """CSR layout: text ``i`` has the distinct ``hashes[offsets[i] : offsets[i + 1]]``, with matching ``counts``."""

    offsets: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def totals(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.counts)[self.offsets])


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash the lowercased ``width``-word n-grams, tokenized on ASCII whitespace. A shorter text yields one shingle."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )

    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    text_ids, positions = expand_counts(word_counts)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[starts[text_ids] + positions] = word_hashes[words.indices.to_numpy()]
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        ngram_hashes = splitmix64(ngram_hashes) ^ padded[shift : shift + starts[-1]]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    hashes = np.concatenate(
        [
            np.sort(ngram_hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]
    )
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[lengths_to_offsets(sizes)] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        np.searchsorted(run_starts, lengths_to_offsets(sizes)),
        hashes[run_starts[:-1]],
        np.diff(run_starts),
    )


def weighted_jaccard_matrix(shingles: Shingles) -> np.ndarray:
    """Return the pairwise sum(min) / sum(max) of shingle counts, with 0 on the diagonal and for texts without words.

    Treating each numbered occurrence of a shingle as a separate token turns sum(min) into a set intersection, which is
    computed as a matrix product over the tokens shared by multiple texts.
    """
    totals = shingles.totals()
    shingle_ids, occurrences = expand_counts(shingles.counts)
    tokens = splitmix64(shingles.hashes[shingle_ids]) + occurrences.astype(np.uint64)
    order = np.argsort(tokens)
    tokens = tokens[order]
    text_ids = np.repeat(np.arange(len(totals)), totals)[order]
    is_duplicate = np.zeros(len(tokens) + 1, bool)
    is_duplicate[1:-1] = tokens[1:] == tokens[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    text_ids = text_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersection = np.zeros((len(totals), len(totals)))
    for start in range(0, columns[-1] + 1 if len(columns) else 0, MATMUL_BLOCK_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + MATMUL_BLOCK_COLUMNS]))
        incidence = np.zeros((len(totals), columns[block][-1] - start + 1), np.float32)
        incidence[text_ids[block], columns[block] - start] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, 0)
    return intersection / np.maximum(totals[:, None] + totals - intersection, 1)
