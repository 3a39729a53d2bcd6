"""Latent semantic analysis of TF-IDF passages using randomized SVD (Halko et al., 2011).

The matrix A has one row per passage and one column per hashed term, and is never materialized.
The first pass accumulates document frequencies and the sketch A'R, for a sparse random R, which
yields an orthonormal basis Q. The second accumulates the Gram matrix of AQ, whose eigenvectors
rotate Q into singular vectors. Both aggregates have a fixed size, so the data collected to the
driver does not grow with the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stakeline.llm.batches import (
    vectors_to_matrix,
    matrix_to_vectors,
    configure_python_workers,
    iter_text_chunks,
)
from stakeline.llm.words import TokenizedTexts, letters, mix64, expand_group_counts

# Number of feature-hashing buckets. The index NUM_TERMS itself is reserved for padding.
NUM_TERMS = 2**14
PASSAGE_WORDS = 32

_OVERSAMPLING = 8

# Regularization: a dimension is damped once its energy exceeds that of about this many passages.
_COMMON_PASSAGES = 16

# Number of vectors gathered at a time, sized to fit the CPU cache.
_VECTORS_PER_STEP = 1024


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights and latent vectors, with per-dimension ``singular_values``."""

    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Return the latent vector for each row of term IDs."""
        return _sum_vectors(self.term_vectors, passages)


def tokenize_words(texts: list[str]) -> TokenizedTexts:
    """Split texts into alphanumeric tokens, so that matching ignores case and punctuation."""
    return TokenizedTexts(texts, letters(digits=True))


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return (hashes & (NUM_TERMS - 1)).astype(np.intp)


def padded_terms(words: TokenizedTexts, padded_lengths: np.ndarray) -> np.ndarray:
    """Concatenate the term IDs of all texts, padding each to its entry in ``padded_lengths``."""
    terms = np.full(padded_lengths.sum(), NUM_TERMS)
    offsets = np.repeat(
        np.cumsum(padded_lengths) - padded_lengths - words.first_words[:-1],
        words.counts,
    )
    terms[np.arange(len(offsets)) + offsets] = hashes_to_terms(words.hashes)
    return terms


def fit_latent_space(texts: DataFrame, rank: int = 128) -> LatentSpace:
    """Fit a latent space of ``rank`` dimensions to all passages in the ``text`` column.

    The ``seed`` column seeds each row's random numbers and should differ between duplicate texts.

    Power iterations are skipped because they would emphasize frequent words over the rare ones
    that identify a passage. Dimensions are scaled by their regularized inverse singular values,
    so that a shared language or boilerplate does not inflate the similarity between passages.
    """
    configure_python_workers(texts.sparkSession)
    width = rank + _OVERSAMPLING

    def update_sketch(
        total: np.ndarray, passages: np.ndarray, random_bits: np.ndarray
    ) -> None:
        terms, is_first, inverse_norms = _term_counts(passages)
        signed_weights = np.where(random_bits >> 63, inverse_norms, -inverse_norms)
        flat_indices = (
            terms * (width + 1) + (random_bits % width).astype(np.intp)[:, None]
        )
        np.add.at(
            total.reshape(-1),
            flat_indices.ravel(),
            np.repeat(signed_weights, PASSAGE_WORDS),
        )
        total[:NUM_TERMS, width] += np.bincount(terms[is_first], minlength=NUM_TERMS)
        total[NUM_TERMS, width] += len(passages)

    sums = _sum_over_passages(texts, (NUM_TERMS + 1, width + 1), update_sketch)
    doc_frequencies = sums[:NUM_TERMS, width]
    passage_count = sums[NUM_TERMS, width]
    idf = np.append(np.log((passage_count + 1) / (doc_frequencies + 0.5)), 0)[:, None]
    basis = idf * np.linalg.qr(idf * sums[:, :width]).Q
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(
        basis.astype(np.float32)
    )

    def update_gram_matrix(
        total: np.ndarray, passages: np.ndarray, _: np.ndarray
    ) -> None:
        projected = (
            _sum_vectors(broadcast_basis.value, passages)
            * _term_counts(passages)[2][:, None]
        )
        total += projected.T @ projected

    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_over_passages(texts, (width, width), update_gram_matrix)
    )
    broadcast_basis.destroy()
    eigenvalues = np.maximum(eigenvalues[::-1][:rank], 0)
    eigenvectors = eigenvectors[:, ::-1][:, :rank]
    passage_energy = np.average(idf[:NUM_TERMS, 0] ** 2, weights=doc_frequencies + 1e-9)
    scaled = eigenvectors / np.sqrt(eigenvalues + _COMMON_PASSAGES * passage_energy)
    return LatentSpace(
        idf[:, 0], (basis @ scaled).astype(np.float32), np.sqrt(eigenvalues)
    )


def _term_counts(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's sorted terms, first-occurrence mask and inverse term-count L2 norm."""
    terms = np.sort(passages.astype(np.int32), axis=1)
    is_word = terms != NUM_TERMS
    is_first = np.diff(terms, axis=1, prepend=-1) != 0
    positions = np.arange(PASSAGE_WORDS, dtype=np.int16)
    repeats = positions - np.maximum.accumulate(positions * is_first, axis=1)
    # The first n odd numbers sum to n squared, which gives each term's squared count.
    return (
        terms,
        is_first & is_word,
        1 / np.sqrt(((2 * repeats + 1) * is_word).sum(axis=1)),
    )


def _sum_vectors(vectors: np.ndarray, passages: np.ndarray) -> np.ndarray:
    sums = np.empty((len(passages), vectors.shape[1]), vectors.dtype)
    step = max(_VECTORS_PER_STEP // passages.shape[1], 1)
    for start in range(0, len(passages), step):
        rows = slice(start, start + step)
        vectors.take(passages[rows].T, axis=0).sum(axis=0, out=sums[rows])
    return sums


def _sum_over_passages(
    texts: DataFrame,
    shape: tuple[int, int],
    update_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Sum per-partition matrices that ``update_fn`` builds from passages and their random bits."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            for rows, chunk in iter_text_chunks(batch["text"]):
                words = tokenize_words(chunk)
                counts = -(-words.counts // PASSAGE_WORDS)
                passages = padded_terms(words, counts * PASSAGE_WORDS).reshape(
                    -1, PASSAGE_WORDS
                )
                text_ids, offsets = expand_group_counts(counts)
                update_fn(
                    total,
                    passages,
                    mix64(seeds[rows][text_ids] + offsets.astype(np.uint64)),
                )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        row_vectors = matrix_to_vectors(total[nonzero_rows].astype(np.float32))
        yield pa.record_batch({"row": nonzero_rows, "cells": row_vectors})

    # Each partition is already summed, so a partial aggregate would only widen floats to doubles.
    partial_sums = texts.mapInArrow(
        accumulate, "row long, cells array<float>"
    ).repartition("row")
    sum_exprs = ", ".join(f"sum(cells[{column}])" for column in range(shape[1]))
    summed = (
        partial_sums.groupBy("row")
        .agg(expr(f"array({sum_exprs})").alias("cells"))
        .toArrow()
    )
    total = np.zeros(shape)
    if len(summed):
        total[summed["row"].to_numpy()] = vectors_to_matrix(summed["cells"])
    return total
