"""BM25 term weighting (Robertson and Zaragoza, 2009)."""

import numpy as np

K1 = 1.2
B = 0.75


def inverse_document_frequency(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the IDF of terms found in ``doc_freqs`` of ``num_docs`` documents. Always positive."""
    doc_freqs = np.minimum(doc_freqs, num_docs)
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


def term_frequency_weight(
    term_freqs: np.ndarray, doc_lengths: np.ndarray, avg_doc_length: float
) -> np.ndarray:
    """Compute the saturating term frequency weight, normalized by document length."""
    return (
        term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * doc_lengths / avg_doc_length))
    )
