"""Evidence of toxic text in single words, learned from labelled documents.

A few words can make a fluent text toxic, which an average over the whole text hides. So a text is as
suspicious as its most telling word: the log ratio of the shares of toxic and of other documents that use it.

Words are hashed into a fixed number of buckets, so that the finished model has one size whatever the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from feedforge.llm.text_hashes import word_hashes

BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
#: Shares are taken so many standard errors to the safe side, so that rare words prove nothing.
ERRORS = 2


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_documents(counts: np.ndarray, texts: pa.Array, toxic: np.ndarray) -> None:
    """Add to ``counts`` (2, BUCKETS + 1) how many other and toxic texts hold each word; the last place counts all texts."""
    for first, (hashes, bounds) in word_hashes(texts):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        held = np.unique((text << BUCKET_BITS) | _buckets(hashes))
        np.add.at(counts, (toxic[first + (held >> BUCKET_BITS)].astype(int), held & (BUCKETS - 1)), 1)
    counts[:, BUCKETS] += np.bincount(toxic.astype(int), minlength=2)


def word_evidence(other: pd.Series, toxic: pd.Series, own: int = 0) -> np.ndarray:
    """Evidence of each word, 0 for words that do not point to toxic text.

    ``other`` and ``toxic`` have the numbers of texts by bucket, as ``count_documents`` gives them; buckets may be missing. Only
    words of toxic texts can have evidence. ``own`` is 1 to judge texts that were themselves counted as not toxic: each is left
    out of the counts, as a new text would be.
    """
    n_other, n_toxic = other.get(BUCKETS, 0), toxic.get(BUCKETS, 0)
    held = toxic.index[toxic.index != BUCKETS]
    toxic, other = toxic.loc[held].to_numpy(float), other.reindex(held, fill_value=0).to_numpy(float)
    least = np.maximum(toxic - ERRORS * np.sqrt(toxic), 0) / max(n_toxic, 1)
    other = np.maximum(other - own, 0) + 1
    most = (other + ERRORS * np.sqrt(other)) / (n_other + 1)
    evidence = np.zeros(BUCKETS, np.float32)
    evidence[held] = np.log(np.maximum(least / most, 1))
    return evidence


def text_evidence(evidence: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The evidence of the most telling word of each text, 0 for texts without words."""
    found = np.zeros(len(texts), np.float64)
    for first, (hashes, bounds) in word_hashes(texts):
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            found[first + some] = np.maximum.reduceat(evidence[_buckets(hashes)], bounds[some])
    return found
