"""Word-shingle sets of texts as flat arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from marketlake.llm.text_arrays import mixed, word_hashes

_ODD = np.array([0x9E3779B97F4A7C15 * k % 2**64 | 1 for k in range(3, 67)], np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts' sets.

    A text of fewer words than a shingle has its whole word sequence as its only
    shingle; a text without words has none.
    """
    hashes, starts = word_hashes(data, offsets)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    sums = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        sums += hashes[k : k + len(sums)] * _ODD[k]
    sums = mixed(sums)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    found = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for at, count, end, size in zip(first.tolist(), counts.tolist(), ends.tolist(), sizes.tolist()):
        if count >= words:
            part = found[end - size : end]
            part[:] = sums[at : at + size]
            part.sort()
        elif count:
            short = np.append(hashes[at : at + count], np.uint64(count)) * _ODD[: count + 1]
            found[end - 1] = mixed(short.sum(keepdims=True))[0]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return found[new], kept[np.concatenate([[0], ends])]
