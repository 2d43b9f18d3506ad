"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear-chain conditional random field scores a
line by its own surface features (letters, capitals, digits, symbols, word
lengths, repeated words) and those of the lines before and after it, and adjoining lines
influence each other through the chain's transition weights.  The score of a
document is the mean probability of a good line, weighted by line length, so
one long run of junk outweighs a few clean short lines.

The model is fitted on a bounded sample of labelled documents, each line
taking its document's label; scoring reads every line of every text.  Only the
text is looked at.  A null text counts as empty, and an empty text is one empty
line, so every document gets a score.  Repeated rows get equal scores; an empty
table gives an empty result.  With no labelled document at all the score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import steps, text_bytes, word_hashes

# Labelled documents that a model is fitted on at most.
SAMPLE_DOCUMENTS = 4000
# Documents with more lines than this enter the fit as several chains.
CHAIN_LINES = 200
ACCEPT_SCORE = 0.3

LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, OTHER = range(7)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[: ord("\x7f") + 1] = SYMBOL
_KINDS[ord("a") : ord("z") + 1] = LOWER
_KINDS[ord("A") : ord("Z") + 1] = UPPER
_KINDS[ord("0") : ord("9") + 1] = DIGIT
_KINDS[[0x20, *range(0x09, 0x0E)]] = SPACE
_KINDS[[ord(c) for c in ".,;:'\"?!()-"]] = MARK


@dataclass
class LineModel:
    """Weights for a good line, transition factors, and the scale of the features."""

    weights: np.ndarray
    transitions: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray):
    """Features and byte length of every line, and each text's first line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A text of n line breaks has n + 1 lines, the last perhaps empty.
    first_line = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[first_line[1:] - 1] = offsets[1:]
    lengths = ends - starts
    kinds = _KINDS[data]

    def count(mask):
        sums = np.zeros(len(mask) + 1, np.uint32)
        np.cumsum(mask, out=sums[1:], dtype=np.uint32)
        return (sums[ends] - sums[starts]).astype(np.float64)

    space = kinds == SPACE
    odd = kinds == SYMBOL
    mark = kinds == MARK
    word_end = np.ones(len(data), bool)
    word_end[:-1] = space[1:]
    word_end[offsets[1:][offsets[1:] > 0] - 1] = True
    shares = [count(kinds == k) for k in (LOWER, UPPER, DIGIT, OTHER)]
    words = count(word_end & ~space)
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & (odd | mark)[1:]
    doubled[offsets[:-1][offsets[:-1] < len(data)]] = False
    hashes, word_starts = word_hashes(data, offsets)
    again = np.zeros(len(data), bool)
    again[word_starts[1:][hashes[1:] == hashes[:-1]]] = True
    size = np.maximum(lengths, 1)
    features = [
        np.log1p(lengths),
        *(n / size for n in shares),
        count(odd) / size,
        count(mark) / size,
        words / size,
        count(odd & word_end) / np.maximum(words, 1),
        count(doubled) / size,
        count(again) / np.maximum(words, 1),
        lengths == 0,
    ]
    return np.column_stack(features).astype(np.float32), lengths, first_line


def _with_neighbours(features: np.ndarray, first_line: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first_line[:-1]] = 0
    after[first_line[1:] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1), features.dtype)])


def marginals(potentials: np.ndarray, transitions: np.ndarray, first_line: np.ndarray):
    """Forward and backward messages and the marginals of both labels for every line.

    All chains advance together: step t handles line t of every text that has one.
    """
    counts = np.diff(first_line)
    order = np.argsort(-counts, kind="stable")
    starts, sizes = first_line[:-1][order], counts[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    forward, backward = potentials.copy(), np.ones_like(potentials)
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ transitions
        forward[at] /= forward[at].sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        message = (backward[at] * potentials[at]) @ transitions.T
        backward[at - 1] = message / message.sum(1, keepdims=True)
    both = forward * backward
    return forward, backward, both / both.sum(1, keepdims=True)


def _potentials(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    good = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
    return np.column_stack([1 - good, good])


def fit(features: np.ndarray, first_line: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Fit by gradient steps on the labels' log-likelihood; ``labels`` has 0 or 1 per line."""
    mean, spread = features.mean(0), features.std(0) + 1e-3
    inputs = _with_neighbours((features - mean) / spread, first_line).astype(np.float64)
    inner = np.ones(len(labels), bool)
    inner[first_line[:-1]] = False
    later = np.flatnonzero(inner)
    wanted = np.zeros((2, 2))
    np.add.at(wanted, (labels[later - 1], labels[later]), 1)
    params = np.zeros(inputs.shape[1] + 4)
    pace, scale = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        weights, transitions = params[:-4], np.exp(params[-4:].reshape(2, 2))
        potentials = _potentials(inputs, weights)
        forward, backward, chances = marginals(potentials, transitions, first_line)
        pairs = forward[later - 1, :, None] * transitions * (potentials * backward)[later, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        slope = np.concatenate([inputs.T @ (labels - chances[:, 1]), (wanted - pairs.sum(0)).ravel()])
        slope = slope / len(labels) - 1e-4 * params
        pace = 0.9 * pace + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        params += 0.1 * (pace / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return LineModel(params[:-4], np.exp(params[-4:].reshape(2, 2)), mean, spread)


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", sample_documents: int = SAMPLE_DOCUMENTS,
) -> LineModel | None:
    """Fit a model on at most ``sample_documents`` labelled documents, chosen by a hash of the id.

    Features are computed where the texts are read; only they come to the
    driver.  Returns None when no document has a label.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample_documents)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text")

    def features_of(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            features, _, first = line_features(data, offsets)
            parts = [features[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(parts, pa.binary())], ["label", "features"])

    rows = sample.mapInArrow(features_of, "label int, features binary").toArrow()
    if not rows.num_rows:
        return None
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    chains, marks = [], []
    for label, raw in sorted(zip(rows.column("label").to_pylist(), rows.column("features").to_pylist())):
        lines = np.frombuffer(raw, np.float32).reshape(-1, width)
        for at in range(0, len(lines), CHAIN_LINES):
            chains.append(lines[at : at + CHAIN_LINES])
            marks.append(label)
    sizes = [len(c) for c in chains]
    return fit(np.concatenate(chains), np.cumsum([0, *sizes]), np.repeat(marks, sizes))


def line_scores(model: LineModel, data: np.ndarray, offsets: np.ndarray):
    """Probability that each line is good, line lengths, and each text's first line."""
    features, lengths, first = line_features(data, offsets)
    inputs = _with_neighbours((features - model.mean) / model.spread, first)
    chances = marginals(_potentials(inputs, model.weights), model.transitions, first)[2]
    return chances[:, 1], lengths, first


def quality_score(model: LineModel | None, text: Column) -> Column:
    """Score from 0 (bad) to 1 (good) of a text column."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        scores = np.empty(len(texts))
        for i, j in steps(offsets):
            part = data[offsets[i] : offsets[j]]
            good, lengths, first = line_scores(model, part, offsets[i : j + 1] - offsets[i])
            # Each line break counts as a byte, so empty lines weigh a little.
            weights = lengths + 1.0
            scores[i:j] = np.add.reduceat(good * weights, first[:-1]) / np.add.reduceat(weights, first[:-1])
        return pa.array(np.clip(scores, 0, 1))

    return score(text)
