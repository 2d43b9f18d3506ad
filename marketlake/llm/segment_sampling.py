"""Distinct subword segmentations of a text, sampled without replacement.

Training on several segmentations of the same text makes a model robust to how
words are cut.  A text's segmentations are the paths through a lattice of all
vocabulary pieces that match it; a path is as likely as the product of its
pieces' weights.  Gumbel noise turns sampling into search: give each path its log
probability plus independent noise, and the ``count`` best paths are a sample
without replacement.

The search never lists the paths.  The best noise value of any set of paths can
be drawn from the set's total probability alone, so an A-star search draws exact
bounds for sets of paths, always opens the set with the best one, and follows it
down to a single path.  Every set that branches off on the way gets its own bound,
drawn below that of the set it came from.

The same sample comes from independent draws that arrive at random times, one per
unit of time on average: a path's noise is the negative logarithm of the time at which
it first arrives, so the ``count`` first distinct arrivals are the best paths.  A text
of some length hardly ever draws a path twice, so its paths are drawn this way, those
of many texts at a time on arrays.  Texts that would repeat themselves, which are
short, are searched.  Which way a text goes depends on its lattice alone.

Pieces never span the start of a word, so each distinct word's lattice is built
once.  Draws depend on the row's key and the seed alone: repeated rows get equal
samples, however the table is partitioned.  A null or empty text has one
segmentation, the empty one; a text with fewer than ``count`` gets all it has.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, chain
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import mixed, steps, text_bytes
from marketlake.llm.token_alignment import expanded, offsets_of

SPACE = "▁"
# Lattices that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 25_000
# Bytes of text whose words share a table of lattices, and bytes whose paths are drawn together.
TABLE_BYTES = 6 << 20
DRAW_BYTES = 1 << 18
# A text is searched if ``count`` times the chance that two draws are equal exceeds this.  Below it,
# any ``count`` paths leave a share of at least 1 - sqrt(0.8) to the others, so new ones soon arrive.
REPEATS = 0.8
# Two draws with a smaller chance to be equal than this, which is below rounding, are taken to differ.
NEVER = 1e-18

_words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceLattices:
    """Lattices of words over a vocabulary.

    The model file ranks its pieces by frequency but has no probabilities; a
    piece of rank r gets the weight 1 / (r + 2) (Zipf's law) to the power of
    ``sharpness``.  A character without a piece is spelled by its bytes.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        self.pieces = {model.id_to_piece(i): ((i,), -sharpness * log(ranks[i] + 2)) for i in plain}
        self.byte_weight = -sharpness * log(size)
        self.longest = max(map(len, self.pieces))
        self.known: dict[str, list] = {}

    def lattice(self, word: str) -> list:
        """For each position: running chances of its pieces, and the pieces.

        A piece is (ids, next position, log chance, log chance of the other pieces).
        """
        if word in self.known:
            return self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        totals, nodes = [0.0] * (len(word) + 1), [None] * len(word)
        for at in range(len(word) - 1, -1, -1):
            edges = []
            for end in range(at + 1, min(at + self.longest, len(word)) + 1):
                if found := self.pieces.get(word[at:end]):
                    edges.append((found[0], end, found[1] + totals[end]))
            if not edges or edges[0][1] != at + 1:
                raw = word[at].encode("utf-8", "replace")
                edges.append((tuple(self.bytes[b] for b in raw), at + 1, len(raw) * self.byte_weight + totals[at + 1]))
            top = max(e[2] for e in edges)
            chances = [exp(e[2] - top) for e in edges]
            whole = sum(chances)
            totals[at] = top + log(whole)
            pieces = []
            for k, (ids, end, weight) in enumerate(edges):
                others = sum(chances[:k]) + sum(chances[k + 1 :])
                pieces.append((ids, end, weight - totals[at], log(others / whole) if others > 0 else -np.inf))
            nodes[at] = ([c / whole for c in accumulate(chances)], pieces)
        self.known[word] = nodes
        return nodes


class _Path:
    """A segmentation found, and the bounds of the sets that branch off it."""

    def __init__(self, nodes, steps, value, bounds, taken):
        self.nodes, self.steps, self.value, self.bounds, self.taken = nodes, steps, value, bounds, taken


def _below(masses: np.ndarray, top: float, rng) -> np.ndarray:
    """Best noise values of sets with these log probabilities, given that none is above ``top``."""
    with np.errstate(divide="ignore"):
        return masses - np.log(np.exp(masses - top) - np.log(rng.random(len(masses))))


def sample_segmentations(lattices: PieceLattices, text: str, count: int, seed: int) -> list[tuple]:
    """Up to ``count`` distinct segmentations: ids, log probability and inclusion probability."""
    if not text:
        return [([], 0.0, 1.0)]
    words = [lattices.lattice(word) for word in _words(SPACE + text.replace(" ", SPACE))]
    rng = np.random.default_rng(seed)

    def follow(word: int, at: int, nodes: list, steps: list) -> None:
        """Draw pieces from a place in the text to its end."""
        draws, used = rng.random(256).tolist(), 0
        while word < len(words):
            lattice = words[word]
            while at < len(lattice):
                if used == 256:
                    draws, used = rng.random(256).tolist(), 0
                chances, pieces = lattice[at]
                piece = pieces[min(bisect_right(chances, draws[used]), len(pieces) - 1)]
                used += 1
                nodes.append((word, at))
                steps.append(piece)
                at = piece[1]
            word, at = word + 1, 0

    def finish(nodes, steps, value, first, rest, taken) -> _Path:
        """Bounds for what branches off from step ``first`` on; ``rest`` is what is left there."""
        before = np.concatenate([[0.0], np.cumsum([s[2] for s in steps])])[:-1]
        masses = before + np.array([s[3] for s in steps])
        masses[:first] = -np.inf
        if taken:
            masses[first] = before[first] + rest
        bounds = np.full(len(steps), -np.inf)
        live = np.flatnonzero(masses > -np.inf)
        bounds[live] = _below(masses[live], value, rng)
        return _Path(nodes, steps, value, bounds, (first, taken))

    found, queue = [], []

    def add(path: _Path) -> None:
        found.append(path)
        heappush(queue, (-path.bounds.max(), len(found) - 1))

    nodes, steps = [], []
    follow(0, 0, nodes, steps)
    add(finish(nodes, steps, -log(-log(rng.random())), 0, 0.0, ()))
    while len(found) < count and queue[0][0] < np.inf:
        value, index = heappop(queue)
        path = found[index]
        at = int(path.bounds.argmax())
        path.bounds[at] = -np.inf
        heappush(queue, (-path.bounds.max(), index))
        word, place = path.nodes[at]
        taken = (*(path.taken[1] if at == path.taken[0] else ()), path.steps[at][1])
        open_pieces = [p for p in words[word][place][1] if p[1] not in taken]
        chances = list(accumulate(exp(p[2]) for p in open_pieces))
        piece = open_pieces[min(bisect_right(chances, rng.random() * chances[-1]), len(open_pieces) - 1)]
        left = sum(exp(p[2]) for p in open_pieces if p is not piece)
        nodes, steps = path.nodes[: at + 1], [*path.steps[:at], piece]
        follow(word, piece[1], nodes, steps)
        add(finish(nodes, steps, -value, at, log(left) if left > 0 else -np.inf, taken))
    threshold = -queue[0][0]
    result = []
    for path in found:
        chance = sum(s[2] for s in path.steps)
        inclusion = 1.0 if threshold == -np.inf else -np.expm1(-np.exp(chance - threshold))
        result.append(([i for s in path.steps for i in s[0]], chance, float(inclusion)))
    return result


class WordTable:
    """The lattices of many distinct words, as arrays.

    Every character of a word is a node, and so is each word's end.  A node's edges
    are the pieces that begin there, the longest first; ``next`` is the node after a
    piece, or -1 at the end.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        ended = pc.binary_join_element_wise(words.cast(pa.string()), "\0", "")
        codes = np.frombuffer(text_bytes(ended)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        codes = np.where(codes == 0x20, np.uint32(ord(SPACE)), codes)
        self.lengths = pc.utf8_length(ended).to_numpy().astype(np.int32)
        ends = np.cumsum(self.lengths, dtype=np.int32) - 1
        self.starts = ends - self.lengths + 1
        left = np.repeat(ends, self.lengths) - np.arange(len(codes), dtype=np.int32)
        found = trie.pieces_at(codes, left)
        size = np.zeros(len(codes), np.int32)
        ranks = []
        for at, _ in found:
            ranks.append(size[at])
            size[at] += 1
        # Edges lie in the order of their nodes' distances from the end of the word.
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        self.first = np.empty(len(order), np.int32)
        bounds = offsets_of(size[order])
        self.first[order] = bounds[:-1]
        self.piece, self.next = np.empty(bounds[-1], np.int32), np.empty(bounds[-1], np.int32)
        for length, ((at, pieces), rank) in enumerate(zip(found, ranks), 1):
            edge = self.first[at] + size[at] - 1 - rank
            after = at + length
            self.piece[edge], self.next[edge] = pieces, np.where(left[after] > 0, after, -1)
        self.weight = trie.weights(self.piece)
        self._add_up(order, bounds, np.cumsum(np.bincount(left)))

    def _add_up(self, order: np.ndarray, bounds: np.ndarray, levels: np.ndarray) -> None:
        """From the words' ends on: log weight of all paths, chances of edges, and the chance that two draws are equal."""
        self.total, self.equal = np.zeros(len(order)), np.ones(len(order))
        self.limit = np.empty(len(self.piece))
        for a, b in zip(levels.tolist(), levels[1:].tolist()):
            nodes, low, high = order[a:b], bounds[a], bounds[b]
            first, sizes, after = bounds[a:b] - low, np.diff(bounds[a : b + 1]), self.next[low:high]
            weights = self.weight[low:high] + self.total[after]
            top = np.maximum.reduceat(weights, first)
            chances = np.exp(weights - np.repeat(top, sizes))
            whole = np.add.reduceat(chances, first)
            self.total[nodes] = top + np.log(whole)
            chances /= np.repeat(whole, sizes)
            self.equal[nodes] = np.add.reduceat(chances * chances * self.equal[after], first)
            sums = np.cumsum(chances)
            self.limit[low:high] = sums - np.repeat(sums[first] - chances[first], sizes)
            self.limit[low + first + sizes - 1] = 2.0  # whatever is drawn, the last edge takes it

    def paths(self, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each start to the end of its word: all edges, and the number of each path's.

        The random number at a node is a hash of the path's key and the node's place.
        """
        keys = keys - starts.astype(np.uint64) * _STEP
        lanes, nodes, drawn = None, starts, []
        lengths = np.ones(len(starts), np.int64)
        while len(nodes):
            chances = _uniform(keys + nodes.astype(np.uint64) * _STEP)
            edges = self.first[nodes]
            beyond = np.flatnonzero(chances > self.limit[edges])
            while len(beyond):
                edges[beyond] += 1
                beyond = beyond[chances[beyond] > self.limit[edges[beyond]]]
            drawn.append((lanes, edges))
            nodes = self.next[edges]
            going = np.flatnonzero(nodes >= 0)
            nodes, keys, lanes = nodes[going], keys[going], going if lanes is None else lanes[going]
            lengths[lanes] += 1
        offsets = offsets_of(lengths)
        result = np.empty(offsets[-1], np.int32)
        for step, (lanes, edges) in enumerate(drawn):
            result[offsets[:-1] if lanes is None else offsets[lanes] + step] = edges
        return result, lengths

    def ids(self, edges: np.ndarray, bounds: np.ndarray, trie: PieceTrie) -> pa.ListArray:
        """Token ids of runs of edges; a character without a piece becomes its bytes."""
        ids = self.piece[edges]
        spelled = np.flatnonzero(ids < 0)
        if len(spelled):
            raw = [trie.spelled(-1 - code) for code in ids[spelled].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[spelled] = list(map(len, raw))
            places = offsets_of(sizes)
            ids = np.repeat(ids, sizes)
            ids[expanded(places[spelled], sizes[spelled])] = list(chain.from_iterable(raw))
            bounds = places[bounds]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))


class PieceTrie:
    """The vocabulary by common beginnings, to find the pieces at many places of a text at once."""

    def __init__(self, lattices: PieceLattices):
        prefixes = {"": 0}
        for piece in lattices.pieces:
            for end in range(1, len(piece) + 1):
                prefixes.setdefault(piece[:end], len(prefixes))
        codes = np.array([prefixes[p[:-1]] << 21 | ord(p[-1]) for p in prefixes if p], np.int64)
        order = np.argsort(codes)
        self._codes, self._nodes = codes[order], order + 1
        self._roots = np.zeros(0x110000, np.int32)
        single = codes < 1 << 21
        self._roots[codes[single]] = np.flatnonzero(single) + 1
        known = [lattices.pieces.get(p) for p in prefixes]
        self._piece = np.array([k[0][0] if k else -1 for k in known], np.int32)
        self._weight = np.zeros(self._piece.max() + 1)
        self._weight[[k[0][0] for k in known if k]] = [k[1] for k in known if k]
        self._bytes, self._byte_weight = lattices.bytes, lattices.byte_weight
        # Pairs of ASCII bytes that no piece has inside.
        self.cuts = np.zeros((256, 256), bool)
        self.cuts[:128, :128] = True
        for piece in lattices.pieces:
            data = piece.replace(SPACE, " ").encode()
            for pair in zip(data, data[1:]):
                self.cuts[pair] = False
        self.cuts = self.cuts.ravel()

    def pieces_at(self, codes: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and pieces of 1, 2, ... characters; a character without a piece is -1 less its code."""
        at = np.flatnonzero(left)
        nodes = self._roots[codes[at]]
        pieces = self._piece[nodes]
        found = [(at, np.where(pieces >= 0, pieces, -1 - codes[at].astype(np.int32)))]
        at, nodes = at[nodes > 0], nodes[nodes > 0]
        while len(at):
            more = left[at] > len(found)
            at, nodes = at[more], nodes[more]
            wanted = (nodes.astype(np.int64) << 21) | codes[at + len(found)]
            place = np.minimum(np.searchsorted(self._codes, wanted), len(self._codes) - 1)
            known = self._codes[place] == wanted
            at, nodes = at[known], self._nodes[place[known]]
            pieces = self._piece[nodes]
            found.append((at[pieces >= 0], pieces[pieces >= 0]))
        return found

    def spelled(self, code: int) -> list[int]:
        """The byte tokens of a character."""
        return [self._bytes[b] for b in chr(code).encode("utf-8", "replace")]

    def weights(self, pieces: np.ndarray) -> np.ndarray:
        """Log weights of pieces and of spelled characters."""
        codes = -1 - pieces
        sizes = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        return np.where(pieces >= 0, self._weight[np.maximum(pieces, 0)], sizes * self._byte_weight)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A random number above 0 and up to 1 for each key."""
    keys = mixed(keys)
    keys >>= np.uint64(11)
    found = keys.view(np.int64).astype(np.float64)
    found += 1
    found *= 2.0**-53
    return found


def words_of(texts: pa.Array, trie: PieceTrie) -> tuple[pa.Array, np.ndarray]:
    """All words of texts that begin with a space, and where each text's words start.

    A word ends where no piece of the vocabulary goes on.
    """
    data, offsets = text_bytes(texts)
    begins = np.ones(len(data), bool)
    begins[1:] = trie.cuts[data[:-1].astype(np.int32) << 8 | data[1:]]
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    bounds = pa.py_buffer(np.append(starts, len(data)))
    words = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(starts, offsets)


class ArrivingPaths:
    """Distinct paths of many texts in the order of their arrival."""

    def __init__(self, table: WordTable, trie: PieceTrie, places: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        """``places``: words of all texts in the table, from ``offsets`` on; every text has one at least."""
        self.table, self.trie, self.starts, self.offsets, self.seeds = table, trie, table.starts[places], offsets, mixed(seeds)
        self.totals = np.add.reduceat(table.total[self.starts], offsets[:-1])
        self.begins = offsets_of(table.lengths[places])[:-1]
        self.begins -= np.repeat(self.begins[offsets[:-1]], np.diff(offsets))

    def _keys(self, texts: np.ndarray, first: int, draws: int) -> np.ndarray:
        return mixed(self.seeds[texts][:, None] + np.arange(first + 1, first + draws + 1).astype(np.uint64) * _STEP)

    def waits(self, texts: np.ndarray, first: int, draws: int) -> np.ndarray:
        """How long each of the paths ``first``, ... lets wait, a row per text."""
        return -np.log(_uniform(self._keys(texts, first, draws)))

    def draw(self, texts: np.ndarray, first: int, draws: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paths ``first``, ... of some texts: edges, bounds of the paths, and log probabilities, a row per text."""
        sizes = np.diff(self.offsets)[texts]
        repeated = np.repeat(sizes, draws)
        words = expanded(np.repeat(self.offsets[texts], draws), repeated)
        keys = np.repeat(self._keys(texts, first, draws).ravel(), repeated)
        edges, lengths = self.table.paths(self.starts[words], keys + (self.begins[words] + 1).astype(np.uint64) * _STEP)
        bounds = offsets_of(lengths)[offsets_of(repeated)]
        chances = np.add.reduceat(self.table.weight[edges], bounds[:-1]).reshape(-1, draws)
        return edges, bounds, chances - self.totals[texts][:, None]

    def sample(self, count: int, draws: int):
        """Texts, and for ``count`` paths of each their ids, log probabilities and inclusion probabilities.

        ``draws`` paths are drawn at first: one more than ``count``, or ``count`` if the next one is surely new.
        """
        texts = np.arange(len(self.seeds))
        edges, bounds, chances = self.draw(texts, 0, draws)
        times = self.waits(texts, 0, count + 1).sum(axis=1)
        # Equal paths have equal probabilities.
        alike = np.flatnonzero((np.diff(np.sort(chances, axis=1), axis=1) < 1e-6).any(axis=1))
        again = {}
        for text in alike.tolist():
            runs = [edges[bounds[i] : bounds[i + 1]] for i in range(text * draws, (text + 1) * draws)]
            if len({run.tobytes() for run in runs}) < draws:
                again[text] = self._distinct(text, count)
        plain = np.setdiff1d(texts, list(again))
        kept = (plain[:, None] * draws + np.arange(count)).ravel()
        sizes = np.diff(bounds)[kept]
        parts = [(plain, edges[expanded(bounds[kept], sizes)], sizes, chances[plain, :count], times[plain])]
        parts += [(np.array([text]), *found) for text, found in again.items()]
        texts, edges, sizes, chances, times = map(np.concatenate, zip(*parts))
        return texts, self.table.ids(edges, offsets_of(sizes), self.trie), chances, -np.expm1(-np.exp(chances) * times[:, None])

    def _distinct(self, text: int, count: int):
        """Draw for one text until one path more than ``count`` has arrived."""
        found, time, drawn, draws = {}, 0.0, 0, 2 * count
        while True:
            edges, bounds, chances = self.draw(np.array([text]), drawn, draws)
            waits = self.waits(np.array([text]), drawn, draws)
            for a, b, chance, wait in zip(bounds, bounds[1:], chances[0], waits[0]):
                time += wait
                found.setdefault(edges[a:b].tobytes(), (edges[a:b], chance))
                if len(found) > count:
                    runs, chances = zip(*list(found.values())[:count])
                    return np.concatenate(runs), np.array(list(map(len, runs))), np.array([chances]), np.array([time])
            drawn += draws


def _sampled(lattices: PieceLattices, trie: PieceTrie, texts: pa.Array, seeds: np.ndarray, count: int):
    """Samples of texts in parts: the texts' places, and for ``count`` or fewer paths of each what a row holds."""
    plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    words, offsets = words_of(pc.binary_join_element_wise("", plain, " "), trie)
    words = words.dictionary_encode()
    table, places = WordTable(trie, words.dictionary), words.indices.to_numpy()
    with np.errstate(divide="ignore"):
        equal = np.add.reduceat(np.log(table.equal[table.starts])[places], offsets[:-1])
    searched = equal > np.log(REPEATS / count)
    searched |= pc.equal(plain, "").to_numpy(zero_copy_only=False)
    for text in np.flatnonzero(searched).tolist():
        found = sample_segmentations(lattices, plain[text].as_py(), count, int(seeds[text]) % (1 << 63))
        ids, chances, inclusion = zip(*found)
        yield np.full(len(ids), text), np.arange(1, len(ids) + 1), pa.array(ids, pa.list_(pa.int32())), chances, inclusion
    lengths, sizes = pc.binary_length(plain).to_numpy(), np.diff(offsets)
    surely = equal < np.log(NEVER)
    for drawn, draws in ((np.flatnonzero(surely), count), (np.flatnonzero(~surely & ~searched), count + 1)):
        for i, j in steps(offsets_of(lengths[drawn]), DRAW_BYTES):
            part = drawn[i:j]
            words = places[expanded(offsets[part], sizes[part])]
            paths = ArrivingPaths(table, trie, words, offsets_of(sizes[part]), seeds[part])
            found, ids, chances, inclusion = paths.sample(count, draws)
            yield np.repeat(part[found], count), np.tile(np.arange(1, count + 1), len(found)), ids, chances.ravel(), inclusion.ravel()


@lru_cache(maxsize=2)
def _lattices(path: str, sharpness: float) -> tuple[PieceLattices, PieceTrie]:
    lattices = PieceLattices(path, sharpness)
    return lattices, PieceTrie(lattices)


def sampled_segmentations(
    texts: DataFrame, key: list[str], model_file: str, count: int = 4, text_col: str = "text", seed: int = 0,
    sharpness: float = 1.0,
) -> DataFrame:
    """``count`` segmentations per row: the key columns and ``sample``, ``ids``, ``log_probability``, ``inclusion``.

    ``inclusion`` is the chance that a segmentation gets into the sample, given
    the noise of those that didn't; its inverse weighs estimates.
    """
    rows = texts.select(*key, F.xxhash64(*key, F.lit(seed)).alias("_seed"), F.col(text_col).alias("_text"))
    kinds = [pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64()]
    names = [*key, "sample", "ids", "log_probability", "inclusion"]

    def sample(batches):
        lattices, trie = _lattices(model_file, sharpness)
        for batch in batches:
            _, bounds = text_bytes(batch.column("_text"))
            for i, j in steps(bounds, TABLE_BYTES):
                part = batch.slice(i, j - i)
                seeds = part.column("_seed").to_numpy().view(np.uint64)
                for source, *columns in _sampled(lattices, trie, part.column("_text"), seeds, count):
                    keys = [part.column(k).take(pa.array(source)) for k in range(len(key))]
                    yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[: len(key)])
    return rows.mapInArrow(sample, f"{fields}, sample int, ids array<int>, log_probability double, inclusion double")


def decoded(ids: Column, model_file: str) -> Column:
    """The text of a column of token ids."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else _decoder(model_file).decode(x) for x in column.to_pylist()], pa.string())

    return decode(ids)


@lru_cache(maxsize=2)
def _decoder(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)
