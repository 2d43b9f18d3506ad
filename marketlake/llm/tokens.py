"""Token ids of whole texts by a public tokenizer file, on executors.

A byte-level tokenizer joins a space to the word after it, and never joins text
across the place before such a space, nor before white space that follows a word.
So texts are cut there, each distinct word is encoded once and remembered, and a
text's ids are put together from its words.  The ids equal those of encoding the
text in one go.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words a worker remembers before it starts afresh, and the longest of them; bounds its memory.
REMEMBERED_WORDS = 250_000
REMEMBERED_CHARS = 100
# Characters of text encoded in one step.
STEP_CHARS = 1 << 20

# White space as the tokenizers' split pattern knows it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_has_run = re.compile(rf"[{_WHITE}] (?:[{_WHITE}]|\Z)").search
_split_runs = re.compile(rf"(?<![{_WHITE}]) | (?![{_WHITE}]|\Z)").split
_white_end = re.compile(rf"(?:\A|[{_WHITE}])\Z").search
_single_spaces = re.compile(rf"(?<=[^{_WHITE}]) (?=[^{_WHITE}])").split
_white_pair = re.compile(rf"[{_WHITE}]{{2}}").search
_cut = re.compile(rf"[^{_WHITE}](?= )")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# How byte-level tokenizers split texts before they merge bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, adding no special tokens.

    A special token that a text spells out gets its own id, or with ``plain`` the ids
    of its characters.  Words short enough to remember are merged by ``tiktoken``, with
    the vocabulary of the tokenizer file as ranks, which is several times faster.
    """

    def __init__(self, path: str, plain: bool = False, remembered: int = REMEMBERED_WORDS):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self.tokens = tokens = token_bytes(self._tokenizer)
        self._merger = tiktoken.Encoding(
            path, pat_str=_PATTERN, mergeable_ranks={data: i for i, data in tokens.items()}, special_tokens={}
        )
        self._widths = np.zeros(max(tokens) + 1, np.int64)
        self._widths[list(tokens)] = [len(data) for data in tokens.values()]
        special = [] if plain else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def encode(self, text: str) -> bytes:
        """The ids of one text as bytes, four for each id."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; texts are encoded in groups of about STEP_CHARS characters."""
        group, size = [], 0
        for text in texts:
            if size + len(text) > STEP_CHARS:
                yield from self._encoded(group)
                group, size = [], 0
            if len(text) > STEP_CHARS:
                yield b"".join(self._encoded([span])[0] for span in _spans(text))
            else:
                group.append(text)
                size += len(text)
        yield from self._encoded(group)

    def after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        long = self._know(set(words))
        found = [self._known[word] for word in words]
        self._forget(long)
        return found

    def _encoded(self, texts: list[str]) -> list[bytes]:
        split = [_split_runs(text) if _has_run(text) else text.split(" ") for text in texts]
        firsts = [words.pop(0) for words in split]
        long = self._know(set().union(*split))
        known = self._known.__getitem__
        found = [self._ids(first) + b"".join(map(known, words)) for first, words in zip(firsts, split)]
        self._forget(long)
        return found

    def _know(self, words: set[str]) -> list[str]:
        """Make sure that all words are known, and name those that are too long to remember."""
        if len(self._known) > self._remembered:
            self._known.clear()
        new = words.difference(self._known)
        # Words that end in white space would join the space of the word after them.
        apart = [word for word in new if _white_end(word) or not self._short(word)]
        self._learn(list(new.difference(apart)))
        self._known.update((word, self._ids(" " + word)) for word in apart)
        return [word for word in apart if len(word) > REMEMBERED_CHARS]

    def _forget(self, words: list[str]) -> None:
        for word in words:
            del self._known[word]

    def _short(self, text: str) -> bool:
        return len(text) <= REMEMBERED_CHARS and not self._special(text)

    def _ids(self, text: str) -> bytes:
        if self._short(text):
            return np.array(self._merger.encode_ordinary(text), "<u4").tobytes()
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words after a space: encoded as one text, then dealt out by their bytes."""
        ids = np.array(self._merger.encode_ordinary("".join([" " + word for word in words])), "<u4")
        ends = np.cumsum([len(word.encode()) + 1 for word in words], dtype=np.int64)
        stops = 4 * np.searchsorted(np.cumsum(self._widths[ids]), ends) + 4
        data, start = ids.tobytes(), 0
        for word, stop in zip(words, stops.tolist()):
            self._known[word] = data[start:stop]
            start = stop


def token_bytes(tokenizer) -> dict[int, bytes]:
    """The bytes that each token of a byte-level tokenizer stands for, special tokens left out.

    Such vocabularies spell every byte as a visible character: printable Latin-1
    characters as themselves, the other bytes in order from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    spelled = {byte: byte for byte in visible} | {0x100 + n: byte for n, byte in enumerate(others)}
    to_latin = {character: chr(byte) for character, byte in spelled.items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {i: token.translate(to_latin).encode("latin-1") for token, i in vocabulary.items()}


def spaced_words(text: str) -> list[str]:
    """The text cut at every single space between two words; other white space stays in the words."""
    plain = not (text[:1] == " " or text[-1:] == " " or _white_pair(text))
    return text.split(" ") if plain else _single_spaces(text)


def _spans(text: str) -> Iterator[str]:
    """Parts of about STEP_CHARS characters that end where a space follows a word."""
    first = 0
    while first < len(text):
        found = _cut.search(text, first + STEP_CHARS)
        last = found.end() if found else len(text)
        yield text[first:last]
        first = last


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, plain)
