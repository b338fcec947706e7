"""Token ids of whole texts from a word-level BPE tokenizer, each distinct word encoded once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from starhouse.llm.words import Words, split_words

MOST_CACHED = 500_000
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_SIGN = np.array([i < 128 and chr(i) in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' for i in range(256)])


def _byte_characters() -> dict[int, str]:
    """How byte-level BPE writes bytes: printable Latin-1 as it is, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Encode texts with a tokenizer that drops white space and splits words by one pattern.

    Neither white space nor the border between an ASCII letter and a sign (the apostrophe
    aside) lies within a token, so a text's ids are those of its parts in a row. The strings
    of special tokens are ordinary text here."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.characters = _byte_characters()
        self.known: dict[int, bytes] = {}

    def _encode(self, part: bytes) -> bytes:
        text, model = part.decode(), self.tokenizer.model
        if not part.isascii():
            text = self.tokenizer.normalizer.normalize_str(text)
        found = []
        for word in self.pattern.findall(text):
            word = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            found += [t.id for t in model.tokenize(word)]
        return np.array(found, np.uint32).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more at the end)."""
        words = split_words(pc.ascii_lower(texts))
        parts, first = _parts(words)
        keys, at, inverse = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > MOST_CACHED:
            self.known = {}
        data, ids = words.data.tobytes(), []
        for key, a, b in zip(keys.tolist(), parts.starts[at].tolist(), parts.ends[at].tolist()):
            if (own := self.known.get(key)) is None:
                own = self.known[key] = self._encode(data[a:b])
            ids.append(own)
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        pool, begin = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        size = sizes[inverse]
        ends = np.concatenate([[0], np.cumsum(size)])
        return pool[np.arange(ends[-1]) + np.repeat(begin[inverse] - ends[:-1], size)], ends[first]


def _parts(words: Words) -> tuple[Words, np.ndarray]:
    """Words cut where an ASCII letter meets a sign, and each text's first part."""
    letter, sign = _LETTER[words.data], _SIGN[words.data]
    cuts = np.flatnonzero((letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])) + 1
    cuts = cuts[~np.isin(cuts, words.starts, assume_unique=True)]  # a border between texts
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    edges = np.concatenate([words.starts, [len(words.data)]])[words.first]
    first = np.searchsorted(starts, edges)
    return Words(words.data, starts, ends, first), first


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return WordTokenizer(path)
