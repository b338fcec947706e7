"""Encode texts into the ids of a SentencePiece merge vocabulary by a max-plus scan, and back.

Two neighbouring pieces weigh 0 if the library encodes their joined text as exactly these two, and
minus infinity otherwise. A text has one way of finite weight through its pieces, and it is the
library's encoding. The scan keeps the last piece of the best way to every position.

Where no piece holds two neighbouring characters side by side, every way has a border, so texts
fall into short words and each distinct word is scanned once. Texts of more than one chunk are cut
at fixed places, wherever these fall. For each chunk a transfer matrix tells which last pieces at
its end can follow from which at its beginning. Matrices combine associatively; the combined ones
fix the piece that crosses each cut, after which every chunk is encoded by itself, in any task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import stored, with_results
from starhouse.llm.words import Words, in_slices, text_bytes

SPACE = "▁"
MOST_CACHED = 400_000
CHARACTER = 1 << 24  # numbers of characters that are no piece begin here
EDGES = "array<struct<enter:int,before:string,leave:int,last:string>>"


_BASE = np.uint64(0x9E3779B97F4A7C15)


def _text_hash(text: str) -> int:
    """A 64-bit hash of the characters of a text, built up from the first one on."""
    found = 0
    for c in text:
        found = (found * int(_BASE) + ord(c) + 1) % 2**64
    return found


class Vocabulary:
    """The pieces of a model file, which of them can follow one another, and where none can lie across."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of, self.ids, joined, single = [], {}, set(), 0
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i).replace(SPACE, " ")
            if self.model.is_byte(i):
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
                single += 1
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.encode())
                self.ids[piece] = [i]
                joined.update(map("".join, zip(piece, piece[1:])))
        if single < 256 or any("\n" in pair for pair in joined):
            raise ValueError("the vocabulary needs an id for every byte, and no piece may join a line end")
        self.joined, self.longest = joined, max(map(len, self.ids))
        self.across = np.ones((256, 256), bool)  # bytes that a piece may hold side by side; all that aren't ASCII
        self.across[:128, :128] = [[chr(a) + chr(b) in joined for b in range(128)] for a in range(128)]
        self.before = len(self.model.encode("\n"))
        self.begins = {p[:i]: False for p in self.ids for i in range(1, len(p))}  # beginnings of pieces: whether they are one
        self.begins |= {p: True for p, ids in self.ids.items() if self._library(p) == ids}
        self.texts = [p for p, whole in self.begins.items() if whole]
        self.piece_ids = np.array([self.ids[p][0] for p in self.texts])
        number = {p: i for i, p in enumerate(self.texts)}
        order = np.argsort(hashes := np.array([_text_hash(p) for p in self.begins], np.uint64))
        self.hashes, self.numbers = hashes[order], np.array([number.get(p, -1) for p in self.begins])[order]
        self._forget()
        self.known: dict[int, bytes] = {}

    def _library(self, text: str) -> list[int]:
        """The library's ids. A line end, which joins nothing, keeps off the space that the model puts first."""
        return self.model.encode("\n" + text)[self.before :]

    def _ids_of(self, unit: str) -> list[int]:
        """The ids of a piece, or of a character that is none and becomes its bytes."""
        return self.ids.get(unit) or self._library(unit)

    def follows(self, last: str, unit: str) -> bool:
        """Whether the pair has weight 0."""
        return self._library(last + unit) == self._ids_of(last) + self._ids_of(unit)

    def is_unit(self, text: str) -> bool:
        return self.begins.get(text, len(text) == 1 and text not in self.ids)

    def scan(self, text: str, at: int = 0, before: str = "", end: int | None = None) -> dict[int, str]:
        """The last piece of the way from `at`, after the piece `before`, to each position that has one.

        Pieces begin before `end`, and may reach beyond it. An empty `before` goes with every piece."""
        last = {at: before}
        for start in range(at, len(text) if end is None else end):
            if start in last:
                for to in range(start + 1, min(len(text), start + self.longest) + 1):
                    unit = text[start:to]
                    if to not in last and self.is_unit(unit) and (not last[start] or self.follows(last[start], unit)):
                        last[to] = unit
                    if unit not in self.begins:  # no piece begins like this
                        break
        return last

    def _forget(self) -> None:
        """Start anew with the weights of pairs; a first one that no pair has keeps the arrays from being empty."""
        self.met, self.fits = np.array([-1]), np.array([False])

    def _weights(self, last: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Whether pairs of numbered units have weight 0; pairs not met before are put to the library."""
        keys = last << 32 | unit
        known = self.met[np.minimum(np.searchsorted(self.met, keys), len(self.met) - 1)] == keys
        if len(new := np.unique(keys[~known])):
            pairs = [(self._unit(k >> 32), self._unit(k & 0xFFFFFFFF)) for k in new.tolist()]
            found = self.model.encode(["\n" + a[0] + b[0] for a, b in pairs], num_threads=1)
            fits = np.array([x[self.before :] == a[1] + b[1] for x, (a, b) in zip(found, pairs)])
            order = np.argsort(every := np.concatenate([self.met, new]))
            self.met, self.fits = every[order], np.concatenate([self.fits, fits])[order]
        return self.fits[np.searchsorted(self.met, keys)]

    def _unit(self, number: int) -> tuple[str, list[int]]:
        """Text and ids of a numbered unit: a piece, or from CHARACTER on a character that is none."""
        text = self.texts[number] if number < CHARACTER else chr(number - CHARACTER)
        return text, self._ids_of(text)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids along the one way through each word, in a row, and where each word's begin (one more at the end).

        All words are scanned side by side, one position after another."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        starts = np.concatenate([[0], ends])
        offset = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
        left = np.repeat(ends, np.diff(starts)) - np.arange(len(codes))
        at, hashed, matches = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for size in range(1, self.longest + 1):  # all pieces that begin at each position
            inside = left[at] >= size
            at = at[inside]
            hashed = hashed[inside] * _BASE + codes[at + size - 1] + np.uint64(1)
            place = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            same = self.hashes[place] == hashed
            number = np.where(same, self.numbers[place], -1)
            if size == 1:
                number = np.where(same, number, codes[at].astype(np.int64) + CHARACTER)
            matches.append(np.stack([at, np.full(len(at), size), number])[:, number >= 0])
            at, hashed = at[same], hashed[same]
        matches = np.concatenate(matches, 1)
        matches = matches[:, np.argsort(offset[matches[0]], kind="stable")]
        cuts = np.searchsorted(offset[matches[0]], np.arange(offset.max(initial=-1) + 2))
        last, length = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)  # by the place of a piece's last character
        for step in range(len(cuts) - 1):
            begin, size, number = matches[:, cuts[step] : cuts[step + 1]]
            if step:
                fits = self._weights(last[begin - 1], number)
                begin, size, number = begin[fits], size[fits], number[fits]
            last[begin + size - 1], length[begin + size - 1] = number, size
        chosen, back, low = np.zeros(len(codes), bool), ends - 1, starts[:-1]
        while len(back):
            chosen[back] = True
            back = back - length[back]
            back, low = back[back >= low], low[back >= low]
        units, first = last[:-1][chosen], np.concatenate([[0], np.cumsum(chosen)])[starts]
        ids, sizes = self.piece_ids[np.where(units < CHARACTER, units, 0)], np.ones(len(units), np.int64)
        if (other := units >= CHARACTER).any():
            spelled = [self._unit(u)[1] for u in units[other].tolist()]
            sizes[other] = [len(x) for x in spelled]
            ids = np.repeat(ids, sizes)
            ids[np.repeat(other, sizes)] = np.concatenate(spelled)
        return ids.astype(np.int32), np.concatenate([[0], np.cumsum(sizes)])[first]

    def transfer(self, text: str, low: int, high: int) -> list[dict]:
        """The transfer matrix of text[low:high], as its entries of weight 0.

        A state is the piece that ends at a border or crosses it, and how far it reaches beyond.
        Between two places that no piece lies across, all ways are alike, so only the ends are scanned."""
        free = lambda i: 0 < i < len(text) and text[i - 1 : i + 1] not in self.joined
        enters = [(b - low, text[a:b]) for b in range(low, min(high, low + self.longest - 1) + 1) for a in range(max(0, b - self.longest), low) if self.is_unit(text[a:b])]
        enters = enters if low else [(0, "")]
        first = next((i for i in range(low + self.longest, high) if free(i)), None)
        final = first and next(i for i in range(high - 1, first - 1, -1) if free(i))
        leave = lambda last: [(to - high, unit) for to, unit in last.items() if to >= high and to - len(unit) < high]
        exits, found = final and leave(self.scan(text, final, "", high)), []
        for enter, before in enters:
            if first and first not in self.scan(text[:first], low + enter, before):
                continue
            found += [{"enter": enter, "before": before, "leave": r, "last": u} for r, u in (exits if first else leave(self.scan(text, low + enter, before, high)))]
        return found


def combine(left: list[dict], right: list[dict]) -> list[dict]:
    """The product of the transfer matrices of two neighbouring stretches of text; entries keep the states between, in `via`."""
    onward = {}
    for edge in right:
        onward.setdefault((edge["enter"], edge["before"]), []).append(edge)
    found = {}
    for edge in left:
        middle = edge["leave"], edge["last"]
        for more in onward.get(middle, ()):
            key = edge["enter"], edge["before"], more["leave"], more["last"]
            found[key] = dict(zip(("enter", "before", "leave", "last"), key)) | {"via": (edge.get("via"), middle[0], more.get("via"))}
    return list(found.values())


def _borders(via: tuple | None) -> Iterator[int]:
    """How far the pieces at the cuts reach beyond them, from left to right."""
    stack = [via]
    while stack:
        now = stack.pop()
        if isinstance(now, tuple):
            stack += [now[2], now[1], now[0]]
        elif now is not None:
            yield now


def _resolve(chunks: pa.Table) -> pa.Table:
    """Where the chunks of one text really begin and end, from their transfer matrices."""
    chunks = chunks.sort_by("part")
    level = chunks["edges"].to_pylist()
    while len(level) > 1:
        level = [combine(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    way = next(e for e in level[0] if e["leave"] == 0)
    cuts = [0, *_borders(way.get("via")), 0]
    return pa.table([chunks["row"], chunks["part"], pa.array(cuts[:-1], pa.int32()), pa.array(cuts[1:], pa.int32())], ["row", "part", "skip", "beyond"])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once in each Python process."""
    return Vocabulary(path)


def _chunks(path: str, size: int):
    """Chunks of long texts with what follows each, as far as a piece can reach, and their transfer matrices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        for batch in in_slices(batches):
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                for part, at in enumerate(range(0, len(text), size)):
                    low, end = max(0, at - pieces.longest), min(len(text), at + size)
                    edges = pieces.transfer(text[low : end + pieces.longest], at - low, end - low)
                    columns = [pa.array([part], pa.int32()), pa.array([text[at : end + pieces.longest]]), pa.array([end - at], pa.int32()), pa.array([edges], pa.list_(pa.struct([("enter", pa.int32()), ("before", pa.string()), ("leave", pa.int32()), ("last", pa.string())])))]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, 1), batch.column("row").slice(i, 1), *columns], ["doc_id", "row", "part", "text", "length", "edges"])

    return run


def _encode(path: str):
    """The ids of parts of texts, each distinct word scanned once, and the checksum of what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        pieces = vocabulary(path)
        for batch in in_slices(batches):
            data, at = text_bytes(batch.column("text"))
            begins = np.ones(len(data), bool)
            begins[1:] = ~pieces.across[data[:-1], data[1:]]
            begins[at[:-1][np.diff(at) > 0]] = True
            starts = np.flatnonzero(begins)
            first = np.searchsorted(starts, at)
            words = Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], first)
            keys, one, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
            if len(pieces.known) > MOST_CACHED:
                pieces.known = {}
            if len(pieces.met) > 4 * MOST_CACHED:
                pieces._forget()
            raw, keys = data.tobytes(), keys.tolist()
            new = [i for i, key in enumerate(keys) if key not in pieces.known]
            flat, cuts = pieces.encode([raw[a:b].decode() for a, b in zip(words.starts[one[new]].tolist(), words.ends[one[new]].tolist())])
            flat, cuts = flat.tobytes(), (4 * cuts).tolist()
            pieces.known.update((keys[i], flat[a:b]) for i, a, b in zip(new, cuts, cuts[1:]))
            ids = [pieces.known[key] for key in keys]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            pool, begin, size = np.frombuffer(b"".join(ids), np.int32), np.cumsum(sizes) - sizes, sizes[inverse]
            ends = np.concatenate([[0], np.cumsum(size)])
            flat = pool[np.arange(ends[-1]) + np.repeat(begin[inverse] - ends[:-1], size)]
            found = pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(flat, pa.int32()))
            yield batch, {"ids": found} | _decoded(pieces, batch.column("part"), found, keep=False)

    return run


def _decoded(pieces: Vocabulary, parts: pa.Array, ids: pa.Array, keep: bool = True) -> dict:
    """The number of ids of each part, and the checksum of the text that they stand for or, with `keep`, the text too."""
    sums, texts = [], []
    for part, own in zip(parts.to_pylist(), ids):
        text = b"".join(map(pieces.bytes_of.__getitem__, own.values.to_numpy() if own.is_valid else ()))
        text = text[1:] if part == 0 else text  # the space that encoding puts first
        sums.append(zlib.crc32(text))
        if keep:
            texts.append(text.decode())
    found = {"n_tokens": pc.list_value_length(ids).cast(pa.int64()), "text_crc32": pa.array(sums, pa.int64())}
    return found | ({"text": pa.array(texts, pa.string())} if keep else {})


def encode_texts(docs: DataFrame, model: str, chunk: int = 16_384) -> DataFrame:
    """(doc_id, part, ids, n_tokens, text_crc32) for the texts of `docs` (doc_id, text, any others).

    The ids are those of the library's own encoder. A text comes in parts of about `chunk` characters,
    numbered from 0; a part ends where the piece across the cut does. text_crc32 is the checksum of the
    text that a part's ids decode to. A null or empty text has one part without ids. Characters that are
    no piece become their bytes. Repeated rows are encoded each, other columns are left out, and an empty
    table gives none. `model` is the path of a model file that exists on every executor."""
    spaced = F.concat(F.lit(" "), F.translate("text", SPACE, " "))  # as the model sees it
    docs = docs.select("doc_id", F.when(F.length("text") > 0, spaced).otherwise("").alias("text"))
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    long = docs.filter(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    cut = stored(long.mapInArrow(_chunks(model, chunk), f"{key}, row long, part int, text string, length int, edges {EDGES}"))
    borders = cut.select("row", "part", "edges").groupBy("row").applyInArrow(_resolve, "row long, part int, skip int, beyond int")
    own = F.col("text").substr(F.col("skip") + 1, F.col("length") + F.col("beyond") - F.col("skip"))
    parts = cut.join(borders, ["row", "part"]).select("doc_id", "part", own.alias("text"))
    parts = docs.filter(F.length("text") <= chunk).select("doc_id", F.lit(0).alias("part"), "text").union(parts)
    return with_results(parts, "ids array<int>, n_tokens long, text_crc32 long", _encode(model), drop=("text",))


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Add n_tokens, text_crc32 and text to encoded parts (part, ids, any others); a text is its parts in order, joined.

    Null ids give an empty text. A part that begins within a character can't be decoded by itself and fails."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for batch in batches:
            yield batch, _decoded(vocabulary(model), batch.column("part"), batch.column("ids"))

    return with_results(encoded, "n_tokens long, text_crc32 long, text string", work)
