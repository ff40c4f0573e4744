"""SentencePiece encoding and decoding over a suffix array.

The distinct words of a batch are written one after another and their suffixes sorted.
In that order all occurrences of a piece stand together, so two binary searches for each
piece of the vocabulary find every place where it fits. Each place is an edge from its
first to its last character. Sorted by position, the edges are relaxed from left to
right: of those that end at a character, exactly one agrees with the vocabulary's merge
order and with the best path to its own start. The ids equal those that the piece
model's own encoder gives.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.texts import blocks

SPACE = "▁"
_NEVER = 1 << 60
#: Distinct words whose ids a Python worker remembers before it starts afresh.
_REMEMBERED = 400_000


class Pieces:
    """A byte-pair piece vocabulary with the order of its merges.

    Pieces are numbered from short to long; the number after the last stands for any
    character without a piece, which is written as its bytes.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int]):
        self.pieces, self.byte_ids = pieces, np.array(byte_ids, np.int32)
        plain = {p: i for i, p in enumerate(pieces) if i not in special and i not in set(byte_ids)}
        #: Runs of spaces merge last and from the left, so they are put together after all words.
        self.runs = {len(p): i for p, i in plain.items() if set(p) == {SPACE}}
        plain = {p: i for p, i in plain.items() if len(p) == 1 or set(p) != {SPACE}}
        merges = sorted((p for p in plain if len(p) > 1), key=lambda p: -scores[plain[p]])
        rank = {p: 0 for p in plain if len(p) == 1} | {p: r for r, p in enumerate(merges, 1)}
        parts = {p: s for p in sorted(plain, key=len) if (s := _last_merge(p, rank)) is not None}
        self.words = list(parts)
        number = {p: i for i, p in enumerate(self.words)}
        self.ids = np.array([plain[p] for p in self.words], np.int32)
        self.rank = np.array([rank[p] for p in self.words] + [0])
        self.left = np.array([number.get(parts[p][0], i) for i, p in enumerate(self.words)] + [len(number)])
        self.right = np.array([number.get(parts[p][1], i) for i, p in enumerate(self.words)] + [len(number)])
        joins = {number[p[:i]] * self.base + number[p[i:]]: rank[p] for p in self.words for i in range(1, len(p))
                 if p[:i] in number and p[i:] in number}
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_ranks = np.array([joins[k] for k in self.join_keys.tolist()])

    @property
    def base(self) -> int:
        return len(self.words) + 1

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read the vocabulary of a byte-pair model with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [i for i in ids if model.is_byte(i)],
                   {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)})

    def space_run(self, length: int) -> list[int]:
        """Ids of a run of spaces: the leftmost pair that makes a piece is merged until none does."""
        parts = [1] * length
        while i := next((i for i in range(1, len(parts)) if parts[i - 1] + parts[i] in self.runs), 0):
            parts[i - 1:i + 1] = [parts[i - 1] + parts[i]]
        return [self.runs[n] for n in parts]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece a can stand before piece b: no merge across their border comes first.

        Undoes the merges of both pieces next to the border, latest first, and looks
        for a merge across it that would have had its turn before the one undone.
        """
        out = np.ones(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(rows):
            key = a * self.base + b
            at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            crossed = (self.join_keys[at] == key) & (self.join_ranks[at] < limit)
            out[rows[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            undo_a = ra > rb
            # On a tie the merge further left has its turn first.
            limit = np.where(undo_a, ra, rb + 1)
            more = ~crossed & ((ra > 0) | (rb > 0))
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            rows, limit = rows[more], limit[more]
        return out


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merge into the piece last; None if merging its characters never makes it."""
    parts, last = list(piece), ("", "")
    while len(parts) > 1:
        best, i = min((rank.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
        if best == _NEVER:
            return None
        last = parts[i], parts[i + 1]
        parts[i:i + 2] = ["".join(last)]
    return last


class Encoder:
    """Encodes batches of texts and remembers the ids of the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces.words])
        self.letters = np.zeros((len(pieces.words), self.sizes.max()), np.uint32)
        for i, p in enumerate(pieces.words):
            self.letters[i, :len(p)] = list(map(ord, p))
        self.pair_keys = np.full(1 << 21, -1, np.int64)
        self.pair_fits = np.zeros(1 << 21, bool)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end."""
        words, counts = [], []
        for text in texts:
            own = _words(text)
            words += own
            counts.append(len(own))
        new = list(set(words).difference(self.number))
        if new:
            if len(self.number) > _REMEMBERED:
                self.forget()
                new = list(set(words))
            ids, sizes = self._encode_words(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        ids, ends = _gather(self.ids, self.starts[at], self.starts[at + 1] - self.starts[at])
        return ids, np.append(0, ends)[np.cumsum(counts, dtype=np.int64)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and how many each has; long lists go part by part."""
        done = [self._encode_block(part) for part in blocks(words, 1 << 18)]
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])

    def _keys(self, codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """What suffixes and pieces are compared by: their characters, as many to a 64-bit key as fit.

        Returns the keys of all suffixes, the pieces whose characters all occur, and for
        these the keys that stand before and behind all suffixes they begin.
        """
        present = np.flatnonzero(np.bincount(codes))
        number = np.zeros(max(int(present[-1]), int(self.letters.max())) + 1, np.uint64)
        number[present] = np.arange(1, len(present) + 1)
        bits = int(len(present) + 1).bit_length()
        each, width = 64 // bits, self.letters.shape[1]

        def packed(letters: list[np.ndarray]) -> list[np.ndarray]:
            keys = []
            for i in range(0, width, each):
                key = letters[i].copy()
                for j in range(i + 1, i + each):
                    key <<= np.uint64(bits)
                    if j < width:
                        key |= letters[j]
                keys.append(key)
            return keys

        text = np.append(number[codes], np.zeros(width, np.uint64))
        inside = np.arange(width) < self.sizes[:, None]
        written = number[self.letters]
        found = np.flatnonzero(((written > 0) | ~inside).all(axis=1))
        first = np.where(inside[found], written[found], np.uint64(0))
        behind = np.where(inside[found], written[found], np.uint64((1 << bits) - 1))
        return (packed([text[i:i + len(codes)] for i in range(width)]), found, packed(list(first.T)),
                packed(list(behind.T)))

    @staticmethod
    def _search(order: np.ndarray, keys: list[np.ndarray], wanted: list[np.ndarray],
                equal: bool) -> np.ndarray:
        """For each wanted string, how many suffixes stand before it, or are equal to it if so asked."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix = order[np.minimum(middle, len(order) - 1)]
            before, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, own in zip(keys, wanted, strict=True):
                found = key[suffix]
                before |= same & (found < own)
                same &= found == own
            before |= same & equal
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return low

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``Pieces.compatible`` with a table of earlier answers."""
        a = a.astype(np.int64)
        key = a * self.pieces.base + b
        slot = (key * 0x9E3779B1 >> 7) & (len(self.pair_keys) - 1)
        unknown = np.flatnonzero(self.pair_keys[slot] != key)
        fits = self.pair_fits[slot]
        if len(unknown):
            fits[unknown] = self.pieces.compatible(a[unknown], b[unknown])
            # Two pairs may share a slot; one of them wins it with its own answer.
            self.pair_keys[slot[unknown]] = key[unknown]
            won = unknown[self.pair_keys[slot[unknown]] == key[unknown]]
            self.pair_fits[slot[won]] = fits[won]
        return fits

    def _encode_block(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(len(codes)) - np.repeat(begins, sizes)
        keys, found, before, behind = self._keys(codes)
        order = np.lexsort(keys[::-1]).astype(np.int32)
        low, high = self._search(order, keys, before, False), self._search(order, keys, behind, True)
        starts, _ = _gather(order, low, high - low)
        pieces = np.repeat(found.astype(np.int32), high - low)
        unknown = np.ones(len(codes), bool)
        unknown[starts[self.sizes[pieces] == 1]] = False
        unknown = np.flatnonzero(unknown).astype(np.int32)
        starts = np.concatenate([starts, unknown])
        pieces = np.concatenate([pieces, np.full(len(unknown), len(self.sizes), np.int32)])
        ends = starts + np.append(self.sizes, 1).astype(np.int32)[pieces]
        # A step relaxes the edges that end at the same distance from their word's start.
        by_end = np.argsort(depth := inside[ends - 1].astype(np.int32), kind="stable")
        starts, pieces, ends = starts[by_end], pieces[by_end], ends[by_end]
        bounds = np.append(0, np.cumsum(np.bincount(depth)))
        last, came = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
        first = inside == 0
        for a, b in zip(bounds, bounds[1:], strict=False):
            start, piece, end = starts[a:b], pieces[a:b], ends[a:b]
            good = first[start]
            inner = np.flatnonzero(~good)
            good[inner] = self._fits(last[start[inner]], piece[inner])
            last[end[good]], came[end[good]] = piece[good], start[good]
        path, at = np.zeros(len(codes) + 1, bool), begins + sizes
        while len(at):
            path[at] = True
            at = came[at]
            at = at[~first[at]]
        return self._written(codes, last, np.flatnonzero(path), begins + sizes)

    def _written(self, codes, last, ends, word_ends) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers as ids: unknown characters as bytes, runs of spaces put together."""
        piece = last[ends]
        bytes_of = {c: chr(c).encode("utf-8", "replace") for c in np.unique(codes[ends[piece == len(self.sizes)] - 1])}
        count = np.ones(len(piece), np.int64)
        for code, raw in bytes_of.items():
            count[(piece == len(self.sizes)) & (codes[ends - 1] == code)] = len(raw)
        space = self.pieces.runs.get(1, -1)
        ids = np.repeat(np.append(self.pieces.ids, -1)[piece], count)
        at = np.cumsum(count) - count
        for code, raw in bytes_of.items():
            rows = at[(piece == len(self.sizes)) & (codes[ends - 1] == code)]
            for i, byte in enumerate(raw):
                ids[rows + i] = self.pieces.byte_ids[byte]
        words = np.searchsorted(word_ends, ends)
        sizes = np.bincount(words, count, len(word_ends)).astype(np.int64)
        double = np.flatnonzero((ids[1:] == space) & (ids[:-1] == space))
        if len(double):
            ids, sizes = self._joined(ids, sizes, np.unique(np.repeat(np.arange(len(sizes)), sizes)[double]), space)
        return ids, sizes

    def _joined(self, ids, sizes, words, space) -> tuple[np.ndarray, np.ndarray]:
        """Merge the spaces at the start of the given words into runs."""
        ends, most = np.cumsum(sizes), max(self.pieces.runs)
        parts, done, sizes = [], 0, sizes.copy()
        for word in words.tolist():
            start, end = ends[word] - sizes[word], ends[word]
            run = int(np.argmax(np.append(ids[start:end] != space, True)))
            joined = [self.pieces.runs[most]] * (run // most) + self.pieces.space_run(run % most)
            parts += [ids[done:start], np.array(joined, np.int32)]
            done, sizes[word] = start + run, sizes[word] - run + len(joined)
        return np.concatenate([*parts, ids[done:]]), sizes


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[start:start + count] of every row, one after another, and where each ends."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)], ends


def _words(text: str) -> list[str]:
    """The text cut before every run of spaces, with a space before the first word."""
    if not text:
        return []
    parts = text.replace(" ", SPACE).split(SPACE)
    if "" not in parts:
        return [SPACE + p for p in parts]
    words, spaces = [], ""
    for part in parts:
        spaces += SPACE
        if part:
            words.append(spaces + part)
            spaces = ""
    return [*words, spaces] if spaces else words


_encoders: dict[tuple, Encoder] = {}


def _encoder(pieces: Pieces) -> Encoder:
    """This process's encoder for a vocabulary; it outlives a task."""
    key = (hash(tuple(pieces.pieces)), len(pieces.join_keys))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(pieces)
    return _encoders[key]


def _encoded(pieces: Pieces, texts: list[str]) -> pa.ListArray:
    encoder, ids, ends = _encoder(pieces), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in blocks(texts, 1 << 21):
        own, own_ends = encoder.encode(part)
        ids.append(own)
        ends.append(own_ends + ends[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids)))


class Decoder:
    """Writes ids as text. Ids outside the vocabulary, and null ones, write nothing."""

    def __init__(self, pieces: Pieces):
        raw = [p.replace(SPACE, " ").encode() for p in pieces.pieces]
        for value, i in enumerate(pieces.byte_ids.tolist()):
            raw[i] = bytes([value])
        known = {*pieces.ids.tolist(), *pieces.byte_ids.tolist(), *pieces.runs.values()}
        raw = [r if i in known else b"" for i, r in enumerate(raw)] + [b""]
        self.sizes = np.array([len(r) for r in raw])
        self.starts, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(raw), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self.sizes)), ids, len(self.sizes) - 1)
        # The first piece begins with the space that encoding puts before every text.
        return _gather(self.data, self.starts[ids], self.sizes[ids])[0].tobytes()[1:].decode("utf-8", "replace")

    def texts(self, column: pa.ListArray) -> list[str]:
        return [self.decode(ids.values.fill_null(-1).to_numpy(zero_copy_only=False)) for ids in column]


def encode(pieces: Pieces) -> Callable[[Column], Column]:
    """A column function from text to the ids of its pieces; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def apply(texts: pa.Array) -> pa.Array:
        return _encoded(pieces, texts.to_pylist())

    return lambda text: apply(F.coalesce(text.cast("string"), F.lit("")))


def decode(pieces: Pieces) -> Callable[[Column], Column]:
    """A column function from ids to text, the inverse of :func:`encode`; null becomes empty.

    The one text that does not come back as it was is one that holds the space mark
    itself, which becomes a space.
    """
    decoder = Decoder(pieces)

    @F.arrow_udf("string")
    def apply(ids: pa.Array) -> pa.Array:
        return pa.array(decoder.texts(ids), pa.string())

    return lambda ids: apply(F.coalesce(ids, F.array().cast("array<int>")))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, ids, n_tokens, and lossless.

    ``lossless`` tells whether decoding the ids gives the text again. A null text
    counts as an empty one, without ids. Other columns of ``docs`` are not read.
    """
    decoder = Decoder(pieces)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def apply(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        ids = _encoded(pieces, texts)
        same = [text == decoder.decode(own.values.to_numpy()) for text, own in zip(texts, ids, strict=True)]
        return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "lossless"])

    return (docs.select(F.col(id_col).alias("doc_id"), apply(F.coalesce(F.col(text_col), F.lit(""))).alias("t"))
            .select("doc_id", "t.ids", F.size("t.ids").alias("n_tokens"), "t.lossless"))
