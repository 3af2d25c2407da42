"""Encode texts into the ids of a SentencePiece BPE model, and decode them.

The ids equal those of the sentencepiece library. The merging is done here, on
flat numpy arrays that hold the symbols of many words at once. In each round
every word finds the smallest rank among its neighbouring pairs, merges all
pairs of that rank from the left, and closes the gaps; a word without a pair
left leaves the arrays. Only distinct words are merged, and a task remembers
the ones it has seen.

A text splits into words before a space that follows another character and
around line breaks, because no piece of the vocabulary reaches across. This is
checked when a model is read; a model with such pieces treats each text as one
word.

Results go back to Spark a slice of texts at a time. A batch of texts may be
large, and its ids and decoded texts together are several times its size.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.text import expand, list_array, text_slices

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
HASH_FACTOR = np.int64(0x1E3779B97F4A7C15)
WORDS_AT_ONCE = 20_000
REMEMBERED_WORDS = 80_000
ROWS_AT_ONCE = 500


class PieceModel:
    """The merge table and the pieces of one model file, given as its bytes."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.end_id, self.unknown_id = library.eos_id(), library.unk_id()
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        if not library.is_byte(int(self.byte_ids[0])):
            raise ValueError("only models that spell unknown characters in bytes are supported")

        plain = {name: i for i, name in enumerate(names) if not special[i]}
        inside = [name.lstrip(SPACE) for name in plain]
        apart = not any(SPACE in name or ("\n" in name and len(name) > 1) for name in inside)
        self.words = re.compile(r" *[^ \n]+| +|\n" if apart else r"(?s).+")

        # Single characters that only occur inside longer pieces are symbols too.
        symbols = dict(plain)
        for char in sorted({c for name in plain for c in name} - plain.keys()):
            symbols[char] = size + len(symbols) - len(plain)
        self.width = size + len(symbols)
        chars = sorted((ord(s), i) for s, i in symbols.items() if len(s) == 1)
        self.char_codes = np.array([c for c, _ in chars], dtype=np.int64)
        self.char_symbols = np.array([i for _, i in chars], dtype=np.int64)
        self.names = {i: s for s, i in symbols.items()}
        self.size = size

        order = {score: rank for rank, score in enumerate(sorted({-library.get_score(i) for i in plain.values()}))}
        rank_of = {i: order[-library.get_score(i)] for i in plain.values()}
        pairs, in_turn = {}, set()
        for name, merged in plain.items():
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is None or right is None:
                    continue
                pairs[left * self.width + right] = (rank_of[merged], merged)
                # Merging `left` opens a pair that must come first: its occurrences can't merge at once.
                in_turn.update(part for part in (left, right) if rank_of.get(part, -1) >= rank_of[merged])
        self.pairs = pairs
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.no_pair = len(keys)
        self.pair_keys = np.r_[keys, -2]
        self.pair_ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NO_RANK], dtype=np.int64)
        self.pair_merged = np.array([pairs[k][1] for k in keys.tolist()] + [-1], dtype=np.int64)
        self.pair_in_turn = np.isin(self.pair_merged, np.array(sorted(in_turn), dtype=np.int64))
        self._fill_hash_table(keys)

        spelled = [bytes([int(n[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        spelled[self.unknown_id] = " ⁇ ".encode()
        self.spelled = pa.array(spelled, pa.large_binary())
        self.silent = np.array([library.is_control(i) for i in range(size)])
        for sample in (" a  b\n", "x <s> é　"):
            ids, _ = self.encode_words(self.split(sample))
            if ids.tolist() != library.encode(sample):
                raise ValueError("the model normalizes texts in a way that is not supported")

    def _fill_hash_table(self, keys: np.ndarray) -> None:
        """Open addressing: a pair's row lies at its hash or in the next slots after it."""
        bits = max(4, int(len(keys) * 4).bit_length())
        self.hash_mask, self.hash_shift = (1 << bits) - 1, 63 - bits
        self.hash_rows = np.full(1 << bits, self.no_pair)
        waiting = np.arange(len(keys))
        slot = (keys * HASH_FACTOR >> self.hash_shift) & self.hash_mask
        while len(waiting):
            free = self.hash_rows[slot[waiting]] == self.no_pair
            self.hash_rows[slot[waiting[free]]] = waiting[free]
            waiting = waiting[self.hash_rows[slot[waiting]] != waiting]
            slot[waiting] = (slot[waiting] + 1) & self.hash_mask

    def split(self, text: str) -> list[str]:
        """The words of a text; the library puts a space before every text."""
        return self.words.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        if len(words) > WORDS_AT_ONCE:
            parts = [self.encode_words(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
            ids, counts = zip(*parts, strict=True)
            return np.concatenate(ids), np.concatenate(counts)
        chars = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        at = np.minimum(np.searchsorted(self.char_codes, chars), len(self.char_codes) - 1)
        # A character outside the vocabulary stays as its negative code and never merges.
        symbols = np.where(self.char_codes[at] == chars, self.char_symbols[at], -chars - 1)
        symbols, word = self._merged(symbols, word)
        return self._ids(symbols, word, len(words))

    def _pair_at(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table; the last row stands for no pair."""
        keys = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        slot = (keys * HASH_FACTOR >> self.hash_shift) & self.hash_mask
        at = self.hash_rows[slot]
        missed = np.flatnonzero((self.pair_keys[at] != keys) & (at != self.no_pair))
        while len(missed):
            slot[missed] = (slot[missed] + 1) & self.hash_mask
            at[missed] = self.hash_rows[slot[missed]]
            missed = missed[(self.pair_keys[at[missed]] != keys[missed]) & (at[missed] != self.no_pair)]
        return at

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges of the words given as flat symbols with their word numbers."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        at = np.full(len(symbols), self.no_pair)
        inner = np.flatnonzero(word[1:] == word[:-1])
        at[inner] = self._pair_at(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[first, len(word)])
            ranks = self.pair_ranks[at]
            best = np.minimum.reduceat(ranks, first)
            hit = (ranks == np.repeat(best, length)) & (at != self.no_pair)
            in_turn = np.zeros(len(first), dtype=bool)
            careful = np.searchsorted(first, np.flatnonzero(hit & self.pair_in_turn[at]), side="right") - 1
            in_turn[careful[1:][careful[1:] == careful[:-1]]] = True  # a single merge needs no care
            over = (best == NO_RANK) | in_turn
            if over.any():
                for k in np.flatnonzero(in_turn):
                    ordered = self._merged_in_order(symbols[first[k] : first[k] + length[k]].tolist())
                    done.append((np.array(ordered, dtype=np.int64), np.full(len(ordered), word[first[k]])))
                whole = np.repeat(over & ~in_turn, length)
                done.append((symbols[whole], word[whole]))
                stay = np.repeat(~over, length)
                symbols, word, hit, at = symbols[stay], word[stay], hit[stay], at[stay]
                if not len(symbols):
                    break
            # Of touching pairs the first, third, ... merge: each takes the next one's left symbol.
            take = np.flatnonzero(hit)
            if len(take) > 1:
                run = np.flatnonzero(np.r_[True, np.diff(take) > 1])
                run_length = np.diff(np.r_[run, len(take)])
                take = take[(np.arange(len(take)) - np.repeat(run, run_length)) % 2 == 0]
            symbols[take] = self.pair_merged[at[take]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[take + 1] = False
            symbols, word, at = symbols[keep], word[keep], at[keep]
            new = take - np.arange(len(take))
            fresh = np.concatenate([new, np.maximum(new - 1, 0)])
            at[fresh] = self.no_pair
            fresh = fresh[fresh + 1 < len(word)]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            at[fresh] = self._pair_at(symbols[fresh], symbols[fresh + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merged_in_order(self, symbols: list[int]) -> list[int]:
        """Merge one word pair by pair, the smallest rank first and ties from the left."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and symbols[left] >= 0 and symbols[right] >= 0:
                if found := self.pairs.get(symbols[left] * self.width + symbols[right]):
                    heapq.heappush(waiting, (found[0], left, right, symbols[left], symbols[right]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        gone = [False] * len(symbols)
        while waiting:
            _, left, right, a, b = heapq.heappop(waiting)
            if gone[left] or gone[right] or after[left] != right or symbols[left] != a or symbols[right] != b:
                continue
            symbols[left] = self.pairs[a * self.width + b][1]
            gone[right] = True
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s, dropped in zip(symbols, gone, strict=True) if not dropped]

    def _ids(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids; a character without a piece is spelled in bytes."""
        spell = (symbols < 0) | (symbols >= self.size)
        counts = np.ones(len(symbols), dtype=np.int64)
        if spell.any():
            odd = [chr(-s - 1) if s < 0 else self.names[s] for s in symbols[spell].tolist()]
            counts[spell] = [len(c.encode()) for c in odd]
            symbols, word, spell = (np.repeat(x, counts) for x in (symbols, word, spell))
            symbols[spell] = self.byte_ids[np.frombuffer("".join(odd).encode(), dtype=np.uint8)]
        return symbols.astype(np.int32), np.bincount(word, minlength=n)

    def texts(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids (see ``decode``)."""
        lists = ids.fill_null([]) if ids.null_count else ids
        flat = lists.flatten()
        bounds = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        spelled = self.spelled.take(flat)
        _, offsets, data = spelled.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[: len(flat) + 1]
        raw, numbers = memoryview(data if data is not None else b""), flat.to_numpy()
        texts = []
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            while start < stop and self.silent[numbers[start]]:
                start += 1
            text = bytes(raw[at[start] : at[stop]]) if start < stop else b""
            if text[:1] == b" " and numbers[start] != self.unknown_id:
                text = text[1:]
            texts.append(text.decode("utf-8", "one-by-one"))
        return texts


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The tables of a model, built once per worker."""
    return PieceModel(model)


class _WordIds:
    """Ids of the distinct words met so far, as one flat array with a start and a length per word."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.flat = np.array([self.model.end_id], dtype=np.int32)
        self.counts = np.array([1], dtype=np.int64)  # word 0 is the end of a text

    def add(self, words: set[str]) -> None:
        if len(self.number) > REMEMBERED_WORDS:
            self.clear()
        if new := [w for w in words if w not in self.number]:
            ids, counts = self.model.encode_words(new)
            self.number.update(zip(new, range(len(self.counts), len(self.counts) + len(new)), strict=True))
            self.flat, self.counts = np.concatenate([self.flat, ids]), np.concatenate([self.counts, counts])

    def ids_of(self, texts: list[bytes]) -> pa.ListArray:
        """The ids of each text, the end id last."""
        split = [self.model.split(t.decode("utf-8", "replace")) for t in texts]
        self.add({w for words in split for w in words})
        numbers: list[int] = []
        for words in split:
            numbers.extend(map(self.number.__getitem__, words))
            numbers.append(0)
        flat = np.array(numbers, dtype=np.int64)
        counts = self.counts[flat]
        starts = np.cumsum(self.counts) - self.counts
        ends = np.cumsum(np.fromiter((len(words) + 1 for words in split), np.int64, len(split)))
        per_text = np.diff(np.r_[0, np.cumsum(counts)[ends - 1]])
        return list_array(pa.array(self.flat[expand(starts[flat], counts)]), per_text)


def encode(text: Column, model: bytes) -> Column:
    """The ids of each text with the end id last, as ``array<int>``.

    A null or empty text has the end id alone. Equal to the library's encoding
    without sampling. A text of any length is encoded whole.
    """

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = _WordIds(piece_model(model))
        for batch in batches:
            yield from map(seen.ids_of, text_slices(batch))

    return F.arrow_udf(encoded, "array<int>")(text)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``ids`` as ``encode`` gives them and ``decoded``, the text that ``decode`` makes of them.

    Both steps run in one Python worker. As two functions in a row they would
    take two workers per task, each with the tables of the model.
    """
    fields = [pa.field("ids", pa.list_(pa.int32())), pa.field("decoded", pa.string())]

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        seen = _WordIds(pieces)
        for batch in batches:
            for texts in text_slices(batch):
                ids = seen.ids_of(texts)
                yield pa.StructArray.from_arrays([ids, pa.array(pieces.texts(ids), pa.string())], fields=fields)

    return F.arrow_udf(both, "ids array<int>, decoded string")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that a row of ids stands for; null ids give the empty text.

    Control ids are silent, the space before the text is dropped, and bytes
    that are no UTF-8 become U+FFFD one by one.
    """

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array(pieces.texts(batch.slice(i, ROWS_AT_ONCE)), pa.string())

    return F.arrow_udf(decoded, "string")(ids)


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-by-one", _one_by_one)
