"""Score documents with two co-trained classifiers: one reads the text, one the metadata.

Both start from labelled documents. In every round both score all unlabelled
documents, and each view labels those that it is sure of for the other to learn from
as well. At last the two scores are calibrated together on labelled documents
that neither view has seen, which gives each document one probability.

The views are sparse logistic regressions on yes/no features. They are fitted
on the driver from a bounded sample of labelled rows: ``SAMPLE_LABELLED`` with known
labels and ``SAMPLE_TAUGHT`` with labels from each view, half of them rejects where
there are enough. Scoring runs on all documents in place, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.repeats import Words
from quarry.llm.tables import stored
from quarry.llm.text import expand, list_array, text_slices

SAMPLE_LABELLED = 8_000
SAMPLE_TAUGHT = 3_000
ROUNDS = 3
SURE = 0.97
MAX_FEATURES = 3_000
MIN_DOCUMENTS = 4
REMEMBERED_WORDS = 200_000
STEMS = (4, 5)
WORD, STEM, SIGNS = (zlib.crc32(kind) for kind in (b"w ", b"s ", b"p "))  # where the hashes of each kind start
METADATA = ("lang", "source", "n_chars")

LONG_WORD = 32
CRC_TABLE = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], dtype=np.uint32)
IS_LETTER = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def word_features(word: bytes) -> list[int]:
    """Features of one word: its letters, their first four and five, and the signs around them."""
    text = word.decode("utf-8", "replace")
    letters = "".join(filter(str.isalnum, text))
    if text.startswith(letters):  # most words: letters, then signs if any
        core, signs = letters.lower(), text[len(letters) :]
    else:
        signs = "".join(c for c in text if not c.isalnum())
        core = text.strip(signs).lower()
    found = [zlib.crc32(core.encode(), WORD)] if core else []
    letters = core if core.isalnum() else "".join(filter(str.isalnum, core))
    found += [zlib.crc32(letters[:n].encode(), STEM) for n in STEMS if len(letters) > n]
    return [*found, zlib.crc32(signs[:4].encode(), SIGNS)] if signs else found


@lru_cache(maxsize=REMEMBERED_WORDS)
def shape_features(n: int, distinct: int, again: int) -> list[int]:
    """Features of a text of ``n`` words as a whole: how varied it is and how often a word follows itself."""
    found = [f"distinct {10 * distinct // max(n, 1)} of {min(n.bit_length(), 9)}", f"again {min(10, 20 * again // max(n, 1))}", f"empty {n == 0}"]
    return [zlib.crc32(f.encode()) for f in found]


def _crc32(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """``zlib.crc32`` of many short stretches of ``data`` at once, byte by byte; long ones are hashed alone."""
    found = np.full(len(start), seed ^ 0xFFFFFFFF, dtype=np.uint32)
    order = np.argsort(-length, kind="stable")
    order = order[np.count_nonzero(length > LONG_WORD) :]
    at, state = start[order], found[order]
    longer = len(order) - np.cumsum(np.bincount(length[order], minlength=LONG_WORD + 1))  # stretches of more than i bytes
    for i, n in enumerate(longer[longer > 0].tolist()):
        state[:n] = CRC_TABLE[(state[:n] ^ data[at[:n] + i]) & 0xFF] ^ (state[:n] >> 8)
    found[order] = state
    found ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(length > LONG_WORD).tolist():
        found[i] = zlib.crc32(data[start[i] : start[i] + length[i]].tobytes(), seed)
    return found


def ascii_word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``word_features`` of many words at once, as pairs of word number and feature.

    A space follows every word. Words with other than ASCII characters are left out.
    """
    raw = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    plain = np.bincount(word[raw >= 128], minlength=len(words)) == 0
    lower, letter = LOWER[raw], np.flatnonzero(IS_LETTER[raw])
    sign = np.flatnonzero(~IS_LETTER[raw] & (raw != 32))

    n_letters, n_signs = (np.bincount(word[at], minlength=len(words)) for at in (letter, sign))
    first_letter, first_sign = np.cumsum(n_letters) - n_letters, np.cumsum(n_signs) - n_signs
    letters, signs = lower[letter], raw[sign]
    found = []

    def add(which: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray, kind: int) -> None:
        found.append((which, _crc32(data, start, length, kind)))

    named = np.flatnonzero(plain & (n_letters > 0))
    start = letter[first_letter[named]]
    add(named, lower, start, letter[first_letter[named] + n_letters[named] - 1] + 1 - start, WORD)
    for n in STEMS:
        longer = np.flatnonzero(plain & (n_letters > n))
        add(longer, letters, first_letter[longer], np.full(len(longer), n), STEM)
    signed = np.flatnonzero(plain & (n_signs > 0))
    add(signed, signs, first_sign[signed], np.minimum(n_signs[signed], 4), SIGNS)
    return np.concatenate([w for w, _ in found]), np.concatenate([f for _, f in found]).astype(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


class _Features:
    """Features of texts; with ``only``, those that a model uses."""

    def __init__(self, only: Iterable[int] | None = None) -> None:
        self.only = None if only is None else np.array(sorted(only), dtype=np.int64)
        self.other: dict[bytes, list[int]] = {}  # of words with other than ASCII characters

    def _remembered(self, word: bytes) -> list[int]:
        found = self.other.get(word)
        if found is None:
            if len(self.other) >= REMEMBERED_WORDS:
                self.other.clear()
            found = self.other[word] = word_features(word[:-1])
        return found

    def _of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of features of each word, and all features in the order of the words."""
        word, found = ascii_word_features(words)
        others = [i for i, w in enumerate(words) if not w.isascii()]
        theirs = [self._remembered(words[i]) for i in others]
        word = np.r_[word, np.repeat(np.array(others, dtype=np.int64), np.fromiter(map(len, theirs), np.int64, len(theirs)))]
        found = np.r_[found, np.fromiter(chain.from_iterable(theirs), np.int64)]
        used = self._used(found)
        word, found = word[used], found[used]
        return np.bincount(word, minlength=len(words)), found[np.argsort(word, kind="stable")]

    def _used(self, found: np.ndarray) -> np.ndarray:
        if self.only is None:
            return np.ones(len(found), dtype=bool)
        if not len(self.only):
            return np.zeros(len(found), dtype=bool)
        return self.only[np.minimum(np.searchsorted(self.only, found), len(self.only) - 1)] == found

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct features of some texts, as pairs of text and feature in order."""
        words = Words(texts)
        text, kinds = words.text_of(), max(len(words.distinct), 1)
        counts, flat = self._of_words(words.distinct.tolist())
        pairs = _distinct(text * kinds + words.number)
        owner, word = np.divmod(pairs, kinds)
        distinct = np.bincount(owner, minlength=len(texts))
        again = np.bincount(text[1:][(words.number[1:] == words.number[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
        shapes = [shape_features(*shape) for shape in zip(words.n_words.tolist(), distinct.tolist(), again.tolist(), strict=True)]
        shape_owner = np.repeat(np.arange(len(texts)), [len(s) for s in shapes])
        shape = np.fromiter(chain.from_iterable(shapes), np.int64)
        used = self._used(shape)

        if len(word):
            has = counts[word] > 0
            owner, word = owner[has], word[has]
        at = expand((np.cumsum(counts) - counts)[word], counts[word])
        both = _distinct((np.r_[np.repeat(owner, counts[word]), shape_owner[used]] << 32) | np.r_[flat[at], shape[used]])  # features are 32-bit numbers
        return both >> 32, both & 0xFFFFFFFF


def text_features(text: Column) -> Column:
    """The distinct features of each text as ``array<bigint>``."""

    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = _Features()
        for batch in batches:
            parts = []
            for texts in text_slices(batch):
                owner, found = seen.of(texts)
                parts.append(list_array(pa.array(found), np.bincount(owner, minlength=len(texts))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return F.arrow_udf(extracted, "array<bigint>")(text)


def metadata_features() -> Column:
    """Language, source and length class of a document, hashed; null is a value like any other."""
    length = F.when(F.col("n_chars") > 0, F.floor(F.log2(F.col("n_chars")))).cast("string")
    values = {"lang": F.col("lang"), "source": F.col("source"), "n_chars": length}
    return F.array(*[F.crc32(F.concat(F.lit(f"{name} "), F.coalesce(values[name], F.lit("none")))) for name in METADATA])


@dataclass
class View:
    """A fitted view: weights by feature, and the bias."""

    weights: dict[int, float]
    bias: float

    def score(self, features: Iterable[int]) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_view(rows: list[np.ndarray], labels: np.ndarray, penalty: float = 2e-4, steps: int = 120) -> View:
    """Sparse logistic regression by accelerated proximal gradient steps.

    Only features of at least ``MIN_DOCUMENTS`` documents take part, at most
    ``MAX_FEATURES`` of them: those whose shares among both classes differ most
    clearly. With one class alone the view is that class's bias.
    """
    n, positive = len(rows), float(labels.sum())
    rate = (positive + 0.5) / (n + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not 0 < positive < n:
        return View({}, bias)
    flat = np.concatenate(rows)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    names, column = np.unique(flat, return_inverse=True)
    count = np.bincount(column)
    hits = np.bincount(column, labels[row])
    share = count / n
    gap = np.abs(hits / positive - (count - hits) / (n - positive)) / np.sqrt(np.maximum(share * (1 - share), 1e-9))
    gap[count < MIN_DOCUMENTS] = 0
    chosen = np.sort(np.argsort(-gap, kind="stable")[:MAX_FEATURES])
    chosen = chosen[gap[chosen] > 0]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]

    width = len(chosen)
    # The step is bounded by the mean number of features, which bounds the curvature in practice.
    step = 4 / (1 + max(1.0, np.bincount(row, minlength=n).mean()))
    weights = ahead = np.zeros(width)
    bias_ahead, momentum = bias, 1.0
    for _ in range(steps):
        error = _sigmoid(np.bincount(row, ahead[column], n) + bias_ahead) - labels
        moved = ahead - step * np.bincount(column, error[row], width) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = bias_ahead - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, bias_ahead = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    kept = np.flatnonzero(weights)
    return View(dict(zip(names[chosen[kept]].tolist(), weights[kept].tolist(), strict=True)), float(bias))


@dataclass
class CoTrained:
    """Both views and how their scores combine: ``bias + a * text + b * metadata`` is the log odds of a reject."""

    text: View
    metadata: View
    combine: tuple[float, float, float]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of labels on the two scores by Newton steps with a weak pull to equal trust."""
    inputs = np.column_stack([np.ones(len(scores)), np.clip(scores, -12, 12)])
    start = np.array([0.0, 1.0, 0.0])
    weights = start.copy()
    for _ in range(30):
        p = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (p - labels) + (weights - start)
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(3)
        weights = weights - np.linalg.solve(curvature, gradient)
    return tuple(weights.tolist())


Row = tuple[np.ndarray, np.ndarray, int]  # text features, metadata features, label


def co_train(labelled: list[Row], teach: Callable[[list[View]], list[list[Row]]], rounds: int = ROUNDS) -> CoTrained:
    """Fit both views on labelled rows and let them teach each other.

    ``teach`` gives, for each view, rows that the other one labelled. Every fifth labelled row is held back for the calibration. Without labelled
    rows nothing speaks for a reject, and its probability is 0.
    """
    if not labelled:
        return CoTrained(View({}, 0.0), View({}, 0.0), (-np.inf, 0.0, 0.0))
    held = labelled[::5]
    taught = [row for i, row in enumerate(labelled) if i % 5]
    truth = np.array([label for *_, label in taught], dtype=np.float64)
    lessons: list[list[Row]] = [[], []]
    views: list[View] = []
    for k in range(rounds):
        lessons = teach(views) if k else lessons
        views = [
            fit_view([row[v] for row in taught + lessons[v]], np.concatenate([truth, np.array([label for *_, label in lessons[v]], dtype=np.float64)]))
            for v in (0, 1)
        ]
    scores = np.array([[views[v].score(row[v].tolist()) for v in (0, 1)] for row in held]).reshape(-1, 2)
    return CoTrained(*views, _calibrate(scores, np.array([label for *_, label in held], dtype=np.float64)))


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained:
    """Fit on a sample of ``docs`` (``doc_id, text, lang, source, n_chars``) and ``labels`` (``doc_id, quality, toxic``).

    A document is to be rejected when its quality is 0 or it is toxic. The
    sample holds at most ``SAMPLE_LABELLED`` documents, chosen by a hash of their
    ids; all others can be taught. Labels without a document,
    null labels and null ids are left out; of repeated labels of a document the worst counts.
    """
    reject = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(reject).alias("label")).where("label is not null")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    draw = F.xxhash64("doc_id", F.lit(7))

    def rows_of(chosen: DataFrame, read_text: bool) -> list[Row]:
        """The features of the ``chosen`` documents (``doc_id, label``, a bounded number); of rows that repeat an id, the first text."""
        words = text_features(F.col("text")) if read_text else F.array().cast("array<bigint>")
        found = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "lang", "source", "n_chars", "label")).alias("doc"))
        rows = found.select("doc_id", "doc.*").select("doc_id", "label", words.alias("words"), metadata_features().alias("facts"))
        table = rows.toArrow().sort_by("doc_id")
        features = [[x.values.to_numpy().astype(np.uint32) for x in table.column(c)] for c in ("words", "facts")]
        return list(zip(*features, table.column("label").to_pylist(), strict=True))

    def teach(views: list[View]) -> list[list[Row]]:
        text, metadata = _text_score(F.col("text"), views[0]), _metadata_score(views[1])
        scores = stored(docs.where("doc_id is not null").select("doc_id", text.alias("text"), metadata.alias("metadata")), "scores")
        unlabelled = scores.join(known, "doc_id", "left_anti")
        sure = float(np.log(SURE / (1 - SURE)))
        lessons = []
        for teacher in ("metadata", "text"):
            said = unlabelled.select("doc_id", F.col(teacher).alias("score")).where(F.abs("score") >= sure)
            sides = [said.where(side).orderBy(draw).limit(SAMPLE_TAUGHT // 2).select("doc_id", F.lit(label).alias("label")) for label, side in enumerate(("score < 0", "score > 0"))]
            lessons.append(rows_of(sides[0].unionByName(sides[1]).groupBy("doc_id").agg(F.max("label").alias("label")), teacher == "metadata"))
        return lessons

    return co_train(rows_of(known.orderBy(draw).limit(SAMPLE_LABELLED), True), teach)


def _metadata_score(view: View) -> Column:
    score = F.lit(view.bias)
    if not view.weights:
        return score
    known = F.create_map(*[F.lit(x) for pair in view.weights.items() for x in pair])
    return F.aggregate(metadata_features(), score, lambda total, f: total + F.coalesce(F.try_element_at(known, f), F.lit(0.0)))


def _text_score(text: Column, view: View) -> Column:
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = _Features(view.weights)
        names = np.array(sorted(view.weights), dtype=np.int64)
        weights = np.array([view.weights[name] for name in names.tolist()])
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_slices(batch):
                owner, found = seen.of(texts)
                scores.append(view.bias + np.bincount(owner, weights[np.searchsorted(names, found)] if len(found) else None, len(texts)))
            yield pa.array(np.concatenate(scores), pa.float64())

    return F.arrow_udf(scored, "double")(text)


def with_quality(docs: DataFrame, model: CoTrained, column: str, limit: float = 0.5) -> DataFrame:
    """``docs`` plus ``column``, a struct of both views' scores, the ``probability`` of a reject and ``rejected``.

    All rows and other columns stay. Null and empty texts and unknown metadata
    are scored like any other; they just have few features.
    """
    bias, by_text, by_metadata = model.combine
    facts = _metadata_score(model.metadata)
    text_score = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), F.col(column)))
    odds = F.lit(bias) + text_score * by_text + F.greatest(F.lit(-12.0), F.least(F.lit(12.0), facts)) * by_metadata
    probability = 1 / (1 + F.exp(-odds))
    return docs.withColumn(column, _text_score(F.col("text"), model.text)).withColumn(
        column,
        F.struct(
            F.col(column).alias("text_score"),
            facts.alias("metadata_score"),
            probability.alias("probability"),
            (probability >= limit).alias("rejected"),
        ),
    )
