"""Toxicity scores for whole texts, from a small network trained in numpy.

A text is lower-cased and split into words; every word enters as a vector for
the word itself (if the training rows hold it often enough) next to one for its
characters (the mean over its hashed character n-grams), so that unseen forms
of a word still count. A gated recurrent network reads windows of words in both
directions, attention pools what it has seen, and the highest of all
overlapping windows decides the text's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.staging import sent_to_tasks
from tripwise.sources.tables import read_table

#: Score from which a text counts as toxic.
THRESHOLD = 0.7
#: Labelled rows used for training, half of them toxic if there are so many, and
#: the longest text among them in characters.
TRAIN_ROWS = 3_000
TRAIN_CHARS = 8_000
#: Words in a window, and words from one window's start to the next.
WINDOW, STRIDE = 64, 48
#: Width of a word vector, of a character vector and of the state in each direction.
WORD_DIM, CHAR_DIM, STATE = 8, 8, 8
#: Rows of the table of character n-grams, and the n-grams' lengths.
GRAM_ROWS, GRAM_SIZES = 1 << 14, (3, 4, 5)
#: Training texts that must hold a word for it to get a vector of its own.
MIN_WORD_TEXTS = 4
#: Words whose vectors a task remembers, and windows scored at once.
REMEMBERED, BATCH = 400_000, 2048

#: Bytes of words: A-Z lower-cased, ASCII punctuation and control characters as spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as lower-case UTF-8, without ASCII punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def char_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the n-gram table for all words in turn, and how many each word has.

    A word is framed by a start mark and two end marks, so that even an empty one has an n-gram; a word of any length gives all its n-grams.
    """
    framed = np.frombuffer(b"".join(b"\x02%b\x03\x03" % w for w in words), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 3
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(framed))
    rows, owners = [], []
    for size in GRAM_SIZES:
        fits = at[at + size <= ends]
        value = np.full(len(fits), 2166136261 + size, np.uint32)
        for i in range(size):
            value = (value ^ framed[fits + i]) * np.uint32(16777619)
        rows.append((value ^ (value >> np.uint32(15))) % GRAM_ROWS)
        owners.append(owner[fits])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(rows)[order].astype(np.int64), np.bincount(np.concatenate(owners), minlength=len(words))


def sum_by(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the values that share a row number, for each of ``count`` rows."""
    values = values.reshape(-1, values.shape[-1])
    return np.stack([np.bincount(rows.ravel(), column, count) for column in values.T], axis=1).astype(values.dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ToxicityModel:
    """Weights and the forward and backward pass. Word 0 stands for all words without a vector."""

    def __init__(self, vocabulary: list[bytes], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        wide = WORD_DIM + CHAR_DIM
        self.vocabulary = {w: i for i, w in enumerate(vocabulary, 1)}
        self.weights = {
            "words": draw(len(vocabulary) + 1, WORD_DIM, scale=0.1),
            "grams": draw(GRAM_ROWS, CHAR_DIM, scale=0.3),
            "out": draw(2 * STATE, scale=0.3),
            "bias": np.zeros(1, np.float32),
            "attend": draw(2 * STATE, scale=0.3),
        }
        for way in ("ahead", "back"):
            self.weights |= {
                f"{way}_in": draw(wide, 3 * STATE, scale=wide**-0.5),
                f"{way}_gates": draw(STATE, 2 * STATE, scale=STATE**-0.5),
                f"{way}_new": draw(STATE, STATE, scale=STATE**-0.5),
                f"{way}_bias": np.zeros(3 * STATE, np.float32),
            }

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Input vectors of distinct words, and what the backward pass needs."""
        ids = np.fromiter((self.vocabulary.get(w, 0) for w in words), np.int64, len(words))
        rows, counts = char_grams(words)
        sums = np.add.reduceat(self.weights["grams"][rows], np.cumsum(counts) - counts, axis=0)
        return np.hstack([self.weights["words"][ids], sums / counts[:, None]]), (ids, rows, counts)

    def _read(self, way: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each word, for inputs (word, window, 3 * STATE); padding keeps the state."""
        gates, new = self.weights[f"{way}_gates"], self.weights[f"{way}_new"]
        h = np.zeros((x.shape[1], STATE), np.float32)
        states, saved = np.empty((*x.shape[:2], STATE), np.float32), []
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            rz = sigmoid(x[t, :, : 2 * STATE] + h @ gates)
            r, z = rz[:, :STATE], rz[:, STATE:] * real[t, :, None]
            n = np.tanh(x[t, :, 2 * STATE :] + (r * h) @ new)
            saved.append((t, h, r, z, n))
            h = h + z * (n - h)
            states[t] = h
        return states, saved

    def logits(self, projected: dict[str, np.ndarray], ids: np.ndarray, real: np.ndarray, keep: bool = False):
        """Score of each window before the sigmoid. ids and real: (word, window)."""
        read = {way: self._read(way, projected[way][ids], real) for way in ("ahead", "back")}
        states = np.concatenate([read["ahead"][0], read["back"][0]], axis=2)
        focus = np.where(real, np.tanh(states) @ self.weights["attend"] * 4, -1e9)
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        logit = pooled @ self.weights["out"] * 4 + self.weights["bias"][0]
        return (logit, (read, states, share, pooled)) if keep else logit

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {way: vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("ahead", "back")}

    def gradients(self, vectors, back, ids, real, target) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the windows."""
        w = self.weights
        logit, (read, states, share, pooled) = self.logits(self.project(vectors), ids, real, keep=True)
        d_logit = ((sigmoid(logit) - target) / len(target)).astype(np.float32)
        grad = {"out": 4 * d_logit @ pooled, "bias": d_logit.sum(keepdims=True)}
        d_pooled = 4 * d_logit[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_focus = 4 * share * (d_share - (share * d_share).sum(axis=0))
        seen = np.tanh(states)
        grad["attend"] = np.einsum("tb,tbh->h", d_focus, seen)
        d_states = share[:, :, None] * d_pooled + d_focus[:, :, None] * w["attend"] * (1 - seen * seen)
        d_vectors = np.zeros_like(vectors)
        for way, part in (("ahead", slice(0, STATE)), ("back", slice(STATE, None))):
            gates, new = w[f"{way}_gates"], w[f"{way}_new"]
            d_gates, d_new, d_x = np.zeros_like(gates), np.zeros_like(new), np.zeros((*ids.shape, 3 * STATE), np.float32)
            d_h = np.zeros((ids.shape[1], STATE), np.float32)
            for t, h, r, z, n in reversed(read[way][1]):
                d_h = d_h + d_states[t, :, part]
                d_n = d_h * z * (1 - n * n)
                d_rh = d_n @ new.T
                d_rz = np.hstack([d_rh * h * r * (1 - r), d_h * (n - h) * z * (1 - z) * real[t, :, None]])
                d_new += (r * h).T @ d_n
                d_gates += h.T @ d_rz
                d_x[t] = np.hstack([d_rz, d_n])
                d_h = d_h * (1 - z) + d_rh * r + d_rz @ gates.T
            by_word = sum_by(ids, d_x, len(vectors))
            grad |= {f"{way}_gates": d_gates, f"{way}_new": d_new, f"{way}_bias": by_word.sum(axis=0), f"{way}_in": vectors.T @ by_word}
            d_vectors += by_word @ w[f"{way}_in"].T
        word_ids, rows, counts = back
        by_gram = np.repeat(d_vectors[:, WORD_DIM:] / counts[:, None], counts, axis=0)
        return grad | {
            "words": sum_by(word_ids, d_vectors[:, :WORD_DIM], len(w["words"])),
            "grams": sum_by(rows, by_gram, GRAM_ROWS),
        }


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of texts given as word ids: (ids, real), each (word, window), and each window's text."""
    starts = [np.arange(0, max(1, len(t) - WINDOW + STRIDE), STRIDE) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    before = np.cumsum([0, *map(len, texts)])
    first = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    at = first + np.arange(WINDOW)[:, None]
    real = at < np.array([len(t) for t in texts], np.int64)[owner]
    flat = np.concatenate([*texts, np.zeros(1, np.int64)])
    return np.where(real, flat[np.where(real, at + before[owner], 0)], 0), real, owner


def train(texts: list[str | None], toxic: list[int], epochs: int = 6, batch: int = 128, seed: int = 0) -> ToxicityModel | None:
    """Fit the network to labelled texts; None if they don't show both labels.

    A toxic text holds toxic words somewhere, a clean one nowhere. So in each
    round the highest window stands for its text, which makes clean texts give
    their hardest windows.
    """
    if len(set(toxic)) < 2:
        return None
    split = [split_words(t) or [b""] for t in texts]
    held = Counter(w for words in split for w in set(words))
    model = ToxicityModel(sorted(w for w, n in held.items() if n >= MIN_WORD_TEXTS), seed)
    distinct = sorted(held)
    number = {w: i for i, w in enumerate(distinct)}
    coded = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split]
    label = np.array(toxic, np.float32)
    rng = np.random.default_rng(seed)
    # Small sets get more epochs, so that each run takes enough steps to settle.
    epochs = max(epochs, -(-150 * batch // len(texts)))
    steps, total = 0, epochs * -(-len(texts) // batch)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        vectors, _ = model.inputs(distinct)
        projected = model.project(vectors)
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            ids, real, owner = _windows([coded[i] for i in chosen])
            score = np.concatenate([model.logits(projected, ids[:, i : i + BATCH], real[:, i : i + BATCH]) for i in range(0, len(owner), BATCH)])
            by_score = np.lexsort((score, owner))
            top = by_score[np.append(np.flatnonzero(np.diff(owner[by_score])), len(owner) - 1)]
            used, local = np.unique(ids[:, top], return_inverse=True)
            some, back = model.inputs([distinct[i] for i in used])
            grads = model.gradients(some, back, local.reshape(ids[:, top].shape), real[:, top], label[chosen])
            steps += 1
            rate = 0.02 * (1 - 0.9 * steps / total)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model.weights[k] -= rate * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6)
    return model


class Scorer:
    """Scores texts with a trained model and remembers the words it has met."""

    class _Numbers(dict):
        """Numbers words in the order met; ``new`` lists those without a vector yet."""

        def __init__(self):
            self.new: list[bytes] = []

        def __missing__(self, word: bytes) -> int:
            self[word] = n = len(self)
            self.new.append(word)
            return n

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.number = self._Numbers()
        self.projected = {way: np.zeros((1 << 12, 3 * STATE), np.float32) for way in ("ahead", "back")}
        self.known = 0

    def _learn(self) -> None:
        """Input vectors of the words met since the last call."""
        new, self.number.new = self.number.new, []
        for at in range(0, len(new), 1 << 16):
            part = new[at : at + (1 << 16)]
            vectors, _ = self.model.inputs(part)
            end = self.known + len(part)
            for way, rows in self.model.project(vectors).items():
                if end > len(self.projected[way]):
                    self.projected[way] = np.resize(self.projected[way], (2 * end, 3 * STATE))
                self.projected[way][self.known : end] = rows
            self.known = end

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Highest window of each text, 0 to 1. A text without words is one window with an empty word."""
        if len(self.number) > REMEMBERED:
            self._forget()
        coded = []
        for text in texts:
            words = split_words(text) or [b""]
            coded.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self._learn()
        ids, real, owner = _windows(coded)
        best = np.full(len(texts), -np.inf, np.float32)
        for at in range(0, len(owner), BATCH):
            part = slice(at, at + BATCH)
            np.maximum.at(best, owner[part], self.model.logits(self.projected, ids[:, part], real[:, part]))
        return sigmoid(best.astype(np.float64))


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept from training; false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts (text, toxic), chosen by a hash of the id."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    short = docs.select("doc_id", "text").filter(F.length("text").between(1, TRAIN_CHARS))
    draw = F.xxhash64("doc_id")
    some = [known.filter(F.col("toxic") == t).orderBy(draw, "doc_id").limit(rows // 2) for t in (1, 0)]
    return short.join(some[0].unionByName(some[1]), "doc_id").select("doc_id", "text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel | None:
    """Train on a bounded sample of the labelled rows that aren't held out."""
    sample = sorted(training_rows(docs, labels, rows).collect(), key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in sample], [r["toxic"] for r in sample])


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Every row as ``doc`` (the whole input row) and its text's ``score``.

    Every word of every text is read. A NULL text counts as empty. Without a
    model (no labels to learn from) every score is 0.
    """
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")
    if model is None:
        return docs.select(row, F.lit(0.0).alias("score"))
    sent = sent_to_tasks(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent())
        for part in parts:
            values = []
            for at in range(0, len(part), 64):
                values.append(scorer.scores(part[at : at + 64].to_pylist()))
            yield pa.array(np.concatenate(values) if values else np.zeros(0), pa.float64())

    return docs.select(row, score(F.col("text").cast("string")).alias("score"))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).select(
        "doc.doc_id",
        held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
