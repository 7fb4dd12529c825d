"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows, forwards and backwards, and gives every
byte a probability for each language; the mean over all bytes of the text is the document's. It
is trained in numpy by backpropagation through time on a bounded sample of labelled windows, and
sent to the executors, where it labels whole texts in batches of windows.

Arrays are laid out as (direction, units, windows), so that one step of the recurrence is one
matrix product for both directions and long runs of contiguous arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Language of a text that is null or has no letter.
UNDETERMINED = "und"
UNITS = 8
WINDOW_BYTES = 64
#: Windows that are labelled together; their state fits in a core's cache.
_WINDOWS = 4096
_SPACE = 32


@dataclass
class ByteTagger:
    """Weights of the network. Gates come in the order update, reset, candidate."""

    languages: list[str]
    byte: np.ndarray  # (2, 3 * units, 256): what each byte adds to the gates, biases included
    state: np.ndarray  # (2, 3 * units, units)
    candidate_bias: np.ndarray  # (2, units, 1): inside the reset gate
    out: np.ndarray  # (2, languages, units)
    out_bias: np.ndarray  # (languages, 1)

    FIELDS = ("byte", "state", "candidate_bias", "out", "out_bias")

    @classmethod
    def new(cls, languages: list[str], units: int, rng: np.random.Generator) -> ByteTagger:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            languages,
            normal(0.5, 2, 3 * units, 256),
            normal(units**-0.5, 2, 3 * units, units),
            np.zeros((2, units, 1), np.float32),
            normal(units**-0.5, 2, len(languages), units),
            np.zeros((len(languages), 1), np.float32),
        )

    def run(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Language scores (position, language, window) of bytes given as (position, window).

        ``trace`` collects what the backward pass needs.
        """
        length, count = windows.shape
        units = self.state.shape[2]
        scores = np.empty((2, length, len(self.languages), count), np.float32)
        h = np.zeros((2, units, count), np.float32)
        gates = np.empty((2, 3 * units, count), np.float32)
        for t in range(length):
            for d, row in enumerate((windows[t], windows[length - 1 - t])):
                np.take(self.byte[d], row, axis=1, out=gates[d], mode="clip")
            inner = self.state @ h
            open_ = gates[:, : 2 * units] + inner[:, : 2 * units]
            open_ *= 0.5
            np.tanh(open_, out=open_)
            open_ *= 0.5
            open_ += 0.5
            update, reset = open_[:, :units], open_[:, units:]
            recalled = inner[:, 2 * units :] + self.candidate_bias
            new = recalled * reset
            new += gates[:, 2 * units :]
            np.tanh(new, out=new)
            before = h
            h = new + update * (h - new)
            np.matmul(self.out, h, out=scores[:, t])
            if trace is not None:
                trace.append((before, update, reset, recalled, new, h))
        return scores[0] + scores[1, ::-1] + self.out_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        trace: list = []
        chance = softmax(self.run(windows, trace))
        length, count = windows.shape
        units = self.state.shape[2]
        at = np.arange(count)
        loss = -np.log(chance[:, labels, at] + 1e-9).mean()
        chance[:, labels, at] -= 1
        chance /= length * count
        grad = {name: np.zeros_like(getattr(self, name)) for name in self.FIELDS}
        grad["out_bias"][:, 0] = chance.sum(axis=(0, 2))
        dh = np.zeros((2, units, count), np.float32)
        for t in reversed(range(length)):
            before, update, reset, recalled, new, h = trace[t]
            score = np.stack([chance[t], chance[length - 1 - t]])
            grad["out"] += score @ h.transpose(0, 2, 1)
            dh += self.out.transpose(0, 2, 1) @ score
            dnew = dh * (1 - update) * (1 - new * new)
            dupdate = dh * (before - new) * update * (1 - update)
            dreset = dnew * recalled * reset * (1 - reset)
            drecalled = dnew * reset
            inner = np.concatenate([dupdate, dreset, drecalled], axis=1)
            gates = np.concatenate([dupdate, dreset, dnew], axis=1)
            grad["state"] += inner @ before.transpose(0, 2, 1)
            grad["candidate_bias"][:, :, 0] += drecalled.sum(axis=2)
            for d, row in enumerate((windows[t], windows[length - 1 - t])):
                one_hot = np.zeros((count, 256), np.float32)
                one_hot[at, row] = 1
                grad["byte"][d] += gates[d] @ one_hot
            dh = dh * update + self.state.transpose(0, 2, 1) @ inner
        return float(loss), grad

    def document_chances(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text; texts aren't empty."""
        chances = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(texts):
            end, held = start + 1, len(texts[start])
            while end < len(texts) and held + len(texts[end]) <= _WINDOWS * WINDOW_BYTES:
                held += len(texts[end])
                end += 1
            chances[start:end] = self._chances(texts[start:end])
            start = end
        return chances

    def _chances(self, texts: list[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        windows = -(-lengths // WINDOW_BYTES)
        flat = np.frombuffer(b"".join(t.ljust(w * WINDOW_BYTES) for t, w in zip(texts, windows, strict=True)), np.uint8)
        flat = flat.reshape(-1, WINDOW_BYTES)
        filled = np.full(len(flat), WINDOW_BYTES)
        filled[np.cumsum(windows) - 1] = lengths - (windows - 1) * WINDOW_BYTES
        sums = np.empty((len(flat), len(self.languages)))
        for i in range(0, len(flat), _WINDOWS):
            part = slice(i, i + _WINDOWS)
            chance = softmax(self.run(np.ascontiguousarray(flat[part].T)))
            if (filled[part] < WINDOW_BYTES).any():
                chance *= (np.arange(WINDOW_BYTES)[:, None] < filled[part])[:, None, :]
            sums[part] = chance.sum(axis=0).T
        return np.add.reduceat(sums, np.cumsum(windows) - windows, axis=0) / lengths[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities over the languages; overwrites its argument."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int, batch: int = 256, units: int = UNITS, seed: int = 5) -> ByteTagger:
    """Train on byte windows (window, position) by Adam with a falling step size."""
    rng = np.random.default_rng(seed)
    model = ByteTagger.new(languages, units, rng)
    first = {n: np.zeros_like(getattr(model, n)) for n in model.FIELDS}
    second = {n: np.zeros_like(getattr(model, n)) for n in model.FIELDS}
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        _, grad = model.gradients(np.ascontiguousarray(windows[pick].T), labels[pick])
        size = 0.02 * (1 - (step - 1) / steps) + 0.0005
        for name in model.FIELDS:
            first[name] += 0.1 * (grad[name] - first[name])
            second[name] += 0.01 * (grad[name] ** 2 - second[name])
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            setattr(model, name, getattr(model, name) - np.float32(size) * move)
    return model


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents_per_language: int = 500, windows_per_document: int = 8, steps: int = 250
) -> ByteTagger | None:
    """Train on a bounded sample of labelled documents, the same one each time.

    About ``documents_per_language`` different texts of each language, chosen by a hash of the
    text, give up to ``windows_per_document`` windows spread over the whole text. Copies of a text
    count once. Rows with a null language or a null or empty text are left out. None if no row
    remains.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text != ''")
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    counts = {r[0]: r[1] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, documents_per_language / counts[k])])
    spots = F.sequence(F.lit(0), F.lit(windows_per_document - 1))
    cuts = F.transform(
        spots, lambda i: F.substring("text", (i * F.length("text") / windows_per_document).cast("int") + 1, F.lit(WINDOW_BYTES))
    )
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    rows = chosen.select("lang", "hash", F.array_distinct(cuts).alias("cuts")).distinct().collect()
    pairs = sorted((r["lang"], c) for r in rows for c in r["cuts"] if c)
    if not pairs:
        return None
    # Equal numbers of windows for each language: the commonest teaches no prejudice.
    by_language = {k: [c for lang, c in pairs if lang == k] for k in languages}
    most = max(map(len, by_language.values()))
    pairs = [(k, v[i % len(v)]) for k, v in by_language.items() if v for i in range(most)]
    flat = b"".join(c.encode()[:WINDOW_BYTES].ljust(WINDOW_BYTES) for _, c in pairs)
    windows = np.frombuffer(flat, np.uint8).reshape(-1, WINDOW_BYTES)
    labels = np.array([languages.index(lang) for lang, _ in pairs])
    return fit(windows, labels, languages, steps)


def identify(docs: DataFrame, model: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's mean probability) to every row.

    Whole texts are read. A null text, a text without letters, and every text if there is no
    model, gets language ``und`` and score 0. Input columns named like a result are replaced.
    """
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        chances = shared.value.document_chances([(t or " ").encode("utf-8", "replace") for t in texts])
        names = np.array(shared.value.languages, object)[chances.argmax(axis=1)]
        return pd.DataFrame({"lang": names, "score": chances.max(axis=1).clip(0, 1)})

    known: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("__best", best(text_col))
        .withColumn("lang_pred", F.when(known, F.col("__best.lang")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("__best.score")).otherwise(0.0))
        .drop("__best")
    )
