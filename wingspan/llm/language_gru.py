"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in stretches, forwards and backwards,
and gives every position a probability for each language; a document's
probabilities are the mean over all its positions. Training is plain numpy on
the driver: backpropagation through time over a bounded sample of excerpts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 128
STRETCHES_AT_ONCE = 2048
BATCH = 64
UNKNOWN = "und"


def squash(x: np.ndarray) -> np.ndarray:
    """Softsign: shaped like the hyperbolic tangent, at an eighth of its cost."""
    return x / (1 + np.abs(x))


def slope(y: np.ndarray) -> np.ndarray:
    """The derivative of ``squash`` where its value is ``y``."""
    return np.square(1 - np.abs(y))


@dataclass
class Gru:
    """One direction. ``inputs`` has a column for each byte; rows are the update, reset and candidate gates."""

    inputs: np.ndarray  # (3 h, 256)
    hidden: np.ndarray  # (3 h, h)

    def states(self, data: np.ndarray, tape: list | None = None) -> np.ndarray:
        """The state after each step; ``data`` is (steps, stretches), the result (steps, h, stretches)."""
        h = self.hidden.shape[1]
        out = np.empty((len(data), h, data.shape[1]), np.float32)
        state = np.zeros((h, data.shape[1]), np.float32)
        for t, codes in enumerate(data.astype(np.intp)):
            x, u = self.inputs.take(codes, axis=1, mode="clip"), self.hidden @ state
            gates = 0.5 + 0.5 * squash(x[:2 * h] + u[:2 * h])
            z, r = gates[:h], gates[h:]
            new = squash(x[2 * h:] + r * u[2 * h:])
            if tape is not None:
                tape.append((state, z, r, new, u[2 * h:]))
            state = new + z * (state - new)
            out[t] = state
        return out

    def gradients(self, data: np.ndarray, tape: list, above: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, given the loss's gradient at every state."""
        h = self.hidden.shape[1]
        d_inputs, d_hidden = np.zeros_like(self.inputs), np.zeros_like(self.hidden)
        carried = np.zeros_like(above[0])
        for t in range(len(data) - 1, -1, -1):
            before, z, r, new, u = tape[t]
            d = above[t] + carried
            d_new = d * (1 - z) * slope(new)
            d_gates = np.concatenate([d * (before - new) * 0.5 * slope(2 * z - 1), d_new * u * 0.5 * slope(2 * r - 1), d_new])
            d_inputs += d_gates @ np.eye(256, dtype=d_gates.dtype)[data[t]]
            d_gates[2 * h:] *= r
            d_hidden += d_gates @ before.T
            carried = d * z + self.hidden.T @ d_gates
        return [d_inputs, d_hidden]


@dataclass
class Network:
    languages: list[str]
    forward: Gru
    backward: Gru
    output: np.ndarray  # (languages, 2 h + 1), the last column is the bias

    @classmethod
    def new(cls, languages: list[str], hidden: int, seed: int) -> "Network":
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(languages, *(Gru(draw(3 * hidden, 256), draw(3 * hidden, hidden)) for _ in range(2)),
                   draw(len(languages), 2 * hidden + 1))

    def weights(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.hidden, self.backward.inputs, self.backward.hidden, self.output]

    def positions(self, data: np.ndarray, tapes: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The joined states and each language's probability at every position, both by step."""
        ahead, back = tapes or (None, None)
        states = np.concatenate([self.forward.states(data, ahead), self.backward.states(data[::-1], back)[::-1]], axis=1)
        scores = self.output[:, :-1] @ states + self.output[:, -1:]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return states, scores / scores.sum(1, keepdims=True)

    def loss_gradients(self, data: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy of all positions that hold text, and its gradient for each weight."""
        tapes = [], []
        states, p = self.positions(data, tapes)
        held = (data != 0).astype(np.float32)
        n = max(held.sum(), 1)
        columns = np.arange(len(truth))
        loss = -(np.log(p[:, truth, columns] + 1e-12) * held).sum() / n
        p[:, truth, columns] -= 1
        p *= held[:, None] / n
        d_output = np.column_stack([np.einsum("tcb,thb->ch", p, states), p.sum((0, 2))])
        above = self.output[:, :-1].T @ p
        h = self.forward.hidden.shape[1]
        return float(loss), [*self.forward.gradients(data, tapes[0], above[:, :h]),
                             *self.backward.gradients(data[::-1], tapes[1], above[::-1, h:]), d_output]

    def train(self, data: np.ndarray, truth: np.ndarray, epochs: int, seed: int, batch: int = BATCH, rate: float = 0.01):
        """Adam over shuffled batches; ``data`` is (steps, stretches)."""
        rng, weights = np.random.default_rng(seed), self.weights()
        mean, square, n = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(truth))
            for i in range(0, len(order), batch):
                some = order[i:i + batch]
                _, gradients = self.loss_gradients(data[:, some], truth[some])
                n += 1
                for w, g, m, v in zip(weights, gradients, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-8)
        return self

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean language probabilities over all its bytes; zeros for an empty text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        counts = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), counts)
        data = np.frombuffer(b"".join(t.ljust(c * STRETCH, b"\0") for t, c in zip(texts, counts.tolist())), np.uint8)
        data = data.reshape(-1, STRETCH)
        inside = np.clip(lengths[owner] - (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * STRETCH, 0, STRETCH)
        sums = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(data), STRETCHES_AT_ONCE):
            some = slice(i, i + STRETCHES_AT_ONCE)
            _, p = self.positions(np.ascontiguousarray(data[some].T))
            if (inside[some] < STRETCH).any():
                p *= (np.arange(STRETCH)[:, None] < inside[some])[:, None]
            np.add.at(sums, owner[some], p.sum(0).T)
        return sums / np.maximum(lengths, 1)[:, None]


def stretches(texts: list[bytes]) -> np.ndarray:
    """Texts of at most a stretch as columns, filled up with zeros."""
    return np.frombuffer(b"".join(t[:STRETCH].ljust(STRETCH, b"\0") for t in texts), np.uint8).reshape(-1, STRETCH).T


def sample(labelled: DataFrame, text: str, language: str, per_language: int, seed: int) -> list[tuple[bytes, str]]:
    """Up to ``per_language`` excerpts of each language, each from a place in its text that its hash decides.

    Copies of a text count once, so a large group of them leaves room for other texts.
    """
    draw = F.xxhash64(F.lit(seed), F.col(text))
    place = F.pmod(draw, F.greatest(F.length(text) - STRETCH, F.lit(1)).cast("long")).cast("int") + 1
    excerpts = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("language"), draw.alias("draw"), F.substr(F.col(text), place, F.lit(STRETCH)).alias("text")).distinct()
    # Ranks above the limit are dropped before the shuffle, so one task gets a bounded number of a language's rows.
    first = F.row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    rows = excerpts.withColumn("n", first).where(F.col("n") <= per_language).orderBy("language", "n").collect()
    return [(r["text"].encode(), r["language"]) for r in rows]


def fit(labelled: DataFrame, text: str, language: str, hidden: int = 6, per_language: int = 500, steps: int = 200,
        seed: int = 7) -> Network | None:
    """Train on at most ``per_language`` excerpts of each language; None if there is nothing to learn from.

    The excerpts are repeated until about ``steps`` batches are seen, so that few of them train as long as many.
    """
    rows = sample(labelled, text, language, per_language, seed)
    if not rows:
        return None
    languages = sorted({language for _, language in rows})
    truth = np.array([languages.index(language) for _, language in rows])
    epochs = -(-steps * BATCH // len(rows))
    return Network.new(languages, hidden, seed).train(stretches([t for t, _ in rows]), truth, epochs, seed)


def identify(text: Column, network: Network | None) -> Column:
    """A struct of ``language`` and ``score``, its probability from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if there is no network. Texts are read whole, however long.
    """
    @F.pandas_udf("language string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            p = network.pooled([t or b"" for t in batch])
            best = p.argmax(1)
            yield pd.DataFrame({"language": np.array(network.languages, object)[best],
                                "score": np.clip(p[np.arange(len(p)), best], 0, 1)})

    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), predict(text.cast("binary"))).otherwise(nothing)


def with_known_language(docs: DataFrame, text: str, network: Network | None, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``min_score``.

    Without a network, because no row had a language to learn from, none can be told apart and all rows stay.
    """
    if network is None:
        return docs
    found = docs.select(F.struct("*").alias("row"), identify(F.col(text), network).alias("found"))
    return found.where((F.col("found.language") != UNKNOWN) & (F.col("found.score") >= min_score)).select("row.*")
