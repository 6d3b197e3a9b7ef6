"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent units read windows of a text's bytes, one forwards and one backwards.
Their states at each byte give the probabilities of the languages there, and a text's
probabilities are the mean over all its bytes. The network is small and trained in numpy,
by backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 128  # bytes that are read in one go
SLAB = 2048  # windows that are computed together
UNKNOWN = "und"


@dataclass
class Network:
    """``units``: for each direction the weights by byte and by state; gates are update, reset, new."""

    languages: list[str]
    units: list[tuple[np.ndarray, np.ndarray]]
    out: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [w for unit in self.units for w in unit] + [self.out, self.bias]


def new_network(languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

    return Network(languages, [(draw(256, 3 * hidden), draw(hidden, 3 * hidden)) for _ in range(2)], draw(2 * hidden, len(languages)), np.zeros(len(languages), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def read(unit: tuple[np.ndarray, np.ndarray], data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (steps + 1, hidden, windows) after each byte of ``data`` (steps, windows); ``keep`` collects what training needs.

    Windows are the last axis throughout, so that every operation runs along memory.
    """
    by_byte, by_state = (np.ascontiguousarray(w.T) for w in unit)
    hidden = len(by_state) // 3
    states = np.zeros((len(data) + 1, hidden, data.shape[1]), dtype=np.float32)
    x = np.empty((3 * hidden, data.shape[1]), dtype=by_byte.dtype)
    for t, byte in enumerate(data):
        np.take(by_byte, byte, axis=1, out=x, mode="clip")
        before, a = states[t], by_state @ states[t]
        gates = x[: 2 * hidden] + a[: 2 * hidden]
        update, reset = np.split(_sigmoid(gates), 2)
        new = reset * a[2 * hidden :]
        new += x[2 * hidden :]
        np.tanh(new, out=new)
        after = states[t + 1]
        np.subtract(before, new, out=after)
        after *= update
        after += new
        if keep is not None:
            keep.append((update, reset, new, a[2 * hidden :]))
    return states


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the languages, the axis before the last."""
    x -= x.max(axis=-2, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-2, keepdims=True)
    return x


def positions(network: Network, data: np.ndarray, keep: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, list[np.ndarray]]:
    """Language probabilities (steps, languages, windows) at each byte of ``data`` (steps, windows), and both units' states."""
    hidden = len(network.out) // 2
    states = [read(u, d, k) for u, d, k in zip(network.units, (data, data[::-1]), keep)]
    x = network.out[:hidden].T @ states[0][1:]
    x += network.out[hidden:].T @ states[1][:0:-1]
    x += network.bias[:, None]
    return _softmax(x), states


def gradients(network: Network, data: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all bytes and its gradient, for windows of known languages."""
    hidden, steps, n = len(network.out) // 2, *data.shape
    kept: tuple[list, list] = [], []
    p, states = positions(network, data, kept)
    loss = -float(np.log(p[:, target, np.arange(n)] + 1e-9).mean())
    p[:, target, np.arange(n)] -= 1
    p /= steps * n
    both = np.concatenate([states[0][1:], states[1][:0:-1]], axis=1)
    d_out, d_bias, d_both = np.einsum("thn,tln->hl", both, p, optimize=True), p.sum(axis=(0, 2)), network.out @ p
    found = []
    for k, (_, by_state) in enumerate(network.units):
        d_states = d_both[:, :hidden] if k == 0 else d_both[::-1, hidden:]
        d_x, d_by_state, carried = np.empty((steps, n, 3 * hidden), np.float32), np.zeros_like(by_state), np.zeros((hidden, n), np.float32)
        for t in range(steps - 1, -1, -1):
            before, (update, reset, new, a) = states[k][t], kept[k][t]
            d = d_states[t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_update, d_reset = d * (before - new) * update * (1 - update), d_new * a * reset * (1 - reset)
            d_x[t] = np.concatenate([d_update, d_reset, d_new]).T
            d_a = np.concatenate([d_update, d_reset, d_new * reset])
            d_by_state += before @ d_a.T
            carried = d * update + by_state @ d_a
        hits = ((data if k == 0 else data[::-1]).reshape(-1, 1) == np.arange(256)).astype(np.float32)
        found += [hits.T @ d_x.reshape(-1, 3 * hidden), d_by_state]
    return loss, [*found, d_out, d_bias]


def train(windows: np.ndarray, target: np.ndarray, languages: list[str], hidden: int = 8, steps: int = 250, batch: int = 192, rate: float = 0.02, seed: int = 1) -> Network:
    """A network for windows (rows of bytes) with the positions of their languages, by Adam steps."""
    rng = np.random.default_rng(seed)
    network = new_network(languages, hidden, rng)
    weights = network.parameters()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Each language is drawn as often as any other.
    share = 1 / np.bincount(target, minlength=len(languages)).clip(1)[target]
    for k in range(1, steps + 1):
        rows = rng.choice(len(windows), batch, p=share / share.sum())
        _, found = gradients(network, np.ascontiguousarray(windows[rows].T), target[rows])
        size = np.sqrt(sum(float((g * g).sum()) for g in found))
        for w, g, m, s in zip(weights, found, mean, square):
            g *= min(1.0, 1.0 / max(size, 1e-9))
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (1 - k / (steps + 1)) * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-7)
    return network


def cut(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as windows of ``size`` bytes; of each its text and its first byte that counts.

    Short texts are filled up with blanks. The last window of a longer text ends with it, so
    it may begin with bytes that the window before has counted.
    """
    texts = [t.ljust(size) for t in texts]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    n = -(-sizes // size)
    text = np.repeat(np.arange(len(texts)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    start = np.minimum(number * size, sizes[text] - size)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    at = (np.cumsum(sizes) - sizes)[text] + start
    return np.lib.stride_tricks.sliding_window_view(data, size)[at], text, number * size - start


def probabilities(network: Network, texts: list[str | None]) -> np.ndarray:
    """Language probabilities of each text: the mean over its bytes."""
    total = np.zeros((len(texts), len(network.languages)))
    if texts:
        windows, text, first = cut([(t or "").encode() for t in texts], WINDOW)
        for i in range(0, len(windows), SLAB):
            p, _ = positions(network, np.ascontiguousarray(windows[i : i + SLAB].T))
            p *= (np.arange(WINDOW)[:, None] >= first[i : i + SLAB])[:, None]
            np.add.at(total, text[i : i + SLAB], p.sum(axis=0).T)
    return total / total.sum(axis=1, keepdims=True).clip(1e-9)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300, most_languages: int = 50, piece: int = 512) -> Network | None:
    """Train on up to ``per_language`` texts of each of up to ``most_languages`` languages.

    The sample is drawn by the texts' hashes, with up to ``piece`` characters from a place in
    the text that the hash names too. Rows without language or letters are left out; None
    when no row is left.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    place = F.pmod(F.xxhash64("text", F.lit(7)), F.greatest(F.char_length("text") - piece, F.lit(0)) + 1).cast("int")
    rows = rows.select("lang", F.xxhash64("text").alias("h"), F.substring("text", place + 1, F.lit(piece)).alias("piece"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "piece"))
    sample = rows.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("rank", "lang").limit(per_language * most_languages).toPandas()
    if sample.empty:
        return None
    languages = sorted(sample.lang.unique())
    windows, row, _ = cut([p.encode() for p in sample.piece], WINDOW // 2)
    return train(windows, np.searchsorted(languages, sample.lang.to_numpy())[row], languages)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, network: Network | None) -> Column:
    """``struct<lang, score>``: the likeliest language of each whole text and its probability.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts when
    there was nothing to learn from.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return none

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for i in range(0, len(texts), 256):
            p = probabilities(network, texts.slice(i, 256).to_pylist())
            best += [network.languages[k] for k in p.argmax(axis=1)]
            scores += p.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark would copy a deterministic function into every filter on its result and run the network twice.
    return F.when(has_letters(text), run.asNondeterministic()(text)).otherwise(none)
