"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word reaches the network as what its spelling tells: how much more often the word, and
its most and average telling runs of four bytes, occur in toxic than in other documents.
Two recurrent passes read a window of words in both directions, attention pools their
states, and a logistic unit scores the window.  A document is as toxic as its most toxic
window; windows overlap and cover the whole text.

The network is trained with numpy on a bounded sample of labelled documents.  Texts
without letters, null and empty ones included, score 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_texts
from tessera.llm.shingles import word_hashes

WINDOW, STRIDE = 48, 32
HIDDEN = 8
INPUTS = 3
SLOT_BITS = 18
#: Bytes that separate words: all of ASCII but letters.
GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Windows scored together.
BATCH = 2048


def spelled(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and of their runs of four bytes, where each word's runs begin, and where each text's words begin."""
    hashes, starts, ends, data, bounds = word_hashes(texts, GAPS)
    marked = np.where(GAPS[data], 32, data).astype(np.uint32)
    marked = np.concatenate([[32], marked, [32, 32]]).astype(np.uint32)  # place i holds byte i - 1
    runs = marked[:-3] | marked[1:-2] << 8 | marked[2:-1] << 16 | marked[3:] << 24
    runs = (runs * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
    lengths = np.maximum(ends - starts - 1, 1)  # runs that begin at the byte before the word and end by the byte after it
    begins = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], lengths)
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), runs[np.minimum(places, len(runs) - 1)], begins[:-1], bounds


def log_odds(slots: Sequence[np.ndarray], toxic: np.ndarray, without: bool | None = None, smooth: float = 2.0) -> np.ndarray:
    """For each slot, the log ratio of the shares of toxic and other documents that hold it.

    ``without`` leaves out one document with that label, which holds every slot: what the others
    tell about a training document's own words.
    """
    shares = []
    for label in (True, False):
        own = [np.unique(s) for s, t in zip(slots, toxic) if t == label]
        counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *own]).astype(np.int64), minlength=1 << SLOT_BITS)
        less = int(without is label)
        shares.append((np.maximum(counts - less, 0) + smooth) / (len(own) - less + 2 * smooth))
    return np.log(shares[0] / shares[1]).astype(np.float32)


@dataclass
class ToxicityModel:
    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]

    def inputs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The input row of every word, and where each text's words begin."""
        words, runs, begins, bounds = spelled(texts)
        if not len(words):
            return np.zeros((0, INPUTS), np.float32), bounds
        told = self.runs[runs]
        lengths = np.diff(np.append(begins, len(runs)))
        return np.stack([self.words[words], np.maximum.reduceat(told, begins), np.add.reduceat(told, begins) / lengths], 1).astype(np.float32), bounds

    def score(self, texts: list[str | None]) -> list[float]:
        """The score of each text: that of its most toxic window."""
        rows, bounds = self.inputs(texts)
        starts, sizes, owner = cut_windows(bounds)
        scores = np.zeros(len(texts))
        for i in range(0, len(starts), BATCH):
            part = slice(i, i + BATCH)
            logits = run(self.weights, *gather(rows, starts[part], sizes[part]))[0]
            np.maximum.at(scores, owner[part], 1 / (1 + np.exp(-logits.astype(float))))
        return scores.tolist()


def cut_windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, size and text of all overlapping windows."""
    sizes = np.diff(bounds)
    n = np.where(sizes > 0, np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    starts = bounds[owner] + STRIDE * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    return starts, np.minimum(WINDOW, bounds[owner + 1] - starts), owner


def gather(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by step and window, and which of them are words rather than padding."""
    steps = np.arange(sizes.max())[:, None]
    there = steps < sizes
    return rows[np.where(there, starts + steps, 0)] * there[..., None], there


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_one_way(w: np.ndarray, u: np.ndarray, b: np.ndarray, x: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
    """States of a gated recurrent unit after each step; padding leaves the state as it is."""
    states = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    full = there.all(1)
    given = x @ w + b
    for t in range(len(x)):
        own = h @ u
        gates = sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        reset, stay = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        after = new + stay * (h - new)
        if not full[t]:
            after = np.where(there[t][:, None], after, h)
        if keep is not None:
            keep.append((h, own, reset, stay, new))
        states[t] = h = after
    return states


def run(weights: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, ...]:
    """Logit of each window; ``keep`` gets what the gradients need."""
    kept: tuple[list | None, list | None] = (None, None) if keep is None else ([], [])
    forth = read_one_way(weights["w0"], weights["u0"], weights["b0"], x, there, kept[0])
    back = read_one_way(weights["w1"], weights["u1"], weights["b1"], x[::-1], there[::-1], kept[1])[::-1]
    states = np.concatenate([forth, back], 2)
    focus = np.where(there, states @ weights["attend"], -1e9)
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = np.einsum("tb,tbh->bh", focus, states)
    if keep is not None:
        keep.update(states=states, focus=focus, pooled=pooled, kept=kept)
    return pooled @ weights["out"] + weights["bias"], focus


def gradients(weights: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy by back-propagation through time."""
    keep: dict = {}
    logits, focus = run(weights, x, there, keep)
    states, pooled = keep["states"], keep["pooled"]
    d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum()}
    d_pooled = d_logit[:, None] * weights["out"]
    d_focus = focus * (np.einsum("tbh,bh->tb", states, d_pooled) - (pooled * d_pooled).sum(1))
    grads["attend"] = np.einsum("tb,tbh->h", d_focus, states)
    d_states = focus[..., None] * d_pooled + d_focus[..., None] * weights["attend"]
    for way in (0, 1):
        own, order = d_states[..., way * HIDDEN : (way + 1) * HIDDEN], slice(None, None, -1 if way else 1)
        own, inputs, live = own[order], x[order], there[order]
        w, u, b = (np.zeros_like(weights[f"{name}{way}"]) for name in "wub")
        d_h = np.zeros_like(own[0])
        for t in range(len(x) - 1, -1, -1):
            h, past, reset, stay, new = keep["kept"][way][t]
            d_h = d_h + own[t]
            d_after = d_h * live[t][:, None]
            d_new = d_after * (1 - stay) * (1 - new**2)
            d_reset = d_new * past[:, 2 * HIDDEN :] * reset * (1 - reset)
            d_stay = d_after * (h - new) * stay * (1 - stay)
            d_past = np.concatenate([d_reset, d_stay, d_new * reset], 1)
            d_given = np.concatenate([d_reset, d_stay, d_new], 1)
            w += inputs[t].T @ d_given
            u += h.T @ d_past
            b += d_given.sum(0)
            d_h = d_h - d_after + d_after * stay + d_past @ weights[f"u{way}"].T
        grads |= {f"w{way}": w, f"u{way}": u, f"b{way}": b}
    return grads


def initial_weights(random: np.random.Generator) -> dict[str, np.ndarray]:
    sizes = {"w0": (INPUTS, 3 * HIDDEN), "u0": (HIDDEN, 3 * HIDDEN), "b0": 3 * HIDDEN, "attend": 2 * HIDDEN, "out": 2 * HIDDEN}
    sizes |= {"w1": sizes["w0"], "u1": sizes["u0"], "b1": sizes["b0"]}
    weights = {name: random.normal(0, 0.3, size).astype(np.float32) for name, size in sizes.items()}
    return weights | {"b0": weights["b0"] * 0, "b1": weights["b1"] * 0, "bias": np.float32(0)}


def train(texts: list[str], toxic: list[int], rounds: int = 6, steps: int = 40, batch: int = 256, rate: float = 0.01, seed: int = 7) -> ToxicityModel:
    """A model of labelled texts.

    A document's label holds for some window only, so each round trains on the window of each
    document that the model of the round before finds most toxic.
    """
    random, labels = np.random.default_rng(seed), np.array(toxic, np.float32)
    words, runs = zip(*(spelled([t])[:2] for t in texts)) if texts else ((), ())
    model = ToxicityModel(log_odds(words, labels > 0), log_odds(runs, labels > 0), initial_weights(random))
    if not 0 < labels.sum() < len(labels):
        model.weights["out"] *= 0
        model.weights["bias"] = np.float32(3 if labels.sum() else -3)
        return model
    others = [ToxicityModel(log_odds(words, labels > 0, label), log_odds(runs, labels > 0, label), {}) for label in (False, True)]
    parts = [others[int(label)].inputs([t])[0] for t, label in zip(texts, labels)]
    rows = np.concatenate([*parts, np.zeros((1, INPUTS), np.float32)])
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    starts, sizes, owner = cut_windows(bounds)
    strength = np.array([rows[a : a + n, 1].max() for a, n in zip(starts, sizes)])
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in model.weights.items()}
    done = 0
    for _ in range(rounds):
        order = np.lexsort((strength, owner))
        chosen = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        for _ in range(steps):
            some = random.choice(chosen, min(batch, len(chosen)), replace=False)
            grads = gradients(model.weights, *gather(rows, starts[some], sizes[some]), labels[owner[some]])
            done += 1
            for name, grad in grads.items():
                first, second = moments[name]
                first += 0.1 * (grad - first)
                second += 0.01 * (grad**2 - second)
                moments[name] = [first, second]
                step = first / (1 - 0.9**done) / (np.sqrt(second / (1 - 0.99**done)) + 1e-8)
                model.weights[name] = (model.weights[name] - rate * step).astype(np.float32)
        strength = np.concatenate([run(model.weights, *gather(rows, starts[i : i + BATCH], sizes[i : i + BATCH]))[0] for i in range(0, len(starts), BATCH)])
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, teaches: Column, per_label: int = 1500, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model trained on at most ``per_label`` documents of each label, among the rows of ``labels`` (doc_id, toxic) for which ``teaches`` holds.

    A document with differing labels counts as toxic; null labels teach nothing.
    """
    known = labels.where(teaches & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sorted((row["doc_id"], row["text"] or "", row["toxic"]) for row in sample.collect())
    return train([text for _, text, _ in rows], [toxic for _, _, toxic in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on) of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, {"score": "double"}, lambda: lambda texts: [shared.value.score(texts)]).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
