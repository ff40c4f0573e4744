"""Text quality by a small convolutional network over bytes.

A text is read as chunks of 256 bytes, each overlapping the next by half. Learned
filters slide over a chunk's bytes; their mean activations, and how many different
byte sequences the chunk holds, feed a hidden layer. The strongest response of each
hidden unit over all chunks of the text decides its score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.texts import blocks, labelled_sample, text_function

HALF = 128  # bytes by which a chunk moves on; a chunk is two halves
TAPS, FILTERS, HIDDEN = 4, 8, 8
STEP = 2  # bytes between two positions of a filter
_BUCKETS = 1024


class Network:
    """Weights of the network, with scoring and fitting in numpy."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.w = {
            "filters": draw(0, 0.3, (TAPS, 256, FILTERS)).astype(np.float32),
            "hidden": draw(0, 0.5, (FILTERS + 1, HIDDEN)).astype(np.float32), "bias": np.zeros(HIDDEN, np.float32),
            "out": draw(0, 0.5, HIDDEN).astype(np.float32), "shift": np.zeros(1, np.float32),
        }

    @staticmethod
    def _chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of bytes, a half and what follows it; each text's first row; the share of new sequences per chunk."""
        parts, first, at = [], [], 0
        for text in texts:
            raw = text.encode("utf-8", "replace")
            size = max(2, -(-len(raw) // HALF))
            first.append(at)
            at += size
            parts.append(raw.ljust(size * HALF, b"\0"))
        halves = np.frombuffer(b"".join(parts), np.uint8).reshape(at, HALF)
        follows = np.roll(halves[:, :TAPS - 1], -1, axis=0)
        follows[np.array([*first[1:], at]) - 1] = 0
        rows = np.concatenate([halves, follows], axis=1)
        code = np.zeros((at, HALF), np.uint32)
        for i in range(TAPS):
            code = code * np.uint32(31) + rows[:, i:i + HALF]
        code = code * np.uint32(2654435761) >> np.uint32(22)
        seen = np.zeros((at, _BUCKETS), bool)
        row = np.arange(at)[:, None]
        seen[row, code] = True
        seen[row[:-1], code[1:]] = True
        return rows, np.array(first), (seen.sum(axis=1) / (2 * HALF)).astype(np.float32)

    def _activations(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses at every position of the given halves, and the bytes under each tap."""
        taps = np.stack([rows[:, i:i + HALF:STEP] for i in range(TAPS)])
        total = self.w["filters"][0][taps[0]]
        for i in range(1, TAPS):
            total += self.w["filters"][i][taps[i]]
        return np.maximum(total, 0, out=total), taps

    def _forward(self, chunks: tuple) -> dict:
        rows, first, fresh = chunks
        half = self._activations(rows)[0].mean(axis=1)
        inputs = np.concatenate([(half + np.roll(half, -1, axis=0)) / 2, fresh[:, None]], axis=1)
        hidden = np.tanh(inputs @ self.w["hidden"] + self.w["bias"])
        hidden[np.append(first[1:], len(half)) - 1] = -1  # a text's last half starts no chunk
        best = np.maximum.reduceat(hidden, first, axis=0)
        return {"inputs": inputs, "hidden": hidden, "best": best, "logit": best @ self.w["out"] + self.w["shift"]}

    def score(self, texts: list[str]) -> list[float]:
        """Probability of label 1 for each text; an empty text is one chunk of padding."""
        out: list[float] = []
        for part in blocks(texts, 1 << 20):
            logit = self._forward(self._chunks(part))["logit"]
            out += (1 / (1 + np.exp(-logit.astype(float)))).tolist()
        return out

    def _gradients(self, chunks: tuple, labels: np.ndarray) -> dict:
        rows, first, _ = chunks
        run = self._forward(chunks)
        error = (1 / (1 + np.exp(-run["logit"])) - labels) / len(labels)
        # Only the chunk with the strongest response carries a hidden unit's gradient.
        ends = np.append(first[1:], len(run["hidden"]))
        chunk = np.stack([a + run["hidden"][a:b].argmax(axis=0) for a, b in zip(first, ends, strict=True)])
        slope = error[:, None] * self.w["out"] * (1 - run["best"] ** 2)
        flat, slope = chunk.ravel(), slope.ravel()
        unit = np.tile(np.arange(HIDDEN), len(labels))
        hidden = np.zeros_like(self.w["hidden"])
        np.add.at(hidden.T, unit, run["inputs"][flat] * slope[:, None])
        back = (self.w["hidden"][:FILTERS, unit] * slope).T / HALF * STEP / 2
        filters = np.zeros_like(self.w["filters"])
        for move in (0, 1):
            response, taps = self._activations(rows[flat + move])
            grown = (response > 0) * back[:, None, :]
            for i in range(TAPS):
                under = taps[i].ravel()
                for f in range(FILTERS):
                    filters[i, :, f] += np.bincount(under, grown[:, :, f].ravel(), 256)
        return {"filters": filters, "hidden": hidden, "bias": np.bincount(unit, slope, HIDDEN),
                "out": error @ run["best"], "shift": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: list[int], passes: int = 12, batch: int = 48, rate: float = 0.01,
            seed: int = 7) -> Network:
        """Fit by Adam; both labels get the same total weight by drawing them alike."""
        by = [np.flatnonzero(np.array(labels) == v) for v in (0, 1)]
        if not len(by[0]) or not len(by[1]):
            self.w["out"][:] = 0
            self.w["shift"][:] = 0 if not labels else 4 if labels[0] else -4
            return self
        rng, step = np.random.default_rng(seed), 0
        steps = max(150, passes * len(texts) // batch)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(b, batch // 2) for b in by])
            found = self._gradients(self._chunks([texts[r] for r in rows]), np.repeat([0, 1], batch // 2))
            pace = rate * min(1, 3 * (1 - step / (steps + 1)))
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                self.w[k] -= (pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
                              + pace * 1e-3 * self.w[k]).astype(np.float32)
        return self


def fit_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> Network:
    """Fit on at most ``per_label`` documents of each quality label, read whole."""
    sample = labelled_sample(docs, labels, "quality", per_label)
    return Network().fit([t for t, _ in sample], [q for _, q in sample])


def quality_score(model: Network) -> Callable[[Column], Column]:
    """A column function: the probability that a text is of good quality; null counts as empty."""
    return text_function(model.score, "double")


def quality(docs: DataFrame, model: Network, accept: float = 0.7, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score from 0 to 1, and predicted, 1 if score >= ``accept``."""
    return (docs.select(F.col(id_col).alias("doc_id"), quality_score(model)(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))
