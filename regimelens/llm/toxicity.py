"""Severity of toxic language by cumulative-link ordinal regression.

Every threshold between two severity grades has its own position, but all of them
share one weight per feature. A text's features are the words it holds and the
beginnings of these words, so that inflected forms count together; most weights are
driven to zero while fitting, which leaves a short lexicon. The result is the expected
grade: the sum of the chances of passing each threshold.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.texts import labelled_sample, struct_function

_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features.
STEMS = (4, 5, 6)
#: Distinct telling features from which a toxic text is graded 2, and 3; below the first it is graded 1.
GRADES = (3, 5)


def features(text: str) -> set[str]:
    """The distinct words of a text and their beginnings.

    A beginning is written with a star behind it. If several distinct words share one of
    the longer beginnings, it is a further feature, with two stars.
    """
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for n in STEMS:
        for stem, count in Counter([w[:n] for w in words if len(w) >= n]).items():
            found.add(stem + "*")
            if count > 1 and n > STEMS[0]:
                found.add(stem + "**")
    return found


def severity_grades(texts: list[set[str]], toxic: list[int]) -> list[int]:
    """Grades 0 to 3 from yes-or-no labels.

    A toxic text's grade grows with how many distinct telling features it holds: those
    that stand in at least one in fifty toxic texts, and there ten times as often as
    in the others. A word and its own beginnings count once.
    """
    counts = [Counter(w for ws, t in zip(texts, toxic, strict=True) if t == v for w in ws) for v in (0, 1)]
    size = [max(1, toxic.count(v)) for v in (0, 1)]
    telling = {w for w, n in counts[1].items()
               if n >= max(2, 0.02 * size[1]) and n / size[1] >= 10 * counts[0][w] / size[0]}
    return [0 if not t else 1 + sum(len({w[:STEMS[0]] for w in ws & telling}) >= g for g in GRADES)
            for ws, t in zip(texts, toxic, strict=True)]


class OrdinalRegression:
    """P(grade > k) = logistic(sum of the text's weights - threshold k)."""

    def __init__(self, weights: dict[str, float] | None = None, thresholds: np.ndarray | None = None):
        self.weights = weights or {}
        self.thresholds = np.array([np.inf]) if thresholds is None else thresholds

    @classmethod
    def fit(cls, texts: list[set[str]], grades: list[int], penalty: float = 0.7, least_share: float = 0.01,
            steps: int = 300, rate: float = 0.3) -> OrdinalRegression:
        """Fit all thresholds together; ``penalty`` over the root of the number of texts, 0.05 at most, weighs the L1 term.

        Features in less than ``least_share`` of the texts, or in fewer than three, are
        left out. If all texts have one grade there is nothing to learn and every text
        is graded 0.
        """
        if len(set(grades)) < 2:
            return cls()
        above = np.array(grades)[:, None] > np.arange(max(grades))
        counts = Counter(w for ws in texts for w in ws)
        kept = [w for w, n in counts.items() if n >= max(3, least_share * len(texts))]
        # The first round chooses the features, the second fits them with little shrinkage.
        for strength in (penalty, penalty / 4):
            kept, weight, cut = cls._descend(texts, above, kept, min(0.05, strength / len(texts) ** 0.5), steps, rate)
        return cls(dict(zip(kept, weight.tolist(), strict=True)), np.maximum.accumulate(cut))

    @staticmethod
    def _descend(texts: list[set[str]], above: np.ndarray, kept: list[str], penalty: float, steps: int,
                 rate: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Adaptive proximal gradient steps; returns the features with a weight, their weights and the thresholds."""
        column = {w: i for i, w in enumerate(sorted(kept))}
        pairs = [(r, column[w]) for r, ws in enumerate(texts) for w in ws if w in column]
        row, col = np.array(pairs, int).reshape(-1, 2).T
        # Texts graded 0 and the others weigh the same in all, whatever their numbers.
        weigh = np.where(above[:, 0], 0.5 / above[:, 0].sum(), 0.5 / (~above[:, 0]).sum())[:, None]
        share = np.clip((above * weigh).sum(axis=0), 1e-3, 1 - 1e-3)
        cut, weight = -np.log(share / (1 - share)), np.zeros(len(column))
        cut_sum, weight_sum = np.zeros(len(cut)), np.full(len(column), 1e-12)
        for _ in range(steps):
            total = np.bincount(row, weight[col], len(texts))
            error = (1 / (1 + np.exp(np.clip(cut - total[:, None], -40, 40))) - above) * weigh
            slope = np.bincount(col, error.sum(axis=1)[row], len(column))
            weight_sum += slope ** 2
            pace = rate / np.sqrt(weight_sum)
            weight -= pace * slope
            weight = np.sign(weight) * np.maximum(np.abs(weight) - pace * penalty, 0)
            slope = -error.sum(axis=0)
            cut_sum += slope ** 2
            cut -= rate * slope / np.sqrt(cut_sum + 1e-12)
        return [w for w, i in column.items() if weight[i]], weight[weight != 0], cut

    def score(self, texts: list[str]) -> list[tuple[float, float]]:
        """Expected grade, and the chance that the grade is over 0, of each text."""
        total = np.array([sum(self.weights[w] for w in features(t) & self.weights.keys()) for t in texts])
        passed = 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -40, 40)))
        return list(zip(passed.sum(axis=1).tolist(), passed[:, 0].tolist(), strict=True))


def fit_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> OrdinalRegression:
    """Fit on at most ``per_label`` toxic documents and as many others."""
    sample = labelled_sample(docs, labels, "toxic", per_label)
    texts = [features(t) for t, _ in sample]
    return OrdinalRegression.fit(texts, severity_grades(texts, [v for _, v in sample]))


def toxicity(docs: DataFrame, model: OrdinalRegression, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, severity (expected grade), probability, and toxic (0 or 1).

    ``toxic`` is 1 if the text more likely than not has a grade over 0. A null text
    counts as an empty one. Other columns of ``docs`` are not read.
    """
    scored = struct_function(model.score, "severity: double, probability: double")(F.col(text_col))
    return (docs.select(F.col(id_col).alias("doc_id"), scored.alias("scored")).select("doc_id", "scored.*")
            .withColumn("toxic", (F.col("probability") >= 0.5).cast("int")))
