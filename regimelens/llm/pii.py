"""Personal data in texts: format rules, and boosted trees for what the rules miss.

Four rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual form. Around them, generous patterns propose overlapping candidate spans.
Boosted trees score those that the rules miss. They learn from the rules' finds, as they
stand and rewritten in other forms, against ordinary candidates, and each kind has a
threshold set on held-out candidates.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.boosting import BoostedTrees
from regimelens.llm.spans import Span, digest, free_of, masked, written
from regimelens.llm.texts import struct_function, text_function, training_sample

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats keep the search linear on endless digit runs.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Generous patterns, one for each kind; their spans may overlap.
_PROPOSALS = {
    "email": re.compile(r"@(?<=[^\s@]@)[^\s@]{3,80}"),
    "ip": re.compile(r"[0-9]{1,3}+(?:(?:[.:,]|\[\.\])[0-9]{1,3}+){3}"),
    "card": re.compile(r"[0-9](?:[ ./_-]{0,2}[0-9]){12,21}"),
    "phone": re.compile(r"[0-9](?:[ ()./-]{0,3}[0-9]){6,16}"),
}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[Span]:
    """Personal data in its usual form, by kind as in ``KINDS``, then by start."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Candidate spans of every kind, overlaps included."""
    found = []
    for kind, pattern in _PROPOSALS.items():
        if kind == "email" and "@" not in text:
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            while kind == "email" and start and not text[start - 1].isspace() and m.start() - start < 64:
                start -= 1
            if kind == "phone" and start and text[start - 1] in "+(":
                start -= 1
            found.append((kind, start, end))
    return found


def other_forms(kind: str, value: str) -> list[str]:
    """A rule's find as it may also be written, in forms that the rules miss.

    Digits without any mark between them could be any number and are no such form.
    """
    groups = re.findall(r"[0-9]+", value)
    if kind == "email":
        name, _, host = value.partition("@")
        return [f"{name[:-1]}é@{host}", f"{name}@é{host[1:]}"]
    if kind == "ip":
        return ["[.]".join(groups)]
    if kind == "card":
        digits = "".join(groups)
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        return [mark.join(fours) for mark in (".", "/", "_", " - ")]
    if len(groups) < 3:
        return []
    local = [groups[1:]] if len(groups) > 3 else []
    return [value[1:], *(mark.join(g) for g in (groups, *local) for mark in " -./")]


def _shape(kind: str, value: str) -> tuple[str, str]:
    """What candidates of one format have in common."""
    return kind, re.sub(r"[^@.]+", "a", value) if kind == "email" else re.sub(r"[0-9]", "0", value)


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and of what stands around it."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)]
    word = before.rstrip(" :=\"'#").rpartition(" ")[2]
    host = inside.partition("@")[2]
    return [
        KINDS.index(kind), end - start, sum(groups), len(groups), max(groups, default=0), min(groups, default=0),
        inside.count("."), inside.count("-"), inside.count(" "), inside.count("(") + inside.count(")"),
        sum(map(str.isalpha, inside)), sum(c in "%+_/:,;<>\"'" for c in inside), host.count("."),
        before.endswith("+") or inside.startswith("+"), before[-1:].isalnum(), after.isalnum(),
        before[-1:].isspace() or not before, len(word), any(map(str.isdigit, word)),
        kind == "card" and luhn(re.sub(r"[^0-9]", "", inside)),
    ]


class PersonalDataModel:
    """Scores candidates; ``thresholds`` holds the least accepted score of each kind."""

    def __init__(self, trees: BoostedTrees | None = None, thresholds: dict[str, float] | None = None):
        self.trees, self.thresholds = trees, thresholds or {}

    @classmethod
    def fit(cls, texts: list[str], precision: float = 0.98) -> PersonalDataModel:
        """Fit on the candidates of ``texts``.

        Positive are the rules' finds and, in the same surroundings, one other form of
        each. Candidates that no rule finds but that are written like such a form may be
        personal data, so they are not learned from; all others are negative.

        Every third candidate is held out. A kind's threshold is the lowest score
        at which held-out candidates of that kind reach ``precision``; a kind that
        never does, or has fewer than ten positive ones there, gets no added spans.
        """
        rows, labels, shapes = [], [], []
        forms_seen = set()
        turn = 0
        for text in texts:
            rules = rule_spans(text)
            known = set(rules)
            for span in proposals(text):
                rows.append(features(text, span))
                labels.append(span in known)
                shapes.append(None if span in known else _shape(span[0], text[span[1]:span[2]]))
            for kind, start, end in rules:
                forms = other_forms(kind, text[start:end])
                forms_seen.update(_shape(kind, form) for form in forms)
                if forms:
                    form, turn = forms[turn % len(forms)], turn + 1
                    before = text[max(0, start - 100):start]
                    changed, written_as = before + form + text[end:end + 100], (kind, len(before), len(before) + len(form))
                    for span in proposals(changed):
                        if span[1] < written_as[2] and span[2] > written_as[1]:
                            rows.append(features(changed, span))
                            labels.append(span == written_as)
                            shapes.append(None)
        kept = [i for i, shape in enumerate(shapes) if shape not in forms_seen]
        rows, labels = [rows[i] for i in kept], [labels[i] for i in kept]
        if not any(labels) or all(labels):
            return cls()
        x, y, out = np.array(rows, float), np.array(labels, float), np.arange(len(rows)) % 3 == 2
        trees = BoostedTrees().fit(x[~out], y[~out])
        thresholds = {}
        for code, kind in enumerate(KINDS):
            own = out & (x[:, 0] == code)
            if y[own].sum() >= 10:
                score = trees.predict(x[own])
                order = np.argsort(-score, kind="stable")
                right = y[own][order].cumsum() / np.arange(1, own.sum() + 1)
                if len(good := np.flatnonzero(right >= precision)):
                    thresholds[kind] = max(0.5, float(score[order][good[-1]]))
        return cls(trees, thresholds)

    def added(self, texts: list[str], rules: list[list[Span]]) -> list[list[Span]]:
        """Accepted candidates that touch no rule's find and no better candidate, for each text."""
        rows, of = [], []
        for i, text in enumerate(texts):
            if self.trees and (_DIGIT.search(text) or "@" in text):
                for span in free_of(proposals(text), rules[i]):
                    if span[0] in self.thresholds:
                        rows.append(features(text, span))
                        of.append((i, span))
        out: list[list[Span]] = [[] for _ in texts]
        if rows:
            score = self.trees.predict(np.array(rows, float))
            chosen: list[list[tuple[float, Span]]] = [[] for _ in texts]
            for p, (i, span) in zip(score, of, strict=True):
                if p >= self.thresholds[span[0]]:
                    chosen[i].append((-p, span))
            for i, spans in enumerate(chosen):
                end = -1
                for _, span in sorted(spans, key=lambda s: (s[1][1], s[0])):
                    if span[1] >= end:
                        out[i].append(span)
                        end = span[2]
        return out

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text, what the rules find and all spans, both by kind, then start."""
        rules = [rule_spans(t) for t in texts]
        return [(found, sorted(found + more, key=lambda s: (KINDS.index(s[0]), *s[1:])))
                for found, more in zip(rules, self.added(texts, rules), strict=True)]


def fit_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              max_documents: int = 3000) -> PersonalDataModel:
    """Fit on at most ``max_documents`` documents that hold a digit or an at sign."""
    return PersonalDataModel.fit(training_sample(docs, "[0-9@]", max_documents, id_col, text_col))


def personal_data(docs: DataFrame, model: PersonalDataModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: finds of the rules by kind, their digest, and all spans.

    A null text counts as an empty one, without spans. Repeated rows stay
    repeated. Other columns of ``docs`` are not read.
    """
    def found(texts: list[str]) -> list[tuple]:
        out = []
        for rules, spans in model.spans(texts):
            kinds = [s[0] for s in rules]
            out.append((*map(kinds.count, KINDS), digest(rules), written(spans)))
        return out

    fields = ", ".join([*(f"n_{k}: long" for k in KINDS), "base_sha256: string", "spans: string"])
    return docs.select(F.col(id_col).alias("doc_id"),
                       struct_function(found, fields)(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def redacted(model: PersonalDataModel) -> Callable[[Column], Column]:
    """A column function that replaces personal data by its kind, as in ``[EMAIL]``; null becomes empty."""
    return text_function(
        lambda texts: [masked(t, spans) for t, (_, spans) in zip(texts, model.spans(texts), strict=True)], "string")
