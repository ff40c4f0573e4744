"""Credentials in texts: format rules, and inferred grammars for what the rules miss.

Three rules find assigned secrets, access keys and long hexadecimal strings. Their
finds label examples, from which a probabilistic automaton per kind is inferred, and
one more from ordinary long tokens. Every other long token is scored by how much
likelier a credential's format is than an ordinary token's.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.automata import Automaton
from regimelens.llm.spans import Span, digest, free_of, written
from regimelens.llm.texts import struct_function, training_sample

KINDS = ("assign", "access", "hex")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32}[0-9a-f]*")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
#: What a token's characters are written as before its grammar is learned or scored.
_SHAPE = str.maketrans(
    dict.fromkeys("0123456789", "0") | dict.fromkeys("abcdef", "a") | dict.fromkeys("ghijklmnopqrstuvwxyz", "z")
    | dict.fromkeys("ABCDEF", "A") | dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z"))


def _found(text: str) -> list[tuple[Span, str]]:
    """The rules' finds, each with the credential itself, by kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(("assign", *m.span()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(("access", *m.span()), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(("hex", *m.span()), m[0]) for m in _HEX.finditer(text)]
    return found


def rule_spans(text: str) -> list[Span]:
    """Credentials in a known form, by start, then by kind as in ``KINDS``."""
    return sorted((span for span, _ in _found(text)), key=_order)


def _order(span: Span) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


def _tokens(text: str) -> list[Span]:
    """Long tokens that hold a letter and a digit: every place where a bare credential can stand."""
    return [("token", *m.span()) for m in _TOKEN.finditer(text)
            if not m[0].isalpha() and any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0]))]


class SecretModel:
    """Automata by kind; ``thresholds`` holds the least accepted log-likelihood ratio per character."""

    def __init__(self, grammars: dict[str, Automaton], ordinary: Automaton | None, thresholds: dict[str, float]):
        self.grammars, self.ordinary, self.thresholds = grammars, ordinary, thresholds

    @classmethod
    def fit(cls, texts: list[str], examples: int = 400, max_length: int = 200) -> SecretModel:
        """Infer the grammars from at most ``examples`` distinct tokens of each kind.

        Half of the tokens are held out. A kind accepts the score that 95% of its
        held-out credentials reach, or a higher one if more than 5% of the held-out
        ordinary tokens reach that too. Some of these may be bare credentials, so
        single ones do not raise it. A kind with fewer than twenty examples gets no
        grammar.
        """
        known: dict[str, dict[str, None]] = {kind: {} for kind in (*KINDS, "ordinary")}
        for text in texts:
            found = _found(text)
            for (kind, *_), value in found:
                known[kind][value] = None
            for _, start, end in free_of([("token", *m.span()) for m in _TOKEN.finditer(text)],
                                         [span for span, _ in found]):
                known["ordinary"][text[start:end]] = None
        shapes = {kind: [v.translate(_SHAPE) for v in values if len(v) <= max_length][:examples]
                  for kind, values in known.items()}
        ordinary = Automaton(shapes["ordinary"][::2])
        grammars, thresholds = {}, {}
        for kind in KINDS:
            if len(shapes[kind]) >= 20:
                grammar = Automaton(shapes[kind][::2])
                own, other = (sorted(grammar.likelihood(s) - ordinary.likelihood(s) for s in shapes[k][1::2])
                              for k in (kind, "ordinary"))
                grammars[kind] = grammar
                thresholds[kind] = max([own[len(own) // 20], 0.1, *(x + 1e-9 for x in other[-1 - len(other) // 20:][:1])])
        return cls(grammars, ordinary, thresholds)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """What the rules find, and all spans; both by start, then kind."""
        rules = rule_spans(text)
        added = []
        for _, start, end in free_of(_tokens(text), rules) if self.grammars else ():
            shape = text[start:end].translate(_SHAPE)
            plain = self.ordinary.likelihood(shape)
            score, kind = max((g.likelihood(shape) - plain - self.thresholds[k], k) for k, g in self.grammars.items())
            if score >= 0:
                added.append((kind, start, end))
        return rules, sorted(rules + added, key=_order)


def fit_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              max_documents: int = 2000) -> SecretModel:
    """Infer the grammars from at most ``max_documents`` documents with a known credential and as many others.

    Every kind has its own share of them, so a rare one is not crowded out.
    """
    known = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
             "AKIA[A-Z0-9]{12}", "[0-9a-f]{32}")
    samples = [training_sample(docs, pattern, max_documents // len(known), id_col, text_col) for pattern in known]
    samples.append(training_sample(docs, "[A-Za-z0-9+/_=.-]{16}", max_documents, id_col, text_col))
    return SecretModel.fit([text for sample in samples for text in sample])


def secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: finds of the rules by kind, their digest, and all spans.

    A null text counts as an empty one, without spans. Repeated rows stay
    repeated. Other columns of ``docs`` are not read.
    """
    def found(texts: list[str]) -> list[tuple]:
        out = []
        for rules, spans in map(model.spans, texts):
            kinds = [s[0] for s in rules]
            out.append((*map(kinds.count, KINDS), digest(rules), written(spans)))
        return out

    fields = ", ".join([*(f"n_{k}: long" for k in KINDS), "base_sha256: string", "spans: string"])
    return docs.select(F.col(id_col).alias("doc_id"),
                       struct_function(found, fields)(F.col(text_col)).alias("found")).select("doc_id", "found.*")
