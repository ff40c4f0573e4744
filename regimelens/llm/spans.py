"""Labelled spans (kind, start, end) in a text; positions are code points, ends exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def written(spans: list[Span]) -> str:
    """The spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def free_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those spans that touch none of the taken ones, in both lists' total length."""
    if not taken:
        return spans
    taken = sorted(taken, key=lambda s: s[1])
    kept, at, reach = [], 0, 0
    for span in sorted(spans, key=lambda s: s[2]):
        while at < len(taken) and taken[at][1] < span[2]:
            reach, at = max(reach, taken[at][2]), at + 1
        if reach <= span[1]:
            kept.append(span)
    return kept


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
