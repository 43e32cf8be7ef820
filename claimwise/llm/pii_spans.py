"""Spans of personal data in a text: those that formal rules prove, and candidates for a model to judge."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive groups match what greedy ones would here, in time linear in the text.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Wider forms than the checks accept
AT = re.compile(r"@| ?[\[(]at[\])] ?", re.I)
NAME = re.compile(r"[\w.%+-]{1,64}\Z")
HOST = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){0,8}", re.I)
WIDE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])")
GROUP = re.compile(r"[0-9]++")
GAP = re.compile(r"[ ().-]{1,3}")
#: Most groups of digits in one number.
GROUPS = 7
DATE = re.compile(r"[0-9]{4}([-. ])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]{1,2})?|[0-9]{1,2}([-. ])[0-9]{1,2}\2[0-9]{4}(?: [0-9]{1,2})?")
CUES = re.compile(r"(?:mail|tel|phone|call|fax|mobile|card|visa|ip|host|address)\W*$", re.I)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield Span(start, 0, end)
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def proven(text: str) -> list[Span]:
    """Leftmost spans of each kind that pass its formal check, by start, then kind."""
    spans = list(_emails(text))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split(".")):
                spans.append(Span(m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(map(len, DIGIT.findall(m[0]))) <= 15:
                spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)


def _features(text: str, span: Span, outer: int) -> list[float]:
    """Format of a span and its surroundings, which begin before ``outer``.

    No formal check is among them, nor a mark that only proven spans have:
    every way to write the @ or a dot counts the same.
    """
    start, kind, end = span
    plain = re.sub(r" ?[\[(]dot[\])] ?|\[\.\]", ".", AT.sub("@", text[start:end].lstrip("+")), flags=re.I)
    groups = [len(g) for g in GROUP.findall(plain)] if kind else [0]  # digits in a name tell nothing
    before, after = text[max(0, outer - 1) : outer], text[end : end + 1]
    return [
        float(x)
        for x in (
            *(kind == k for k in range(len(KINDS))),
            len(plain),
            sum(groups),
            len(groups),
            max(groups),
            min(groups),
            groups[0],
            groups[-1],
            sum(c.isalpha() for c in plain),
            plain.count("."),
            plain.count("-") + plain.count(" "),
            before.isalnum(),
            after.isalnum(),
            before in ('"', "=", ":", "/"),
            bool(re.search(r"[0-9][.-]$|\) ?$", text[max(0, outer - 2) : outer])),
            bool(re.match(r"[.-][0-9]", text[end : end + 2])),
            bool(CUES.search(text[max(0, outer - 16) : outer])),
        )
    ]


def _wide_emails(text: str) -> Iterator[Span]:
    for m in AT.finditer(text):
        name = NAME.search(text[max(0, m.start() - 64) : m.start()])
        host = HOST.match(text, m.end())
        if name and host:
            yield Span(m.start() - len(name[0]), 0, host.end())


def _wide_numbers(text: str) -> Iterator[Span]:
    """Every few neighbouring groups of digits that could be a card or phone number; they overlap."""
    groups = [m.span() for m in GROUP.finditer(text)]
    for i, (start, _) in enumerate(groups):
        opened = start - (text[max(0, start - 1) : start] in ("(", "+"))
        digits = ""
        for j in range(i, min(i + GROUPS, len(groups))):
            a, end = groups[j]
            if j > i and not GAP.fullmatch(text, groups[j - 1][1], a) or len(digits) + end - a > 19:
                break
            digits += text[a:end]
            if len(digits) >= 12 and luhn(digits):
                yield Span(start, 2, end)
            if 7 <= len(digits) <= 15:
                yield Span(opened, 3, end)


def _clearly_other(text: str, span: Span) -> bool:
    """Whether a span is part of a name, an amount or a longer number, a date, or a host without a domain."""
    start, kind, end = span
    if kind == 0:
        return not re.search(r"\.|dot[\])]", text[start:end], re.I)
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    if re.search(r"[\w$€£#]$|[0-9][.,]$", before) or re.match(r"[\w%]|[.,][0-9]", after) or DATE.fullmatch(text, start, end):
        return True
    return kind == 3 and end - start < 9 and text[start:end].isdigit() and not CUES.search(text[max(0, start - 16) : start])


def candidates(text: str, known: list[Span]) -> Iterator[tuple[Span, float | None, list[float]]]:
    """``(span, label, features)`` of everything that might be personal data; spans may overlap.

    The label is 1 for what a formal check proves, 0 for what is clearly
    something else, and None for what is open; open spans touch nothing proven.
    A proven phone number counts without its plus sign, and without its country
    code too, as others are written.
    """
    found = list(_wide_emails(text))
    if DIGIT.search(text):
        octets = lambda m: max(map(int, GROUP.findall(m[0]))) <= 255
        found += [Span(m.start(), 1, m.end()) for m in WIDE_IP.finditer(text) if octets(m)]
        found += _wide_numbers(text)
    known, k = sorted(known, key=lambda s: s.end), 0
    longest = max((s.end - s.start for s in known), default=0)
    for span in sorted(found):
        while k < len(known) and known[k].end <= span.start:
            k += 1
        outer, label = span.start, None
        for s in map(known.__getitem__, range(k, len(known))):
            if s.end - longest >= span.end:
                break
            if s.start < span.end and span.start < s.end:
                label = label or 0.0
                if s.kind == span.kind and s.end == span.end:
                    code = GROUP.findall(text[s.start : span.start])
                    if s.start == span.start or s.kind == 0 or s.kind == 3 and len(code) <= 1 and len("".join(code)) <= 3:
                        outer, label = s.start, 1.0
        if label is None and _clearly_other(text, span):
            label = 0.0
        yield span, label, _features(text, span, outer)


def settled(scored: list[tuple[float, Span]]) -> list[Span]:
    """The spans that stay when each one gives way to those of a higher score, or as high and longer, that it overlaps."""
    taken: list[Span] = []
    for _, span in sorted(scored, key=lambda x: (-x[0], x[1].start - x[1].end, x[1])):
        at = bisect(taken, span)
        if (at == 0 or taken[at - 1].end <= span.start) and (at == len(taken) or span.end <= taken[at].start):
            taken.insert(at, span)
    return taken
