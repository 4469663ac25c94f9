"""Finding personal data: fixed formats, and looser candidates judged by boosted trees."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.boosting import BoostedTrees, threshold
from millrace.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Generators of candidates: they overlap and find far more than personal data.
_LOOSE = {
    "email": re.compile(r"\b[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64} ?(?:\.|\(dot\)|\[dot\]) ?[a-z]{2,8}\b"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{3,6}){2,4})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\([0-9]{2,4}\) ?|00 ?)?[0-9]{2,4}(?:[ ./-]?[0-9]{2,5}){1,4}(?![0-9])"),
    "secret": re.compile(
        r"\b(?:password|passwd|token|secret|api_?key)\b ?[=:] ?[\"']?[^\s\"',;]{3,127}[^\s\"',;.)]|\b[A-Za-z0-9_/+-]{16,128}\b", re.I
    ),
}
#: What a text must hold for a kind to be looked for at all.
_NEEDS = dict.fromkeys(KINDS, re.compile("[0-9]")) | {"email": re.compile(r"@|\(at\)|\[at\]"), "secret": re.compile("")}
_SIGNS = {
    "email": re.compile(r"mail|contact|write|reach", re.I), "card": re.compile(r"card|visa|master|pay|account", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax|sms", re.I), "secret": re.compile(r"pass|token|secret|key|login", re.I),
}
_AGAINST = re.compile(r"order|invoice|version|isbn|page|total|year|item|serial|http|date", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    ns = [int(d) for d in reversed(digits)]
    return sum(ns[::2]) % 10 == -sum(n * 2 - 9 * (n > 4) for n in ns[1::2]) % 10


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, addresses, cards and phones in their plain formats, by kind and start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        size, domain = len(local) - len(local.rstrip(_LOCAL)), _DOMAIN.match(text, at)
        free = at + 1
        if size and domain:
            found.append(("email", at - size, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    if not _NEEDS["ip"].search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str, kind: str) -> list[tuple[int, int]]:
    """Spans that might be personal data of a kind; those of different kinds overlap."""
    return [m.span() for m in _LOOSE[kind].finditer(text)] if _NEEDS[kind].search(text) else []


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and the words around it, as numbers."""
    span, around = text[start:end], text[max(0, start - 40) : start] + " " + text[end : end + 20]
    digits = _digits(span)
    letters = [c for c in span if c.isalpha()]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [
        len(span), len(digits), len(letters), changes, len(set(span)) / len(span),
        13 <= len(digits) <= 19 and luhn(digits), bool(_SIGNS[kind].search(around)), bool(_AGAINST.search(around)),
        "=" in span or ":" in span, "@" in span or bool(re.search(r"[\[(]at[\])]", span)), span[:1] in "(0", text[max(0, start - 1) : start] == "+",
        sum(c in " -./" for c in span), sum(c.isupper() for c in letters), max(map(len, re.findall("[0-9]+", span)), default=0),
    ]


def made_examples(kind: str, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and answers of made-up personal data and of harmless text that looks like it."""
    rng = random.Random(f"{kind} {seed}")
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 11)))

    def card():
        body = rng.choice("3456") + number(14)
        full = body + next(d for d in "0123456789" if luhn(body + d))
        return rng.choice([full, " ".join(re.findall("....", full)), "-".join(re.findall("....", full))])

    def assigned(value):
        return rng.choice(["password", "passwd", "token", "secret", "api_key"]) + rng.choice(["=", ": ", ":", " = "]) + value

    def password():
        body = word().capitalize() + rng.choice(["", word().capitalize()])
        mixed = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789!#$%&*") for _ in range(rng.randrange(8, 17)))
        return rng.choice([f"{word()}{word()}{number(rng.randrange(1, 5))}", f"{body}{number(rng.randrange(2, 5))}", f"{body}{number(2)}!", mixed])

    real = {
        "email": lambda: rng.choice(["{0}@{1}.com", "{0} [at] {1} [dot] org", "{0}(at){1}.net", "{0} [at] {1}.com"]).format(word(), word()),
        "card": card,
        "phone": lambda: rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}"]).format(number(3), number(3), number(4)),
        "secret": lambda: rng.choice([
            "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)),
            "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([18, 32, 40]))),
            f"password={''.join(rng.choice('0123456789abcdef') for _ in range(18))}",
            assigned(password()), assigned(password()),
        ]),
    }[kind]
    other = {
        "email": lambda: rng.choice(["{} @ {}. {}", "{} (at) {} . {}"]).format(word(), word(), word()), "card": lambda: rng.choice([number(16), number(13), f"{number(4)}-{number(4)}-{number(4)}"]),
        "phone": lambda: rng.choice([number(4), number(6), f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(2)}.{number(2)}", number(10), number(16)]),
        "secret": lambda: rng.choice([word() + word() + word() + "ational", "_".join(word() for _ in range(4)), "-".join(word() for _ in range(4)), word().upper() + word().upper() + "ISATION", number(18), assigned(word() + "ed"), assigned(word().capitalize() + "ing")]),
    }[kind]
    hints = {"email": ["mail", "contact"], "card": ["card", "visa"], "phone": ["call", "phone", "tel"], "secret": ["key", "token"]}[kind]
    rows, answers = [], []
    for i in range(n):
        truth, text = i % 2, f"{word()} {word()} "
        if rng.random() < 0.5:
            text += rng.choice(hints if truth else ["order", "version", "total", "invoice"]) + " "
        span = real() if truth else other()
        rows.append(features(f"{text}{span} {word()}", kind, len(text), len(text) + len(span)))
        answers.append(truth)
    return np.array(rows, float), np.array(answers, float)


def train(examples: int = 2000, precision: float = 0.99) -> dict[str, tuple[BoostedTrees, float]]:
    """For each kind, trees and the chance from which on a candidate is redacted.

    Thresholds are set on examples that the trees have not seen, so that the
    given share of redacted ones is personal data.
    """
    models = {}
    for kind in _LOOSE:
        trees = BoostedTrees().fit(*made_examples(kind, examples, 0))
        rows, answers = made_examples(kind, examples, 1)
        models[kind] = trees, max(0.5, threshold(trees.chance(rows), answers, precision))
    return models


def find_personal_data(
    docs: DataFrame, models: dict[str, tuple[BoostedTrees, float]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``id``, ``fixed`` and ``spans``: comma-joined ``kind:start:end`` in code
    points, end exclusive, by kind and start.  ``fixed`` holds the plain formats,
    ``spans`` also the candidates that the trees select and no plain format
    covers.  A null text has no spans.
    """
    models = models or train()

    def rows_of(texts):
        fixed = [fixed_spans(t) if t else [] for t in texts]
        every = [set(spans) for spans in fixed]
        for kind, (trees, least) in models.items():
            where = [
                (i, s, e) for i, t in enumerate(texts) for s, e in candidates(t or "", kind)
                if not any(s < end and start < e for _, start, end in fixed[i])
            ]
            if where:
                chances = trees.chance(np.array([features(texts[i], kind, s, e) for i, s, e in where], float))
                for (i, s, e), chance in zip(where, chances):
                    if chance >= least:
                        every[i].add((kind, s, e))
        return [[written(spans) for spans in fixed], [written(spans) for spans in every]]

    return map_texts(docs, text_col, {"id": id_col}, "fixed string, spans string", rows_of)


def written(spans) -> str:
    """Spans as text, in the order of their kinds and starts."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))
