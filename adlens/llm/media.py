"""Whether CSS media queries hold for a desktop screen, so that rules for print or phones don't hide text."""

from __future__ import annotations

import operator
import re

SCREEN = {
    "width": 1280.0, "height": 800.0, "device-width": 1280.0, "device-height": 800.0, "aspect-ratio": 1.6, "device-aspect-ratio": 1.6, "resolution": 1.0, "color": 8.0, "monochrome": 0.0, "grid": 0.0,
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "scripting": "enabled", "update": "fast",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "prefers-contrast": "no-preference", "forced-colors": "none",
}
#: Pixels, or dots per pixel, of each unit.
UNITS = {"": 1.0, "px": 1.0, "em": 16.0, "rem": 16.0, "in": 96.0, "cm": 96 / 2.54, "mm": 96 / 25.4, "pt": 96 / 72, "pc": 16.0, "dppx": 1.0, "x": 1.0, "dpi": 1 / 96, "dpcm": 2.54 / 96}
NUMBER = re.compile(r"([+-]?(?:\d+\.?\d*|\.\d+))([a-z]*)(?:\s*/\s*(\d+\.?\d*))?")
COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}


def holds(queries: str) -> bool:
    """Whether one of the comma-separated queries holds; an empty list does. Unknown features don't hold."""
    return not queries.strip() or any(_query(q) for q in queries.lower().split(","))


def _query(query: str) -> bool:
    before = None
    while query != before:  # innermost brackets first
        before, query = query, re.sub(r"\(([^()]*)\)", lambda m: " true " if _inside(m[1].strip()) else " false ", query)
    return _joined(query.split())


def _inside(text: str) -> bool:
    words = text.split()
    return _joined(words) if {"true", "false"} & set(words) else _feature(text)


def _joined(words: list[str]) -> bool:
    negated = words[:1] == ["not"]
    terms = [w in ("true", "screen", "all") for w in words[negated:] if w not in ("only", "and", "or")]
    return bool(terms) and (any(terms) if "or" in words else all(terms)) != negated


def _value(text: str) -> float | str:
    if text in SCREEN:
        return SCREEN[text]
    number = NUMBER.fullmatch(text)
    if not number or number[2] not in UNITS:
        return text
    return float(number[1]) * UNITS[number[2]] / (float(number[3] or 1) or 1.0)


def _feature(text: str) -> bool:
    name, colon, value = (x.strip() for x in text.partition(":"))
    if colon:
        sign = {"min-": ">=", "max-": "<="}.get(name[:4], "=")
        parts = [name[4:] if sign != "=" else name, sign, value]
    else:
        parts = [x.strip() for x in re.split(r"(<=|>=|<|>|=)", text)]
    if len(parts) == 1:
        return SCREEN.get(name) not in (None, 0.0, "none", "no-preference")
    if not any(x in SCREEN for x in parts[::2]):
        return False
    values = [_value(x) for x in parts[::2]]
    return all(type(a) is type(b) and COMPARE[sign](a, b) for a, sign, b in zip(values, parts[1::2], values[1:]))
