"""A slow, obviously-correct message decoder used only by the tests.

It parses each payload with a small recursive-descent JSON reader that
accepts bare (unquoted) field names, keeps the last value of a repeated
field, and rejects anything that is not exactly one JSON object.  The
Spark decoder must agree with it row for row.
"""

from __future__ import annotations

import re

WIRE_NAMES = ("timestamp", "serverId", "cpuCore", "memlast", "disklast", "location", "alarmCount")
_WS = " \t\n\r"
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_COUNT = re.compile(r"[+-]?[0-9]+")


class Malformed(ValueError):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def value(self):
        """Return (kind, python value, raw text)."""
        self.ws()
        c = self.peek()
        start = self.i
        if c == "{":
            pairs = self.obj()
            return "object", pairs, self.s[start:self.i]
        if c == "[":
            self.arr()
            return "array", None, self.s[start:self.i]
        if c == '"':
            return "string", self.string(), None
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return "literal", val, word
        m = _NUMBER.match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return "number", None, m.group(0)
        raise Malformed(f"bad value at {self.i}")

    def string(self):
        assert self.s[self.i] == '"'
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Malformed("open string")
            c = self.s[self.i]
            if c == '"':
                self.i += 1
                return "".join(out)
            if c == "\\":
                e = self.s[self.i + 1: self.i + 2]
                simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e in simple:
                    out.append(simple[e])
                    self.i += 2
                elif e == "u":
                    h = self.s[self.i + 2: self.i + 6]
                    if not re.fullmatch(r"[0-9a-fA-F]{4}", h):
                        raise Malformed("bad escape")
                    out.append(chr(int(h, 16)))
                    self.i += 6
                else:
                    raise Malformed("bad escape")
                continue
            if ord(c) < 0x20:
                raise Malformed("control character in string")
            out.append(c)
            self.i += 1

    def name(self):
        self.ws()
        if self.peek() == '"':
            return self.string()
        m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
        if not m:
            raise Malformed("bad name")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        pairs = []
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return pairs
        while True:
            k = self.name()
            self.ws()
            if self.peek() != ":":
                raise Malformed("expected colon")
            self.i += 1
            pairs.append((k, self.value()))
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return pairs
            if c != ",":
                raise Malformed("expected comma")

    def arr(self):
        self.i += 1
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return
        while True:
            self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return
            if c != ",":
                raise Malformed("expected comma")


def parse_object(text):
    """Top-level (name, text) pairs of a payload, or None when it is not one JSON object."""
    if text is None:
        return None
    r = _Reader(text)
    try:
        r.ws()
        if r.peek() != "{":
            return None
        kind, pairs, _ = r.value()
        r.ws()
        if r.i != len(text):
            return None
    except (Malformed, IndexError):
        return None
    out = []
    for k, (kind, val, raw) in pairs:
        if kind == "string":
            out.append((k, val))
        elif kind == "literal" and val is None:
            out.append((k, None))
        else:
            out.append((k, raw))
    return out


def field_texts(text):
    """Dict of the seven wire fields (last value wins), or None if not one object."""
    pairs = parse_object(text)
    if pairs is None:
        return None
    d = {}
    for k, v in pairs:
        if k in WIRE_NAMES:
            d[k] = v
    return {k: d.get(k) for k in WIRE_NAMES}


def utf8_text(raw):
    if raw is None:
        return None
    try:
        return bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None


def classify(text):
    """('accepted', fields, count) or (reason, None, None)."""
    f = field_texts(text)
    if f is None:
        return "malformed_json", None, None
    c = f["alarmCount"]
    if c is None:
        return "missing_count", None, None
    if not _COUNT.fullmatch(c):
        return "invalid_count", None, None
    n = int(c)
    if not -(2 ** 63) <= n < 2 ** 63:
        return "invalid_count", None, None
    return "accepted", f, n
