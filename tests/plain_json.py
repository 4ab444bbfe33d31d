"""Brute-force decoder used as the expected result in tests.

A small recursive-descent JSON reader that follows the posting decode rule
literally, byte string in, (reason, fields) out. It is deliberately written
without Spark so that the Spark expressions are checked against an
independent implementation.
"""

from __future__ import annotations

FIELDS = ("company_name", "post_link", "job", "salary", "location", "deadline")
_WS = " \t\r\n"


class _Bad(Exception):
    pass


class _Reader:
    def __init__(self, text: str, single_quotes: bool):
        self.s = text
        self.i = 0
        self.sq = single_quotes

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def string(self) -> str:
        q = self.peek()
        if q != '"' and not (self.sq and q == "'"):
            raise _Bad("quote")
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise _Bad("eof")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if ord(c) < 0x20:
                raise _Bad("control")
            if c == "\\":
                self.i += 1
                e = self.peek()
                simple = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if e in simple:
                    out.append(simple[e])
                    self.i += 1
                elif e == "'" and self.sq:
                    out.append("'")
                    self.i += 1
                elif e == "u":
                    h = self.s[self.i + 1:self.i + 5]
                    if len(h) != 4 or any(x not in "0123456789abcdefABCDEF" for x in h):
                        raise _Bad("u")
                    out.append(chr(int(h, 16)))
                    self.i += 5
                else:
                    raise _Bad("escape")
                continue
            out.append(c)
            self.i += 1

    def number(self) -> str:
        st = self.i
        if self.peek() == "-":
            self.i += 1
        if self.peek() == "0":
            self.i += 1
        elif self.peek().isdigit() and self.peek().isascii():
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        else:
            raise _Bad("num")
        if self.peek() == ".":
            self.i += 1
            if not (self.peek().isdigit() and self.peek().isascii()):
                raise _Bad("frac")
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        if self.peek() in ("e", "E"):
            self.i += 1
            if self.peek() in ("+", "-"):
                self.i += 1
            if not (self.peek().isdigit() and self.peek().isascii()):
                raise _Bad("exp")
            while self.peek().isdigit() and self.peek().isascii():
                self.i += 1
        if self.peek().isdigit():
            raise _Bad("leading zero")
        return self.s[st:self.i]

    def value(self):
        """Returns (kind, python value or text)."""
        self.ws()
        c = self.peek()
        if c == "{":
            return "object", self.obj()
        if c == "[":
            return "array", self.arr()
        if c == '"' or (self.sq and c == "'"):
            return "string", self.string()
        for lit, val in (("true", "true"), ("false", "false"), ("null", None)):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return ("null" if val is None else "literal"), val
        return "number", self.number()

    def obj(self):
        self.i += 1
        items = []
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return items
        while True:
            self.ws()
            k = self.string()
            self.ws()
            if self.peek() != ":":
                raise _Bad("colon")
            self.i += 1
            items.append((k, self.value()))
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return items
            if c != ",":
                raise _Bad("sep")

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return items
        while True:
            items.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return items
            if c != ",":
                raise _Bad("sep")


def classify_items(items) -> tuple[str | None, dict | None]:
    if any(k not in FIELDS for k, _ in items):
        return "unknown_field", None
    if any(kind in ("object", "array") for _, (kind, _) in items):
        return "nested_value", None
    out = dict.fromkeys(FIELDS)
    for k, (_, v) in items:
        out[k] = v
    return None, out


def decode_payload(value: bytes | None) -> tuple[str | None, dict | None]:
    """Reason (None when accepted) and the six fields of a message payload."""
    if value is None or all(chr(b) in _WS for b in value):
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    r = _Reader(text, single_quotes=True)
    r.ws()
    if r.peek() != "{":
        return "malformed", None
    try:
        items = r.obj()
    except (_Bad, IndexError):
        return "malformed", None
    return classify_items(items)


def scan_feed(content: bytes):
    """Status and per-element results of a feed file.

    Returns ``(status, elements)`` where status is ``empty``, ``malformed`` or
    ``ok`` and elements is a list of (pos, reason, fields).
    """
    if len(content) == 0:
        return "empty", []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", []
    if text.startswith("﻿"):
        text = text[1:]
    text = text.replace("\r", "").replace("\n", "")
    r = _Reader(text, single_quotes=False)
    try:
        r.ws()
        if r.peek() != "[":
            raise _Bad("not array")
        elems = r.arr()
        r.ws()
        if r.i != len(text):
            raise _Bad("trailing")
    except (_Bad, IndexError):
        return "malformed", []
    if not elems:
        return "empty", []
    out = []
    for pos, (kind, val) in enumerate(elems):
        if kind != "object":
            out.append((pos, "malformed", None))
        else:
            reason, fields = classify_items(val)
            out.append((pos, reason, fields))
    return "ok", out


def _compact(kind, val) -> str:
    import json

    if kind == "object":
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(*v) for k, v in val) + "}"
    if kind == "array":
        return "[" + ",".join(_compact(*v) for v in val) + "]"
    if kind == "string":
        return json.dumps(val, ensure_ascii=False)
    if kind == "null":
        return "null"
    return val


def expand_message(message: str | None):
    """(fields, tags) of a raw event as the schemaless expansion defines them."""
    if message is None or message.strip(_WS) == "":
        return None, []
    r = _Reader(message, single_quotes=False)
    try:
        r.ws()
        if r.peek() != "{":
            raise _Bad("not object")
        items = r.obj()
        r.ws()
        if r.i != len(message):
            raise _Bad("trailing")
    except (_Bad, IndexError):
        return None, ["_jsonparsefailure"]
    out = {}
    for k, (kind, val) in items:
        if kind == "null":
            out[k] = None
        elif kind == "string":
            out[k] = val
        elif kind in ("object", "array"):
            out[k] = _compact(kind, val)
        else:
            out[k] = val
    return out, []
