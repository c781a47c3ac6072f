"""A plain-Python FIX message checker used only to cross-check the Spark decode.

It follows the same published rules (framing, dictionary layout, repeating groups) but
walks each message with ordinary loops, one message at a time.
"""

from __future__ import annotations

import json
import re

SOH = "\x01"


def _tokens(msg: str, charset: str) -> list[str]:
    raw = msg.split(SOH)
    if raw and raw[-1] == "":
        raw = raw[:-1]
    toks, need, p95 = [], 0, None
    for x in raw:
        if need > 0:
            toks[-1] = toks[-1] + SOH + x
            need -= len(x.encode(charset)) + 1
        elif x.startswith("96=") and p95 is not None:
            toks.append(x)
            need = p95 - len(x[3:].encode(charset))
            p95 = None
        elif x.startswith("95="):
            toks.append(x)
            need = 0
            p95 = int(x[3:]) if re.fullmatch(r"[+-]?[0-9]{1,9}", x[3:]) else None
        else:
            toks.append(x)
    return toks


def check(msg, charset, begin, layouts, lenient=False):
    """Return (reason, json) for one message. ``layouts``: msgType -> {tag: entry dict}."""
    if msg is None or all(ord(c) <= 32 for c in msg):
        return "EMPTY", None
    if SOH not in msg and "|" in msg:
        return "BAD_DELIMITER", None
    toks = _tokens(msg, charset)
    if not toks or not re.fullmatch(r"10=[0-9]{3}", toks[-1]):
        return "TRUNCATED", None
    if len(toks) < 3 or any(not re.match(r"[0-9]+=", t) for t in toks) or \
            [t.split("=", 1)[0] for t in toks[:3]] != ["8", "9", "35"]:
        return "MALFORMED", None
    pairs = [(int(t.split("=", 1)[0]), t.split("=", 1)[1]) for t in toks]
    if pairs[0][1] != begin:
        return "VERSION_MISMATCH", None
    prefix = msg[: len(msg) - len(toks[-1]) - (1 if msg.endswith(SOH) else 0)]
    pb = prefix.encode(charset)
    head = len((toks[0] + SOH + toks[1] + SOH).encode(charset))
    if not lenient:
        declared = pairs[1][1]
        if not re.fullmatch(r"[+-]?[0-9]+", declared.strip()) or int(declared) != len(pb) - head:
            return "BAD_BODY_LENGTH", None
        if int(pairs[-1][1]) != sum(pb) % 256:
            return "BAD_CHECKSUM", None
    layout = layouts.get(pairs[2][1])
    if layout is None:
        return "UNKNOWN_MSG_TYPE", None
    if not lenient and any(t != 10 and t not in layout for t, _ in pairs):
        return "UNKNOWN_TAG", None
    top = [t for t, _ in pairs if t in layout and not layout[t]["gp"]]
    if len(top) != len(set(top)):
        return "DUPLICATE_TAG", None
    present = {t for t, _ in pairs}
    if any(e["req"] and t != 10 and t not in present for t, e in layout.items()):
        return "MISSING_REQUIRED", None
    ok, obj = _groups(pairs, layout)
    if not ok:
        return "BAD_GROUP", None
    return None, json.dumps(obj)


def _groups(pairs, layout):
    """Walk the fields with an explicit stack of open groups; build the decoded object."""
    root: list = []  # list of (key, value) in order
    stack = []  # each: dict(counter, declared, instances(list of lists), seen(set))
    expect = None

    def close_to(depth):
        while len(stack) > depth:
            g = stack.pop()
            if len(g["instances"]) != g["declared"]:
                return False
        return True

    for tag, val in pairs:
        e = layout.get(tag)
        gp = e["gp"] if e else []
        if expect is not None and tag != expect:
            return False, None
        expect = None
        d = len(gp)
        if d > len(stack) or [g["counter"] for g in stack[:d]] != list(gp):
            return False, None
        if not close_to(d):
            return False, None
        name = e["name"] if e else str(tag)
        if d == 0:
            target = root
        else:
            g = stack[d - 1]
            if e["dlm"]:
                g["instances"].append([])
                g["seen"] = {tag}
            else:
                if not g["instances"] or tag in g["seen"]:
                    return False, None
                g["seen"].add(tag)
            target = g["instances"][-1]
        if e and e["ctr"]:
            if not re.fullmatch(r"[0-9]+", val):
                return False, None
            inst: list = []
            target.append((name, inst))
            stack.append({"counter": tag, "declared": int(val), "instances": inst, "seen": set()})
            if int(val) > 0:
                expect = e["delim"]
        else:
            target.append((name, val))
    if expect is not None or not close_to(0):
        return False, None

    def build(items):
        out = {}
        for k, v in items:
            out[k] = [build(i) for i in v] if isinstance(v, list) else v
        return out

    return True, build(root)
