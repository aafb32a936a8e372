"""Plain-Python statements of a few jobs, for brute-force comparison on small tables."""

import json
import os

import pyarrow.parquet as pq

# Unicode White_Space without U+00A0.
WHITESPACE = set("\t\n\x0b\x0c\r \x85     　"
                 + "".join(chr(c) for c in range(0x2000, 0x200B)))


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def clean(label):
    if label is None:
        return None
    chars = list(label)
    while chars and chars[0] in WHITESPACE:
        chars.pop(0)
    while chars and chars[-1] in WHITESPACE:
        chars.pop()
    out, in_ws = [], False
    for ch in chars:
        if ch in WHITESPACE:
            if not in_ws:
                out.append(" ")
            in_ws = True
        else:
            out.append(ch)
            in_ws = False
    text = "".join(out).lower()
    return text or None


def near_pairs(labels_by_group, k):
    out = []
    for g, labels in labels_by_group.items():
        labels = sorted(labels, key=lambda s: s.encode("utf-8"))
        for i, a in enumerate(labels):
            for b in labels[i + 1:]:
                d = edit_distance(a, b)
                if 1 <= d <= k:
                    out.append((g, a, b, d))
    return out


def clusters(labels_by_group, k):
    out = []
    for g, labels in labels_by_group.items():
        parent = {x: x for x in labels}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for _, a, b, _ in near_pairs({g: labels}, k):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
        members = {}
        for x in labels:
            members.setdefault(find(x), []).append(x)
        for group in members.values():
            least = min(group, key=lambda s: s.encode("utf-8"))
            for x in group:
                out.append((g, x, least, len(group)))
    return out


def scrub(text, rules):
    if text is None:
        return None
    for prio in sorted({r["priority"] for r in rules}):
        group = sorted([r for r in rules if r["priority"] == prio], key=lambda r: r["rule_id"])
        reps = [r for r in group if r["kind"] == "replace" and r["search"]]
        done_replace = False
        for r in group:
            if r["kind"] == "replace":
                if not done_replace and reps:
                    text = _one_pass(text, reps)
                done_replace = True
            elif r["kind"] in ("remove_start", "remove_end"):
                s = r["search"]
                probe, key = (text.lower(), s.lower()) if r["ignore_case"] else (text, s)
                if s and r["kind"] == "remove_start" and probe.startswith(key):
                    text = text[len(s):]
                elif s and r["kind"] == "remove_end" and probe.endswith(key):
                    text = text[:len(text) - len(s)]
            elif r["kind"] == "chars":
                src, dst = r["search"] or "", r["replacement"] or ""
                out = []
                for ch in text:
                    i = src.find(ch)
                    if i < 0:
                        out.append(ch)
                    elif i < len(dst):
                        out.append(dst[i])
                text = "".join(out)
    return text


def _one_pass(text, reps):
    out, i = [], 0
    while i < len(text):
        for r in reps:
            s = r["search"]
            piece = text[i:i + len(s)]
            if (piece.lower() == s.lower()) if r["ignore_case"] else (piece == s):
                out.append(r["replacement"] or "")
                i += len(s)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def payload(mes_value):
    try:
        v = json.loads(mes_value)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None
