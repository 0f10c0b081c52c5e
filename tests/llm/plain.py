"""Plain single-process versions of what the text operators compute, for comparison."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_words(text):
    return PLAIN_WORD.findall((text or "").translate(LOWER))


def contamination(text, items, window=13):
    """(words, words inside benchmark windows, item ids)."""
    words, hit, ids = plain_words(text), set(), set()
    places = {}
    for item, body in items:
        other = plain_words(body)
        n = min(window, len(other))
        for k in range(len(other) - n + 1 if n else 0):
            places.setdefault(tuple(other[k:k + n]), set()).add(str(item))
    for n in {len(p) for p in places}:
        for k in range(len(words) - n + 1):
            if found := places.get(tuple(words[k:k + n])):
                hit.update(range(k, k + n))
                ids |= found
    return len(words), len(hit), sorted(ids)


def measures(text):
    text = text or ""
    words = SPACED_WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if SPACED_WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def shingle_set(text):
    words = SPACED_WORD.findall((text or "").translate(LOWER))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def components(rows):
    """doc_id -> (set size, component) by comparing all pairs that share a shingle."""
    sets = {d: shingle_set(t) for d, t in rows}
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    pairs = {(a, b) for ids in holders.values() if len(ids) > 1 for a in ids for b in ids if a < b}
    for a, b in pairs:
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def base_places(text):
    words = plain_words(text)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    return len(words), sorted((i, label) for p, label in phrases.items() for i in range(len(words))
                              if words[i:i + len(p.split())] == p.split())


def conversation(turns):
    """(turns, digest, learned characters, digest) of (role, text) rows in order."""
    turns = [(r or "", t or "") for r, t in turns]
    learned = "".join(t for r, t in turns if r == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def collocations(rows, least, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) of (lang, text) rows."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i:i + m]] = max(longer[p[i:i + m]], a)
        best = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer[p] < 80 * a:
                best.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -score)
                for i, (score, a, p, x, y) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def importance(docs, target, buckets=10_000, percent=10, least=20, seed=2024):
    """(doc_id, features, weight, score, rank) of (doc_id, text) rows, ``target`` being texts."""
    def spread(text):
        return [zlib.crc32(w.encode()) % buckets for w in plain_words(text)]
    held, wanted = [(d, spread(t)) for d, t in docs], Counter(b for t in target for b in spread(t))
    found = Counter(b for _, f in held for b in f)
    ours, theirs = sum(found.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for doc, features in held:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * ours / ((found[b] + 1) * theirs))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in out)
