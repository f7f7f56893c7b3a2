"""Plain versions of what the operators compute, one text at a time, for comparison on small inputs."""
import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i:i + 8])] > 1:
            again |= set(range(i, i + 8))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again),
            n < 20 or 100 * len(again) > 30 * n)


def repeats_removed(docs, length=100):
    """docs: (id, text) with unique ids. id -> (bytes, removed, runs, digest of what is left)."""
    seen, out = set(), {}
    for id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        runs = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        kept = bytes(b for i, b in enumerate(data) if not gone[i])
        out[id] = len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text):
    words = WORD.findall(ascii_lower(text))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=3):
    """prints: id -> fingerprint. id -> the smallest id reachable over links."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(prints)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def license_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    found = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
            ",".join(sorted({label for _, label in found})))


def secrets(text):
    text, found = text or "", []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found += [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    said = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))
    count = Counter(kind for _, _, kind, _ in found)
    return count["assign"], count["access"], count["hex"], hashlib.sha256(said.encode()).hexdigest()


def best_entropy(text, window=20):
    return max((-sum(n / window * math.log2(n / window) for n in Counter(text[i:i + window]).values())
                for i in range(len(text) - window + 1)), default=0.0)


def archive(pages):
    """pages: (id, html) with unique ids. id -> size, digest, type and the id referred to."""
    first = {}
    for id, html in sorted(pages):
        first.setdefault(html or "", id)
    return {id: (len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                 "response" if first[html or ""] == id else "revisit", None if first[html or ""] == id else first[html or ""])
            for id, html in pages}


def in_fifth(id):
    return zlib.crc32(str(id).encode()) % 5 == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
