"""Plain Python versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def equal_texts(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """id -> (smallest id of equal text, group size, digest)."""
    digests = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in rows}
    sizes = Counter(digests.values())
    return {i: (min(k for k in digests if digests[k] == d), sizes[d], d) for i, d in digests.items()}


def without_earlier_passages(rows: list[tuple[int, str | None]], length: int = 50) -> dict[int, tuple]:
    """id -> (bytes, removed, spans, what is left)."""
    first: dict[bytes, int] = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        body = (t or "").encode()
        for k in range(len(body) - length + 1):
            first.setdefault(body[k : k + length], i)
    out = {}
    for i, t in rows:
        body = (t or "").encode()
        gone = bytearray(len(body))
        for k in range(len(body) - length + 1):
            if first[body[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        out[i] = len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(body, gone, strict=True) if not g)
    return out


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall(lower(text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) or frozenset([tuple(words)] if words else [])


def components(rows: list[tuple[int, str | None]], n: int = 4, percent: int = 85) -> dict[int, tuple]:
    """id -> (shingles, smallest id reachable by links)."""
    sets = {i: shingles(t, n) for i, t in rows}
    holders: dict[tuple, list[int]] = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, s in sets.items():
        for j, both in Counter(j for x in s for j in holders[x] if j > i).items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def measures(text: str | None) -> tuple[int, ...]:
    """Words, characters in them, symbols, repeated lines, words in repeated runs of three."""
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def arranged(doc_id: int | None, text: str | None) -> tuple[str, str]:
    """Form and text for fill-in-the-middle training."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
    return ("spm", suffix + prefix + middle) if h[3] % 100 < 20 else ("psm", prefix + suffix + middle)


def without_common_lines(rows: list[tuple[int | None, str | None]], min_chars: int, min_documents: int) -> list[tuple]:
    """(id, text left, lines, dropped) for every row."""
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders: dict[str, set] = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if i is None else i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        stays = [len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or i == max(holders[key(x)]) for x in lines]
        out.append((i, "\n".join(x for x, s in zip(lines, stays, strict=True) if s), len(lines), stays.count(False)))
    return out


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts: dict[str, int], times: int = 5) -> dict[str, tuple]:
    """word -> (form, root, n, near words, n of the form)."""
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    form = {w: f for w, f in best.items() if counts[f] >= times * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
