"""What corpus operators must return, worked out on single machines in the plainest way."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def mix_targets(sizes: dict, weights=(5, 2, 1), share=Fraction(3, 2), limit=2) -> dict:
    """Targets by source: the excess over a source's limit is shared again until there is none."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, left, rest = {}, share * sum(sizes.values()), set(order)
    while rest:
        level = left / sum(weight[s] for s in rest)
        full = {s for s in rest if level * weight[s] > limit * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in rest}
        target |= {s: Fraction(limit * sizes[s]) for s in full}
        left -= sum(limit * sizes[s] for s in full)
        rest -= full
    return target


def base_secrets(text: str) -> list[tuple[int, int, str, int]]:
    """Matches of the three main kinds as start, place of the kind, kind and end."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def secrets_digest(text: str) -> str:
    return sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in base_secrets(text)).encode()).hexdigest()


def simhash(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def near_groups(prints: dict[int, int], most: int = 2) -> dict[int, int]:
    """Smallest key of each key's component, by comparing all pairs of distinct prints."""
    members = defaultdict(list)
    for key, value in prints.items():
        members[value].append(key)
    root = {p: p for p in members}

    def find(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(members, 2):
        if (a ^ b).bit_count() <= most:
            root[find(a)] = find(b)
    least = defaultdict(lambda: 1 << 70)
    for p, keys in members.items():
        least[find(p)] = min(least[find(p)], *keys)
    return {key: least[find(p)] for key, p in prints.items()}


def repeated_lines(texts: dict[int, str], run_lines: int, run_words: int) -> dict[int, list[int]]:
    """Numbers of the lines in runs that stand earlier too, by comparing all runs of each length."""
    seen, found = set(), defaultdict(set)
    for doc, text in sorted(texts.items()):
        lines = [(n, line.strip(" \t\n\v\f\r")) for n, line in enumerate((text or "").split("\n"))]
        lines = [(n, line) for n, line in lines if line]
        longest = min(run_lines, len(lines))
        for start in range(len(lines)):
            for size in range(1, longest + 1):
                run = lines[start : start + size]
                key = tuple(line for _, line in run)
                if len(run) < size or size < longest and sum(len(WORD.findall(line)) for line in key) < run_words:
                    continue
                if key in seen:
                    found[doc].update(n for n, _ in run)
                seen.add(key)
    return {doc: sorted(lines) for doc, lines in found.items()}
