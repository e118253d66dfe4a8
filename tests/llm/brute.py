"""Plain Python versions of what the text operators return, for small inputs."""

from __future__ import annotations

import heapq
import re
from collections import Counter

WORD = re.compile(r"[^ \t-\r]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Size of each set of word pairs, group, and whether the document is kept."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def cut_passages(texts: dict[int, str | None], n: int) -> dict[int, tuple]:
    """Number of words, number cut, and the text that stays."""
    words, first, out = {i: WORD.findall(t or "") for i, t in texts.items()}, {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k:k + n]), i)
    for i, w in words.items():
        keep = [True] * len(w)
        for k in range(len(w) - n + 1):
            if first[tuple(w[k:k + n])] < i:
                keep[k:k + n] = [False] * n
        out[i] = (len(w), keep.count(False), " ".join(x for x, y in zip(w, keep) if y))
    return out


def cut_lines(texts: dict[int, str | None], n: int = 3) -> dict[int, tuple]:
    """The text without runs of lines met before, and the number of lines cut."""
    lines, first, out = {}, {}, {}
    for i in sorted(texts):
        lines[i] = [(k, x.strip(" ")) for k, x in enumerate((texts[i] or "").split("\n")) if WORD.search(x)]
        for k in range(len(lines[i]) - n + 1):
            first.setdefault(tuple(x for _, x in lines[i][k:k + n]), (i, lines[i][k][0]))
    for i, text in texts.items():
        cut = set()
        for k in range(len(lines[i]) - n + 1):
            run = lines[i][k:k + n]
            if first[tuple(x for _, x in run)] < (i, run[0][0]):
                cut |= {place for place, _ in run}
        out[i] = (None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cut), len(cut))
    return out


def statistics(text: str | None) -> tuple:
    """The word statistics of one text, and whether it fails them."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def collocations(rows: list[tuple], least: int, wanted: int) -> list[tuple]:
    """The best phrases of each language, from counts of all phrases."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    frequent = {x: n for x, n in counts.items() if n >= least and len(x) > 2}
    held = set()
    for x, n in frequent.items():
        words = x[1:]
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (x[0], *words[i:i + k])
                if 100 * n >= 80 * counts[part]:
                    held.add(part)
    best: dict[str, list] = {}
    for x, n in frequent.items():
        if x not in held:
            cuts = [(counts[x[:k]], counts[(x[0], *x[k:])]) for k in range(2, len(x))]
            score, _, left, right = min((2_000_000 * n // (a + b), i, a, b) for i, (a, b) in enumerate(cuts))
            best.setdefault(x[0], []).append((-score, -n, " ".join(x[1:]).encode(), left, right))
    return sorted((lang, rank, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0])
                  for lang, found in best.items() for rank, x in enumerate(sorted(found)[:wanted], 1))


def repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest repair of a conversation: cost, edits and turns, by trying all edits in order of cost."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].strip(" \t\n\v\f\r")
        faults.append("gone" if not text or row in seen else "cut" if text[-1] not in ".!?" else "")
        seen.add(row)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, turns = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(turns)
        if (i, roles) in done or not re.fullmatch("s?(ua)*u?", roles) or len(roles) > len(rows) + 2:
            continue
        done.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], (*turns, f"{role}:")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, turns))
            if faults[i] != "gone":
                cost += 5 * (faults[i] == "cut")
                for edit, price, role in (("K", 0, rows[i][0]), ("R", 1, "user"), ("R", 1, "assistant")):
                    if role:
                        heapq.heappush(heap, (cost + price, audit + edit, i + 1, roles + role[0], (*turns, f"{role}:{rows[i][1]}")))
    raise AssertionError("deleting every row is always a repair")
