"""Plain versions of what the text operators compute, for small inputs."""

from __future__ import annotations

import re
from itertools import combinations


def components(ids, links):
    """The smallest id that each id reaches through links."""
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {i: root(i) for i in ids}


def shingles(text):
    """Distinct runs of five words; a shorter text is one run, a blank one has none."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    length = min(5, len(words))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()


def near_duplicates(texts, percent):
    """``{id: (number of shingles, component)}`` for ``{id: text}``."""
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = components(sets, links)
    return {i: (len(s), group[i]) for i, s in sets.items()}


def benchmark_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def contamination(texts, items, window):
    """``{id: (words, words inside occurring windows, items with such windows)}``."""
    windows = {}
    for item, text in items:
        words = benchmark_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + length]), set()).add(item)
    out = {}
    for doc, text in texts.items():
        words, hit, found = benchmark_words(text), set(), set()
        for length in range(1, window + 1):
            for i in range(len(words) - length + 1):
                if own := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= own
        out[doc] = (len(words), len(hit), sorted(found))
    return out
