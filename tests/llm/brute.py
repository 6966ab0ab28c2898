"""Plain restatements of what the operators compute, for small inputs."""

import re


def shingle_set(text, n=5):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return frozenset()
    if len(words) < n:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def similarity_groups(rows):
    """doc_id -> (set size, smallest linked doc_id), by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        sets.setdefault(shingle_set(text), []).append(doc_id)
    keys = [s for s in sets if s]
    parent = {s: s for s in sets}

    def find(x):
        while parent[x] is not x:
            x = parent[x]
        return x

    index = {}
    for s in keys:
        for item in s:
            index.setdefault(item, []).append(s)
    for s in keys:
        for t in {id(t): t for item in s for t in index[item]}.values():
            if t is not s and 4 * min(len(s), len(t)) >= 3 * max(len(s), len(t)):
                both = len(s & t)
                if 100 * both >= 75 * (len(s) + len(t) - both) and find(s) is not find(t):
                    parent[find(s)] = find(t)
    smallest = {}
    for s in keys:
        smallest[find(s)] = min(smallest.get(find(s), min(sets[s])), *sets[s])
    return {
        d: (len(s), smallest[find(s)] if s else d) for s, docs in sets.items() for d in docs
    }
