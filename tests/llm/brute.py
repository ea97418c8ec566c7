"""Plain single-process versions of the pair operators, for small tables."""

import itertools
import re
from collections import defaultdict


def groups(n, links):
    """Smallest index reachable from each of ``n`` items."""
    low = list(range(n))

    def find(x):
        while low[x] != x:
            x = low[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        low[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def shingle_set(text, k):
    words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else ({tuple(words)} if words else set())


def jaccard_groups(ids, texts, k, num, den):
    """Sorted ``(doc_id, n_shingles, component_id)`` rows."""
    sets = [shingle_set(t, k) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    root = groups(len(sets), links)
    low = defaultdict(list)
    for r, i in zip(root, ids):
        if i is not None:
            low[r].append(i)
    return sorted(((i, len(s), min(low[r], default=None)) for i, s, r in zip(ids, sets, root)), key=str)
