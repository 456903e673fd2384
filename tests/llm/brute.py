"""Plain Python helpers that the tests compare the operators with."""

import random


def components(nodes, linked):
    """{node: smallest reachable node} by testing every pair."""
    nodes = sorted(nodes)
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def made_up_words(seed, count, vocabulary=3000):
    """Text of invented words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words, seed, edits):
    """The words with some of them replaced."""
    rng = random.Random(seed)
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words
