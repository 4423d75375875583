"""Invented texts with near copies, and their groups by brute force."""

from __future__ import annotations

import random


def roots(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def made_up_documents():
    """Invented texts: families of copies with more and fewer edits, unlike texts, odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [draw.choices(vocabulary, k=draw.randrange(5, 120)) for _ in range(60)]
    for size, edits in ((60, 3), (20, 5), (8, 1), (30, 8)):
        base = draw.choices(vocabulary, k=110)
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randrange(edits + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(copy)
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one two", "One\ttwo", "two one", "a b c d e", "A b c d  e"]
    draw.shuffle(texts)
    return list(enumerate(texts, start=10))


def brute_force(documents, length, percent):
    """Sets of all documents and the smallest id that each reaches by links."""
    sets = {i: shingles(t, length) for i, t in documents}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and
             100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return sets, roots(sets, links)
