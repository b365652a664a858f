"""Duplicate passages, lines and documents against brute-force versions on small made-up texts."""

import random
import re
from collections import Counter

import pytest
import xxhash

from lakewarden.llm import substrings
from lakewarden.llm.substrings import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def made_texts(seed):
    """Texts that share passages, with odd ones among them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passages = [" ".join(word() for _ in range(rng.randint(5, 14))) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(0, 9))) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    odd = [None, "", "  \n ", "one", "same " * 30, texts[0], "a\xa0b \x1c c"]
    rows = list(enumerate(texts + odd))
    return [*rows, rows[3], (3, "another text under a known id"), (None, texts[5])]


def without_repeats(rows, size):
    """What is left of each row, its number of words and how many went, by comparing all windows."""
    found = Counter()
    for _, text in rows:
        words = words_of(text)
        found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - size + 1) if found[tuple(words[i : i + size])] > 1 for k in range(size)}
        expected[doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    return expected


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(documents, seed):
    rows, size = made_texts(seed), 6
    assert Counter(map(tuple, drop_repeated_passages(documents(rows), size).collect())) == without_repeats(rows, size)


@pytest.mark.parametrize("size", [9, 35])
def test_repeated_passages_longer_than_their_anchors(documents, size):
    """Passages just too short, just long enough and much longer, in texts of very different lengths."""
    rng = random.Random(size)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passages = [fresh(n) for n in (size - 1, size, size + 1, 4 * size)]
    rows = [(i, " ".join(fresh(rng.randrange(2 * size)) + rng.choice(passages) + fresh(rng.randrange(size)))) for i in range(30)]
    rows += [(30, " ".join(fresh(60_000) + passages[1] + fresh(5))), (31, " ".join(passages[3] * 3)), (32, "same " * 3 * size), (33, None)]
    expected = without_repeats(rows, size)
    assert len({gone > 0 for *_, gone in expected}) == 2
    assert Counter(map(tuple, drop_repeated_passages(documents(rows), size).collect())) == expected


def test_a_sketch_is_the_same_however_it_is_merged(documents, monkeypatch):
    monkeypatch.setattr(substrings, "BRANCHES_AT_ONCE", 2)
    docs = documents(made_texts(3)).repartition(7)
    whole, *others = (substrings.merged_sketch(docs, 6, 1 << 16, branches).tobytes() for branches in (1, 2, 5))
    assert any(whole) and others == [whole, whole]


def test_repeated_passages_of_an_empty_table(documents):
    assert drop_repeated_passages(documents([])).count() == 0


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_fingerprint(text, size=3):
    words = words_of(lower(text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(marks, most):
    """Smallest index that chains of close marks reach, for each mark."""
    root = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= most and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root
