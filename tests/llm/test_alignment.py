"""Token alignment under two vocabularies, against one pair of tokens at a time."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakewarden.llm import alignment
from lakewarden.llm.alignment import (
    ID_BITS, Aligner, PieceEncoder, align_documents, byte_level_tokens, piece_tokens, with_support,
)

# Made up for the test: gaps, control strings, characters outside both vocabularies, runs and the mark for spaces.
ROWS = [
    (1, "the thinner thoning of it"), (2, "it's  a text\n\nwith gaps "), (3, None), (4, ""), (5, "<|endoftext|> <s> is text"),
    (6, "漢字 and 🙂\t."), (7, "a▁b"), (8, "-" * 700 + " " * 90 + "=" * 333), (9, " "), (None, "no id"), (1, "the same id"),
    (10, "a much longer text with repeated words " * 900), (11, "nospaces" * 3000), (12, "the thinner thoning of it"),
]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def brute_force(vocabulary, pieces):
    """Counts and groups of every text, found by walking over both lists of tokens."""
    tokenizer, model = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=pieces)
    tokenizer.encode_special_tokens = True
    spelled_a, spelled_b = byte_level_tokens(vocabulary), piece_tokens(model)

    def groups_of(text):
        a, b = (tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if not text or {b"".join(spelled_a[i] for i in a), b"".join(spelled_b[i] for i in b)} != {f" {text}".encode()}:
            return []
        ends = []
        for ids, spelled in ((a, spelled_a), (b, spelled_b)):
            at, places = 0, {}
            for n, i in enumerate(ids):
                at += len(spelled[i])
                places[at] = n + 1
            ends.append(places)
        groups, last_a, last_b = [], 0, 0
        for at in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((a[last_a : ends[0][at]], b[last_b : ends[1][at]]))
            last_a, last_b = ends[0][at], ends[1][at]
        return groups

    def judge(texts):
        found = [groups_of(text) for text in texts]
        links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
        documents = Counter(link for held in links for link in held)
        most = defaultdict(int)
        for (a, _), n in documents.items():
            most[a] = max(most[a], n)
        return [
            (
                sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(held.values()),
                ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
                sum(n for link, n in held.items() if documents[link] == most[link[0]]),
                sum(n * documents[link] for link, n in held.items()),
            )
            for groups, held in zip(found, links)
        ]

    return judge


def columns(row):
    return row.n_a, row.n_b, row.n_groups, row.n_links, row.groups, row.n_best, row.count_sum


@pytest.mark.parametrize("frequent", [1 << 18, 40, 0])
def test_alignment_equals_brute_force(documents, vocabulary, pieces, brute_force, frequent):
    found = with_support(align_documents(documents(ROWS), vocabulary, pieces), frequent).collect()
    expected = [(i, *rest) for (i, _), rest in zip(ROWS, brute_force([text for _, text in ROWS]))]
    assert sorted(((row.doc_id, *columns(row)) for row in found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("large", [4096, 1])
def test_random_texts_share_windows(vocabulary, pieces, brute_force, monkeypatch, large):
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    rng = random.Random(3)
    parts = ["a", "the", "tion", "é", "漢", "🙂", " ", " ", " ", "\n", "1,0", "n't", "__", "Be", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    found = Aligner(vocabulary, pieces).align(texts)
    for result, expected in zip(found, brute_force(texts)):
        *numbers, groups, links, times = result or (0, 0, 0, 0, "", [], [])
        assert (*numbers, groups) == expected[:5]
        assert len(set(links)) == len(links) and sum(times) == expected[3]
        assert all(0 <= link < 1 << 2 * ID_BITS for link in links)


def test_words_compose_texts(pieces):
    rng = random.Random(1)
    parts = ["a", "it's", " ", " ", "  ", "\n", "é", "漢字", "🙂", "▁", "<s>", "tion", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=pieces).encode(texts)
    assert [memoryview(ids).cast("I").tolist() for ids in PieceEncoder(pieces).encode(texts)] == library


def test_no_documents(documents, vocabulary, pieces):
    assert with_support(align_documents(documents([]), vocabulary, pieces)).count() == 0


def test_known_words_are_looked_up_without_encoding_texts(vocabulary, pieces, brute_force, monkeypatch):
    aligner = Aligner(vocabulary, pieces)
    aligner.align(["the thinner thoning of it."])
    monkeypatch.setattr(aligner.encoder_a, "encode", lambda texts: pytest.fail("encoded a text of known words"))
    text = "it. of thoning the thinner of"
    assert aligner.align([text])[0][:5] == brute_force([text])[0][:5]


def test_texts_with_a_word_that_one_side_does_not_spell_have_no_tokens(vocabulary, pieces, brute_force):
    aligner = Aligner(vocabulary, pieces)
    changed = aligner.encoder_b.model.encode("thoning")[-1]
    aligner.b.tokens[changed] = b"?" * len(aligner.b.tokens[changed])
    texts = ["of it", "of thoning it", "it's the text"]
    found = aligner.align(texts)
    assert found[1] is None
    assert [result[:5] for result in found[::2]] == [expected[:5] for expected in brute_force(texts[::2])]
