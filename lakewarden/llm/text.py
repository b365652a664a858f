"""Text helpers that run inside tasks: batches of bounded size and token ids of whole texts."""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# ``bytes.split()`` and ``bytes.strip()`` treat exactly these as white space.
WHITE = " \t\n\x0b\x0c\r"

# Characters of text that are encoded at a time.
BATCH_CHARS = 1 << 20

# Pieces, and pre-tokens, whose ids a worker remembers before it starts over: up to 300 MB.
REMEMBERED_PIECES, REMEMBERED_TOKENS = 1_000_000, 100_000

# How byte-level BPE vocabularies split text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def slices(texts: list[str], most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list into ranges of at most ``most`` characters; a longer text is a range of its own."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def behind_space(piece: str) -> Sequence[str]:
    """Pre-tokens of a piece of text that follows a space; a word of letters is a single one."""
    if piece.isalpha():
        return (" " + piece,)
    if piece[:-1].isalpha() and piece[-1] in ".,":
        return (" " + piece[:-1], piece[-1])
    return PRE_TOKEN.findall(" " + piece)


class Pieces(dict):
    """Token ids of pieces of text between two spaces, as they are behind a space.

    A new piece gets an empty placeholder in ``new``, to be filled in before use.
    A piece that touches other white space has no ids of its own: None.
    """

    def __init__(self) -> None:
        super().__init__()
        self.new: dict[str, bytearray] = {}

    def __missing__(self, piece: str) -> bytearray | None:
        if not piece.isalpha() and (not piece or piece[0].isspace() or piece[-1].isspace()):
            self[piece] = None
            return None
        self[piece] = self.new[piece] = found = bytearray()
        return found


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    Under a byte-level BPE vocabulary a text is the sum of its pre-tokens, and
    most texts consist of few distinct ones. The library encodes each pre-token
    once, many in a call; the ids of pieces between spaces are put together
    from them and remembered. Texts with longer runs of white space go to the
    library whole, and so do all texts under vocabularies of another kind.
    Control strings such as ``<|endoftext|>`` inside a text are ordinary text.
    """

    def __init__(self, path: str, remembered_tokens: int = REMEMBERED_TOKENS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        before = settings["pre_tokenizer"] or {}
        self.composes = not settings["normalizer"] and before.get("type") == "ByteLevel" and before.get("use_regex") and (
            not before.get("add_prefix_space")
        )
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.pieces, self.tokens, self.remembered_tokens = Pieces(), {}, remembered_tokens

    def whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _learn_tokens(self, new: set[str]) -> None:
        """Encode pre-tokens; those behind a space in one string, as each of them begins with a token that opens with it."""
        spaced = [token for token in new if len(token) > 1 and token[0] == " " and not token[1].isspace()]
        data = self.whole(["".join(spaced)])[0]
        starts = (4 * np.flatnonzero(self.opens[np.frombuffer(data, "<u4")])).tolist()
        if len(starts) == len(spaced):
            self.tokens.update(zip(spaced, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
        rest = [token for token in new if token not in self.tokens]
        self.tokens.update(zip(rest, self.whole(rest)))

    def _compose(self, split: list[Sequence[str]]) -> list[bytes]:
        """Token ids of texts that come as lists of pre-tokens."""
        if len(self.tokens) > self.remembered_tokens:
            self.tokens.clear()
        new = {token for tokens in split for token in tokens if token not in self.tokens}
        if new:
            self._learn_tokens(new)
        known = self.tokens.__getitem__
        return [b"".join(map(known, tokens)) for tokens in split]

    def words(self, words: list[str]) -> list[bytes]:
        """Token ids of words as they are behind a space, if the vocabulary composes; none may touch other white space."""
        return self._compose(list(map(behind_space, words)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.composes:
            return self.whole(texts)
        # Nothing here makes reference cycles, and the collector would walk all that is remembered again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        known, heads, found = self.pieces.__getitem__, [], []
        for text in texts:
            head, *rest = text.split(" ")
            heads.append(head)
            found.append(list(map(known, rest)))
        new = self.pieces.new
        for placeholder, (piece, ids) in zip(new.values(), zip(new, self._compose(list(map(behind_space, new))))):
            placeholder[:] = self.pieces[piece] = ids
        self.pieces.new = {}
        out: list[bytes] = []
        for text, head, first, rest in zip(texts, heads, self._compose(list(map(PRE_TOKEN.findall, heads))), found):
            try:
                out += self.whole([text]) if rest and head[-1:].isspace() else [first + b"".join(rest)]
            except TypeError:  # a piece without ids of its own
                out += self.whole([text])
        return out


@lru_cache(maxsize=2)
def encoder(path: str, remembered_tokens: int = REMEMBERED_TOKENS) -> Encoder:
    """The worker's encoder for a vocabulary file; made once for each Python worker."""
    return Encoder(path, remembered_tokens)
