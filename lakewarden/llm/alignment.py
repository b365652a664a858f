"""Which tokens of two tokenizers stand for the same stretch of text.

Every text is tokenised whole by a byte-level BPE vocabulary (A) and by a
SentencePiece model (B), and cut into windows at places where both begin a token
with a space. Few distinct windows make up a corpus, so the alignment inside a
window is worked out once and remembered.

Under most vocabularies the tokens of a text are those of its words, each with
the space before it. Its words are then its windows, and are looked up as they
are. Other texts are encoded whole, and their windows are found by byte offsets
and remembered by the token ids of both sides.

Inside a window, byte offsets at which tokens of both sides end cut it into
groups. A link is a token of A and one of B in the same group.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakewarden.llm.staging import staged
from lakewarden.llm.text import encoder, slices
from lakewarden.session import read_table

SPACE = "▁"  # stands for a space in SentencePiece models
# Texts with one of these are not the sum of their words. Rarer white space shows in the words themselves.
NOT_WORDS = (SPACE, "  ", " \n", "\n ")

# A link is the id of A times 2**20 plus the id of B; larger vocabularies are refused.
ID_BITS = 20
REMEMBERED = 250_000  # windows that a worker remembers before it starts over: about 200 MB
OF_B = np.uint32(1 << 31)  # marks the ids of B where those of both sides stand together
LARGE_GROUP = 4096  # possible links in a group from which on its tokens are counted first
FREQUENT_LINKS = 1 << 18  # links whose counts are broadcast: 4 MB

ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
ALIGNED_DDL = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links array<bigint>, times array<bigint>"
)


def byte_level_tokens(path: str) -> list[bytes]:
    """Bytes of every token of a byte-level BPE vocabulary, by id.

    Such vocabularies spell a byte as the character of its number if that is
    printable and no space; the other bytes take the characters from 256 on.
    """
    shown = [byte for byte in range(256) if byte != 32 and chr(byte).isprintable()]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    spelled = {i: bytes(map(byte_of.__getitem__, token)) for token, i in settings["model"]["vocab"].items() if set(token) <= byte_of.keys()}
    added = {token["id"]: token["content"].encode() for token in settings["added_tokens"]}
    every = spelled | added
    return [every.get(i, b"") for i in range(max(every) + 1)]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece of a SentencePiece model, by id."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(model.vocab_size())
    ]


class Side:
    """Size of every token of one vocabulary in bytes, and whether it begins with a space."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary of {len(tokens)} tokens is too large")
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens], "int64")
        self.spaced = np.array([token.startswith(b" ") for token in tokens])

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Windows(dict):
    """Places of alignments in the lists below, by the token ids of both sides; those of single words are in ``words``."""

    def __init__(self, a: Side, b: Side):
        super().__init__()
        self.a, self.b = a, b
        # How a token is written: followed by another one of its side, or last of its side in a group.
        self.written = [f"{i}{end}" for side, last in ((a, "|"), (b, ";")) for i in range(len(side.tokens)) for end in (",", last)]
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.words.clear()
        self.groups: list[str] = []
        self.n_a, self.n_b, self.n_groups = array("q"), array("q"), array("q")
        self.first = array("q", [0])  # place of a window's first link
        self.links, self.times = array("q"), array("q")

    def learn_ids(self, keys: list[bytes]) -> None:
        """Align windows that are given by their token ids, those of B marked and behind those of A."""
        begin = len(self.groups)
        ids, until = np.frombuffer(b"".join(keys), "<u4"), np.cumsum([len(key) // 4 for key in keys])
        of_b = ids >= OF_B
        until_b = np.cumsum(of_b)[until - 1]
        self.learn(ids[~of_b], ids[of_b] - OF_B, until - until_b, until_b)
        self.update(zip(keys, range(begin, len(self.groups))))

    def learn(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray) -> None:
        """Align new windows, all in one go: ids of both sides, and where each window ends in them.

        Both sides of a window spell the same bytes.
        """
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        self.n_a.frombytes(np.diff(until_a, prepend=0).tobytes())
        self.n_b.frombytes(np.diff(until_b, prepend=0).tobytes())

        # A token closes a group if one of the other side ends with it.
        shared = np.zeros(ends_a[-1] + 1, bool)
        shared[ends_b] = True
        closes_a = shared[ends_a]
        shared[:] = False
        shared[ends_a] = True
        closes_b = shared[ends_b]
        stops_a, stops_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        starts_a, starts_b = np.append(0, stops_a[:-1]), np.append(0, stops_b[:-1])
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b

        # In writing, the tokens of B follow those of A group by group.
        order = np.empty(len(a) + len(b), "int64")
        order[np.arange(len(a)) + starts_b[group_a]] = 2 * a.astype("int64") + closes_a
        order[np.arange(len(b)) + stops_a[group_b]] = 2 * (len(self.a.tokens) + b.astype("int64")) + closes_b
        words = list(map(self.written.__getitem__, order.tolist()))
        self.groups += ["".join(words[i:j]) for i, j in pairwise([0, *(until_a + until_b).tolist()])]
        ends = group_a[until_a - 1] + 1
        self.n_groups.frombytes(np.diff(ends, prepend=0).tobytes())

        # Every token of A with every one of B in its group; large groups repeat few tokens, so these are counted first.
        width = stops_b - starts_b
        size = (stops_a - starts_a) * width
        large = np.flatnonzero(size > LARGE_GROUP)
        counted = {g: self._counted(a[starts_a[g] : stops_a[g]], b[starts_b[g] : stops_b[g]]) for g in large.tolist()}
        size[large] = [len(links) for links, _ in counted.values()]
        total = np.cumsum(size)
        group = np.repeat(np.arange(len(size)), size)
        nth = np.arange(total[-1]) - (total - size)[group]
        # In large groups these places are wrong, though inside the arrays, and overwritten below.
        at_a = np.minimum(starts_a[group] + nth // width[group], len(a) - 1)
        links = a[at_a].astype("int64") << ID_BITS | b[starts_b[group] + nth % width[group]]
        times = np.ones(len(links), "int64")
        for g, (distinct, counts) in counted.items():
            links[total[g] - size[g] : total[g]], times[total[g] - size[g] : total[g]] = distinct, counts
        self.first.frombytes((self.first[-1] + total[ends - 1]).tobytes())
        self.links.frombytes(links.tobytes())
        self.times.frombytes(times.tobytes())

    @staticmethod
    def _counted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of a group and how often each occurs."""
        (a, n_a), (b, n_b) = (np.unique(ids.astype("int64"), return_counts=True) for ids in (a, b))
        return np.add.outer(a << ID_BITS, b).ravel(), np.multiply.outer(n_a, n_b).ravel()


class PieceEncoder:
    """Token ids of texts under a SentencePiece model, as 32-bit integers.

    If no piece goes on behind a space, a text is the sum of its words, each with
    the space before it, and the ids of a word are worked out once. Texts with
    several spaces in a row, or with the mark that stands for spaces, are
    encoded whole.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.composes = not any(SPACE in self.model.id_to_piece(i).lstrip(SPACE) for i in range(self.model.vocab_size()))
        self.words: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        split = [text.split(" ") if self.composes and SPACE not in text else [""] for text in texts]
        new = list({word for words in split for word in words if word not in self.words})
        self.words.update(zip(new, self._whole(new)))
        known = self.words.__getitem__
        return [self._whole([text])[0] if "" in words else b"".join(map(known, words)) for text, words in zip(texts, split)]


class Aligner:
    """Aligns texts under one pair of vocabularies."""

    def __init__(self, tokenizer: str, pieces: str):
        self.encoder_a, self.encoder_b = encoder(tokenizer), PieceEncoder(pieces)
        self.a, self.b = Side(byte_level_tokens(tokenizer)), Side(piece_tokens(self.encoder_b.model))
        self.windows = Windows(self.a, self.b)
        self.composes = self.encoder_a.composes and self.encoder_b.composes

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text: n_a, n_b, n_groups, n_links, groups, links, times; None if the tokens don't spell it."""
        # Nothing here makes reference cycles, and the collector would walk all windows again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._align(texts)
        finally:
            if collects:
                gc.enable()

    def _align(self, texts: list[str]) -> list[tuple | None]:
        windows = self.windows
        if max(len(windows.groups), len(windows.words)) > REMEMBERED or len(windows.links) > 8 * REMEMBERED:
            windows.forget()
        found = self._by_words(texts) if self.composes else [None] * len(texts)
        rest = [i for i, places in enumerate(found) if places is None and texts[i]]
        if rest:
            for i, places in zip(rest, self._by_offsets([texts[i] for i in rest])):
                found[i] = places
        summed = self._summed([places for places in found if places])
        return [next(summed) if places else None for places in found]

    def _by_words(self, texts: list[str]) -> list[list[int] | None]:
        """Places of the windows of each text, one for each word; None if a text isn't the sum of its words."""
        split = [[""] if any(map(text.__contains__, NOT_WORDS)) else text.split(" ") for text in texts]
        known = self.windows.words
        new = [word for word in set().union(*split) if word not in known]
        known.update(dict.fromkeys(new, -1))
        # A word that touches other white space has no tokens of its own.
        self._learn_words([word for word in new if word.isalpha() or word and not (word[0].isspace() or word[-1].isspace())])
        found = [list(map(known.__getitem__, words)) for words in split]
        return [None if -1 in places else places for places in found]

    def _learn_words(self, words: list[str]) -> None:
        """Align words, each with the space before it; those that one of the sides doesn't spell are left out."""
        if not words:
            return
        ids_a, ids_b = self.encoder_a.words(words), self.encoder_b.model.encode(words, num_threads=1)
        a, b = np.frombuffer(b"".join(ids_a), "<u4"), np.fromiter(chain.from_iterable(ids_b), "<u4")
        spelled = " ".join(["", *words]).encode()
        if self.a.spell(a) == spelled == self.b.spell(b):
            begin = len(self.windows.groups)
            self.windows.learn(a, b, np.cumsum(list(map(len, ids_a))) // 4, np.cumsum(list(map(len, ids_b))))
            self.windows.words.update(zip(words, range(begin, begin + len(words))))
            return
        self._learn_words([
            word for word, a, b in zip(words, ids_a, ids_b)
            if self.a.spell(np.frombuffer(a, "<u4")) == f" {word}".encode() == self.b.spell(np.array(b, "<u4"))
        ])

    def _by_offsets(self, texts: list[str]) -> list[list[int] | None]:
        """Places of the windows of each text, which is encoded whole; None if one of the sides doesn't spell it."""
        if len(self.encoder_a.pieces) > REMEMBERED:
            self.encoder_a.pieces.clear()
        raw = [f" {text}".encode() for text in texts]
        a = [np.frombuffer(ids, "<u4") for ids in self.encoder_a.encode([f" {text}" for text in texts])]
        b = [np.frombuffer(ids, "<u4") for ids in self.encoder_b.encode(texts)]
        fits = [i for i, text in enumerate(raw) if self.a.spell(a[i]) == text == self.b.spell(b[i])]
        out: list[list[int] | None] = [None] * len(texts)
        if fits:
            for i, places in zip(fits, self._cut([a[i] for i in fits], [b[i] for i in fits])):
                out[i] = places
        return out

    def _cut(self, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[list[int]]:
        """Cut texts into windows, given their token ids on both sides, and find the places of these."""
        windows = self.windows
        n_a, n_b = [len(ids) for ids in a], [len(ids) for ids in b]
        a, b = np.concatenate(a), np.concatenate(b)

        def opening(side: Side, ids: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
            """Byte offset of each token, and whether a window may begin with it."""
            sizes, may = side.sizes[ids], side.spaced[ids]
            may[np.cumsum([0, *counts[:-1]])] = True
            return np.cumsum(sizes) - sizes, may

        (at_a, may_a), (at_b, may_b) = opening(self.a, a, n_a), opening(self.b, b, n_b)
        shared = np.zeros(at_a[-1] + self.a.sizes[a[-1]], bool)
        shared[at_b[may_b]] = True
        cuts_a = np.flatnonzero(shared[at_a] & may_a)
        shared[:] = False
        shared[at_a[cuts_a]] = True
        cuts_b = np.flatnonzero(shared[at_b])

        # The ids of a window stand together, those of B behind those of A and marked as such.
        until_a, until_b = np.append(cuts_a[1:], len(a)), np.append(cuts_b[1:], len(b))
        both = np.empty(len(a) + len(b), "<u4")
        both[np.arange(len(a)) + np.repeat(cuts_b, until_a - cuts_a)] = a
        both[np.arange(len(b)) + np.repeat(until_a, until_b - cuts_b)] = b | OF_B
        ids = both.tobytes()
        keys = [ids[i:j] for i, j in pairwise([0, *(4 * (until_a + until_b)).tolist()])]
        new = set(keys).difference(windows)
        if new:
            windows.learn_ids(list(new))
        found = list(map(windows.__getitem__, keys))
        # A text's first token always begins a window.
        stops = np.append(np.searchsorted(cuts_a, np.cumsum([0, *n_a[:-1]])), len(found))
        return (found[i:j] for i, j in pairwise(stops.tolist()))

    def _summed(self, texts: list[list[int]]) -> Iterator[tuple]:
        """Put texts together from their windows."""
        if not texts:
            return
        windows = self.windows
        sizes = list(map(len, texts))
        places = np.fromiter(chain.from_iterable(texts), "int64", sum(sizes))
        starts = np.cumsum([0, *sizes[:-1]])
        first = np.frombuffer(windows.first, "int64")
        counts = first[places + 1] - first[places]
        total = np.cumsum(counts)
        at = np.repeat(first[places] - total + counts, counts) + np.arange(total[-1])
        text_of = np.repeat(np.repeat(np.arange(len(texts)), sizes), counts)
        # At most 2**23 texts come at a time, so text and link fit into 63 bits.
        keyed = text_of << 2 * ID_BITS | np.frombuffer(windows.links, "int64")[at]
        order = np.argsort(keyed)
        keyed = keyed[order]
        begins = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1]))
        times = np.add.reduceat(np.frombuffer(windows.times, "int64")[at][order], begins)
        links = keyed[begins] & (1 << 2 * ID_BITS) - 1
        bounds = np.searchsorted(keyed[begins] >> 2 * ID_BITS, np.arange(len(texts) + 1)).tolist()
        n_a, n_b, n_groups = (
            np.add.reduceat(np.frombuffer(numbers, "int64")[places], starts).tolist() for numbers in (windows.n_a, windows.n_b, windows.n_groups)
        )
        n_links = np.add.reduceat(times, bounds[:-1]).tolist()
        for i, (lo, hi) in enumerate(pairwise(bounds)):
            groups = "".join(map(windows.groups.__getitem__, texts[i]))[:-1]
            yield n_a[i], n_b[i], n_groups[i], n_links[i], groups, links[lo:hi], times[lo:hi]


@lru_cache(maxsize=1)
def aligner(tokenizer: str, pieces: str) -> Aligner:
    """The worker's aligner for two vocabulary files; made once for each Python worker."""
    return Aligner(tokenizer, pieces)


def align_documents(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align the tokens of every document (doc_id, text) under two vocabularies.

    A space is put before each text, as SentencePiece does. Returns a row for
    each row of ``docs``:

    * row: a number of its own, as ids can be NULL or repeated
    * doc_id, n_a, n_b (tokens), n_groups, n_links
    * groups: ids in order, as in ``a1,a2|b1;a3|b2,b3``
    * links, times: distinct links (see ``ID_BITS``) and how often each occurs

    A text that is NULL or empty, or that one of the vocabularies doesn't spell
    byte by byte, has no tokens: zeros, an empty string and empty arrays. Other
    columns are ignored. An empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts, row = aligner(tokenizer, pieces).align, TaskContext.get().partitionId() << 36
        none = (0, 0, 0, 0, "", np.zeros(0, "int64"), np.zeros(0, "int64"))
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                found = [result or none for result in align_texts(texts[lo:hi])]
                *numbers, groups, links, times = zip(*found)
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in (links, times)]
                rows = pa.array(range(row, row + hi - lo), pa.int64())
                columns = [rows, doc_ids.slice(lo, hi - lo), *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups), *lists]
                yield pa.RecordBatch.from_arrays(columns, schema=ALIGNED)
                row += hi - lo

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, ALIGNED_DDL)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link: link, documents, best (no link of the same token of A is in more)."""
    counts = staged(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("documents")), "links")
    token = F.shiftright("link", ID_BITS).alias("token")
    # One row for each token of a vocabulary.
    most = counts.groupBy(token).agg(F.max("documents").alias("most"))
    return counts.withColumn("token", token).join(F.broadcast(most), "token").select(
        "link", "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def with_support(aligned: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Add how well the whole corpus supports the links of each document, in place of the links themselves.

    ``aligned`` has the columns row, links and times of :func:`align_documents`
    and any others but these: n_best, how many links are the best of their
    token of A, and count_sum, the sum of the links' document counts.

    At most ``frequent`` links, those in most documents, are broadcast with
    their counts. The occurrences of all others are few and are joined.
    """
    aligned = staged(aligned, "aligned")
    counts = staged(link_counts(aligned), "link-counts")
    # One row for each power of two.
    power = F.floor(F.log2("documents")).alias("power")
    sizes = sorted((row["power"], row["count"]) for row in counts.groupBy(power).count().collect())
    while sizes and sum(n for _, n in sizes) > frequent:
        sizes.pop(0)
    common = counts.filter(power >= (sizes[0][0] if sizes else 64))

    held = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("held")).select(
        "row", F.col("held.links").alias("link"), F.col("held.times").alias("times")
    )
    rare = held.join(F.broadcast(common.select("link")), "link", "left_anti").join(counts, "link")
    every = held.join(F.broadcast(common), "link").unionByName(rare)
    sums = every.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.drop("links", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align all documents under two vocabularies; the groups of each are returned as a digest."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = align_documents(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_support(found.withColumn("groups_sha256", digest).drop("groups"))
