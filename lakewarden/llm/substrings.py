"""Removing passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Two passes find the windows
that occur twice or more:

1. Every task counts windows in a count-min sketch; the sketches are merged in
   a tree, slice by slice, so that no task holds more than a bounded number of
   them. Counts in the merged sketch are never too small. To keep it sparse, a window
   is counted under its anchor, the smallest hash among the short runs of words
   inside it: equal windows have equal anchors, and neighbouring windows mostly
   share one.
2. Only windows that the sketch takes for repeated are grouped exactly, by
   128-bit hashes.

The sketch has a fixed largest size. A corpus that overfills it sends more
windows to the second pass and still gets exact results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.staging import document_key
from lakewarden.llm.text import slices
from lakewarden.session import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SLICE_CELLS = 1 << 20  # cells of the sketch that one task merges
LARGEST_SKETCH = 1 << 29  # cells in each of the two rows: 128 MB of bits in all
BRANCH_WORDS = 1 << 32  # words whose cells are merged at once; more are merged in branches
BRANCHES_AT_ONCE = 32  # merged slices, of two bits a cell, that a task merges further
GROUPS = 64  # least number of parts in which windows are grouped
GROUP_WINDOWS = 1 << 22
REMEMBERED_WORDS = 500_000  # words whose hashes a task remembers

ODD1, ODD2, ODD3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
SHIFT = np.uint64(32)


def combine(a: np.ndarray, b: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash pairs of 64-bit hashes; the order matters."""
    mixed = a * ODD1 + b + np.uint64(seed)
    mixed ^= mixed >> SHIFT
    mixed *= ODD2
    mixed ^= mixed >> SHIFT
    return mixed * ODD3


def runs(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive items."""
    width = 1
    while 2 * width <= size:
        hashes = combine(hashes[:-width], hashes[width:], seed)
        width *= 2
    return hashes if width == size else combine(hashes[: width - size], hashes[size - width :], seed + 1)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over all runs of ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values if width == size else pick(values[: width - size], values[size - width :])


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class Windows:
    """All windows of a list of texts, end to end; ``valid`` tells those that lie in one text."""

    def __init__(self, texts: list[str | None], known: WordHashes, size: int):
        words = [(text or "").encode().split() for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(lengths) - lengths
        self.size, total = size, int(lengths.sum())
        self.hashes = np.fromiter((known[word] for text in words for word in text), np.uint64, total)
        self.text = np.repeat(np.arange(len(texts)), lengths)
        self.position = np.arange(total) - np.repeat(first, lengths)
        self.count = max(total - size + 1, 0)
        self.valid = self.text[: self.count] == self.text[total - self.count :]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of every window, and the anchors at the distinct places where windows have theirs."""
        short = runs(self.hashes, min(ANCHOR_WORDS, self.size))
        span = self.size - min(ANCHOR_WORDS, self.size) + 1
        of_window = sliding(short, span, np.minimum)
        edge = np.zeros(span - 1, np.uint64)
        reach = np.concatenate([edge, np.where(self.valid, of_window, np.uint64(0)), edge])
        return of_window, short[(sliding(reach, span, np.maximum) == short) & (short > 0)]


def cells(anchors: np.ndarray, sketch: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of anchors in the two rows of a sketch of ``sketch`` cells a row; the second row follows the first."""
    mixed = combine(anchors, anchors)
    mask = np.uint64(sketch - 1)
    return mixed >> SHIFT & mask, (mixed & mask) + np.uint64(sketch)


def merged_sketch(docs: DataFrame, size: int, sketch: int, branches: int = 1) -> np.ndarray:
    """Bits of the cells that count two or more anchors, over all of ``docs`` (text).

    The cells found by ``branches`` groups of tasks are merged apart from each
    other, into bitmaps of fixed size; these are then merged in a tree.
    """
    width = min(SLICE_CELLS, sketch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, branch = WordHashes(), TaskContext.get().partitionId() % branches
        for batch in batches:
            texts, found = batch.column(0).to_pylist(), []
            for lo, hi in slices([text or "" for text in texts]):
                windows = Windows(texts[lo:hi], known, size)
                if windows.count:
                    found += cells(windows.anchors()[1], sketch)
            if not found:
                continue
            cell, times = np.unique(np.concatenate(found), return_counts=True)
            part, cuts = np.unique(cell // np.uint64(width), return_index=True)
            bounds = [*cuts.tolist(), len(cell)]
            offset = (cell % np.uint64(width)).astype("<u4")
            columns = [part.astype(np.int64), np.full(len(part), branch), [], []]
            for lo, hi in zip(bounds, bounds[1:]):
                columns[2].append(offset[lo:hi].tobytes())
                columns[3].append(offset[lo:hi][times[lo:hi] > 1].tobytes())
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "branch", "found", "again"])

    def slice_of(frame: pd.DataFrame, found: np.ndarray, again: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"part": frame["part"].iloc[:1], "branch": frame["branch"].iloc[:1], "found": [found.tobytes()], "again": [again.tobytes()]})

    def merge_cells(frame: pd.DataFrame) -> pd.DataFrame:
        offsets = np.frombuffer(b"".join([*frame["found"], *frame["again"]]), "<u4")
        times = np.bincount(offsets, minlength=width)
        return slice_of(frame, np.packbits(times > 0, bitorder="little"), np.packbits(times > 1, bitorder="little"))

    def merge_bitmaps(frame: pd.DataFrame) -> pd.DataFrame:
        found, again = np.zeros(width // 8, np.uint8), np.zeros(width // 8, np.uint8)
        for more, more_again in zip(frame["found"], frame["again"]):
            more = np.frombuffer(more, np.uint8)
            again |= np.frombuffer(more_again, np.uint8) | found & more
            found |= more
        return slice_of(frame, found, again)

    packet = "part bigint, branch bigint, found binary, again binary"
    parts = docs.select("text").mapInArrow(count, packet).groupBy("part", "branch").applyInPandas(merge_cells, packet)
    while branches > 1:
        branches = -(-branches // BRANCHES_AT_ONCE)
        parts = parts.withColumn("branch", F.col("branch") % branches).groupBy("part", "branch").applyInPandas(merge_bitmaps, packet)
    merged = np.zeros(2 * sketch // 8, np.uint8)
    # Bounded by the size of the sketch, whatever the size of the corpus.
    for row in parts.select("part", "again").toLocalIterator():
        merged[row["part"] * width // 8 :][: width // 8] = np.frombuffer(row["again"], np.uint8)
    return merged


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Where repeated windows begin: key1, key2 (see ``document_key``) and starts, 32-bit word positions.

    A document may have several rows.
    """
    spark = docs.sparkSession
    # About one word for six characters; the sketch and the parts only need the magnitude.
    words = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // 6 + 1
    sketch = min(max(1 << (words // 2).bit_length(), 1 << 16), LARGEST_SKETCH)
    groups = max(GROUPS, -(-words // GROUP_WINDOWS))
    bits = spark.sparkContext.broadcast(merged_sketch(docs, size, sketch, -(-words // BRANCH_WORDS)))

    def repeated(cell: np.ndarray) -> np.ndarray:
        return bits.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1

    names = ["part", "keys", "hashes", "texts", "starts"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            texts = batch.column(2).to_pylist()
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            found = []
            for lo, hi in slices([text or "" for text in texts]):
                windows = Windows(texts[lo:hi], known, size)
                if not windows.count:
                    continue
                first, second = cells(windows.anchors()[0], sketch)
                at = np.flatnonzero(windows.valid & repeated(first) & repeated(second))
                if len(at):
                    hashes = [runs(windows.hashes, size, seed)[at] for seed in (11, 23)]
                    found.append((*hashes, windows.text[at] + lo, windows.position[at]))
            if not found:
                continue
            one, two, text, start = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((text, two, one))
            one, two, text, start = one[order], two[order], text[order], start[order]
            new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
            alone = new & np.append(new[1:], True)
            # Windows that this batch has twice are repeated for certain. One row without a place goes on for others to meet.
            hashes, rows = np.stack([one, two], axis=1), []
            go_on = np.flatnonzero(new)
            for group, at in _grouped((one[go_on] % np.uint64(groups)).astype(np.int64)):
                at = go_on[at]
                used = np.unique(text[at])
                place = np.where(alone[at], np.searchsorted(used, text[at]) + 1, 0)
                columns = (hashes[at], place.astype("<u4"), start[at].astype("<u4"))
                rows.append((group, keys[used].tobytes(), *(column.tobytes() for column in columns)))
            again = np.flatnonzero(~alone)
            for which, at in _grouped(text[again]):
                rows.append((which % groups, keys[which].tobytes(), None, None, np.sort(start[again[at]]).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        out = [(row.keys, row.starts) for row in frame[frame["hashes"].isna()].itertuples()]
        packets = frame[frame["hashes"].notna()]
        if len(packets):
            hashes = np.frombuffer(b"".join(packets["hashes"]), np.uint64).reshape(-1, 2)
            texts = [np.frombuffer(t, "<u4") for t in packets["texts"]]
            packet = np.repeat(np.arange(len(packets)), [len(t) for t in texts])
            text, start = np.concatenate(texts), np.frombuffer(b"".join(packets["starts"]), "<u4")
            order = np.lexsort((hashes[:, 1], hashes[:, 0]))
            same = (hashes[order[1:]] == hashes[order[:-1]]).all(axis=1)
            met = np.zeros(len(order), bool)
            met[order] = np.append(same, False) | np.append(False, same)
            met &= text > 0
            chosen = np.flatnonzero(met)
            keys = packets["keys"].tolist()
            for which, at in _grouped(packet[chosen].astype(np.int64) << 32 | text[chosen]):
                origin, index = which >> 32, (which & 0xFFFFFFFF) - 1
                out.append((keys[origin][16 * index : 16 * index + 16], start[chosen[at]].tobytes()))
        longs = np.frombuffer(b"".join(key for key, _ in out), np.int64).reshape(-1, 2)
        return pd.DataFrame({"key1": longs[:, 0], "key2": longs[:, 1], "starts": [starts for _, starts in out]})

    rows = docs.select(*document_key(), "text").mapInArrow(suspects, "part bigint, keys binary, hashes binary, texts binary, starts binary")
    return rows.groupBy("part").applyInPandas(settle, "key1 bigint, key2 bigint, starts binary")


def _grouped(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with the places that have it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    cuts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(values) else np.array([], int)
    for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(values)]):
        yield int(ordered[lo]), order[lo:hi]


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without words in windows of ``size`` words that occur more than once.

    Returns doc_id, text (kept words joined by one space), n_words and
    n_removed. Words are runs without white space, compared as they are. All
    occurrences of a repeated window are removed, in the same document too; a
    repeated row repeats all its windows. A NULL text has no words. Texts with
    fewer words than a window keep them all.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                split, gone = (text or "").encode().split(), 0
                if starts:
                    at = np.frombuffer(b"".join(starts), "<u4").astype(np.int64)
                    edges = np.zeros(len(split) + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    gone = len(split) - int(keep.sum())
                    words.append(len(split))
                    split = [word for word, kept in zip(split, keep.tolist()) if kept]
                else:
                    words.append(len(split))
                texts.append(b" ".join(split).decode())
                removed.append(gone)
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    gone = repeated_windows(docs, size).groupBy("key1", "key2").agg(F.collect_list("starts").alias("starts"))
    keyed = docs.select(F.col("doc_id").cast("long"), "text", *document_key())
    marked = keyed.join(gone, ["key1", "key2"], "left").select("doc_id", "text", "starts")
    return marked.mapInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def repeated_passages_dropped(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated passages of 35 words: word counts and the SHA-256 of what is kept."""
    kept = drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
