r"""Chat conversations as token trees for training.

Conversations that begin with the same turns share them: turns form a prefix
tree, and each tree is laid out depth-first as one row of tokens, in which a
shared turn appears once. A token has the position that it has in its own
conversation, and sees the tokens of its ancestors only; their places are
listed as intervals.

A turn is written as ``### role``, a line end, the text, ``</turn>`` and a line
end. Marks inside a role or text are broken up by backslashes, backslashes are
doubled, so the formatted text can be taken apart again without loss.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import chain as chain_rows
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.staging import staged
from lakewarden.llm.text import encoder, slices

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"
DIGEST = 16
TURNS = (
    "conv bigint, conv_id bigint, nth int, position bigint, loss_from int, loss_to int, length bigint, ids binary, "
    "path binary, lengths array<bigint>"
)
PLACES = (
    "segment int, conv bigint, nth int, tree binary, start bigint, attends array<struct<start bigint, end bigint>>, "
    "context boolean, ends binary"
)
EDGES = (
    "segment int, first binary, first_lengths array<bigint>, last binary, starts array<bigint>, stops array<bigint>, "
    "convs array<bigint>, total bigint"
)
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    r"""Break up the marks of the format; no result holds ``##`` or ``</turn``."""
    return re.sub(r"#(?=#)", r"#\\", text.replace("\\", "\\\\").replace("</turn", r"<\/turn"))


def unescape(text: str) -> str:
    """Undo :func:`escape` and the escaped line ends of roles."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def header(role: str) -> str:
    """What stands before the text of a turn."""
    return OPEN + escape(role).replace("\n", r"\n") + "\n"


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, rest = turn.removeprefix(OPEN).partition("\n")
    return unescape(role), unescape(rest.removesuffix(CLOSE))


class TokenTrees(NamedTuple):
    """``tokens``: a row for each turn of each tree, all trees one after another, depth-first in order of ``start``.

    Columns: tree, start (place of its first token), length, position (of its
    first token in the conversation), loss_from, loss_to (tokens to learn,
    counted from start), ids (32-bit, little-endian) and attends: intervals of
    the tokens of its ancestors, and last the turn's own.

    ``conversations``: conv_id, tree, attends. The tokens in ``attends`` are the
    conversation.

    ``segments``: the rows of ``tokens`` in segments that can be read alone. Each
    begins with copies of the turns that are still open there, marked as
    ``context``; ``nth`` is a turn's depth, and ``ends`` names the conversations
    that end with it.
    """

    tokens: DataFrame
    conversations: DataFrame
    segments: DataFrame


class Turn(NamedTuple):
    """A turn on the path to the current one: its digest, place, origin and the tokens seen up to its end."""

    digest: bytes
    start: int
    stop: int
    conv: int
    nth: int
    seen: list[tuple[int, int]]


def encode_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every turn; the last one of a conversation has its path, the digests of all turns up to each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode

        @lru_cache(1024)
        def mark(text: str) -> bytes:
            return encode_texts([text])[0]

        current: object = encode
        conv, position, chain = TaskContext.get().partitionId() << 36, 0, b""
        path, lengths, waiting = bytearray(), [], []
        schema = pa.schema([
            ("conv", pa.int64()), ("conv_id", pa.int64()), ("nth", pa.int32()), ("position", pa.int64()), ("loss_from", pa.int32()),
            ("loss_to", pa.int32()), ("length", pa.int64()), ("ids", pa.binary()), ("path", pa.binary()), ("lengths", pa.list_(pa.int64())),
        ])

        def table(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            conv_ids, roles, texts = (column.to_pylist() for column in batch.columns)
            for lo, hi in slices(texts):
                rows = []
                bodies = encode_texts([escape(text) for text in texts[lo:hi]])
                for conv_id, role, text, body in zip(conv_ids[lo:hi], roles[lo:hi], texts[lo:hi], bodies):
                    if conv_id != current:
                        if waiting:
                            waiting[-2:] = bytes(path), lengths
                        current, conv, position, chain, path, lengths = conv_id, conv + 1, 0, b"", bytearray(), []
                    if waiting:
                        rows.append(waiting)
                    said = f"{len(role)} {role}{text}".encode()
                    chain = blake2b(chain + said, digest_size=DIGEST).digest()
                    before, after = mark(header(role)), mark(CLOSE)
                    begin, ids = len(before) // 4, before + body + after
                    learned = len(body) // 4 if role == LEARNED_ROLE else 0
                    waiting = [conv, conv_id, len(lengths), position, begin, begin + learned, len(ids) // 4, ids, None, None]
                    path += chain
                    lengths.append(len(ids) // 4)
                    position += lengths[-1]
                if rows:
                    yield table(rows)
        if waiting:
            waiting[-2:] = bytes(path), lengths
            yield table([waiting])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(encode, TURNS)


def digests(path: bytes) -> list[bytes]:
    return [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]


def shared_length(a: list[bytes], b: list[bytes]) -> int:
    """How many digests two paths have in common before they part."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def lay_out(rows: Iterator[tuple], stack: list[Turn], at: int) -> Iterator[tuple[Turn, bytes | None]]:
    """Place the turns of sorted paths (conv, path, lengths) depth-first from ``at`` on.

    ``stack`` holds the turns on the path before the first one, and afterwards
    those of the last path. A turn that ends a path comes with the last digest.
    """
    for conv, path, lengths in rows:
        path = digests(path)
        del stack[shared_length([turn.digest for turn in stack], path) :]
        for nth in range(len(stack), len(path)):
            seen = stack[-1].seen if stack else []
            start, stop = at, at + lengths[nth]
            joined = [*seen[:-1], (seen[-1][0], stop)] if seen and seen[-1][1] == start else [*seen, (start, stop)]
            stack.append(Turn(path[nth], start, stop, conv, nth, joined))
            at = stop
            yield stack[-1], path[-1] if nth == len(path) - 1 else None


def by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows of sorted batches (segment, ...) one segment after another."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for segment, group in groupby(rows, key=itemgetter(0)):
        yield segment, (row[1:] for row in group)


def segment_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of every segment, laid out as if nothing came before."""
    for segment, rows in by_segment(batches):
        first = next(rows)
        stack: list[Turn] = []
        total = max(turn.stop for turn, _ in lay_out(chain_rows([first], rows), stack, 0))
        row = {
            "segment": segment, "first": first[1], "first_lengths": first[2], "last": b"".join(turn.digest for turn in stack),
            "starts": [turn.start for turn in stack], "stops": [turn.stop for turn in stack], "convs": [turn.conv for turn in stack],
            "total": total,
        }
        types = [pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.int64())] * 3, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def open_turns(edges: list) -> dict[int, tuple[int, list[tuple]]]:
    """For every segment, the place of its first new token and the turns of earlier segments that are still open there.

    Turns are (digest, start, stop, conv, nth). A segment's own layout repeats
    the open turns at its beginning, which is taken back here.
    """
    found, stack, at = {}, [], 0
    for edge in sorted(edges, key=lambda edge: edge["segment"]):
        first, last = digests(bytes(edge["first"])), digests(bytes(edge["last"]))
        still = shared_length([turn[0] for turn in stack], first)
        found[edge["segment"]] = at, stack[:still]
        shift = at - sum(edge["first_lengths"][:still])
        kept = min(still, shared_length(first, last))
        own = zip(last, edge["starts"], edge["stops"], edge["convs"])
        stack = stack[:kept] + [(d, a + shift, b + shift, conv, nth) for nth, (d, a, b, conv) in enumerate(own)][kept:]
        at = shift + edge["total"]
    return found


def token_trees(turns: DataFrame, tokenizer: str) -> TokenTrees:
    """Merge conversations (conv_id, turn, role, text) that begin alike into trees of tokens.

    Turns are ordered by ``turn``, equal ones by role and text; a repeated row
    is a turn of its own. A NULL role or text is empty, and rows without a
    conv_id are one conversation. Text of assistants is to be learned. Other
    columns are ignored, and an empty table gives empty ones.

    Distinct conversations are sorted by their paths, which puts those that
    begin alike side by side, and cut into segments. Two passes over the paths
    lay them out: the first finds what is open at the end of each segment.
    """
    rows = staged(encode_turns(turns, tokenizer), "chat-turns")
    whole = rows.filter("path IS NOT NULL")
    distinct = whole.groupBy("path").agg(F.min("conv").alias("conv"), F.min("lengths").alias("lengths"))
    # Paths are short next to their tokens, so the number of segments isn't left to the size of the paths.
    count = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = staged(distinct.repartitionByRange(count, "path").withColumn("segment", F.spark_partition_id()), "chat-paths")
    in_order = cut.repartitionById(count, "segment").sortWithinPartitions("segment", "path").select("segment", "conv", "path", "lengths")
    # Two paths for each segment.
    opened = open_turns(in_order.mapInArrow(segment_edges, EDGES).collect())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), seen, pa.bool_(), pa.binary()]
        names = ["segment", "conv", "nth", "tree", "start", "attends", "context", "ends"]

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        def row(turn: Turn, above: list[tuple[int, int]], context: bool, ends: bytes | None) -> tuple:
            attends = [{"start": a, "end": b} for a, b in [*above, (turn.start, turn.stop)]]
            return segment, turn.conv, turn.nth, stack[0].digest, turn.start, attends, context, ends

        for segment, paths in by_segment(batches):
            at, above = opened[segment]
            stack: list[Turn] = []
            found = []
            for digest, start, stop, conv, nth in above:
                before = stack[-1].seen if stack else []
                joins = before and before[-1][1] == start
                stack.append(Turn(digest, start, stop, conv, nth, [*before[:-1], (before[-1][0], stop)] if joins else [*before, (start, stop)]))
                found.append(row(stack[-1], before, True, None))
            for turn, ends in lay_out(paths, stack, at):
                found.append(row(turn, stack[-2].seen if turn.nth else [], False, ends))
                if len(found) >= 10_000:
                    yield table(found)
                    found = []
            if found:
                yield table(found)

    places = staged(in_order.mapInArrow(place, PLACES), "chat-places")
    segments = places.join(rows.drop("conv_id", "path", "lengths"), ["conv", "nth"]).drop("conv")
    tokens = segments.filter("NOT context").select("tree", "start", "length", "position", "loss_from", "loss_to", "ids", "attends")
    ends = places.filter("ends IS NOT NULL").select("ends", "tree", "attends")
    named = whole.select("conv_id", F.expr(f"substring(path, -{DIGEST})").alias("ends"))
    return TokenTrees(tokens, named.join(ends, "ends"), segments)


def read_conversations(trees: TokenTrees, tokenizer: str) -> DataFrame:
    """Digests of every conversation as its tree spells it; each turn of a tree is read once.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each with a line
    end), loss_chars and loss_sha256 (of the text to learn) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = encoder(tokenizer).tokenizer
        types = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["ends", *[column.split()[0] for column in DIGESTS.split(", ")][1:]]

        def text_of(ids: np.ndarray) -> str:
            return decoder.decode(ids.tolist(), skip_special_tokens=False)

        for _, turns in by_segment(batches):
            found = []
            # What has been read up to each open turn, behind a beginning with nothing.
            states = [(sha256(), 0, sha256(), 0)]
            for nth, ends, loss_from, loss_to, ids in turns:
                del states[nth + 1 :]
                every, loss_chars, loss, chars = states[-1]
                every, loss, tokens = every.copy(), loss.copy(), np.frombuffer(ids, "<u4")
                turn, learned = text_of(tokens), unescape(text_of(tokens[loss_from:loss_to]))
                role, text = parse(turn)
                every.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                states.append((every, loss_chars + len(learned), loss, chars + len(turn)))
                if ends is not None:
                    found.append((ends, nth + 1, every.hexdigest(), states[-1][1], loss.hexdigest(), states[-1][3]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    count = int(trees.segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = trees.segments.repartitionById(count, "segment").sortWithinPartitions("segment", "start")
    digests_of = in_order.select("segment", "nth", "ends", "loss_from", "loss_to", "ids").mapInArrow(read, f"ends binary, {DIGESTS.partition(', ')[2]}")
    return trees.conversations.select("conv_id", "ends").join(digests_of, "ends").drop("ends")


def formatted_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Lay out conversations as token trees and read every one of them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_conversations(token_trees(turns, tokenizer), tokenizer)
