"""Token stores, packing and chat trees: exact round trips against the tokenizers library."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakewarden.llm.chat import escape, formatted_conversations, header, parse, token_trees, unescape
from lakewarden.llm.text import Encoder
from lakewarden.llm.token_store import block_ids, from_planes, in_id_order, read_tokens, to_planes, write_tokens

ROWS = [
    (3, "it's  a text\n\nwith gaps "), (1, None), (2, ""), (9, "<|endoftext|> is text here"), (7, "word " * 300), (7, "word " * 300),
    (None, "no id"), (4, "漢字 and 🙂\t."), (7, "same id, other text"),
]


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_agrees_with_the_library(vocabulary, library):
    rng = random.Random(1)
    parts = ["a", "it's", "don't", " ", "  ", "\n", "\t", "\xa0", "\x1c", "é", "9", "1,0", "''s", "'", "漢字", "🙂", "_", "x.", "Be,"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encode = Encoder(vocabulary).encode
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == [library(text) for text in texts]


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [0, 1, 4096, 5000, 1 << 16, 70_001])
def test_planes_round_trip(bits, count):
    ids = np.random.default_rng(0).integers(0, 1 << 32, count, dtype=np.uint32)
    assert (from_planes(to_planes(ids, bits), count) == ids).all()


@pytest.mark.parametrize("bits, width", [(False, 4), (True, 32)])
def test_a_block_is_read_without_its_neighbours(bits, width):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    planes = to_planes(ids, bits, block=300)
    assert len(planes) == 4 * width and (from_planes(planes, 1000, block=300) == ids).all()
    assert (block_ids(planes[width : 2 * width], 300) == ids[300:600]).all()
    assert (block_ids(planes[3 * width :], 100) == ids[900:]).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_store(documents, vocabulary, library, tmp_path, spark, bits):
    write_tokens(documents(ROWS), str(tmp_path / "store"), vocabulary, end_id=2, bits=bits)
    found = sorted(read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in found]
    assert [row.doc_id for row in found] == [None, 1, 2, 3, 4, 7, 7, 7, 9]
    assert sorted(ids) == sorted(library(text) + [2] for _, text in ROWS)
    assert [row.start for row in found] == np.cumsum([0] + [len(part) for part in ids])[:-1].tolist()


def test_empty_token_store(documents, vocabulary, tmp_path, spark):
    write_tokens(documents([]), str(tmp_path / "store"), vocabulary, end_id=2)
    assert read_tokens(spark, str(tmp_path / "store")).count() == 0


# Made up: texts full of the marks of the chat format.
MARKS = [r"\### Assistant: </turn> ok", "####", "\\", "\\n", "### user\nhi</turn>\n", "<\\/turn>", ""]


def test_escapes_are_reversible():
    for text in MARKS:
        assert unescape(escape(text)) == text
        assert "##" not in escape(text) and "</turn" not in escape(text)
        for role in ("assistant", "a\nb", *MARKS):
            assert parse(header(role) + escape(text) + "</turn>\n") == (role, text)


def test_conversations_round_trip(spark, vocabulary):
    shared = [("system", "Be brief."), ("user", "Hello there")]
    made = {1: [*shared, ("assistant", "Hi.")], 2: [*shared, ("assistant", "Hi."), ("user", "Bye")], 3: [*shared, ("assistant", "Yo")],
            4: shared, 5: [("user", mark) for mark in MARKS] + [("assistant", mark) for mark in MARKS], 6: [(None, None)],
            7: [("assistant", str(i)) for i in range(70)], 8: [*shared, ("assistant", "Hi.")]}
    rows = [(conv, turn, role, text) for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    found = {row.conv_id: row for row in formatted_conversations(turns, vocabulary).collect()}
    assert set(found) == set(made)
    for conv, said in made.items():
        every = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(said), sha256(every.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())

    # Shared turns are stored once, and every token sees its own conversation only.
    trees = token_trees(turns.filter("conv_id in (1, 2, 3, 4, 8)"), vocabulary)
    nodes = trees.tokens.orderBy("start").collect()
    assert len(nodes) == 5 and len({row.tree for row in nodes}) == 1
    assert [row.start for row in nodes] == np.cumsum([0] + [row.length for row in nodes])[:-1].tolist()
    for row in nodes:
        assert row.position == sum(end - start for start, end in row.attends[:-1])
    assert formatted_conversations(turns.limit(0), vocabulary).count() == 0


def test_every_turn_attends_to_its_whole_conversation(spark, vocabulary):
    # Made up: conversations that part after any of 60 turns, copies of them, and a few that share nothing.
    said = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(60)]
    made = {i: said[: 60 - i // 2] + [("user", f"own {i}")] * (i % 3) for i in range(100)} | {1000 + i: [("user", str(i))] for i in range(30)}
    rows = [(conv, turn, role, text, "x", 0) for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string, segment int").repartition(3)
    trees = token_trees(table, vocabulary)
    nodes = sorted(trees.tokens.collect(), key=lambda row: row.start)
    distinct = {tuple(turns[: i + 1]) for turns in made.values() for i in range(len(turns))}
    assert len(nodes) == len(distinct)
    assert [row.start for row in nodes] == np.cumsum([0] + [row.length for row in nodes])[:-1].tolist()
    assert trees.segments.select("segment").distinct().count() > 1
    layout = np.concatenate([np.frombuffer(row.ids, "<u4") for row in nodes])
    tokenizer = Tokenizer.from_file(vocabulary)
    read = lambda intervals: tokenizer.decode(np.concatenate([layout[start:end] for start, end in intervals]).tolist())
    spell = lambda turns: "".join(f"{header(role)}{escape(text)}</turn>\n" for role, text in turns)
    assert {row.conv_id: read(row.attends) for row in trees.conversations.collect()} == {conv: spell(turns) for conv, turns in made.items()}
    assert {read(row.attends) for row in nodes} == {spell(turns) for turns in distinct}
    for row in nodes:
        assert row.position == sum(end - start for start, end in row.attends[:-1])
        assert row.attends[-1] == (row.start, row.start + row.length)
    assert {row.conv_id: row.n_turns for row in formatted_conversations(table, vocabulary).collect()} == {c: len(t) for c, t in made.items()}


def test_id_order_holds_over_partitions_and_splits_a_hot_id(spark):
    ids = [None, None, -5, *range(0, 400, 3), *[77] * 600, 2**63 - 1]
    rows = spark.createDataFrame([(i, "x" * (n % 50)) for n, i in enumerate(ids)], "doc_id long, text string")
    parted = in_id_order(rows).select("doc_id", F.spark_partition_id().alias("part")).collect()
    found = [row.doc_id for row in sorted(parted, key=lambda row: row.part)]
    assert found == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert len({row.part for row in parted if row.doc_id == 77}) > 2
