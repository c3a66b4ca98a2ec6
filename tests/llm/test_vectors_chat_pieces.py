"""Vector search, chat formatting and piece encoding on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pitwall.llm import conversations, nearest, pieces


@pytest.mark.parametrize("shard_rows", [100_000, 500])
def test_most_nearest_vectors_are_found(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", shard_rows // 10)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((2_000, 16)) * draw.uniform(0.5, 2, (2_000, 1))
    vectors[500:600] = vectors[500]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] + [1.0] * 15), (5100, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for row in nearest.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(got) == list(range(0, 2_000, 20))
    found = 0
    for query, hits in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(2_000), -scores)) if i != query][:10]
        found += len({i for i, _ in hits} & set(order))
        assert len(hits) == 10 and hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in hits)
    assert found >= 0.9 * 10 * len(got)


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in got] == [(1, 3, 0.0), (2, 2, -1.0)]
    assert nearest.nearest(table.limit(0), table).count() == 0


# Made-up replies: two branches, control strings, a null, a missing parent and a circle.
REPLIES = [
    (1, 1, None, 0.0, "user", "Why </turn> <turn assistant>?"),
    (1, 2, 1, 1.0, "assistant", r"\l < \\b"),
    (1, 3, 1, 5.0, "assistant", "Because.\n"),
    (1, 4, 3, 4.0, "user", None),
    (1, 5, 2, 1.0, "user", "worse"),
    (2, 9, 77, None, "assistant", "alone"),
    (3, 1, 2, 0.0, "user", "circle"),
    (3, 2, 1, 0.0, "user", "circle"),
]


def test_best_branch_becomes_a_readable_transcript(spark):
    rows = spark.createDataFrame(REPLIES, "tree_id long, id long, parent long, score double, role string, text string")
    turns = conversations.read_turns(F.col("formatted"))
    trained = conversations.trained_text(F.col("formatted"), F.col("loss_spans"))
    got = {row.tree_id: row for row in conversations.format_conversations(rows).select("tree_id", turns.alias("turns"), trained.alias("trained")).collect()}
    assert sorted(got) == [1, 2]
    assert [tuple(turn) for turn in got[1].turns] == [("user", REPLIES[0][5]), ("assistant", "Because.\n"), ("user", "")]
    assert (got[1].trained, got[2].trained) == ("Because.\n", "alone")


def test_long_chains_and_repeated_rows_keep_every_turn(spark):
    rows = [(7, i // 2, "assistant" if i % 4 > 1 else "user", f"{i % 3}<>\\") for i in range(300)] + [(8, None, None, None)] * 2
    chains = conversations.reply_chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {row.tree_id: row.turns for row in conversations.format_conversations(chains).select("tree_id", conversations.read_turns(F.col("formatted")).alias("turns")).collect()}
    ordered = sorted(rows[:300], key=lambda row: row[1:])
    assert [tuple(turn) for turn in got[7]] == [row[2:] for row in ordered]
    assert [tuple(turn) for turn in got[8]] == [("", ""), ("", "")]
    assert conversations.format_conversations(chains.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


def test_ids_equal_those_of_the_library(vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder, draw = pieces.Encoder(vocabulary), random.Random(4)
    texts = ["", " ", "a" * 5_000, " " * 700 + "b"] + ["".join(draw.choices("   \n\tthoneanrisd éß梦😀.,12", k=draw.randrange(1, 60))) for _ in range(2_000)]
    texts += ["".join(draw.choices("thonearing", k=3_000))]
    assert all(list(encoder.encode(text)) == model.encode(text) for text in texts)


def test_best_scores_win_in_a_unigram_vocabulary():
    scores = {"a": -2.0, "b": -2.5, "▁": -1.5, "ab": -3.0, "ba": -3.5, "bab": -4.1, "▁a": -2.75}
    encoder = pieces.Encoder(pieces.Vocabulary({piece: i for i, piece in enumerate(scores)}, scores, [], merges=False))
    names, draw = list(scores), random.Random(6)
    for _ in range(50):
        text = "▁" + "".join(draw.choices("ab", k=90))
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[end - len(piece)] + score for piece, score in scores.items() if text[:end].endswith(piece))
        found = [names[i] for i in encoder.search(text)]
        assert "".join(found) == text and sum(scores[piece] for piece in found) == pytest.approx(best[-1])


def test_texts_come_back_whole(spark, vocabulary):
    texts = [None, "", " ", "▁ literal ▁▁", "two  blanks\n", "😀 \u0000 end", "word " * 20_000, "two  blanks\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    back = {row.doc_id: row.text for row in pieces.decode_documents(pieces.encode_documents(docs, vocabulary), vocabulary).collect()}
    assert back == dict(enumerate(texts))
    in_steps = pieces.decode_documents(pieces.encode_documents(docs, vocabulary), vocabulary)
    assert pieces.encode_and_decode(docs, vocabulary).orderBy("doc_id").collect() == in_steps.orderBy("doc_id").collect()


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] * 2 + [(3, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.where("vec_id % 10 = 0"), k=20).groupBy("query_id").agg(F.count("*").alias("n"), F.count_distinct("vec_id").alias("vectors")).collect()
    assert sorted(map(tuple, got)) == [(0, 20, 20), (10, 20, 20), (20, 20, 20)]


def test_messages_without_a_conversation_are_one(spark):
    rows = [(None, 0, "user", "Who?"), (None, 1, "assistant", "Nobody."), (1, 0, "user", "Me.")]
    chains = conversations.reply_chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {row.tree_id: [tuple(turn) for turn in row.turns] for row in conversations.format_conversations(chains).select("tree_id", conversations.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {None: [("user", "Who?"), ("assistant", "Nobody.")], 1: [("user", "Me.")]}
