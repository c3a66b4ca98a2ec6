"""Turn repair, hard negatives and licence scans on small made-up rows, against plain searches."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives, jobs, license_scan, turn_repair
from pitwall.session import settings

SPACE = " \t\n\x0b\x0c\r"
MESSAGES = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows: list[tuple[str, str]]) -> tuple[list[str], int, str, str]:
    """Faults, cost, edits and repaired text of one conversation, by trying the cheapest edits first."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, place, last, kept = heapq.heappop(waiting)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(rows) and last in ("", "a"):
            return faults, cost, edits, "\n".join(kept)
        new = [role for role in ("user", "assistant") if role[0] in FOLLOWS[last]]
        for role in new:
            heapq.heappush(waiting, (cost + 2, edits + "I", place, role[0], (*kept, f"{role}:")))
        if place < len(rows):
            (role, text), fault = rows[place], faults[place]
            heapq.heappush(waiting, (cost + 3, edits + "D", place + 1, last, kept))
            if fault in ("", "truncated"):
                more = fault == "truncated"
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(waiting, (cost + more, edits + "K", place + 1, role[0], (*kept, f"{role}:{text}")))
                for other in new:
                    heapq.heappush(waiting, (cost + more + 2, edits + "R", place + 1, other[0], (*kept, f"{other}:{text}")))


def expected_repair(rows: list[tuple]) -> tuple:
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, cost, edits, text = cheapest([row[1:] for row in rows])
    turns = [row[0] for row in rows if row[0] is not None]
    illegal = sum((a[1][:1] or "?") + (b[1][:1] or "?") not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def made_up_turns(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["Sure.", "Why?", "cut off", "", " \n", None, "The answer is 4!", "Ends with a blank. "]
    return [(draw.choice([None, *range(count + 2)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts) if draw.random() < 0.5 else f"Message {draw.random()}.") for _ in range(count)]


def test_repairs_are_the_cheapest_and_come_first_in_the_alphabet(spark):
    conversations = {i: made_up_turns(i, i % 9 + 1) for i in range(150)} | {None: made_up_turns(999, 6)}
    rows = [(i, *row) for i, turns in conversations.items() for row in turns]
    messages = spark.createDataFrame(rows, MESSAGES).withColumns({"place": F.lit("x"), "fault": F.lit(1)})
    listed = messages.select("conv_id").unionByName(spark.createDataFrame([(1000,)], "conv_id long"))
    found = {row[0]: tuple(row)[1:] for row in jobs.repaired_conversations(messages, listed).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: expected_repair(turns) for i, turns in conversations.items()}
    assert turn_repair.repair_turns(messages.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_across_partitions(spark):
    conversations = {7: made_up_turns(7, 2_500), 8: [(i, "user", "Again.") for i in range(400)] + [(3, "assistant", "Copy.")] * 900, 9: made_up_turns(9, 3)}
    rows = [(i, *row) for i, turns in conversations.items() for row in turns]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "12"}):
        messages = spark.createDataFrame(rows, MESSAGES)
        assert len(turn_repair._crossing(turn_repair._ordered(messages))) > 4
        found = {row[0]: tuple(row)[1:] for row in jobs.repaired_conversations(messages, messages).collect()}
    assert found == {i: expected_repair(turns) for i, turns in conversations.items()}


def expected_negatives(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 10) -> set[tuple]:
    ids, labels = [row[0] for row in rows], [row[2] for row in rows]
    whole = np.floor(np.array([row[1] for row in rows], dtype=float) * 256).astype(np.int64)
    found = set()
    for a in (i for i, known in enumerate(ids) if known in anchors):
        scores = (whole @ whole[a]).tolist()
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:negatives]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(hard, 1)}
    return found


VECTORS = "vec_id long, embedding array<double>, label int, norm string, shard int"


def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 32)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    points = (centres[np.arange(500) % 6] + draw.normal(scale=0.4, size=(500, 8))).round(2)
    rows = [(i, points[i].tolist(), int(i % 7 % 3)) for i in range(500)]
    rows += [(600 + i, points[3].tolist(), i % 3) for i in range(200)] + [(900, [0.0] * 8, 1), (901, [0.0] * 8, 2)]
    odd = [(1000, None, 1), (1010, [], 1), (1020, [1.0] * 7 + [None], 1), (1030, [float("nan")] * 8, 1), (1040, [float("inf")] * 8, 0), (1050, [1.0] * 8, None), (1060, [3.0] * 5, 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*row, "x", 1) for row in [*rows, *rows[:40], *odd]], VECTORS)
    found = [tuple(row) for row in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_negatives(rows, {row[0] for row in rows if row[0] % 10 == 0})
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_for_every_score():
    draw = np.random.default_rng(8)
    vectors = np.floor(np.vstack([draw.normal(size=(300, 6)) * 200, np.zeros((2, 6)), np.repeat([[5.0, -3, 0, 0, 1, 2]], 40, axis=0)]))
    norms = np.linalg.norm(vectors, axis=1)
    angles = hard_negatives._angles(vectors, norms, vectors[:24])
    import pyarrow as pa

    held = pa.table({"vec_id": np.arange(len(vectors)), "label": np.arange(len(vectors)) % 2, "vector": vectors.tolist(), "angles": angles.tolist(), "norm": norms})
    for cell in hard_negatives.Cells(held).cells:
        low, high = hard_negatives.Cells.bounds(cell, angles, norms)
        scores = vectors @ cell[2].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()


def test_phrases_are_found_at_every_place():
    phrases = {"x": ("a b a",), "y": ("b a",), "z": ("a a b a b", "c")}
    automaton = license_scan.TemplateAutomaton(phrases, {"n": ("a b c a b c a",)})
    draw = random.Random(1)
    for _ in range(3_000):
        words = [draw.choice("abcd") for _ in range(draw.randint(0, 14))]
        places = [(label, i, len(phrase.split())) for label, texts in phrases.items() for phrase in texts for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        n_words, found, _ = automaton.scan(", ".join(words).upper().encode())
        assert (n_words, sorted(found)) == (len(words), sorted(places))


def test_notices_are_found_with_other_words_in_between(monkeypatch):
    automaton = license_scan.TemplateAutomaton()
    notice = "Permission is hereby granted, free of charge and forever, to any person obtaining a copy of this program and associated documentation files"
    text = f"Été 2020 {notice} ... {notice}. Released under the MIT License."
    expected = [("mit", 2, 22), ("mit", 24, 22), ("mit", 46, 5)]
    whole = [span[:3] for span in automaton.scan(text.encode())[2] if span[3] >= license_scan.COVERED]
    assert whole == expected
    monkeypatch.setattr(license_scan, "SLICE", 7)
    assert [span[:3] for span in automaton.scan(text.encode())[2] if span[3] >= license_scan.COVERED] == expected


@pytest.mark.parametrize("text, expected", [
    (None, (0, 0, None, None, "", "", 0.0)),
    ("", (0, 0, None, None, "", "", 0.0)),
    ("Plain prose in the middle of this page.", (8, 0, None, None, "", "", 0.0)),
    ("x\nLicensed under CC BY-NC 4.0. All rights reserved! CC-by", (13, 3, 3, 11, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0)),
    ("word " * 300_000 + "general public licensed general public license", (300_006, 1, 300_003, 300_003, "gpl", "gpl", 1.0)),
])
def test_licences_of_documents(spark, tmp_path, text, expected):
    spark.createDataFrame([(1, text, "x"), (1, text, "x")], "doc_id long, text string, phrases string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(row) for row in jobs.licensed_documents(spark, str(tmp_path)).collect()] == [(1, *expected)] * 2
