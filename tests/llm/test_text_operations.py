"""Corpus operations on small made-up rows, compared with plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import decontamination, language_id, line_dedup, sharding, simhash, suffix_dedup, toxicity

# Made up for the tests: random words, with copies, empty texts and odd characters.
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll larch marsh north oasis prairie quarry ridge".split()


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing", "é"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    shared = made_up_text(1, 60)
    rows = [(i, made_up_text(100 + i, 5 + 7 * (i % 9))) for i in range(40)]
    rows += [(40 + i, made_up_text(500 + i, 20) + "\n" + shared + "\n" + made_up_text(900 + i, 9)) for i in range(12)]
    rows += [(60 + i, rows[3][1]) for i in range(30)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "ab " * 400), (104, "x" * 3000), (105, "A Line Of Some Length \n  a line of some length\nshort"), (106, "a line of some length"), (107, made_up_text(7, 9000))]
    rows += [(110 + i, made_up_text(3000 + i, 30).replace("é", "e")[: 62 + i] * 5) for i in range(12)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "noise", 1, "s") for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int, start string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_lines_stay_in_the_smallest_document(docs, texts):
    def key(line):
        return line.encode().strip(b" \t\n\r\x0b\x0c").lower()

    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 10:
                holders[key(line)].add(i)
    got = {row.doc_id: row for row in line_dedup.dedup_lines(docs).collect()}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if min(holders.get(key(line), {i})) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[5].key == "noise"


def test_removed_documents_give_their_lines_back(spark, docs):
    index = line_dedup.LineIndex(spark)
    index.insert(docs.where("doc_id < 50"))
    index.insert(docs.where("doc_id >= 50"))
    index.remove(docs.where("doc_id in (3, 40, 106)"))
    left = docs.where("doc_id not in (3, 40, 106)")
    expected = {(row.doc_id, row.text) for row in line_dedup.dedup_lines(left).collect()}
    assert {(row.doc_id, row.text) for row in index.rewrite(left).collect()} == expected


def test_another_session_goes_on_with_a_line_index(spark, docs, scratch):
    line_dedup.LineIndex(spark, scratch, shards=5).insert(docs.where("doc_id < 50"))
    line_dedup.LineIndex(spark, scratch).insert(docs.where("doc_id >= 50"))
    broken = line_dedup.LineIndex(spark, scratch)
    with pytest.raises(Exception, match="made up"):
        broken.insert(docs.select(F.raise_error(F.lit("made up")).cast("long").alias("doc_id"), "text"))
    line_dedup.LineIndex(spark, scratch).remove(docs.where("doc_id in (3, 40, 106)"))
    index = line_dedup.LineIndex(spark, scratch)
    left = docs.where("doc_id not in (3, 40, 106)")
    expected = {(row.doc_id, row.text) for row in line_dedup.dedup_lines(left).collect()}
    assert index.shards == 5
    assert {(row.doc_id, row.text) for row in index.rewrite(left).collect()} == expected


def test_an_empty_line_index_drops_nothing(spark, docs):
    assert line_dedup.LineIndex(spark).rewrite(docs).where("n_dropped > 0").count() == 0


def test_later_batches_are_compared_with_earlier_ones(spark, docs, scratch):
    expected = sorted(map(tuple, suffix_dedup.remove_repeats(docs).collect()))
    got, levels = [], []
    for low, high in ((0, 45), (45, 50), (50, 52), (52, 70), (70, 100), (100, 104), (104, 115), (115, 200)):
        index = suffix_dedup.PassageIndex(spark, scratch)
        got += map(tuple, index.insert(docs.where(F.col("doc_id").between(low, high - 1))).collect())
        levels = [rows for _, rows in index.state["levels"]]
        assert all(a >= 2 * b for a, b in zip(levels, levels[1:]))
    assert sorted(got) == expected and len(levels) < 8
    assert sorted(map(tuple, suffix_dedup.PassageIndex(spark, scratch).documents().collect())) == expected
    with pytest.raises(ValueError, match="not larger"):
        index.insert(docs.where("doc_id = 60"))
    new = suffix_dedup.PassageIndex(spark)
    assert new.documents().count() == 0 and new.insert(docs.limit(0)).count() == 0


def test_passages_that_occur_earlier_are_cut_out(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            piece = raw[at : at + 100]
            if piece in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(byte for byte, gone in zip(raw, covered) if not gone)
        expected[i] = (len(raw), sum(covered), covered.count(b"\0\1") + covered.startswith(b"\1"), kept)
    got = {row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept)) for row in suffix_dedup.remove_repeats(docs).collect()}
    assert got == expected


def test_suffix_arrays_of_later_batches_know_earlier_strings(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SLICE_STRINGS", 50)
    size, draw = suffix_dedup.MATCH, random.Random(8)
    phrases = [made_up_text(6000 + i, 40).encode() for i in range(6)]
    family, seen = suffix_dedup.SuffixFamily(), set()
    for batch in range(30):
        text = phrases[batch % 6][draw.randrange(30) :] + made_up_text(6100 + batch, draw.randrange(1, 60)).encode() + b"\0" * (size * (batch % 2))
        places = np.array(sorted(draw.sample(range(len(text) - size + 1), (len(text) - size + 1) // 2)))
        expected = []
        for at in places.tolist():
            expected.append(text[at : at + size] in seen)
            seen.add(text[at : at + size])
        assert family.add(np.frombuffer(text, dtype=np.uint8), places).tolist() == expected
    assert sum(map(len, family.levels)) == len(seen)
    assert all(len(large) >= 2 * len(small) for large, small in zip(family.levels, family.levels[1:]))


def test_strings_around_a_common_phrase_are_dealt_to_many_families(spark, docs, monkeypatch):
    phrase = made_up_text(4000, 30)[:60]
    rows = [(i, made_up_text(4001 + i, 20) + phrase + made_up_text(5001 + i, 20)) for i in range(200)]
    common = spark.createDataFrame(rows, "doc_id long, text string")
    both = docs.select("doc_id", "text").union(common.selectExpr("doc_id + 1000", "text"))
    expected = sorted(map(tuple, suffix_dedup.remove_repeats(both).collect()))
    monkeypatch.setattr(suffix_dedup, "ANCHOR_STRINGS", 100)
    contested = suffix_dedup.shared_blocks(suffix_dedup.document_blocks(common)).where("not repeated")
    strings = F.greatest(F.length("bytes") - suffix_dedup.MATCH + 1, F.lit(1))
    dealt = suffix_dedup.contested_texts(common, contested).groupBy("anchor").agg(F.sum(strings).alias("held"))
    assert contested.groupBy("anchor").agg(F.sum("strings").alias("held")).agg(F.max("held")).first()[0] > 1000
    assert dealt.agg(F.max("held")).first()[0] <= 200
    assert sorted(map(tuple, suffix_dedup.remove_repeats(both).collect())) == expected


def test_near_duplicates_equal_all_pairs(spark):
    # Chains, a crowd around one value, copies and values that only flipped ends connect.
    draw = random.Random(5)
    values = {0, 1, 3, (1 << 64) - 1, 1 << 63}
    centre = draw.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(0, 64, 7)}
    values |= {draw.getrandbits(64) for _ in range(100)}
    nodes = dict(enumerate(sorted(values)))
    leader = {i: i for i in nodes}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a in nodes:
        for b in range(a):
            if (nodes[a] ^ nodes[b]).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                leader[high] = low
    signed = [(i, value - (1 << 64) if value >> 63 else value) for i, value in nodes.items()]
    found = simhash.links(spark.createDataFrame(signed, "node long, fingerprint long"))
    parts = {row.node: row.component for row in simhash.connected_components(found).collect()}
    assert {i: parts.get(i, i) for i in nodes} == {i: find(i) for i in nodes}


def test_fingerprints_vote_over_shingles(docs, texts):
    import xxhash

    got = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    for i, text in texts[:20] + texts[-8:-1]:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint % (1 << 64) == expected
    assert got[101].component_id == 100 and got[75].component_id == 3


def test_shards_are_level_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs, shards=4, part_bytes=20_000).collect()
    assert sorted((row.doc_id, row.text) for row in rows if row.text) == sorted((i, text) for i, text in texts if text)
    sizes = collections.Counter()
    for row in rows:
        sizes[row.shard] += row.size
        assert row.size == len((row.text or "").encode()) + 8
    for shard in range(4):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    assert max(abs(sizes[shard] - sum(sizes.values()) / 4) for shard in range(4)) <= max(row.size for row in rows)


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(3)
    items = [(i, made_up_text(2000 + i, 15 + i)) for i in range(20)] + [(50, None), (51, "short")]
    planted = []
    for i, text in items[:20]:
        letters = list(text.upper().replace("É", "é"))
        for at in draw.sample(range(len(letters)), int(0.07 * len(letters))):
            letters[at] = draw.choice(["", "#", letters[at] + "#"])
        planted.append((i, made_up_text(i, 40) + " " + "".join(letters) + " " + made_up_text(i + 70, 40)))
    rows = planted + [(200, items[4][1]), (300, made_up_text(77, 3000)), (301, None), (302, "")]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i in range(20)} | {(200, 4)}
    whole = next(row for row in found if row.doc_id == 200)
    assert (whole.start, whole.end, whole.edits) == (0, len(items[4][1]), 0)


def test_short_passages_are_found_unchanged(spark):
    rows = [(1, "some words, then Mossy Crag, then more"), (2, "some words, then mossy drag, then more"), (3, "mossy cra")]
    docs, passages = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, "mossy crag")], "item_id long, text string")
    assert [tuple(row) for row in decontamination.find_passages(docs, passages, min_chars=8).collect()] == [(1, 7, 17, 27, 0)]
    assert decontamination.find_passages(docs, passages).count() == 0
    with pytest.raises(ValueError):
        decontamination.find_passages(docs, passages, min_chars=7)


def test_shared_pieces_of_repetitive_text_are_counted_in_slices(monkeypatch):
    finder = decontamination.PassageFinder([(1, "ab" * 200), (2, made_up_text(2600, 12))], 0.08)
    text = finder.fold("ab" * 3000 + made_up_text(2600, 12) + "ab" * 150)
    whole = finder.find(text)
    assert {item for item, *_ in whole} == {0, 1}
    slices = []
    strips = decontamination.PassageFinder.strips
    monkeypatch.setattr(decontamination.PassageFinder, "strips", lambda *given: slices.append(strips(*given)) or slices[-1])
    monkeypatch.setattr(decontamination, "COUNTED", 5_000)
    monkeypatch.setattr(decontamination, "ALIGNED", 7)
    assert sorted(finder.find(text)) == sorted(whole)
    assert len(slices) > 100 and max(map(len, slices)) < 5_000 + 200


def test_cut_passages_belong_to_the_document_that_holds_them(spark):
    passage = made_up_text(2500, 20)
    rows = [(1, made_up_text(1, 40)), (2, passage[1:] + " " + made_up_text(2, 40)), (3, made_up_text(3, 40) + " " + passage[:-1]), (4, made_up_text(4, 40))]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame([(7, passage)], "item_id long, text string"))
    size = len(passage) - 1
    assert sorted(map(tuple, found.collect())) == [(2, 7, 0, size, 1), (3, 7, len(rows[2][1]) - size, len(rows[2][1]), 1)]


def test_languages_on_held_out_texts(spark):
    # Two made-up languages with letters of their own frequencies.
    draw = random.Random(11)
    rows = [(i, " ".join("".join(draw.choices("aeionrst" if i % 2 else "aouklmvz", k=5)) for _ in range(40)), "one" if i % 2 else "two") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id < 40"))
    got = {row.doc_id: row for row in language_id.identify(docs, profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, rows[1][1] * 300)], "doc_id long, text string")
    assert [(row.lang_pred, row.score > 0) for row in language_id.identify(odd, profiles).orderBy("doc_id").collect()] == [("und", False)] * 3 + [("one", True)]
    assert language_id.identify(odd, {}).where("lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up insult; every fourth text holds it.
    rows = [(i, made_up_text(i, 30) + (" you grumblewort " if i % 4 == 0 else " ") + made_up_text(i + 9999, 30), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.where("doc_id < 400"))
    got = {row.doc_id: row.score for row in model.score(docs).collect()}
    assert all((got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:])
    odd = model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert all(0 <= row.score <= 1 for row in odd)
    assert toxicity.learn(docs.limit(0)).score(docs).where("score <> 0").count() == 0


def test_empty_tables_give_no_rows(empty):
    for result in (line_dedup.dedup_lines(empty), suffix_dedup.remove_repeats(empty), simhash.near_duplicates(empty), sharding.shard_documents(empty), decontamination.find_passages(empty, empty.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0


def test_digest_of_a_very_long_text_is_whole(docs, texts):
    kept = {row.doc_id: row.text for row in line_dedup.dedup_lines(docs).where("doc_id = 107").collect()}
    assert hashlib.sha256(kept[107].encode()).hexdigest() == hashlib.sha256(dict(texts)[107].encode()).hexdigest()


def test_labels_are_joined_to_texts_without_shuffling_texts(spark):
    # Texts and labels are made up for the test.
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    known = toxicity.labelled_texts(docs, labels)
    assert sorted(map(tuple, known.collect())) == [(1, "a", 1), (2, None, 0)]
    assert toxicity.labelled_texts(docs, labels.limit(0)).count() == 0
    many = spark.range(10_000).selectExpr("id AS doc_id", "'x' AS text", "0 AS toxic")
    assert 800 < toxicity.labelled_texts(many, many, max_rows=1_000).count() < 1_200


def test_a_repeated_row_does_not_repeat_its_own_text(spark):
    phrase, own = made_up_text(8000, 40)[:127], made_up_text(8001, 30)
    rows = [(1, own + phrase), (1, own + phrase), (1, "z"), (2, phrase + made_up_text(8002, 30)), (None, phrase), (None, phrase)]
    got = [tuple(row) for row in suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_removed").collect()]
    assert sorted(got, key=repr) == [(1, 0), (2, len(phrase.encode())), (None, 0), (None, 0)]


def test_few_labels_are_enough_to_find_toxic_texts(spark):
    # Made-up insults; a seventh of 200 texts holds one, often with a letter exchanged.
    insults = ["grumblewort", "grumblew0rt", "snivelpot", "sn1velpot"]
    rows = [(i, made_up_text(i, 30) + (f" you {insults[i // 7 % 4]}! " if i % 7 == 0 else " ") + made_up_text(i + 9999, 20), int(i % 7 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.where("doc_id < 200"))
    got = {row.doc_id: row.score >= 0.7 for row in model.score(docs.where("doc_id >= 200")).collect()}
    found = [got[i] for i, _, toxic in rows[200:] if toxic]
    assert sum(found) >= 0.8 * len(found) and sum(got.values()) - sum(found) <= 2
    assert {row.score for row in toxicity.learn(docs.where("toxic = 0")).score(docs).collect()} == {0.0}
