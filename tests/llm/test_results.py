"""What the corpus jobs return for a small folder of tables, compared with plain Python."""

from __future__ import annotations

import collections
import hashlib
import random
import zlib

import pytest
import xxhash

import corpus_pipeline
from pitwall.llm import jobs

# All texts, labels and passages are made up for the tests.
SYLLABLES = {"en": "the wer ing sto ran low mer tin".split(), "fi": "aa kko ylä nen sii vuo jää tty".split()}
SHARED_LINE = "A line that two documents hold, word for word"


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


PASSAGES = [(i, prose(700 + i, 25)) for i in range(3)]
TEXTS: dict[int, str | None] = {i: prose(i, 60 + i, "fi" if i % 2 else "en") for i in range(40)}
TEXTS |= {5: TEXTS[5] + "\n" + SHARED_LINE, 50: TEXTS[3], 51: TEXTS[3], 60: "12 34 - 56!", 61: None, 62: ""}
TEXTS |= {70: prose(70, 40) + " " + PASSAGES[1][1] + " " + prose(71, 40), 80: prose(80, 50) + "\n  " + SHARED_LINE.upper() + " \n" + prose(81, 50)}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, ("fi" if i % 2 else "en") if i < 40 else None, "made up", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(PASSAGES, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def without_shared_lines(text: str | None, first: bool) -> str:
    return "\n".join(line for line in (text or "").split("\n") if first or line.strip().lower() != SHARED_LINE.lower())


def test_digests_of_unique_lines(spark, folder):
    expected = {}
    for i, text in TEXTS.items():
        kept = "" if i in (50, 51) else without_shared_lines(text, i == 5)
        lines = (text or "").split("\n")
        expected[i] = (len(lines), 1 if i in (50, 51, 80) else 0, sha256(kept))
    assert {row[0]: tuple(row)[1:] for row in jobs.unique_lines(spark, folder).collect()} == expected


def test_digests_of_repeated_passages(spark, folder):
    seen, expected = set(), {}
    for i, text in sorted(TEXTS.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        expected[i] = (len(raw), sum(gone), (b"\0" + gone).count(b"\0\1"), sha256(bytes(byte for byte, cut in zip(raw, gone) if not cut)))
    assert {row[0]: tuple(row)[1:] for row in jobs.repeated_passages(spark, folder).collect()} == expected


def test_checksums_of_balanced_shards(spark, folder):
    rows = jobs.balanced_shards(spark, folder).collect()
    assert {row.doc_id: (row["size"], row.text_crc32, row.law, row.grown_shard) for row in rows} == {
        i: (len((text or "").encode()) + 8, None if text is None else zlib.crc32(text.encode()), "bytes", None) for i, text in TEXTS.items()
    }
    assert all(0 <= row.shard < 24 for row in rows)
    assert all(sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows))) for shard in range(24))


def test_groups_of_similar_documents(spark, folder):
    prints = {}
    for i, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + 3]), 42) for at in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert all(group[first] == first for first in group.values())
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in jobs.similar_documents(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_languages_and_texts_held_out(spark, folder):
    got = {row.doc_id: row for row in jobs.document_languages(spark, folder).collect()}
    assert {i: row.held_out for i, row in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    assert {i: got[i].lang_pred for i in range(40)} == {i: "fi" if i % 2 else "en" for i in range(40)}
    assert {got[i].lang_pred for i in (60, 61, 62)} == {"und"} and all(0 <= row.score <= 1 for row in got.values())


def test_pieces_stand_for_the_whole_text(spark, folder):
    assert {row.doc_id: row.text for row in jobs.encoded_documents(spark, folder).collect()} == TEXTS


def test_pipeline_keeps_clean_documents_whole(spark, folder):
    # 60 to 62 have no language, 50 and 51 are copies of 3, 70 holds a passage, 80 repeats a line.
    expected = {i: text for i, text in TEXTS.items() if i < 40} | {80: without_shared_lines(TEXTS[80], False)}
    rows = corpus_pipeline.run(spark, folder).collect()
    left = {row.doc_id: row.text for row in rows if row.text}
    assert left == expected
    assert collections.Counter(row.doc_id for row in rows).most_common(1)[0][1] == 1
