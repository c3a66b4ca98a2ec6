"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text and keeps, for each boundary between characters, the best way to get there. It never looks further back than the
longest piece. Where the paths to all boundaries within that reach run through one and the same
boundary, the ids up to there are final, and the window starts anew from it. Memory thus
depends on the longest piece and not on the text.

Two kinds of vocabulary are supported. In a unigram vocabulary the best path has the highest
summed score. In a merge (BPE) vocabulary only the path that repeated merging would produce is
valid; it is the one path on which every pair of neighbouring pieces, merged on its own, stays
that pair.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: Words that a task remembers in each of two generations.
KEPT_WORDS = 200_000
#: Latin letters, which are looked for in one go.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Pairs of neighbouring pieces that a task remembers.
KEPT_PAIRS = 500_000
NEVER = float("-inf")


class Vocabulary:
    """Pieces of a SentencePiece model file, as plain tables that travel to the executors."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], single_bytes: list[int], merges: bool, unknown: int = 0):
        self.pieces, self.scores, self.single_bytes, self.merges, self.unknown = pieces, scores, single_bytes, merges, unknown

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = range(model.vocab_size())
        single_bytes = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        # Merge vocabularies number their pieces: whole scores, one for each merge in order.
        merges = all(score == int(score) for score in scores.values())
        return cls({model.id_to_piece(i): i for i in plain}, scores, single_bytes, merges, model.unk_id())

    def written(self) -> list[bytes]:
        """The bytes that each id stands for."""
        size = max([*self.pieces.values(), *self.single_bytes, self.unknown]) + 1
        table = [b""] * size
        for piece, i in self.pieces.items():
            table[i] = piece.replace(BLANK, " ").encode()
        for value, i in enumerate(self.single_bytes):
            table[i] = bytes([value])
        return table


class Words(dict):
    """Ids of the words that were met lately, four bytes each. Words met again outlive the others."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        known = self.older.get(word)
        if known is None:
            known = array("i", self.encode(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = known
        return known


class Encoder:
    """Encodes texts with one vocabulary and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.scores, self.merges = vocabulary.pieces, vocabulary.scores, vocabulary.merges
        self.bytes, self.unknown = vocabulary.single_bytes, vocabulary.unknown
        self.letters = {piece for piece in self.pieces if len(piece) == 1}
        self.longest = max(map(len, self.pieces))
        self.matcher = ahocorasick.Automaton()
        for piece in self.pieces:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        #: For each piece, whether others may follow it; and how many pairs that are.
        self.followers: dict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.results: dict[str, list[str]] = {}
        self.words = Words(self._word)
        # Where no piece has a blank after another character, all paths meet before each word. Where
        # none joins a Latin letter with anything else, they meet around runs of such letters too.
        self.word = re.compile(
            "(?s).+" if self._joins(f"[^{BLANK}]{BLANK}")
            else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+" if self._joins(f"[{LATIN}][^{LATIN}]|[^{BLANK}{LATIN}][{LATIN}]")
            else f"{BLANK}*[{LATIN}]+|{BLANK}*[^{BLANK}{LATIN}]+|{BLANK}+"
        )

    def _joins(self, pattern: str) -> bool:
        """Whether any piece holds neighbours that match a pattern."""
        return any(re.search(pattern, piece) for piece in self.pieces)

    def encode(self, text: str) -> array:
        """Ids of a whole text. A literal U+2581 is written in bytes, so that it comes back as such."""
        return array("i", self.packed(text))

    def packed(self, text: str | None) -> bytes:
        """The same ids, four bytes each."""
        if not text:
            return b""
        known, words = self.words.__getitem__, self.word.findall
        literal = array("i", self._fallback(BLANK)).tobytes() if BLANK in text else b""
        return literal.join([b"".join(map(known, words(part.replace(" ", BLANK)))) for part in (" " + text).split(BLANK)])

    def _word(self, word: str) -> list[int]:
        """Ids of a word; letters that no piece has stand alone."""
        if self.letters.issuperset(word):
            return [i for final in self._final_ids(word) for i in final]
        ids: list[int] = []
        for known, run in itertools.groupby(word, self.letters.__contains__):
            ids += self.search("".join(run)) if known else [i for letter in run for i in self._fallback(letter)]
        return ids

    def search(self, text: str) -> Iterator[int]:
        """Ids of a text of known letters, blanks for spaces, each given out once it is final."""
        return itertools.chain.from_iterable(self._final_ids(text))

    def _final_ids(self, text: str) -> Iterator[list[int]]:
        # For each boundary in the window, the piece that ends there on its best path.
        window, totals, origin, check = {0: ""}, {0: 0.0}, 0, 4 * self.longest
        merges, followers = self.merges, self.followers
        for last, piece in self.matcher.iter(text):
            end = last + 1
            if merges:
                if end in window:  # only one path to a boundary is valid
                    continue
                before = window[end - len(piece)]
                stays = followers[before].get(piece)
                if stays is None:
                    if self.pairs >= KEPT_PAIRS:
                        followers.clear()
                        self.pairs = 0
                    self.pairs += 1
                    stays = followers[before][piece] = self._stays(before, piece)
                if not stays:
                    continue
                window[end] = piece
            else:
                total = totals[end - len(piece)] + self.scores[piece]
                if end not in window or total > totals[end]:
                    window[end], totals[end] = piece, total
            if end > check:
                meeting = self._meeting(window, end)
                yield self._path(window, meeting, origin)
                origin, check = meeting, end + 4 * self.longest
                window = {at: known for at, known in window.items() if at >= meeting}
                totals = {at: total for at, total in totals.items() if at >= meeting}
        yield self._path(window, len(text), origin)

    def _meeting(self, window: dict[int, str], end: int) -> int:
        """The last boundary that lies on the paths to all boundaries a new piece may start from."""
        first = min(window)
        common = None
        for at in range(max(first, end - self.longest), end + 1):
            path = {at}
            while at > first:
                at -= len(window[at])
                path.add(at)
            common = path if common is None else common & path
        return max(common)

    def _path(self, window: dict[int, str], end: int, origin: int) -> list[int]:
        ids: list[int] = []
        while end > origin:
            piece = window[end]
            ids.append(self.pieces[piece])
            end -= len(piece)
        return ids[::-1]

    def _fallback(self, character: str) -> list[int]:
        return [self.bytes[value] for value in character.encode()] if self.bytes else [self.unknown]

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the letters of two neighbouring pieces ends in just these two."""
        if left + right in self.scores:
            return not left and self._merged(right) == [right]
        return self._merged(left + right) == [left, right]

    def _merged(self, text: str) -> list[str]:
        """Repeatedly join the neighbours with the best score, the leftmost first."""
        known = self.results.get(text)
        if known is not None:
            return known
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], NEVER)
        if len(self.results) >= KEPT_WORDS:
            self.results.clear()
        self.results[text] = parts
        return parts


class Decoder:
    """Turns ids back into text, many texts at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.written = pa.array(vocabulary.written(), pa.large_binary())

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids end at the given places, without the blank put before every text."""
        taken = self.written.take(pa.array(ids))
        places = np.frombuffer(taken.buffers()[1], dtype=np.int64)[taken.offset : taken.offset + len(ids) + 1]
        data = memoryview(taken.buffers()[2] or b"")
        edges = places[np.concatenate([[0], ends])].tolist()
        return [str(data[start + 1 : end], "utf-8", "replace") for start, end in zip(edges, edges[1:])]


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    """Ids of a batch of texts; null for a null text."""
    found = [encoder.packed(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)), mask=texts.is_null())


def _decoded(decoder: Decoder, ids: pa.ListArray) -> pa.Array:
    """Texts of a batch of ids; null for null ids."""
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return pa.array(decoder.decode(ids.flatten().to_numpy(), ends), pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, whole. A null text has null ids, an empty one none.

    Repeated rows are encoded alike; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _encoded(encoder, batch.column(1))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for; null ids have a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(decoder, batch.column(1))], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` read back from the ids, in one pass.

    Gives what ``decode_documents`` makes of ``encode_documents``, with one Python process for
    each task instead of two.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            ids = _encoded(encoder, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, _decoded(decoder, ids)], ["doc_id", "ids", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(convert, "doc_id long, ids array<int>, text string")
