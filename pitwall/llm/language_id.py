"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point. An n-gram binds the
vectors of its letters, each rotated by its place, by multiplying them; a text bundles its
n-grams by adding them up. A language's profile is the bundle of its labelled texts, and a text
belongs to the language whose profile has the largest cosine with its own bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 512
GRAM = 3
#: n-gram vectors that a task keeps at a time.
KEPT_GRAMS = 60_000
CODE_BITS = 21


class GramVectors:
    """Bundles texts; keeps the vectors of letters and n-grams that it has met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.empty((1024, dimensions), dtype=np.float32)
        self.is_letter = np.frompyfunc(lambda code: chr(code).isalpha(), 1, 1)(np.arange(0x3000)).astype(bool)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.float32), self.dimensions)
        return self.letters[code]

    def _row(self, gram: int) -> int:
        row = self.rows.get(gram)
        if row is None:
            row = self.rows[gram] = len(self.rows)
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.empty_like(self.table)])
            bound = np.ones(self.dimensions, dtype=np.float32)
            for place in range(GRAM):
                bound = bound * np.roll(self._letter(gram >> CODE_BITS * place & (1 << CODE_BITS) - 1), place)
            self.table[row] = bound
        return row

    def grams(self, text: str) -> np.ndarray:
        """Codes of all n-grams of letters; whatever lies between words counts as one blank."""
        codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        letter = self.is_letter[np.minimum(codes, 0x2FFF)]
        for i in np.flatnonzero(codes >= 0x3000):
            letter[i] = chr(codes[i]).isalpha()
        if not letter.any():
            return np.empty(0, dtype=np.int64)
        codes = np.concatenate([[0], np.where(letter, codes, 0), [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        return sum(codes[i : len(codes) - GRAM + 1 + i] << CODE_BITS * i for i in range(GRAM))

    def bundle(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a text, or None if it has no letter."""
        grams = self.grams(text or "")
        if not len(grams):
            return None
        if len(self.rows) > KEPT_GRAMS:
            self.rows.clear()
        total = np.zeros(self.dimensions, dtype=np.float32)
        found, counts = np.unique(grams, return_counts=True)
        for start in range(0, len(found), KEPT_GRAMS // 4):
            rows = [self._row(gram) for gram in found[start : start + KEPT_GRAMS // 4].tolist()]
            total += counts[start : start + KEPT_GRAMS // 4].astype(np.float32) @ self.table[rows]
        return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_profiles(labelled: DataFrame, per_language: int = 4_000) -> dict[str, np.ndarray]:
    """Profiles of all languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most about ``per_language`` texts of a language are bundled, chosen by a hash of their
    ids; rarer languages use all they have. Texts weigh the same whatever their length.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("string").alias("doc_id"), "text", "lang")
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, profiles = GramVectors(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                if (vector := vectors.bundle(text.as_py())) is not None:
                    profiles[lang] = profiles.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(profiles), pa.string()), "profile": pa.array([p.tolist() for p in profiles.values()], pa.list_(pa.float64()))})

    parts = chosen.select("text", "lang").mapInArrow(bundle, "lang string, profile array<double>")
    added = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles = {row.lang: np.array([x.value for x in sorted(row.values)]) for row in added.groupBy("lang").agg(F.collect_list(F.struct("pos", "value")).alias("values")).collect()}
    return {lang: profile / np.linalg.norm(profile) for lang, profile in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred`` and ``score``, the cosine (not below 0).

    Null texts and texts without a letter get ``und`` with score 0, as do all texts if there
    are no profiles. Equal cosines go to the first language by name. Other columns of ``docs``
    are not read; repeated rows are judged alike.
    """
    names = np.array([*profiles, UNDETERMINED], dtype=object)
    matrix = np.stack([*profiles.values()]).astype(np.float32) if profiles else np.zeros((0, DIMENSIONS), dtype=np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = GramVectors()
        for batch in batches:
            best, score = [], []
            for text in batch.column(1):
                vector = vectors.bundle(text.as_py()) if len(matrix) else None
                cosines = matrix @ vector if vector is not None else np.zeros(1)
                best.append(int(cosines.argmax()) if vector is not None else len(names) - 1)
                score.append(float(min(1.0, max(0.0, cosines.max()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string")) % folds == fold
