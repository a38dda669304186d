"""Language identification with hyperdimensional profiles.

Implements Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Every letter has a random vector of +1 and -1 values. A trigram's vector is the product of its
letters' vectors, each rotated by its position, and a text's profile is the sum over its trigrams. A
language's prototype is the sum of its texts' profiles, and a text is assigned the language whose
prototype has the highest cosine similarity to its profile.

Letter vectors are hashed from code points, so any script is supported without a shared alphabet.
Texts are never shuffled: during training, each task emits one profile per language.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.arrays import splitmix64, chunk_texts
from spotgrid.llm.words import SPACE, normalize_code_points

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_WORD_BITS = 64
_UINT8_MAX = 255
# Similarities within this tolerance are tied. Rounding error varies by CPU, but is far smaller.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in sorted order, with one row of ``prototypes`` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``language`` and its ``score`` for the whole text.

        The score is the cosine similarity to that language's prototype, clamped at zero. Ties go
        to the first language. The result is ``und`` with a score of zero if the text is null or
        has no letters, or if no language was learned.
        """
        languages = self.languages
        prototypes = self.prototypes
        norms = np.linalg.norm(prototypes, axis=1)

        def classify(profile: np.ndarray) -> tuple[str, float]:
            if not (languages and profile.any()):
                return UNDETERMINED, 0.0
            similarities = prototypes @ profile / (norms * np.linalg.norm(profile))
            best = argmax_with_tolerance(similarities)
            return languages[best], min(max(similarities[best], 0.0), 1.0)

        @F.arrow_udf("language string, score double")
        def identified(texts: pa.Array) -> pa.Array:
            predictions = []
            for chunk in chunk_texts(texts):
                predictions += map(
                    classify, _Trigrams(texts[chunk], prototypes.shape[1]).profiles()
                )
            return pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

        return identified(text.cast("string"))


def argmax_with_tolerance(similarities: np.ndarray) -> int:
    """Return the index of the first similarity within ``_TIE_TOLERANCE`` of the maximum."""
    return int(np.argmax(similarities >= similarities.max() - _TIE_TOLERANCE))


def fit_language_profiles(
    docs: DataFrame,
    dimensions: int = 2048,
    max_languages: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Learn one prototype per language from all labelled rows that contain at least one letter.

    Duplicate rows each count. ``dimensions`` must be a multiple of 64; unrelated profiles have a
    cosine similarity of around ``dimensions ** -0.5``. The prototypes are sent to every task, so
    exceeding ``max_languages`` raises a ``ValueError``.
    """
    if dimensions < _NGRAM_SIZE * _WORD_BITS or dimensions % _WORD_BITS:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {_NGRAM_SIZE * _WORD_BITS}"
        )
    labelled = docs.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).cast("string").alias("text"),
    ).dropna()
    sum_partition = partial(_sum_partition_profiles, dimensions)
    sums = (
        labelled.mapInArrow(sum_partition, "language string, sums array<long>")
        .select("language", F.posexplode("sums").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(
            F.expr(
                "array_sort(collect_list(struct(dimension, value))).value AS prototype"
            )
        )
    )
    rows = sums.orderBy("language").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    prototypes = np.array([row.prototype for row in rows], float).reshape(
        -1, dimensions
    )
    return LanguageProfiles(tuple(row.language for row in rows), prototypes)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    languages: Iterable[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose text is in one of ``languages`` (default: all learned).

    The default ``min_score`` is over four times the noise level at 2048 dimensions: it rejects
    texts unrelated to every prototype, but keeps short texts that do match one.
    """
    allowed_languages = list(profiles.languages if languages is None else languages)
    prediction = profiles.identify(F.col(text_column))
    return docs.filter(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


class _Trigrams:
    """Letter trigrams for a batch of texts. Separators between words collapse to a single space.

    Vectors are bit-packed, with a set bit representing -1, so that binding is an XOR.
    """

    def __init__(self, texts: pa.Array, dimensions: int) -> None:
        code_points, text_starts = normalize_code_points(texts, "LM")
        in_word = code_points != SPACE
        kept_positions = np.flatnonzero(
            np.concatenate(([True], in_word[1:] | in_word[:-1]))
        )
        present = np.bincount(code_points) > 0
        alphabet = np.flatnonzero(present)
        letters = (np.cumsum(present) - 1).take(code_points[kept_positions])
        self._shape = (len(alphabet),) * _NGRAM_SIZE
        self._grams = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(
            alphabet
        ) + letters[2:]
        self._bounds = np.searchsorted(kept_positions, text_starts).tolist()
        self._is_letter = np.array(
            [chr(code_point).isalpha() for code_point in alphabet]
        ).take(letters)
        words_per_vector = dimensions // _WORD_BITS
        vectors = splitmix64(
            alphabet[:, None] * words_per_vector + np.arange(words_per_vector)
        )
        self._rotated = [
            np.roll(vectors, _NGRAM_SIZE - 1 - position, axis=1)
            for position in range(_NGRAM_SIZE)
        ]

    def profiles(self) -> Iterator[np.ndarray]:
        """Yield each text's profile, which is the zero vector if the text has no letters."""
        return map(self._bundle, self._by_text())

    def total(self) -> np.ndarray:
        """Return the sum of all the profiles."""
        return self._bundle(np.concatenate(list(self._by_text())))

    def _by_text(self) -> Iterator[np.ndarray]:
        for start, end in pairwise(self._bounds):
            has_letter = self._is_letter[start:end].any()
            yield self._grams[start - 1 : end - 2] if has_letter else self._grams[:0]

    def _bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors, adding each distinct one once per set bit of its count."""
        distinct, counts = np.unique(trigrams, return_counts=True)
        first, second, third = np.unravel_index(distinct, self._shape)
        vectors = (
            self._rotated[0][first] ^ self._rotated[1][second] ^ self._rotated[2][third]
        )
        negative_counts = np.zeros(vectors.shape[1] * _WORD_BITS, np.int64)
        for shift in range(int(counts.max(initial=0)).bit_length()):
            rows = vectors[counts & (1 << shift) != 0].view(np.uint8)
            for start in range(0, len(rows), _UINT8_MAX):
                bits = np.unpackbits(rows[start : start + _UINT8_MAX], axis=1)
                negative_counts += (
                    bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << shift
                )
        return len(trigrams) - 2 * negative_counts


def _sum_partition_profiles(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in chunk_texts(texts):
                sums[language.as_py()] += _Trigrams(texts[chunk], dimensions).total()
    for language, total in sums.items():
        if total.any():
            yield pa.record_batch({"language": [language], "sums": [total]})
