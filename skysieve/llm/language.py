"""Language identification using error-correcting output codes.

Each language has a codeword. One binary classifier over character n-grams predicts each bit, and
loss-weighted decoding picks the nearest codeword (Escalera, Pujol and Radeva, "On the Decoding
Process in Ternary Error-Correcting Output Codes", 2010).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.llm.batches import to_code_points, broadcast_lazy, slice_texts
from skysieve.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"

# Limits on the size of the model and of the n-gram counts it is trained on.
MAX_LANGUAGES = 256
MAX_BITS = 63
BUCKET_BITS = 17

MAX_NGRAM_LENGTH = 5

# Weight of the all-language n-gram distribution when smoothing each language's distribution.
_SMOOTHING = 0.02

# Margin scale: a text is scored as this many independent n-grams of its mean weight.
_SHARPNESS = 4

# Number of characters hashed per window, and the odd multiplier of the n-gram hash.
_WINDOW_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language codewords (``code``) and bit reliability (``trust``), and n-gram ``weights``."""

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins into a probability per language."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distance = positive_loss @ (self.trust * (self.code > 0)).T
        distance += negative_loss @ (self.trust * (self.code < 0)).T
        odds = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive if it fits in `MAX_BITS`, else random."""
    if 2 ** (n_languages - 1) - 1 <= MAX_BITS:
        splits = np.arange(1, 2 ** max(0, n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, MAX_BITS)
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(100)
    )
    return min(candidates, key=lambda code: np.triu(code @ code.T + MAX_BITS, 1).max())


def fit_language_model(
    labelled: DataFrame, *, documents_per_language: int = 20_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``documents_per_language`` rows per language.

    Rows are sampled by text hash, and the texts stay on the executors. Each bit has a naive Bayes
    classifier that separates its positive and negative languages. A bit's reliability for a
    language is based on its accuracy on that language's sample.

    Rows with a null lang or no letters do not contribute. Other columns are ignored.
    """
    labelled = labelled.filter(F.isnotnull("lang"))
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    code = build_codewords(len(doc_counts))
    model = LanguageModel(
        tuple(doc_counts), code, np.ones(code.shape), np.zeros((1 << BUCKET_BITS, 0))
    )
    if len(doc_counts) < 2:
        return model

    lang_index = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    sample_bucket = F.pmod(
        F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), lang_index)
    )
    sample = labelled.filter(sample_bucket < documents_per_language)
    sample = sample.select(lang_index.alias("language"), sanitize_text().alias("text"))
    model = replace(
        model, weights=_fit_bit_weights(_count_ngrams(sample, len(doc_counts)), code)
    )
    return replace(model, trust=_estimate_bit_reliability(sample, model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous``, based on the full ``text``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties resolve
    to the first language. A null text, one without letters, or any text under a model without
    languages is labelled "und", scores 0 and is ambiguous. All rows are preserved, including
    duplicates, and nothing is shuffled. Existing columns with the output names are replaced.
    """
    classifiers = broadcast_lazy(documents.sparkSession, _BitClassifiers, model.weights)
    decoder = replace(model, weights=None)
    labels = np.array([*model.languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        margins, has_letters = classifiers().margins(texts)
        probs = np.zeros((len(texts), len(labels) + 1))
        if decoder.languages:
            probs[has_letters, :-2] = decoder.decode(margins[has_letters])
        second_best, best = np.sort(probs)[:, -2:].T
        fields = {
            "lang_pred": labels[np.where(best > 0, probs.argmax(axis=1), -1)],
            "score": best,
            "ambiguous": (best == 0) | (best - second_best < min_score_gap),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(documents, identify(sanitize_text()))


class _NgramHasher:
    """Hashes the character n-grams of lower-cased text, collapsing non-word runs to one space."""

    def __init__(self) -> None:
        self._in_word = np.array(
            [unicodedata.category(chr(c))[0] in "LM" for c in range(0x20001)]
        )

    def __call__(self, text: str) -> Iterator[np.ndarray]:
        code_points = to_code_points(f" {text.lower()} ")
        in_word = self._in_word.take(code_points, mode="clip")
        symbols = np.where(in_word, code_points, ord(" "))[
            in_word | np.append(True, in_word[:-1])
        ]
        for start in range(0, len(symbols), _WINDOW_SIZE):
            hashes = np.zeros(min(_WINDOW_SIZE, len(symbols)), np.uint32)
            hashes_by_length = []
            for offset in range(start, start + MAX_NGRAM_LENGTH):
                next_symbols = symbols[offset : offset + _WINDOW_SIZE]
                hashes = (hashes[: len(next_symbols)] + next_symbols) * _HASH_MULTIPLIER
                hashes_by_length.append(hashes)
            yield np.concatenate(hashes_by_length) >> (32 - BUCKET_BITS)


class _BitClassifiers:
    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights.astype(np.float32)
        self._grams = _NgramHasher()

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's margin per bit, and whether the text contains a letter.

        Margins use the mean n-gram weight rather than the sum, so an even mix of two languages
        stays ambiguous regardless of text length.
        """
        margins = np.zeros((len(texts), self._weights.shape[1]))
        counts = np.zeros(len(texts))
        for row, text in enumerate(_iter_texts_with_letters(texts)):
            for buckets in self._grams(text) if text else ():
                margins[row] += np.ones(len(buckets), np.float32) @ self._weights.take(
                    buckets, 0
                )
                counts[row] += len(buckets)
        return _SHARPNESS * margins / np.maximum(counts, 1)[:, None], counts > 0


def _iter_texts_with_letters(texts: pa.Array) -> Iterator[str | None]:
    for span in slice_texts(texts):
        for text in texts[span].to_pylist():
            yield text if any(map(str.isalpha, text)) else None


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher()
        counts = np.zeros((n_languages, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for language, text in zip(
                batch["language"].to_pylist(), _iter_texts_with_letters(batch["text"])
            ):
                for buckets in hasher(text) if text else ():
                    np.add.at(counts[language], buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells.astype(np.int32), "n": counts.take(cells)})

    totals = (
        sample.mapInArrow(count_partition, "cell int, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((n_languages, 1 << BUCKET_BITS))
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts


def _fit_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs = counts / totals
    probs += _SMOOTHING * probs.mean(axis=0) + 1 / totals.mean()
    pos_probs, neg_probs = (
        probs.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.log(pos_probs / neg_probs).astype(np.float32)


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    classifiers = broadcast_lazy(sample.sparkSession, _BitClassifiers, model.weights)
    code = model.code

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(code.shape, np.int64)
        for batch in batches:
            languages = batch["language"].to_numpy()
            np.add.at(
                hits,
                languages,
                classifiers().margins(batch["text"])[0] * code[languages] > 0,
            )
        yield pa.record_batch({"cell": np.arange(hits.size), "n": hits.ravel()})

    totals = (
        sample.mapInArrow(count_hits, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    hits = np.ones(code.shape)
    hits.put(totals[0].to_numpy(), totals[1].to_numpy() + 1)
    return hits / hits.mean(axis=1, keepdims=True)
