"""Language identification by prediction by partial matching.

For each language, counts of the bytes that followed each context of up to three bytes give
every further byte a code length: the longest context that knows the byte codes it, and each
longer one that doesn't adds the length of its escape. The counts stay as they are while
texts are scored, so a byte's length depends on itself and the three before it alone, and the
language that codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import bounded_sample, new_name, read, text_udf

ORDER = 3
#: Most labelled texts of a language that its tree is built from.
SAMPLE_PER_LANGUAGE = 512
#: Longest text, in characters, that may enter that sample; it bounds what the driver receives.
SAMPLE_MAX_CHARS = 20_000
#: Below this probability no language is taken to be identified.
LEAST_SCORE = 0.5
#: A text fits its language if it takes at most so many times the bits per letter that all but a
#: hundredth of the labelled texts keep to; short texts vary more, by the root of their length.
MOST_BITS = 1.3
ROOT_BITS = 8
UNKNOWN = "und"

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as bytes, one blank for what lies between them; where
    each text begins. Each text starts with blanks that fill the first contexts."""
    raw = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b"".join(b"   " + r for r in raw), np.uint8)
    at = np.concatenate([[0], np.cumsum([len(r) + ORDER for r in raw], dtype=np.int64)])
    letter = _LETTER[data]
    keep = letter | np.append(True, letter[:-1])
    for k in range(ORDER):
        keep[at[:-1] + k] = True
    places = np.append(0, np.cumsum(keep))
    return np.where(letter, data, 32)[keep].astype(np.uint32), places[at]


def _sizes(texts: list[str | None]) -> np.ndarray:
    """Bytes that the code length of each text counts."""
    return np.diff(_letters(texts)[1]) - ORDER


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it."""
    out = data[ORDER:].copy()
    for k in range(1, ORDER + 1):
        out |= data[ORDER - k : len(data) - k] << np.uint32(8 * k)
    return out


class ContextTree:
    """Frozen byte statistics of one language."""

    def __init__(self, texts: list[str]):
        data, at = _letters(texts)
        grams = np.delete(_grams(data), (at[1:-1, None] - np.arange(1, ORDER + 1)).ravel()) if len(data) > ORDER else data[:0]
        self.levels = []
        for order in range(ORDER + 1):
            seen, counts = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_counts=True)
            contexts, first = np.unique(seen >> np.uint32(8), return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            kinds = np.diff(np.append(first, len(seen)))
            room = np.log2(total + kinds)
            self.levels.append((seen, np.repeat(room, kinds) - np.log2(counts), contexts, room - np.log2(kinds)))

    def lengths(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits that the last byte of each gram takes after those before it."""
        if order < 0:
            return np.full(len(grams), 8.0)
        seen, bits, contexts, escapes = self.levels[order]
        grams = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        known, k = _find(seen, grams)
        out = np.zeros(len(grams))
        out[known] = bits[k[known]]
        rest = grams[~known]
        met, c = _find(contexts, rest >> np.uint32(8))
        more = np.zeros(len(rest))
        more[met] = escapes[c[met]]
        out[~known] = more + self.lengths(rest, order - 1) if len(rest) else 0
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    k = np.searchsorted(keys, wanted)
    known = k < len(keys)
    known[known] = keys[k[known]] == wanted[known]
    return known, k


class LanguageModel:
    """A context tree for each language, and the code lengths of all grams they have met."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.trees = [ContextTree(samples[name]) for name in self.languages]
        self.grams = np.unique(np.concatenate([t.levels[ORDER][0] for t in self.trees])) if samples else np.zeros(0, np.uint32)
        self.bits = self._lengths(self.grams)
        self.limits = np.full(len(self.languages), np.inf)

    def learn_limits(self, samples: dict[str, list[str]]) -> None:
        """Bits per letter up to which a text fits each language, from texts that a tree over the
        other half of the language's sample codes."""
        for k, name in enumerate(self.languages):
            texts = sorted(set(samples[name]))
            found = [
                LanguageModel({name: texts[a::2]}).code_lengths(texts[b::2])[:, 0] / np.maximum(_sizes(texts[b::2]), 1)
                for a, b in ((0, 1), (1, 0)) if len(texts) > 1
            ]
            if found:
                self.limits[k] = MOST_BITS * np.quantile(np.concatenate(found), 0.99)

    def _lengths(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([t.lengths(grams) for t in self.trees], axis=1).astype(np.float32) if self.trees else np.zeros((len(grams), 0), np.float32)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits that each language takes for each text."""
        out = []
        for part in w.chunks(texts):
            data, at = _letters(part)
            grams = _grams(data)
            known, k = _find(self.grams, grams)
            bits = self.bits[np.where(known, k, 0)] if len(self.grams) else self._lengths(grams)
            if len(self.grams) and not known.all():
                new, back = np.unique(grams[~known], return_inverse=True)
                bits[~known] = self._lengths(new)[back]
            # a text's first blanks follow the text before it: they count for neither
            total = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
            out.append(total[at[1:] - ORDER] - total[at[:-1]])
        return np.concatenate(out) if out else np.zeros((0, len(self.trees)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its probability among those known."""
        return self.judge(texts)[:2]

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of each text, its probability among those known, and whether the text takes no
        more bits than texts of that language do."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits = self.code_lengths(texts)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
        lettered = np.array([next(filter(str.isalpha, t or ""), None) is not None for t in texts], bool)
        sizes = np.concatenate([_sizes(part) for part in w.chunks(texts)]) if texts else np.zeros(0)
        fits = lettered & (bits.min(1) - ROOT_BITS * np.sqrt(sizes) <= self.limits[best] * np.maximum(sizes, 1))
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0), fits


def fit(labelled: DataFrame) -> LanguageModel:
    """Trees from a bounded sample of the rows (doc_id, text, lang) for each
    language; rows without text or lang don't count."""
    rows = labelled.filter("lang is not null and text is not null")
    sample = bounded_sample(
        rows.filter(F.length("text") <= SAMPLE_MAX_CHARS).select("doc_id", "text", "lang"),
        SAMPLE_PER_LANGUAGE, "lang", "doc_id", "text",
    )
    found = sample.select("lang", "text").toPandas()
    samples = {str(k): v.tolist() for k, v in found.sort_values(["lang", "text"]).groupby("lang")["text"]}
    model = LanguageModel(samples)
    model.learn_limits(samples)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with lang_pred, score, the probability of that language among the learned ones, and
    fits, whether the text is coded about as well as labelled texts of that language.

    A text that is null or has no letter gets "und", 0 and false. A text in a language that was
    never learned can have a high score, but doesn't fit. Columns of docs with these names
    are replaced. Documents are not shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @text_udf("lang_pred string, score double, fits boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, score, fits = shared.value.judge(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": score, "fits": fits})

    found = new_name(docs, "_found")
    out = docs.withColumn(found, identified(F.col(text)))
    return out.withColumns({c: F.col(found)[c] for c in ("lang_pred", "score", "fits")}).drop(found)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit(docs.filter(~F.col("held_out")))
    return identify_language(docs.drop("lang"), model).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
