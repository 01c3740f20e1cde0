"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier on byte
n-grams learns to tell the languages with a 1 from those with a 0.  A text gets the
language whose codeword has the least loss against all classifiers' outputs, weighted
by how well each classifier does, so that single wrong bits are corrected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votelens.functions.expressions import hash_unit
from votelens.llm.text_arrays import row_chunks, utf8_column

ROWS_PER_LANGUAGE = 1000  # labelled documents that the classifiers are fitted on, at most about so many of a language
BINS = 2048
MOST_BITS = 31
UNDETERMINED = "und"

# Bytes as the classifiers see them: lower case; everything in ASCII but letters is a space.
_SEEN = np.full(256, 32, np.uint8)
_SEEN[97:123] = np.arange(97, 123)
_SEEN[65:91] = np.arange(97, 123)
_SEEN[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # n-gram bins and a constant x bits
    trust: np.ndarray  # a weight per bit


def codewords(count: int, seed: int = 3) -> np.ndarray:
    """Codewords of -1 and 1 whose columns are distinct splits of the languages."""
    if count < 2:
        return np.ones((count, 0))
    if 2 ** (count - 1) - 1 <= MOST_BITS:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(splits, float).T
    rng = np.random.default_rng(seed)
    best, widest = None, -1
    for _ in range(200):
        codes = rng.choice([-1.0, 1.0], size=(count, max(MOST_BITS, 4 * count.bit_length())))
        apart = codes.shape[1] - codes @ codes.T
        nearest = apart[~np.eye(count, dtype=bool)].min()
        if nearest > widest and (np.abs(codes.sum(axis=0)) < count).all():
            best, widest = codes, nearest
    return best


def ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the square roots of its shares of hashed byte 1-, 2- and 3-grams; zeros if it has no letter."""
    data, offsets = utf8_column(texts)
    for first, last in row_chunks(offsets):
        seen = _SEEN[data[offsets[first]: offsets[last]]]
        blank = seen == 32
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        bounds = np.concatenate([[0], np.cumsum(keep)])[offsets[first: last + 1] - offsets[first]]
        code = seen[keep].astype(np.uint32)
        pairs = code[:-1] * np.uint32(256) + code[1:]
        triples = pairs[:-1] * np.uint32(256) + code[2:]
        hashed = [((x + np.uint32(n << 24)) * np.uint32(2654435761) >> np.uint32(21)).astype(np.int64)
                  for n, x in enumerate((code, pairs, triples), start=1)]
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), start=first):
            text = data[offsets[row]: offsets[row + 1]]
            if not has_letter(text):
                yield np.zeros(BINS, np.float32)
                continue
            counts = sum(np.bincount(h[a: max(a, b - n)], minlength=BINS) for n, h in enumerate(hashed))
            yield np.sqrt(counts / counts.sum(), dtype=np.float64).astype(np.float32)


def has_letter(text: np.ndarray) -> bool:
    ascii_letter = (text | 32) - np.uint8(97) < 26
    if ascii_letter.any():
        return True
    return bool((text > 127).any()) and any(map(str.isalpha, text.tobytes().decode()))


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on rows of ``(doc_id, text, lang)``; a sample bounded per language is drawn by a hash of the id."""
    counts = {r["lang"]: r["count"] for r in labelled.filter("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((BINS + 1, 0)), np.zeros(0))
    share = F.create_map(*itertools.chain(*((F.lit(k), F.lit(ROWS_PER_LANGUAGE / n)) for k, n in counts.items())))
    sample = labelled.filter("lang is not null").filter(hash_unit("language", "doc_id") < F.try_element_at(share, "lang"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f.tobytes() for f in ngram_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = sample.select("text", "lang").mapInArrow(features, "lang string, features binary").toArrow().sort_by(
        [("lang", "ascending"), ("features", "ascending")])
    codes = codewords(len(languages))
    which = np.array([languages.index(lang) for lang in rows.column("lang").to_pylist()], np.int64)
    heavy = 1.0 / np.maximum(np.bincount(which, minlength=len(languages)), 1)[which]  # languages count alike

    def blocks() -> Iterator[tuple[np.ndarray, slice]]:
        """Features and a constant of a few hundred rows at a time, so that no matrix of the whole sample is made."""
        for at in range(0, len(which), 256):
            part = rows.column("features").slice(at, 256).to_pylist()
            x = np.array([np.frombuffer(f, np.float32) for f in part], np.float64)
            yield np.column_stack([x, x.any(axis=1)]), slice(at, at + 256)  # texts without letters are left out

    products, answers = 1e-3 * np.eye(BINS + 1), np.zeros((BINS + 1, codes.shape[1]))
    for x, at in blocks():
        weighted = x * heavy[at, None]
        products += x.T @ weighted
        answers += weighted.T @ codes[which[at]]
    if not answers.any():
        return LanguageModel(languages, codes[:, :0], np.zeros((BINS + 1, 0)), np.zeros(0))
    weights = np.linalg.solve(products, answers)
    known = right = 0
    for x, at in blocks():
        known += x[:, -1].sum()
        right = right + ((np.sign(x @ weights) == codes[which[at]]) & (x[:, -1:] > 0)).sum(axis=0)
    right = np.clip(right / known, 0.5, 0.999)
    return LanguageModel(languages, codes, weights, np.log(right / (1 - right)) + 1e-6)


def decode(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the best language, its probability, and by how much it beats the next one."""
    outputs = np.column_stack([features, np.ones(len(features))]) @ model.weights
    loss = np.log1p(np.exp(-4 * outputs[:, None, :] * model.codes[None])) @ model.trust
    loss /= max(1e-9, model.trust.sum())
    likely = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
    likely /= likely.sum(axis=1, keepdims=True)
    ordered = np.sort(likely, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if likely.shape[1] > 1 else 0)
    return likely.argmax(axis=1), ordered[:, -1], lead


def identify(documents: DataFrame, learn_from: Column | None = None, ambiguous_below: float = 0.1, id_column: str = "doc_id",
             text_column: str = "text", language_column: str = "lang", model: LanguageModel | None = None) -> DataFrame:
    """``row`` (all columns of the document), ``lang_pred``, ``score`` and ``ambiguous`` for every document.

    The classifiers learn from documents that satisfy ``learn_from`` and have a language,
    unless a fitted ``model`` is given.  A null text and one without a letter get ``und``
    with score 0, as do all texts if there is nothing to learn from.  ``ambiguous`` marks
    texts whose best language leads the next by less than ``ambiguous_below``.
    Repeated rows are returned as often as they occur.
    """
    texts = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"))
    if model is None:
        learned = documents if learn_from is None else documents.filter(learn_from)
        model = fit(learned.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                                   F.col(language_column).cast("string").alias("lang")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                features = np.array(list(ngram_features(part.column("row").field(text_column))))
                known = features.any(axis=1) & bool(model.languages)
                best, score, lead = decode(model, features) if model.languages else (np.zeros(len(features), int),) * 3
                names = np.array([*model.languages, UNDETERMINED], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, score, 0.0).astype(float)), pa.array(known & (lead < ambiguous_below))],
                    ["row", "lang_pred", "score", "ambiguous"])

    schema = T.StructType([*texts.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])
    return texts.mapInArrow(run, schema)
