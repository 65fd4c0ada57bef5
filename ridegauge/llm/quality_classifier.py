"""Document quality by a regularised quadratic discriminant over text statistics.

Each class of labelled documents is described by the mean and the shrunken
covariance of a dozen transformed statistics. A document's score is the
probability of label 1, from the difference of the two Gaussian log densities.
The Cholesky factor of each covariance is inverted once after fitting, so a
density costs one small matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.words import WHITE_SPACE, word_hashes

#: Symbols that running prose rarely has, and the marks it does have.
SYMBOLS, MARKS = b"#*$%&|<>=@_{}[]\\^~", b".,;:'\"()-"
STATISTICS = ("words", "word_length", "capitals", "digits", "symbols", "marks", "shouts", "non_ascii",
              "lines", "distinct_words", "entropy", "doubled_words")


def _count(histogram: np.ndarray, chars: bytes) -> int:
    return int(histogram[np.frombuffer(chars, np.uint8)].sum())


def text_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text, in the order of ``STATISTICS``; an empty text and a null have finite ones."""
    data = (text or "").encode("utf-8", "surrogatepass")
    histogram = np.zeros(256, np.int64)
    for at in range(0, len(data), 1 << 22):
        histogram += np.bincount(np.frombuffer(data[at:at + (1 << 22)], np.uint8), minlength=256)
    words = word_hashes(data.translate(WHITE_SPACE))[2]
    n, size = max(1, len(words)), max(1, len(data))
    capitals, small = int(histogram[65:91].sum()), int(histogram[97:123].sum())
    inked = histogram[33:]
    p = inked[inked > 0] / max(1, inked.sum())
    _, repeats = np.unique(words, return_counts=True)
    share = lambda count, of: np.log(count / of + 0.01)
    return np.array([
        np.log1p(len(words)),
        np.log1p(inked.sum() / n),
        share(capitals, max(1, capitals + small)),
        share(int(histogram[48:58].sum()), size),
        share(_count(histogram, SYMBOLS), n),
        share(_count(histogram, MARKS), n),
        share(_count(histogram, b"!?"), n),
        share(int(histogram[192:].sum()), size),
        share(int(histogram[10]), n),
        np.log(len(repeats) + 1) - np.log(len(words) + 1),
        float(-(p * np.log(p)).sum()),
        share(int((words[1:] == words[:-1]).sum()), n),
    ])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian as its mean, the inverse of its covariance's Cholesky factor, and the log of its scale."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @staticmethod
    def fit(rows: np.ndarray, shared: np.ndarray, shrinkage: float, prior: float) -> ClassDensity:
        """Shrink the rows' covariance towards ``shared``; few rows shrink further."""
        mean = rows.mean(axis=0)
        away = rows - mean
        weight = max(shrinkage, shared.shape[0] / (shared.shape[0] + len(rows)))
        factor = np.linalg.cholesky((1 - weight) * (away.T @ away) / len(rows) + weight * shared)
        return ClassDensity(mean, np.linalg.inv(factor), float(np.log(prior) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Densities of the documents labelled 0 and 1; with one label only, a constant score."""

    densities: tuple[ClassDensity, ClassDensity] | None
    constant: float = 0.5

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if self.densities is None:
            return np.full(len(rows), self.constant)
        bad, good = (d.log_density(rows) for d in self.densities)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_arrays(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """Fit both class densities; the pooled diagonal covariance is the shrinkage target."""
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(None, float(labels.mean()) if len(labels) else 0.5)
    shared = np.diag(rows.var(axis=0) + 1e-3)
    return QualityModel(tuple(ClassDensity.fit(rows[labels == k], shared, shrinkage, float((labels == k).mean()))
                              for k in (0, 1)))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, shrinkage: float = 0.05) -> QualityModel:
    """Fit on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample_rows`` labels are used, the first in the order of a hash of their id,
    so the fit costs the same at every corpus size. Labels without a document are passed over.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [text_statistics(t) for t in batch["text"]]})

    rows = known.select("text", "quality").mapInPandas(measured, "quality int, x array<double>").collect()
    x = np.array([r.x for r in rows]).reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T)
    return fit_arrays(x[order], np.array([r.quality for r in rows], int)[order], shrinkage)


def score(model: QualityModel, text: Column) -> Column:
    """The probability of label 1 of every text; empty texts and nulls have one too."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return scored(text.cast("string"))
