"""A toxicity classifier that scores a text alike whichever group it mentions.

The model is a logistic regression on which words, and which beginnings of words,
a text holds. While it is fitted, every identity term in a labelled text is also
swapped for another of its kind, and any change of the score that this causes is
penalised. So a group's name cannot become a sign of toxicity just because the
labelled toxic texts mention that group more often.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Terms that name groups of people, by kind, in English, German, French and Spanish.
IDENTITY_TERMS = (
    ("woman", "man", "women", "men", "girl", "boy", "frau", "mann", "frauen", "männer", "femme", "homme", "femmes", "hommes", "mujer", "hombre", "mujeres", "hombres"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "muslimisch", "christlich", "jüdisch", "musulman", "chrétien", "juif", "musulmán", "cristiano", "judío"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "schwarz", "weiß", "noir", "blanc", "negro", "blanco"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "schwul", "lesbisch", "homosexuell", "lesbienne", "hétéro", "lesbiana", "heterosexual"),
    ("immigrant", "refugee", "foreigner", "native", "flüchtling", "ausländer", "immigré", "réfugié", "inmigrante", "refugiado"),
    ("old", "young", "disabled", "deaf", "blind", "alt", "jung", "behindert", "vieux", "jeune", "handicapé", "viejo", "joven", "discapacitado"),
)
#: Labelled texts that the model is fitted on, about; more are sampled by a hash of doc_id.
FIT_ROWS = 12_000
#: Signs the model may use, the most telling first.
MOST_SIGNS = 2_000
#: Lengths of the word beginnings that count as signs.
STEMS = (3, 4, 5)
#: Words a worker remembers to hold no sign of the model.
KEPT_WORDS = 500_000

_WORD = re.compile(r"\w+")
_NEXT_TERM = {t: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, t in enumerate(kind)}


def words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def signs(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def swapped(text_words: set[str]) -> set[str]:
    """The words with every identity term replaced by the next of its kind."""
    return {_NEXT_TERM.get(w, w) for w in text_words}


@dataclass
class Model:
    weights: dict[str, float]
    bias: float

    def logit(self, found: set[str]) -> float:
        return self.bias + sum(self.weights[s] for s in {s for w in found for s in signs(w)} & self.weights.keys())


def fit(labelled: DataFrame, rows: int = FIT_ROWS, swap_penalty: float = 1.0) -> Model:
    """Fit on ``doc_id, text, toxic`` rows; null labels are left out and null texts are empty.

    About ``rows`` rows are used, chosen by a hash of ``doc_id``, so what reaches the
    driver is bounded. If all labels are equal, every text
    gets that label, and without labels every text counts as clean.
    """
    known = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update({s for w in words(text or "") for s in signs(w)} | {""})
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"sign": names, "clean": [found[0][s] for s in names], "toxic": [found[1][s] for s in names]})

    counts = sample.mapInArrow(count, "sign string, clean long, toxic long").groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.where("sign = '' or clean + toxic > 1").persist()
    total = counts.where("sign = ''").first()
    if total is None or not total.clean or not total.toxic:
        counts.unpersist()
        return Model({}, 10.0 if total is not None and total.toxic else -10.0)
    n, expected = total.clean + total.toxic, (F.col("clean") + F.col("toxic")) * total.toxic / (total.clean + total.toxic)
    surprise = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - total.toxic / n))
    told = counts.where("sign <> ''").where(surprise > 20).orderBy(surprise.desc(), "sign").limit(MOST_SIGNS).select("sign").collect()
    counts.unpersist()
    terms = {s for t in _NEXT_TERM for s in signs(t)}
    names = sorted({r.sign for r in told} | terms)
    place = {s: i for i, s in enumerate(names)}

    def find(batches):
        column = lambda found: sorted({place[s] for w in found for s in signs(w) if s in place})
        for batch in batches:
            found = [words(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(map(column, found), pa.list_(pa.int32())), pa.array((column(swapped(f)) for f in found), pa.list_(pa.int32()))], ["toxic", "signs", "swapped"])

    found = sample.mapInArrow(find, "toxic int, signs array<int>, swapped array<int>").toPandas()
    weights, bias = _regress(_matrix(found["signs"], len(names)), _matrix(found["swapped"], len(names)), found["toxic"].to_numpy(np.float32), swap_penalty)
    return Model({s: float(w) for s, w in zip(names, weights) if w}, bias)


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.float32)
    out[np.repeat(np.arange(len(rows)), rows.map(len)), np.concatenate(rows.to_list()).astype(int)] = 1
    return out


def _regress(x: np.ndarray, x_swapped: np.ndarray, y: np.ndarray, swap_penalty: float, ridge: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Minimise log loss, plus the mean squared change of the logit under swaps, plus a small ridge."""
    change = x_swapped - x
    change = change[change.any(axis=1)]
    w, b = np.zeros(x.shape[1], dtype=np.float32), float(np.log(y.mean() / (1 - y.mean())))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):  # Adam on all rows
        error = 1 / (1 + np.exp(-(x @ w + b))) - y
        slope = x.T @ error / len(y) + ridge * w + 2 * swap_penalty * (change.T @ (change @ w)) / len(y)
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), b - float(move[-1])
    return w, b


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 up, else 0).

    Whole texts are read, and nothing else about a document; a null text is an empty
    one. An existing column of either name is replaced.
    """

    @pandas_udf("double")
    def likelihood(texts: pd.Series) -> pd.Series:
        dull: set[str] = set()  # words without any sign of the model
        logits = []
        for text in texts:
            told = words(text or "") - dull
            bare = {w for w in told if not any(s in model.weights for s in signs(w))}
            if len(dull) < KEPT_WORDS:
                dull |= bare
            logits.append(model.logit(told - bare))
        return pd.Series(1 / (1 + np.exp(-np.array(logits, dtype=float))))

    return docs.withColumn("score", likelihood("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
