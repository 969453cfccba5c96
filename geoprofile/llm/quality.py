"""Quality of documents learnt without labels.

Simple rules look at different sides of a text and vote good, junk or nothing.
They overlap and err. Expectation-maximisation over the counts of all vote
patterns in the corpus estimates how each rule votes on good and on junk texts,
and from that the probability that a text with a given pattern is good. These
probabilities train a linear scorer on hashed byte pairs and votes, which then
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoprofile.llm.shingles import shingle_set, text_bytes, words_by_text
from geoprofile.llm.staging import table

#: Documents that the scorer is trained on, at most (about; chosen by a hash of the text).
TRAINING_DOCUMENTS = 8_000
FEATURES = 1 << 11
ABSTAIN, JUNK, GOOD = 0, 1, 2
#: The largest share of good texts that a rule may be thought to object to.
FALSE_ALARMS = 0.005
#: Very common words of English, Spanish, French and German.
COMMON_WORDS = ("the of and to in is that it for on with as de la el que y en los del un une le les des et du "
                "der die das und ist von den mit zu ein eine")

_BYTES = np.arange(256)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_SYMBOLS = np.isin(_BYTES, list(rb"#$%&*|!<>{}~^\\"))
_COMMON = np.sort(np.concatenate(list(words_by_text(pa.array([COMMON_WORDS])))))


def _vote(value: float, good: float, junk: float) -> int:
    """Good on one side of the first bound, junk on the other side of the second."""
    if good < junk:
        return GOOD if value <= good else JUNK if value >= junk else ABSTAIN
    return GOOD if value >= good else JUNK if value <= junk else ABSTAIN


def votes(data: np.ndarray, words: np.ndarray) -> list[int]:
    """The votes of all rules on a text, from its bytes and word hashes."""
    if not len(words):
        return [JUNK] * 6
    counts = np.bincount(data, minlength=256)
    letters = counts[_LOWER].sum() + counts[_UPPER].sum()
    long = len(words) >= 20
    # Many scripts take several bytes a letter, and some put no spaces between words.
    foreign = counts[128:].sum() > len(data) / 2
    return [
        _vote(counts[_UPPER].sum() / letters, 0.2, 0.6) if letters >= 10 else ABSTAIN,
        _vote(counts[_SYMBOLS].sum() / len(words), 0.05, 0.3),
        _vote(len(shingle_set(words)) / (len(words) - 4), 0.8, 0.4) if long else ABSTAIN,
        # Too few common words prove nothing: the text may be in a language whose words aren't listed.
        GOOD if long and np.isin(words, _COMMON).mean() >= 0.08 else ABSTAIN,
        _vote(len(data) / len(words), 12, np.inf if foreign else 20),
        _vote(np.mean(words[1:] == words[:-1]), 0.05, 0.15) if len(words) >= 10 else ABSTAIN,
    ]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Starts from texts being junk if any rule objects, as a text rarely has more
    than one or two of the defects that the rules look for. Rules are taken as independent given the
    quality; each has its own chance of a wrong vote for either quality, and
    tells nothing when it abstains.
    """
    cast = np.stack([(patterns == v) for v in (JUNK, GOOD)], axis=2).astype(float)
    good = np.where((patterns == JUNK).any(axis=1), 0.1, 0.99)
    for _ in range(rounds):
        logs = []
        for weight, most in ((good * counts, FALSE_ALARMS), ((1 - good) * counts, 1.0)):
            chance = np.einsum("p,prv->rv", weight, cast) + 0.5
            junk = np.minimum(chance[:, 0] / chance.sum(axis=1), most)
            chance = np.stack((junk, 1 - junk), axis=1)
            logs.append(np.log(weight.sum() + 1) + np.einsum("prv,rv->p", cast, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def features(data: np.ndarray, cast: list[int]) -> np.ndarray:
    """Hashed pairs of neighbouring bytes by root of their share, and the votes."""
    half = FEATURES // 2
    pairs = (data[:-1].astype(np.int64) * 257 + data[1:]) * 40503 % 65521 % half
    out = np.zeros(FEATURES, np.float32)
    out[:half] = np.sqrt(np.bincount(pairs, minlength=half) / max(1, len(pairs)))
    for rule, vote in enumerate(cast):
        out[half + rule] = (vote == GOOD) - (vote == JUNK)
    return out


def fit_scorer(rows: np.ndarray, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights and intercept of a logistic regression on probabilities, by gradient descent."""
    rows = np.column_stack((rows, np.ones(len(rows), np.float32)))
    weights, speed = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    for _ in range(steps):
        errors = 1 / (1 + np.exp(-rows @ weights)) - good
        speed = 0.9 * speed - (rows.T @ errors / len(rows) + 1e-5 * weights)
        weights += speed
    return weights


def _read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and word hashes of each text."""
    column = batch.column("text")
    data, offsets = text_bytes(column)
    for k, words in enumerate(words_by_text(column)):
        yield data[offsets[k] : offsets[k + 1]], words


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each vote pattern occurs in a batch, as a string of digits."""
    for batch in batches:
        seen = pd.Series(["".join(map(str, votes(*text))) for text in _read(batch)], dtype=str).value_counts()
        yield pa.RecordBatch.from_arrays([pa.array(seen.index, pa.string()), pa.array(seen.to_numpy(), pa.int64())],
                                         ["pattern", "n"])


def train_scorer(texts: DataFrame) -> np.ndarray:
    """Weights of the scorer for the corpus `texts` (column text).

    Vote patterns are counted over all texts; at most 3^6 counts and the weights
    reach the driver.
    """
    seen = texts.mapInArrow(_patterns, "pattern string, n long").groupBy("pattern").agg(F.sum("n")).collect()
    if not seen:
        return np.zeros(FEATURES + 1, np.float32)
    patterns, counts = zip(*sorted(map(tuple, seen)), strict=True)
    fitted = fit_votes(np.array([list(map(int, p)) for p in patterns]), np.array(counts, float))
    good = dict(zip(patterns, fitted.tolist(), strict=True))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [(data, votes(data, words)) for data, words in _read(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(*x).astype(np.float16).tobytes() for x in cast], pa.binary()),
                 pa.array([good["".join(map(str, v))] for _, v in cast], pa.float64())], ["features", "good"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["features", "good"])
        matrix = np.frombuffer(b"".join(rows.features), np.float16).reshape(len(rows), -1).astype(np.float32)
        return pd.DataFrame({"weights": [fit_scorer(matrix, rows.good.to_numpy(np.float32)).tobytes()]})

    places = 1 << 20
    share = min(places, max(1, TRAINING_DOCUMENTS * places // sum(counts)))
    # Copies of a text count once; otherwise a text repeated very often would be most of the rows.
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(places)) < share).distinct()
    weights = (chosen.mapInArrow(sampled, "features binary, good double")
               .withColumn("corpus", F.lit("all")).groupBy("corpus").applyInPandas(fit, "weights binary").collect())
    return np.frombuffer(weights[0][0], np.float32) if weights else np.zeros(FEATURES + 1, np.float32)


def score_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add quality, the probability that a text is good, and kept (at least one half).

    The scorer is trained on docs itself. Texts without words, null or empty,
    have quality 0. Equal texts get equal scores. Columns of docs that are called
    like the new ones are replaced.
    """
    docs = docs.drop("quality", "kept")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    weights = train_scorer(docs.select(text.alias("text")))

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([
            1 / (1 + np.exp(-float(features(data, votes(data, words)) @ weights[:-1] + weights[-1])))
            if len(words) else 0.0 for data, words in _read(batch)], dtype=float)

    return docs.withColumn("quality", quality(text)).withColumn("kept", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of the documents table."""
    return score_quality(table(spark, folder, "documents")).select("doc_id", "quality", "kept")
