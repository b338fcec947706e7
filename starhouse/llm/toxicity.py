"""Find toxic passages: maximal scoring segments over word log-odds, judged by their extremes.

A word's tokens are the word and its stems, its first 4 and 5 bytes, so that inflected forms
share what is known. A token's score is its log-odds between toxic and clean texts with a
Dirichlet prior in proportion to its overall frequency, less what chance may explain. A word
scores as its best token; a word without one costs a little. In every whole text a linear-time scan finds each maximal scoring segment. How high
segments get by chance in clean text of n words follows an extreme-value law, which turns a
segment's score into an excess over chance; a logistic curve turns the sum of a text's
excesses into the probability of the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import stored, with_results
from starhouse.llm.words import NOT_ALNUM, Words, in_slices, mix, span_hashes, split_words

STEMS = (4, 5)
#: The prior counts as so many texts of each kind, in which a token is as frequent as in all.
PRIOR = 100
PASSAGE = "struct<first_word:int,last_word:int,score:double>"


@dataclass(frozen=True)
class ToxicityModel:
    """tokens: sorted hashes with their scores; other: what any other word costs; rate, scale:
    chance segments over score s in n words number scale * n * exp(-rate * s); curve: the
    logistic curve's offset and slope."""

    tokens: np.ndarray
    scores: np.ndarray
    other: float
    rate: float
    scale: float
    curve: tuple[float, float]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, sum) of a sequence, in linear time.

    They don't touch; within each, no part at its start or end has a negative sum."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sums before and after, latest with a lower start
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = at
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                found.append((first, at, before, total, lower))
                break
            first, before = found[lower][0], found[lower][2]
            del found[lower:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of each text, and the tokens of each word: a row for the word, one for each stem."""
    words = split_words(pc.ascii_lower(texts), NOT_ALNUM)
    stems = [mix(words._replace(ends=np.minimum(words.ends, words.starts + n)).hashes(), n) for n in STEMS]
    return words, np.stack([words.hashes(), *stems])


def _word_scores(tokens: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The best score of each word's tokens, 0 for none."""
    at = np.minimum(np.searchsorted(model.tokens, tokens), len(model.tokens) - 1)
    return np.where(model.tokens[at] == tokens, model.scores[at], 0).max(0)


def _excesses(words: Words, tokens: np.ndarray, model: ToxicityModel) -> list[list[tuple[int, int, float]]]:
    """Each text's segments that exceed chance, with the excess as their score."""
    found: list[list] = [[] for _ in range(len(words.first) - 1)]
    if not len(model.tokens):
        return found
    score_of = _word_scores(tokens, model)
    hits = np.flatnonzero(score_of)
    texts = words.text_of[hits]
    for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(texts)) + 1) if len(hits) else []:
        text = int(texts[part[0]])
        places = hits[part] - words.first[text]
        scores = np.zeros(2 * len(part) - 1)  # a hit, the words up to the next one, that hit, ...
        scores[::2] = score_of[hits[part]]
        scores[1::2] = -model.other * (np.diff(places) - 1)
        chance = max(0.0, np.log(model.scale * (words.first[text + 1] - words.first[text])))
        for first, last, score in maximal_segments(scores.tolist()):
            if (excess := model.rate * score - chance) > 0:
                found[text].append((int(places[first // 2]), int(places[last // 2]), float(excess)))
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_passages (word positions and excess over chance) to `docs`.

    Words are runs of letters and digits, ASCII letters in lower case. A null or empty text has
    no passage and the least score. Other columns pass through; one named like a result is
    replaced. Repeated rows get the same score."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
        for batch in in_slices(batches):
            passages = _excesses(*_words(batch.column("text")), model)
            total = np.array([sum(p[2] for p in text) for text in passages])
            offset, slope = model.curve
            score = 1 / (1 + np.exp(-(offset + slope * np.log1p(total))))
            rows = [[dict(zip(("first_word", "last_word", "score"), p)) for p in text] for text in passages]
            yield batch, {"toxicity": pa.array(score), "toxic_passages": pa.array(rows, kind)}

    return with_results(docs, f"toxicity double, toxic_passages array<{PASSAGE}>", work)


def _distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, toxic, likeness) for the distinct tokens of each text; near copies mostly share their likeness."""
    for batch in in_slices(batches):
        words, tokens = _words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            if a == b:
                continue
            at = np.arange(a, max(a + 1, b - 3))
            likeness = span_hashes(tokens[0, a:b], at - a, np.minimum(at + 4, b) - a).min().view(np.int64)
            own = np.unique(tokens[:, a:b]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.full(len(own), toxic[i], np.int32)), pa.array(np.full(len(own), likeness))], ["token", "toxic", "likeness"]
            )


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton's method with a weak pull to 0."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.eye(2) * 0.01
        beta += np.linalg.solve(curvature, design.T @ (y - p) - 0.01 * beta)
    return float(beta[0]), max(0.0, float(beta[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 20_000, caution: float = 5.0) -> ToxicityModel:
    """Learn the model from texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0 or 1) marks.

    At most `most_rows` labelled rows are used, picked by a hash of doc_id, which also bounds
    the word list; `usable` narrows the labels down first. Near copies count as one text.
    `caution`: standard deviations taken off a word's log-odds. Without both kinds of label,
    every text gets the same score."""
    marked = labels.filter("doc_id is not null and toxic in (0, 1)")
    marked = marked.filter(usable) if usable is not None else marked
    marked = marked.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic"))
    presence = rows.mapInArrow(_distinct_tokens, "token long, toxic int, likeness long").distinct()
    totals = rows.mapInArrow(_distinct_tokens, "token long, toxic int, likeness long").groupBy("toxic").agg(F.countDistinct("likeness").alias("n")).collect()
    texts = {r.toxic: r.n for r in totals}
    if len(texts) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 1.0, (np.log((texts.get(1, 0) + 0.5) / (texts.get(0, 0) + 0.5)), 0.0))
    counts = presence.groupBy("token").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).filter("bad > 4").toPandas()
    n, bad = counts["n"].to_numpy(float), counts["bad"].to_numpy(float)
    size = {k: float(v) for k, v in texts.items()}
    share = n / (size[0] + size[1])
    prior = PRIOR * share
    odds = lambda hits, of: np.log((hits + prior) / (of + PRIOR))  # against all tokens, of which each is a small part
    spread = np.sqrt(1 / (bad + prior) + 1 / (n - bad + prior))
    scores = odds(bad, size[1]) - odds(n - bad, size[0]) - caution * spread
    good = np.flatnonzero(scores > 0)
    hashes = counts["token"].to_numpy(np.int64).view(np.uint64)[good]
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], scores[good][order], 0.02, 1.0, 1e-3, (0.0, 1.0))
    return _calibrated(rows, model)


def _calibrated(rows: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value law on the clean texts and the curve on all."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = replace(model, rate=1.0, scale=1e-12)
        for batch in in_slices(batches):
            words, tokens = _words(batch.column("text"))
            scores = [max((p[2] for p in text), default=0.0) for text in _excesses(words, tokens, plain)]
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(words.first)), batch.column("toxic"), pa.array(scores, pa.float64())], ["n", "toxic", "best"])

    seen = rows.mapInArrow(best, "n long, toxic int, best double").filter("n > 0").toPandas()
    clean = seen[(seen.toxic == 0)]
    hit = clean[clean.best > 0]
    # Clean texts' best segments have an exponential tail. Its median gives the rate, as some labels are wrong.
    rate = np.log(2) / max(0.5, float(hit.best.median())) if len(hit) else 1.0
    scale = (len(hit) + 1) / max(1.0, float(clean.n.sum()))
    chance = np.maximum(0, np.log(scale * seen.n.to_numpy()))
    excess = np.maximum(0, rate * seen.best.to_numpy() - chance)
    return replace(model, rate=rate, scale=scale, curve=_logistic(np.log1p(excess), seen.toxic.to_numpy(float)))
