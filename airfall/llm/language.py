"""Language identification by multilingual mixture inference.

Every word of a document is taken to come from one language, with the
likelihood of its letter trigrams there.  Expectation-maximisation estimates the
document's language proportions.  A language joins the document's set only if it
raises the likelihood by more than a penalty that grows with the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airfall.llm.batches import keep_texts
from airfall.llm.shingles import utf8_slices

UNKNOWN = "und"
FEATURES = 1 << 16
#: Labelled documents per language that the model is fitted on, at most about this many.
TRAINING_DOCUMENTS = 5_000
#: Log-likelihood, in units of log(words), that a further language must add.
PENALTY = 2.0
_STEPS = 10
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each letter with its neighbours, first feature of each word, first word of each text.

    Letters are A-Z, a-z and all bytes beyond ASCII.  Other characters end words.
    """
    letters = np.concatenate([[0], _LETTERS[data], [0]]).astype(np.uint32)
    here, before, after = letters[1:-1], letters[:-2].copy(), letters[2:].copy()
    inner = offsets[1:-1]
    before[inner[inner < len(data)]] = 0
    after[inner[inner > 0] - 1] = 0
    places = np.flatnonzero(here)
    codes = (before[places] << np.uint32(16)) + (here[places] << np.uint32(8)) + after[places]
    features = (codes * np.uint32(2654435761)) >> np.uint32(16)
    words = np.flatnonzero(before[places] == 0)
    return features, words, np.searchsorted(places[words], offsets)


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            own = np.array([languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
            for first, data, offsets in utf8_slices(batch.column(1)):
                features, words, texts = letter_trigrams(data, offsets)
                per_word = np.diff(np.append(words, len(features)))
                owner = np.repeat(np.repeat(own[first : first + len(texts) - 1], np.diff(texts)), per_word)
                counts += np.bincount(owner * FEATURES + features, minlength=counts.size).reshape(counts.shape)
        language, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(feature), pa.array(counts[language, feature])], ["language", "feature", "n"])

    return run


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of every trigram feature in each.

    Uses about ``TRAINING_DOCUMENTS`` rows per language, chosen by a hash of the
    text, so the choice is the same in every run.  Rows without a language or
    text are ignored.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text")).where("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((FEATURES, 0), np.float32)
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, TRAINING_DOCUMENTS / sizes[name])))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    counted = chosen.repartition(8).mapInArrow(_count(languages), "language long, feature long, n long")
    totals = counted.groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((FEATURES, len(languages)), 0.1)
    counts[totals["feature"], totals["language"]] += totals["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def mixture(likelihoods: np.ndarray, firsts: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text and log-likelihood of its words, after a fixed number of EM steps.

    ``likelihoods`` holds a row of log-likelihoods per word, ``firsts`` the first
    word of each text; every text has words.
    """
    sizes = np.diff(np.append(firsts, len(likelihoods)))
    highest = likelihoods.max(axis=1, keepdims=True)
    relative = np.exp(likelihoods - highest)
    if allowed is not None:
        relative = relative * allowed
    shares = np.full((len(firsts), relative.shape[1]), 1 / relative.shape[1])
    for _ in range(_STEPS):
        joint = relative * np.repeat(shares, sizes, axis=0)
        shares = np.add.reduceat(joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300), firsts) / sizes[:, None]
    total = np.log(np.maximum((relative * np.repeat(shares, sizes, axis=0)).sum(axis=1), 1e-300)) + highest[:, 0]
    return shares, np.add.reduceat(total, firsts)


def select_languages(words: np.ndarray, penalty: float) -> np.ndarray:
    """Proportions of one text over the language set with the best penalised likelihood."""
    single = words.sum(axis=0)
    chosen = np.arange(words.shape[1]) == single.argmax()
    shares, best = chosen.astype(float), single.max()
    while not chosen.all():
        trials = []
        for extra in np.flatnonzero(~chosen):
            allowed = chosen.copy()
            allowed[extra] = True
            proportions, likelihood = mixture(words, np.array([0]), allowed.astype(float))
            trials.append((likelihood[0], -extra, proportions[0], allowed))
        likelihood, _, proportions, allowed = max(trials, key=lambda t: t[:2])
        if likelihood - best <= penalty * np.log1p(len(words)):
            break
        best, shares, chosen = likelihood, proportions, allowed
    return shares


def infer_shares(table: np.ndarray, data: np.ndarray, offsets: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions per text, and how sure the leading language is (both 0 for texts without words)."""
    n, k = len(offsets) - 1, table.shape[1]
    features, words, texts = letter_trigrams(data, offsets)
    shares, sure = np.zeros((n, k)), np.zeros(n)
    filled = np.flatnonzero(np.diff(texts))
    if not len(filled) or not k:
        return shares, sure
    likelihoods = np.add.reduceat(table[features], words, axis=0).astype(np.float64)
    firsts = texts[filled]
    sizes = np.diff(np.append(firsts, len(likelihoods)))
    single = np.add.reduceat(likelihoods, firsts)
    leading = single.argmax(axis=1)
    shares[filled, leading] = 1
    sure[filled] = 1 / np.exp(single - single.max(axis=1, keepdims=True)).sum(axis=1)
    # no set of languages can beat all of them together, so most texts are settled here
    _, highest = mixture(likelihoods, firsts)
    for i in np.flatnonzero(highest - single.max(axis=1) > penalty * np.log1p(sizes)):
        own = select_languages(likelihoods[firsts[i] : firsts[i] + sizes[i]], penalty)
        shares[filled[i]] = own
        if np.count_nonzero(own) > 1:
            sure[filled[i]] = 1
    return shares, sure


def _predict(languages: list[str], table: np.ndarray, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column(1)):
                shares, sure = infer_shares(table, data, offsets, penalty)
                rows = []
                for i, text in enumerate(batch.column(1).slice(first, len(shares)).to_pylist()):
                    known = languages and text and (text.isalpha() or any(map(str.isalpha, text)))
                    found = np.flatnonzero(shares[i] > 0)
                    if not known or not len(found):
                        rows.append((UNKNOWN, 0.0, [], []))
                        continue
                    order = found[np.argsort(-shares[i][found], kind="stable")]
                    names = [languages[j] for j in order]
                    rows.append((names[0], float(shares[i][order[0]] * sure[i]), names, shares[i][order].tolist()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns], ["id", "language", "score", "languages", "shares"])

    return run


def identify_languages(
    documents: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id", text_column: str = "text", *, penalty: float = PENALTY,
) -> DataFrame:
    """Per document: id, language, score (0 to 1), and all its languages with their shares.

    ``language`` has the largest share; ``und`` with score 0 stands for null
    texts, texts without a letter and a model without languages.  The score is
    that share, less where another single language explains the text about as
    well.  Ids are bigints; other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, language string, score double, languages array<string>, shares array<double>"
    return texts.mapInArrow(_predict(*model, penalty), schema)


def keep_identified(documents: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text", *, penalty: float = PENALTY) -> DataFrame:
    """``documents``, with all columns, whose text is in a language of the model."""
    return keep_texts(documents, text_column, _predict(*model, penalty), lambda found: pc.not_equal(found["language"], UNKNOWN))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models are tested on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0
