"""Language identification with a small convolutional network over bytes.

The letters of a text, lower-cased and with everything else as single spaces,
are read in windows of a fixed number of bytes. Filters of several widths slide
over a window; the strongest response of each goes through a softmax layer. A
text's language is the one with the highest mean probability over all its windows.

The network is trained in numpy on a bounded sample of labelled documents and is
a few hundred kilobytes, which every task gets.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import filled_id, restored_id

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
# Training reads one excerpt from each of so many documents of every language.
DOCUMENTS_PER_LANGUAGE = 600
EXCERPT_CHARS = 3000
STEPS = 500
BATCH = 64
LEARNING_RATE = 0.05
# Below it, the other languages together are likelier than the best one.
LEAST_CERTAINTY = 0.5
JUDGED_BYTES = 4 * WINDOW_BYTES

_OTHER = regex.compile(r"\P{L}+")  # number signs such as ½ or Ⅷ are no letters


def letter_windows(text: str) -> np.ndarray:
    """The letters of ``text`` as rows of ``WINDOW_BYTES`` bytes; no row if it has none.

    The last window ends with the text, so it may overlap the one before; a
    text shorter than a window is repeated until it fills one.
    """
    letters = _OTHER.sub(" ", unicodedata.normalize("NFC", text).lower()).strip(" ")
    if not letters:
        return np.zeros((0, WINDOW_BYTES), np.uint8)
    data = np.frombuffer(f" {letters} ".encode(), np.uint8)
    if len(data) < WINDOW_BYTES:
        return np.resize(data, (1, WINDOW_BYTES))
    full = data[: len(data) // WINDOW_BYTES * WINDOW_BYTES].reshape(-1, WINDOW_BYTES)
    return full if len(data) % WINDOW_BYTES == 0 else np.vstack([full, data[-WINDOW_BYTES:]])


class ByteNetwork:
    """Filters of each width over bytes, max pooling and a softmax over ``languages``."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(7)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = rng.normal(0, 0.1, (len(self.bias) + 1, len(languages))).astype(np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Adagrad on the cross entropy of single windows; ``labels`` index ``languages``."""
        rng = np.random.default_rng(8)
        squares = [np.full_like(p, 1e-3) for p in (*self.filters, self.bias, self.output)]
        for _ in range(STEPS):
            rows = rng.integers(0, len(windows), BATCH)
            x, peaks, places = windows[rows], [], []
            for weights in self.filters:
                span = WINDOW_BYTES - len(weights) + 1
                response = sum(weights[k][x[:, k : k + span]] for k in range(len(weights)))
                places.append(response.argmax(axis=1))
                peaks.append(response.max(axis=1))
            pooled = np.concatenate(peaks, axis=1) + self.bias
            hidden = np.hstack([np.maximum(pooled, 0), np.ones((BATCH, 1), np.float32)])
            error = _softmax(hidden @ self.output)
            error[np.arange(BATCH), labels[rows]] -= 1
            error /= BATCH
            back = (error @ self.output[:-1].T) * (pooled > 0)
            gradients = []
            for number, weights in enumerate(self.filters):
                own = back[:, number * FILTERS : (number + 1) * FILTERS]
                gradient = np.zeros_like(weights)
                for k in range(len(weights)):
                    seen = np.take_along_axis(x, places[number] + k, axis=1)
                    np.add.at(gradient[k], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error]
            for p, g, s in zip((*self.filters, self.bias, self.output), gradients, squares):
                s += g * g
                p -= LEARNING_RATE * g / np.sqrt(s)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        peaks = []
        for weights in self.filters:
            span = WINDOW_BYTES - len(weights) + 1
            response = np.take(weights[0], windows[:, :span], axis=0)
            for k in range(1, len(weights)):
                response += np.take(weights[k], windows[:, k : k + span], axis=0)
            peaks.append(response.max(axis=1))
        pooled = np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0)
        return _softmax(pooled @ self.output[:-1] + self.output[-1])

    def certainty(self, text: str) -> float:
        """The mean, over the windows of ``text``, of the highest probability of a language there.

        A text in several languages is about as certain as one in a single language.
        """
        windows = letter_windows(text)
        parts = [self.probabilities(windows[at : at + 512]).max(axis=1) for at in range(0, len(windows), 512)]
        return float(np.concatenate(parts).mean()) if parts else 0.0

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its mean probability for each text."""
        found = []
        for text in texts:
            windows = letter_windows(text or "")
            if not len(windows) or not self.languages:
                found.append((UNKNOWN, 0.0))
                continue
            total = sum(self.probabilities(windows[at : at + 512]).sum(axis=0) for at in range(0, len(windows), 512))
            best = int(total.argmax())
            found.append((self.languages[best], min(1.0, float(total[best] / len(windows)))))
        return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_language_network(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork:
    """Train on ``text`` and ``lang`` of ``docs``; rows where either is null are ignored.

    From each language ``per_language`` documents are taken, chosen by a hash of
    ``doc_id``, and from each an excerpt of ``EXCERPT_CHARS`` characters at a
    hashed position. Without any labelled document every prediction is ``und``.
    """
    chance = F.xxhash64("doc_id")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS + 1)) + 1
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Of a frequent language only the lowest hashes are sorted, more than enough to choose from.
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    lowest = F.lit(True)
    for lang, size in sizes.items():
        if size > 4 * per_language:
            bound = int(2**63 * (8 * per_language / size - 1))
            lowest = lowest & ((F.col("lang") != lang) | (chance < bound))
    chosen = (
        labelled.filter(lowest)
        .select("doc_id", "lang", chance.alias("chance"), F.substr("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id")))
        .filter(F.col("place") <= per_language)
        .select("lang", "place", "text")
        .toPandas()
        .sort_values(["lang", "place"])
    )
    languages = sorted(chosen["lang"].unique())
    network = ByteNetwork(languages)
    windows = [letter_windows(text) for text in chosen["text"]]
    if languages and sum(map(len, windows)):
        labels = np.repeat([languages.index(lang) for lang in chosen["lang"]], [len(w) for w in windows])
        # As many windows of each language, so that frequent ones gain no advantage.
        rng = np.random.default_rng(9)
        present = np.unique(labels)
        each = int(np.bincount(labels).max())
        rows = np.concatenate([rng.choice(np.flatnonzero(labels == i), each) for i in present])
        network.train(np.vstack(windows)[rows], labels[rows])
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole ``text`` alone.

    ``lang_pred`` is ``und`` and ``score`` 0 where the text is null or has no letter.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = network.predict(batch["text"].tolist())
            yield pd.DataFrame(found, columns=["lang_pred", "score"]).assign(doc_id=batch["doc_id"].to_numpy())

    schema = "lang_pred string, score double, doc_id long"
    found = docs.select(filled_id("doc_id"), "text").mapInPandas(identify, schema)
    return found.select(restored_id("doc_id"), "lang_pred", "score")


def held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: whether a document is kept from training, a quarter of all by its id.

    Documents without an id are not held out.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    return docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False)))


def cross_checked_languages(docs: DataFrame) -> DataFrame:
    """Train on three quarters of ``docs`` and predict all of them.

    Returns ``doc_id, held_out, lang_pred, score``; the rows with ``held_out``
    show how well the network does on documents it has not seen.
    """
    network = train_language_network(held_out(docs).filter(~F.col("held_out")))
    return held_out(identify_languages(docs, network)).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame, least_certainty: float = LEAST_CERTAINTY) -> DataFrame:
    """The documents whose language can be told, all columns kept.

    Documents without a letter go, and so do those that fit no learned language
    (see :meth:`ByteNetwork.certainty`), such as one word over and over. A text that
    mixes languages stays, and so does one shorter than ``JUDGED_BYTES``, which
    holds too little to be judged. The network learns from the labelled rows of ``docs``; if
    there are none, every document with a letter stays.
    """
    network = train_language_network(docs)

    def told(text: str | None) -> bool:
        if not network.languages or len((text or "").encode()) < JUDGED_BYTES:
            return len(letter_windows(text or "")) > 0
        return network.certainty(text) >= least_certainty

    @F.pandas_udf("boolean")
    def identified(text: pd.Series) -> pd.Series:
        return pd.Series([told(x) for x in text], dtype=bool)

    return docs.filter(identified("text"))
