"""The main text of web pages, chosen by a linear-chain conditional random field.

A page is a chain of text blocks. What encloses a block (tags and names of its
ancestors) and how its text looks decide how well it fits an article, and
neighbouring blocks tend to belong together. The weights are learnt from labelled
pages; the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import filled_id, restored_id
from marketlens.llm.page_blocks import Block, Element, text_blocks
from marketlens.llm.page_samples import MARK, labelled_pages

TRAINING_PAGES = 1200
EPOCHS = 6
LEARNING_RATE = 0.2
DECAY = 1e-4
LEAST_COUNT = 3


def _look(text: str, link_share: float) -> tuple[str, ...]:
    """What the text of a block looks like, apart from where it stands."""
    words = text.count(" ") + 1
    return (
        f"words {min(words.bit_length(), 6)}",
        "links " + ("all" if link_share > 0.6 else "some" if link_share else "none"),
        "sentence" if text[-1] in ".!?:;…" else "no sentence",
        "copyright" if "©" in text else "no copyright",
    )


class BlockLabeller:
    """Weights of features and of transitions for the labels 0 (other) and 1 (article)."""

    def __init__(self, weights: dict[str, float], change: np.ndarray):
        self.weights, self.change = weights, change

    @classmethod
    def train(cls, pages: Iterable[str]) -> BlockLabeller:
        """Maximise the likelihood of labelled pages, one page at a time.

        Text of an article starts with ``MARK``. Features seen in fewer than
        ``LEAST_COUNT`` blocks are ignored.
        """
        chains = []
        for page in pages:
            blocks = text_blocks(page, Element("", (), None))
            labels = np.array([MARK in block.text for block in blocks], int)
            looks = [_look(block.text.replace(MARK, ""), block.link_share) for block in blocks]
            chains.append(([block.element.features().union(look) for block, look in zip(blocks, looks)], labels))
        counts = Counter(name for features, _ in chains for some in features for name in some)
        names = sorted(name for name, count in counts.items() if count >= LEAST_COUNT)
        column = {name: i for i, name in enumerate(names)}
        # The difference between the labels is all that matters for a feature.
        weights, change = np.zeros(len(names)), np.zeros((2, 2))
        squares, change_squares = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
        encoded = []
        for features, labels in chains:
            matrix = np.zeros((len(features), len(names)))
            for row, some in enumerate(features):
                matrix[row, [column[name] for name in some if name in column]] = 1
            encoded.append((matrix, labels))
        rng = np.random.default_rng(0)
        for _ in range(EPOCHS):
            for i in rng.permutation(len(encoded)):
                matrix, labels = encoded[i]
                single, pairs = _marginals(matrix @ weights, change)
                gradient = matrix.T @ (labels - single) - DECAY * weights
                np.add.at(pairs, (labels[:-1], labels[1:]), -1)
                squares += gradient**2
                change_squares += pairs**2
                weights += LEARNING_RATE * gradient / np.sqrt(squares)
                change -= LEARNING_RATE * pairs / np.sqrt(change_squares)
        return cls(dict(zip(names, weights.tolist())), change)

    def _around(self, element: Element) -> float:
        """The weight of what surrounds an element, built on that of its parent.

        Only features with a weight are remembered, and an element that adds none
        shares the set of its parent, so deep nesting costs no more than wide pages.
        """
        if element.known:
            return element.known[1]
        path = []
        while element.known is None and element.parent is not None:
            path.append(element)
            element = element.parent
        features, weight = element.known or (frozenset(), 0.0)
        for inner in reversed(path):
            added = {name for name in inner.added_features() if name in self.weights and name not in features}
            if added:
                features, weight = features | added, weight + sum(self.weights[name] for name in added)
            inner.known = features, weight
        return weight

    def _score(self, block: Block) -> float:
        own = self._around(block.element) + self.weights.get(f"own {block.element.tag}", 0.0)
        return own + sum(self.weights.get(name, 0.0) for name in _look(block.text, block.link_share))

    def main_blocks(self, blocks: list[Block]) -> list[str]:
        """The texts of the blocks that the best labelling counts to the article."""
        (stay, enter), (leave, go_on) = self.change.tolist()
        other = article = 0.0
        back = []
        for number, block in enumerate(blocks):
            score = self._score(block)
            if number == 0:
                other, article = 0.0, score
                continue
            back.append((article + leave > other + stay, article + go_on > other + enter))
            other, article = max(other + stay, article + leave), max(other + enter, article + go_on) + score
        label, chosen = article > other, []
        for number in range(len(blocks) - 1, -1, -1):
            if label:
                chosen.append(blocks[number].text)
            if number:
                label = back[number - 1][label]
        return chosen[::-1]


def _marginals(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each block, and expected number of each transition."""
    emit = np.exp(np.stack([np.zeros(len(scores)), np.clip(scores, -30, 30)], axis=1))
    move = np.exp(change)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for i in range(len(emit)):
        forward[i] = emit[i] * (forward[i - 1] @ move if i else 1)
        forward[i] /= forward[i].sum()
    for i in range(len(emit) - 2, -1, -1):
        backward[i] = move @ (emit[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    single = both[:, 1] / both.sum(axis=1)
    pairs = forward[:-1, :, None] * move * (emit[1:] * backward[1:])[:, None, :]
    return single, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` with the main text of each whole ``html``.

    Blocks are joined by an empty line. The text is empty where the html is null
    or holds no article. Without a ``labeller`` one is trained on
    ``TRAINING_PAGES`` labelled sample pages.
    """
    labeller = labeller or BlockLabeller.train(labelled_pages(TRAINING_PAGES))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            root = Element("", (), None)
            texts = ["\n\n".join(labeller.main_blocks(text_blocks(page or "", root))) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    schema = "page_id long, url string, text string, n_chars long"
    texts = pages.select(filled_id("page_id"), "url", "html").mapInPandas(extract, schema)
    return texts.select(restored_id("page_id"), "url", "text", "n_chars")
