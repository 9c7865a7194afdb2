"""Benchmark items that leaked into training texts.

The items form a BM25 inverted index, which is small next to the corpus and goes to every task.
Every passage of every text is a query against it. An item's score is the share of its own BM25
weight that the passage covers, so one threshold serves all items. As in block-max WAND, upper
bounds decide what is scored: a block of items is skipped unless its largest weights for the
passage's words add up to the threshold, a test made for many passages at once. All items above the
threshold are retrieved; whether question and answer really occur is then checked on runs of words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.llm.shingles import SHINGLE_WORDS, shingles, word_hashes

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.8
BLOCK = 4
ITEMS_PER_INDEX = 65_536
SLICE = 1 << 20  # bounds that are held at once, whatever a text's length

LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
LEAKS_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap")), ("first_word", pa.int64())])


@dataclass(frozen=True)
class Item:
    item_id: int | None
    question: np.ndarray
    answer: np.ndarray


class TestItemIndex:
    """Items by word, with each word's weight in each item and its largest weight in each block."""

    __test__ = False  # not a test case itself

    def __init__(self, rows: list[Row], least_words: int = 1):
        found = [Item(r["item_id"], word_hashes(r["question"]), word_hashes(r["answer"])) for r in rows]
        self.items = [i for i in found if len(i.question) + len(i.answer) >= least_words]
        lengths = np.array([len(i.question) + len(i.answer) for i in self.items])
        self.stride = int(lengths.max(initial=1))
        counted = [np.unique(np.concatenate([i.question, i.answer]), return_counts=True) for i in self.items]
        words = np.concatenate([w for w, _ in counted]) if counted else np.zeros(0, dtype=np.uint64)
        item = np.repeat(np.arange(len(counted)), [len(w) for w, _ in counted])
        times = np.concatenate([c for _, c in counted]) if counted else np.zeros(0)
        self.words, word, spread = np.unique(words, return_inverse=True, return_counts=True)
        idf = np.log(1 + (len(counted) - spread + 0.5) / (spread + 0.5))
        mean = lengths.mean() if len(lengths) else 1
        weight = idf[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / mean)) if len(item) else np.zeros(0)
        weight = weight / np.bincount(item, weight, len(counted))[item] if len(item) else weight
        order = np.lexsort([item, word])
        self.item, self.weight = item[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(spread)]).astype(np.int64)
        # A list of blocks per word, each with the largest weight in it.
        block = word[order] * (len(counted) // BLOCK + 1) + self.item // BLOCK
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        self.block, self.block_most = self.item[starts] // BLOCK, np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        self.block_first = np.searchsorted(starts, self.first)

    def _lists(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The places of all entries in the lists of these words."""
        sizes = first[words + 1] - first[words]
        return np.repeat(first[words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())

    def _promising(self, part: np.ndarray, known: np.ndarray) -> Iterator[int]:
        """Passages, each of a half and the next, in which the bound of some block reaches the threshold.

        ``known`` are the words of each half ``part``, in its order. As many halves are taken at
        once as have ``SLICE`` bounds together, so memory does not grow with the text.
        """
        blocks = len(self.items) // BLOCK + 1
        sizes = self.block_first[known + 1] - self.block_first[known]
        halves = int(part.max(initial=-1)) + 1
        edges = [0, halves]
        if sizes.sum() + halves * blocks > SLICE:
            slices = np.cumsum(np.bincount(part, sizes, halves) + blocks) // SLICE
            edges = np.flatnonzero(np.diff(slices, prepend=-1, append=-1))
        for first, end in zip(edges, edges[1:]):
            inside = slice(*part.searchsorted([first, end + 1]))  # the last passage needs the half after it
            entries = self._lists(known[inside], self.block_first)
            cell = np.repeat((part[inside] - first) * blocks, sizes[inside]) + self.block[entries]
            bounds = np.bincount(cell, self.block_most[entries], (end - first + 1) * blocks).reshape(-1, blocks)
            yield from first + np.flatnonzero((bounds[:-1] + bounds[1:]).max(axis=1) >= THRESHOLD)

    def retrieve(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All items, and their scores, of which the distinct ``words`` cover the threshold."""
        places = self._lists(words, self.block_first)
        bounds = np.bincount(self.block[places], self.block_most[places], len(self.items) // BLOCK + 1)
        if bounds.max(initial=0) < THRESHOLD:
            return np.zeros(0, dtype=int), np.zeros(0)
        places = self._lists(words, self.first)
        places = places[bounds[self.item[places] // BLOCK] >= THRESHOLD]
        scores = np.bincount(self.item[places], self.weight[places], len(self.items))
        found = np.flatnonzero(scores >= THRESHOLD)
        return found, scores[found]

    def leaks(self, text: str | None) -> Iterator[tuple[Item, float, float, float, int]]:
        """Each item that the text holds, with its score, overlaps and the passage's first word.

        Passages are twice as long as the longest item and overlap by half, so that every
        occurrence of an item lies in one of them whole.
        """
        hashes = word_hashes(text)
        if not self.items or not len(hashes):
            return
        known = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[known] == hashes)
        # Each word counts once in each half of a passage.
        part, known = np.divmod(np.unique(places // self.stride * len(self.words) + known[places]), len(self.words))
        best = {}
        for passage in self._promising(part, known):
            inside = slice(*np.searchsorted(part, [passage, passage + 2]))
            items, scores = self.retrieve(np.unique(known[inside]))
            start = passage * self.stride
            window = hashes[start : start + 2 * self.stride]
            for number, score in zip(items, scores):
                item = self.items[number]
                overlaps = _overlap(item.question, window), _overlap(item.answer, window)
                if min(overlaps) >= OVERLAP and (number not in best or score > best[number][1]):
                    best[number] = item, float(score), *overlaps, int(start)
        yield from best.values()


def _overlap(part: np.ndarray, window: np.ndarray) -> float:
    """The share of a part's runs of words that the window has; a part without words is there."""
    if not len(part):
        return 1.0
    size = min(SHINGLE_WORDS, len(part))
    return float(np.isin(shingles(part, size), shingles(window, size)).mean())


def indexes(items: DataFrame, least_words: int = 1) -> Iterator[TestItemIndex]:
    """Indexes over all items (``item_id, question, answer``), each of a bounded number of them.

    Items are dealt to indexes by hash; a test set of up to 65,536 items needs one, and so one scan
    of the texts. Items of fewer words than ``least_words``, question and answer together, are left
    out. A null answer is taken as found.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    parts = -(-items.count() // ITEMS_PER_INDEX)
    for part in range(parts):
        yield TestItemIndex(items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect(), least_words)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and item that it holds, with score and overlaps.

    Parts of fewer than five words must occur as one run. Null and empty texts hold no item, items
    without words are held by none, and rows that repeat an id are searched each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def search(index) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches):
            for batch in batches:
                rows = [
                    (doc_id, item.item_id, *found)
                    for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"))
                    for item, *found in shared.value.leaks(text.as_py())
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(LEAKS_ARROW), LEAKS_ARROW)], schema=LEAKS_ARROW)

        return texts.mapInArrow(run, LEAKS)

    found = spark.createDataFrame([], LEAKS)
    for index in indexes(items):
        found = found.unionByName(search(index))
    return found


def holds_item(text: Column, items: DataFrame, least_words: int = SHINGLE_WORDS) -> Column:
    """Whether a text holds any item, for use in a filter.

    Ordinary texts hold shorter items, such as a single word, by chance, so these don't count here.
    """

    def held_by(index: TestItemIndex) -> Column:
        shared = items.sparkSession.sparkContext.broadcast(index)

        @F.pandas_udf("boolean")
        def any_leak(texts: pd.Series) -> pd.Series:
            return pd.Series([any(True for _ in shared.value.leaks(t)) for t in texts], dtype=bool)

        return any_leak(text)

    return reduce(or_, map(held_by, indexes(items, least_words)), F.lit(False))
