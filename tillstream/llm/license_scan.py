"""Licence notices in texts, found with a suffix automaton of their words.

One automaton holds every run of words of all known notices and phrases.  A text is
streamed through it, which tells at each word the longest run that ends there
and stands in some notice.  Long runs that follow each other in a notice, with
little between them, are chained into a span; a span that covers most of the notice
puts the licence's label on the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.license_notices import NOTICES, PHRASES
from tillstream.llm.storage import table
from tillstream.llm.word_hashes import WordHasher

# Words are runs of digits, a-z and non-ASCII characters; all other ASCII parts them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
MIN_MATCH = 3
MAX_GAP = 12
MIN_COVERED = 0.8


@dataclass(frozen=True)
class Notice:
    """A notice's label and where its words lie in the automaton's text."""

    label: str
    first: int
    size: int


class NoticeIndex:
    """A generalised suffix automaton over the words of notices and phrases."""

    def __init__(self, notices: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        hasher = WordHasher(lower=True, separators=SEPARATORS)
        words = list(hasher(text.encode() for _, text in [*notices, *((label, phrase) for phrase, label in phrases.items())]))
        self.vocabulary = np.unique(np.concatenate([np.empty(0, "u8"), *words]))
        self.known_pairs = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest, self.ends = [-1], [0], [[]]
        self.notices: list[Notice] = []
        at, last = 0, 0
        coded = [np.searchsorted(self.vocabulary, text) for text in words]
        for n, text in enumerate(coded):
            self.known_pairs[text[:-1], text[1:]] = True
            if n < len(notices):
                self.notices.append(Notice(notices[n][0], at, len(text)))
            # A word that no text has parts the notices.
            for word in [*text.tolist(), -1 - n]:
                last = self._append(word, last, at)
                at += 1
        self._collect(coded[len(notices):], list(phrases.values()))

    def _append(self, word: int, last: int, at: int) -> int:
        """Extend the automaton by one word; returns the state of the whole text so far."""
        new = self._state({}, self.longest[last] + 1, [at])
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
            return new
        target = self.next[state][word]
        if self.longest[target] > self.longest[state] + 1:
            # Only a shorter run leads there from here: it gets a state of its own.
            short = self._state(dict(self.next[target]), self.longest[state] + 1, [])
            self.link[short], self.link[target] = self.link[target], short
            while state >= 0 and self.next[state].get(word) == target:
                self.next[state][word] = short
                state = self.link[state]
            target = short
        self.link[new] = target
        return new

    def _state(self, following: dict[int, int], longest: int, ends: list[int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.longest.append(longest)
        self.ends.append(ends)
        return len(self.next) - 1

    def _collect(self, phrases: list[np.ndarray], labels: list[str]) -> None:
        """Give each state the places where its runs end, and the phrases that end them."""
        by_length = sorted(range(1, len(self.next)), key=self.longest.__getitem__)
        for state in reversed(by_length):
            self.ends[self.link[state]] += self.ends[state]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for phrase, label in zip(phrases, labels, strict=True):
            state = 0
            for word in phrase.tolist():
                state = self.next[state][word]
            self.phrases[state].append((len(phrase), label))
        for state in by_length:
            self.phrases[state] += self.phrases[self.link[state]]

    def stretches(self, words: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Start and word numbers of the stretches whose neighbouring words are neighbours in a notice too."""
        if len(words) < 2 or not len(self.vocabulary):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[at] == words, at, len(self.vocabulary))
        pairs = np.flatnonzero(self.known_pairs[codes[:-1], codes[1:]])
        if len(pairs):
            for own in np.split(pairs, np.flatnonzero(np.diff(pairs) > 1) + 1):
                yield int(own[0]), codes[own[0] : own[-1] + 2].tolist()


def _chained(index: NoticeIndex, matches: list[tuple[int, int, int]]) -> list[dict]:
    """Spans of notices covered by ``matches`` (first word, number of words, state), in the order of the text."""
    spans: list[dict] = []
    open_spans: dict[int, dict] = {}
    firsts = np.array([n.first for n in index.notices])
    for first, size, state in matches:
        for end in sorted(index.ends[state]):
            place = int(np.searchsorted(firsts, end, side="right")) - 1
            notice = index.notices[place]
            if end >= notice.first + notice.size:
                continue  # it ends in a phrase
            start = end - size + 1
            span = open_spans.get(place)
            if span and first == span["from"]:
                continue  # the first place that continues the span has been taken
            new = min(size, end - span["notice_end"]) if span else 0
            if not span or new <= 0 or first - span["last"] > MAX_GAP or start - span["notice_end"] > MAX_GAP:
                span = {"label": notice.label, "first": first, "covered": 0, "size": notice.size}
                spans.append(span)
                open_spans[place] = span
                new = size
            span.update(covered=span["covered"] + new, last=first + size - 1, notice_end=end)
            span["from"] = first
    return [
        {"label": s["label"], "first": s["first"], "last": s["last"], "share": s["covered"] / s["size"]}
        for s in spans if s["covered"] >= MIN_COVERED * s["size"]
    ]


def scan(index: NoticeIndex, words: np.ndarray) -> tuple[list[tuple[int, str]], list[dict], float]:
    """Phrases ``(first word, label)``, spans of notices, and the largest share of a notice in one match."""
    phrases, matches = [], []
    for start, codes in index.stretches(words):
        state, length = 0, 0
        for at, word in enumerate(codes, start):
            if word not in index.next[state]:
                if length >= MIN_MATCH:
                    matches.append((at - length, length, state))
                while state and word not in index.next[state]:
                    state = index.link[state]
                length = index.longest[state]
            state = index.next[state][word]
            length += 1
            phrases += [(at - size + 1, label) for size, label in index.phrases[state] if size <= length]
        if length >= MIN_MATCH:
            matches.append((start + len(codes) - length, length, state))
    spans = _chained(index, matches)
    share = 1.0 if phrases else min(1.0, max((s["share"] for s in spans), default=0.0))
    return phrases, spans, share


def _scanned(notices: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
    span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())])
    named = pa.struct([("first", pa.int64()), ("label", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hasher = NoticeIndex(notices, phrases), WordHasher(lower=True, separators=SEPARATORS)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.slice(at, 1024)
                sizes, found = [], []
                for words in hasher((text.as_py() or "").encode() for text in rows["text"]):
                    sizes.append(len(words))
                    found.append(scan(index, words))
                yield pa.record_batch({
                    "id": rows["id"], "n_words": pa.array(sizes, pa.int64()),
                    "phrases": pa.array([[{"first": i, "label": x} for i, x in f[0]] for f in found], pa.list_(named)),
                    "spans": pa.array([f[1] for f in found], pa.list_(span)), "score": pa.array([f[2] for f in found], pa.float64()),
                })

    return search


def scan_licenses(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Per document: ``n_words``, the ``phrases`` and ``spans`` of notices found, and a ``score``.

    Places are numbers of words from 0.  ``score`` is 1 with a phrase, else the share
    of the best covered notice that counts as found; without either it is 0.
    Null texts have no words; null and repeated ids are kept.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"id {id_type}, n_words long, phrases array<struct<first: long, label: string>>, "
        "spans array<struct<label: string, first: long, last: long, share: double>>, score double"
    )
    return texts.mapInArrow(_scanned(tuple(notices), dict(phrases)), schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every text of ``documents``."""
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licenses(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"), "score",
    )
