"""Removing repeated passages of words with suffix automata.

Documents that share passages are brought together by the first document that
has them. There a suffix automaton of the earlier documents' shared text is
kept, and each document in turn is streamed through it. The length of the
longest match that ends at each word tells which spans are long enough to go.
What was new in the document is then added to the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.repeats import Units, cut_repeats, run_hashes
from cohortkit.llm.tables import read_table

WINDOW_WORDS = 13


class SuffixAutomaton:
    """All runs of words in the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, after: dict, link: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, p: int, word, q: int) -> int:
        """The state for the runs of ``q`` that end one word after ``p``; ``q`` keeps the longer ones."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list) -> None:
        """Add a sequence."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            p = last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word, self.next[p][word])
            last = new

    def match_lengths(self, words: list) -> list[int]:
        """For each word, the length of the longest added run that ends there."""
        after, link, lengths = self.next, self.link, self.length
        state, n, out = 0, 0, []
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                n = lengths[state]
            if word in after[state]:
                state = after[state][word]
                n += 1
            out.append(n)
        return out


def match_groups(pieces: pa.Table) -> list[tuple[int, int, int, int]]:
    """Spans that repeat earlier documents, for pieces sorted by group and document."""
    size, found = WINDOW_WORDS, []
    automaton, group, doc, waiting = SuffixAutomaton(), None, None, []
    for batch in pieces.to_batches():
        for route, doc_id, key, start, piece in zip(
                *(batch.column(c).to_pylist() for c in ("route", "doc_id", "text_hash", "start", "piece"))):
            if route != group:
                automaton, group, waiting = SuffixAutomaton(), route, []
            elif doc_id != doc:
                for new in waiting:
                    automaton.add(new)
                waiting = []
            doc = doc_id
            words = piece.split(b" ")
            known = np.array(automaton.match_lengths(words)[size - 1:]) >= size if len(automaton.link) > 1 else \
                np.zeros(len(words) - size + 1, bool)
            edges = [0, *(np.flatnonzero(np.diff(known)) + 1).tolist(), len(known)]
            for a, b in zip(edges, edges[1:]):
                if known[a]:
                    found.append((doc_id, key, start + a, start + b + size - 1))
                else:
                    waiting.append(words[a:b + size - 1])
    return found


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), np.uint64)


WORDS = Units(split=bytes.split, runs=lambda words: run_hashes(_hashes(words), 4), join=b" ".join, window=WINDOW_WORDS, anchor=4,
              group_units=1 << 19)


def dedup_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` without the words that repeat a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, ``n_units`` (words), ``spans`` (removed
    runs of words) and ``kept`` (the other words, joined by one space). Null and
    empty texts have no words. Rows without an id, and texts shorter than a
    window, never change. Rows that share an id do not take from each other.
    """
    return cut_repeats(docs, WORDS, match_groups)


def passage_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a checksum of the rest."""
    return dedup_passages(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), removed_units().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))


def removed_units():
    """The number of units in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
