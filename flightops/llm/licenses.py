"""Licence notices in documents, found with a suffix automaton of licence texts.

Texts stream through the automaton, which gives for every word the longest run
of a licence text that ends there (matching statistics).  Long runs are chained
in order into spans of one licence text; the share of its words that a chain
covers is the match's score.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.automaton import SuffixAutomaton
from flightops.llm.words import words_of

#: Exact phrases and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Opening words or usual notices of public licences, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long,"
         " base_labels array<string>, labels array<string>, score double,"
         " spans array<struct<label:string,start:long,end:long,share:double>>")
SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])

#: First word in the text, end, and words of the notice that it covers.
Chain = tuple[int, int, int]


class Licences:
    """The automaton of all phrases and notices, with their words numbered by hash."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_run: int, gap: int):
        texts = [*phrases, *notices]
        self.labels = [*phrases.values(), *notices.values()]
        self.n_phrases, self.least_run, self.gap = len(phrases), least_run, gap
        words = next(words_of(pa.array(texts), word_bytes=WORD_BYTES))
        self.words, numbers = np.unique(words.hashes, return_inverse=True)
        self.texts = [numbers[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.automaton = SuffixAutomaton(self.texts)
        self.pairs = np.unique([a * len(self.words) + b for t in self.texts for a, b in zip(t, t[1:])])

    def runs(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Text, first word and word numbers of the stretches that can hold a match of two words or more."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        pair = known[:-1] & known[1:]
        pair[bounds[(bounds > 0) & (bounds < len(hashes))] - 1] = False
        places = np.flatnonzero(pair)
        places = places[np.isin(at[places] * len(self.words) + at[places + 1], self.pairs)]
        if not len(places):
            return
        breaks = np.flatnonzero(np.diff(places) > 1)
        for a, b in zip(places[np.r_[0, breaks + 1]], places[np.r_[breaks, len(places) - 1]]):
            text = int(np.searchsorted(bounds, a, "right")) - 1
            yield text, int(a - bounds[text]), at[a:b + 2].tolist()

    def find(self, stretches: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, int]], dict[int, list[Chain]]]:
        """Phrase places (phrase, first word) of one text, and the chains of each notice."""
        places, runs, chains = [], defaultdict(list), defaultdict(list)
        for start, numbers in stretches:
            stats = self.automaton.match(numbers)
            for i, (state, length) in enumerate(stats):
                for text in self.automaton.whole[state]:
                    size = len(self.texts[text])
                    if size <= length and text < self.n_phrases:
                        places.append((text, start + i + 1 - size))
                    elif size <= length:
                        chains[text].append((start + i + 1 - size, start + i + 1, size))
                if length >= self.least_run and (i + 1 == len(stats) or stats[i + 1][1] <= length):
                    for text, end in self.automaton.ends[state]:
                        runs[text].append((start + i + 1, end, length))
        for text, found in runs.items():
            if text >= self.n_phrases:
                chains[text] += self._chains(found)
        return places, chains

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[Chain]:
        """For each run, the chain ending with it that covers most words of a notice.

        A chain's runs are in the notice's order, with at most `gap` words between them.
        """
        best: list[Chain] = []
        places = [at for at, _, _ in runs]
        for at, end, length in runs:
            start = at - length
            near = range(bisect_left(places, start - self.gap), bisect_right(places, start))
            covered, first = max(((best[j][2], best[j][0]) for j in near if runs[j][1] <= end - length),
                                 default=(0, start))
            best.append((first, at, covered + length))
        return best

    def spans(self, places: list[tuple[int, int]], chains: dict[int, list[Chain]],
              share: float) -> list[tuple[str, int, int, float]]:
        """Label, first word, end and share of every phrase and of every notice covered to `share` or more."""
        found = [(self.labels[p], start, start + len(self.texts[p]), 1.0) for p, start in places]
        for notice, some in chains.items():
            size = len(self.texts[notice])
            found += [(self.labels[notice], start, end, covered / size)
                      for start, end, covered in _apart([c for c in some if c[2] / size >= share])]
        return sorted(found, key=lambda span: (span[1:3], span[0]))


def _apart(chains: list[Chain]) -> list[Chain]:
    """Chains that do not overlap, those that cover most words first."""
    kept: list[Chain] = []
    for chain in sorted(chains, key=lambda c: (-c[2], c[1] - c[0], c[0])):
        at = bisect_left(kept, chain)
        if (at == 0 or kept[at - 1][1] <= chain[0]) and (at == len(kept) or chain[1] <= kept[at][0]):
            kept.insert(at, chain)
    return kept


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  share: float = 0.8, least_run: int = 4, gap: int = 8) -> DataFrame:
    """Licence phrases and notices in every document.

    Words are runs of 0-9, a-z (A-Z count as a-z) and characters beyond ASCII.
    Returns one row per input row: doc_id, n_words, n_base (places where a
    phrase stands), first_word and last_word (least and greatest start of one,
    else null), base_labels, labels (also of notices covered to `share` or
    more), score (best covered share of any phrase or notice), and spans: label,
    start, end (in words, end exclusive) and covered share of each place where a
    labelled phrase or notice stands.  Null texts count as empty.
    """
    licences = Licences(phrases, notices, least_run, gap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in words_of(batch["text"], lower=True, word_bytes=WORD_BYTES):
                stretches = defaultdict(list)
                for i, start, numbers in licences.runs(words.hashes, words.bounds):
                    stretches[i].append((start, numbers))
                for i, n_words in enumerate(np.diff(words.bounds).tolist()):
                    if i not in stretches:
                        rows.append((n_words, 0, None, None, [], [], 0.0, []))
                        continue
                    places, chains = licences.find(stretches[i])
                    spans = licences.spans(places, chains, share)
                    starts = [start for _, start in places]
                    covered = [c[2] / len(licences.texts[n]) for n, some in chains.items() for c in some]
                    rows.append((n_words, len(places), min(starts, default=None), max(starts, default=None),
                                 sorted({licences.labels[p] for p, _ in places}), sorted({s[0] for s in spans}),
                                 max([*covered, float(bool(places))]),
                                 [dict(zip(("label", "start", "end", "share"), s)) for s in spans]))
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64(), pa.list_(SPAN)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                       "spans"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(scan, FOUND)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where they stand as `label:start:end:share`."""
    found = find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["label"], s["start"], s["end"], s["share"]))
    return found.withColumn("spans", spans).withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels", "spans")})
