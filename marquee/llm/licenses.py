"""License statements in texts: exact phrases, and near matches of templates.

Phrases are counted wherever their words stand one after another.

Templates are found by an exact set-similarity join. A statement may be wrapped
over several lines, or stand within a very long one, so the blocks compared are
runs of words, as long as the template with a quarter more. Each block is a set of words; a template matches a block that holds at least ``threshold`` of
its distinct words. All words of the templates are ordered by how many
lines of the corpus hold them, rarest first. A block that matches must hold
one of a template's first ``size - needed + 1`` words (prefix filter), be
long enough (length filter), and still be able to reach the needed overlap
after its first common word (positional filter); only then are the sets
compared. Most blocks hold no rare template word and cost next to nothing.

The templates are few and are sent to every task; the corpus isn't shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import NOT_ALPHANUMERIC, Words, hash_words, words

#: Phrases that name a license by themselves, and its label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Sentences by which texts declare a license, and its label.
TEMPLATES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2.0 you may not use this file except in compliance with the license",
     "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("this work is licensed under a creative commons attribution noncommercial 4.0 international license",
     "cc-by-nc"),
    ("this work is licensed under a creative commons attribution sharealike 4.0 international license", "cc-by-sa"),
    ("this source code form is subject to the terms of the mozilla public license v 2.0", "mpl-2"),
)


def _lines(found: Words) -> np.ndarray:
    """The number of the line that each word stands in; each text begins a new one."""
    breaks = np.flatnonzero(found.data == ord("\n")) + 1
    edges = np.union1d(breaks, found.at)
    return np.searchsorted(edges, found.starts, "right")


def template_word_lines(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """For each word of the vocabulary (sorted hashes) the number of lines in all texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found = words(batch.column(0), NOT_ALPHANUMERIC)
            place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[place] == found.hashes)
            once = np.unique(_lines(found)[hit] * len(vocabulary) + place[hit])
            total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "lines"])

    counts = (docs.select(text_col).mapInArrow(count, "word long, lines long")
              .groupBy("word").agg(F.sum("lines").alias("lines")).toPandas())
    lines = np.zeros(len(vocabulary), np.int64)
    lines[counts["word"].to_numpy()] = counts["lines"].to_numpy()
    return lines


class _Template:
    """A template's words as ranks in the order of rarity."""

    def __init__(self, ranks: np.ndarray, label: str, threshold: float) -> None:
        self.ranks, self.label, self.size = np.unique(ranks), label, len(np.unique(ranks))
        self.needed = max(1, math.ceil(threshold * self.size - 1e-9))
        self.prefix = self.ranks[:self.size - self.needed + 1]
        #: Words from the start of a statement to its end, with as many added as may be missing.
        self.reach = math.ceil(len(ranks) / max(threshold, 0.5))

    def share(self, block: np.ndarray) -> float:
        """The share of the template in a block (sorted ranks of its words in the template), or 0 if too small."""
        if len(block) < self.needed or self.size - int(np.searchsorted(self.ranks, block[0])) < self.needed:
            return 0.0
        return len(block) / self.size


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row for each text with the licenses it names.

    Columns: the id; ``n_words``; ``n_phrases``, the places where a phrase
    stands; ``first_word`` and ``last_word``, the smallest and largest word
    number (from 0) at which one starts, or null; ``phrase_labels`` and
    ``labels`` (those of phrases, and those of phrases and templates: distinct,
    sorted, joined by commas, empty if none); ``score``, 1 with a phrase and
    otherwise the largest share of a matching template, 0 if none.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z.
    Null and empty texts have no words. Every row gives one row, so repeated
    ids give repeated rows. Other columns of ``docs`` are ignored.
    """
    patterns = [(hash_words(phrase), label) for phrase, label in phrases]
    hashed = [(hash_words(text), label) for text, label in templates]
    vocabulary = np.unique(np.concatenate([h for h, _ in hashed])) if hashed else np.zeros(1, np.uint64)
    lines = template_word_lines(docs, text_col, vocabulary)
    rank_of = np.empty(len(vocabulary), np.int64)
    rank_of[np.lexsort((vocabulary, lines))] = np.arange(len(vocabulary))
    ranked = [_Template(rank_of[np.searchsorted(vocabulary, h)], label, threshold) for h, label in hashed]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words(batch.column(1), NOT_ALPHANUMERIC)
            places, named, shares = _phrase_places(found, patterns), {}, {}
            _match_templates(found, vocabulary, rank_of, ranked, named, shares)
            n = np.diff(found.first)
            base = [sorted({label for _, label in places.get(i, ())}) for i in range(len(n))]
            starts = [[at for at, _ in places.get(i, ())] for i in range(len(n))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array([len(s) for s in starts], pa.int64()),
                pa.array([min(s, default=None) for s in starts], pa.int64()),
                pa.array([max(s, default=None) for s in starts], pa.int64()),
                pa.array([",".join(b) for b in base], pa.string()),
                pa.array([",".join(sorted({*b, *named.get(i, ())})) for i, b in enumerate(base)], pa.string()),
                pa.array([1.0 if b else shares.get(i, 0.0) for i, b in enumerate(base)], pa.float64()),
            ], [id_col, "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        search, f"`{id_col}` {kind}, n_words long, n_phrases long, first_word long, last_word long, "
                "phrase_labels string, labels string, score double")


def _phrase_places(found: Words, patterns: list[tuple[np.ndarray, str]]) -> dict[int, list[tuple[int, str]]]:
    """By text, the word number and label of each place where a phrase stands."""
    places: dict[int, list[tuple[int, str]]] = {}
    for pattern, label in patterns:
        count = len(found.hashes) - len(pattern) + 1
        if count <= 0:
            continue
        at = np.flatnonzero(found.hashes[:count] == pattern[0])
        for i, word in enumerate(pattern[1:], 1):
            at = at[found.hashes[at + i] == word]
        text = np.searchsorted(found.first, at, "right") - 1
        whole = at + len(pattern) <= found.first[text + 1]
        for t, a in zip(text[whole].tolist(), at[whole].tolist(), strict=True):
            places.setdefault(t, []).append((a - int(found.first[t]), label))
    return places


def _match_templates(found: Words, vocabulary: np.ndarray, rank_of: np.ndarray, templates: list[_Template],
                     named: dict[int, set[str]], shares: dict[int, float]) -> None:
    """Fill in the labels and the largest share of the templates in each text."""
    if not templates or not len(found.hashes):
        return
    place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == found.hashes)
    ranks = rank_of[place[known]]
    for template in templates:
        rare = known[np.isin(ranks, template.prefix)]
        if not len(rare):
            continue
        inside = np.isin(ranks, template.ranks)
        at, held = known[inside], ranks[inside]
        # A block runs from one of the template's words as far as the template reaches, over lines but within its text.
        stops = np.minimum(at + template.reach, found.first[np.searchsorted(found.first, at, "right")])
        high = np.searchsorted(at, stops)
        able = (high - np.arange(len(at)) >= template.needed) & (np.searchsorted(rare, stops) > np.searchsorted(rare, at))
        for block in np.flatnonzero(able).tolist():
            if share := template.share(np.unique(held[block:high[block]])):
                number = int(np.searchsorted(found.first, at[block], "right") - 1)
                named.setdefault(number, set()).add(template.label)
                shares[number] = max(shares.get(number, 0.0), share)
