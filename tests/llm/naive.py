"""Naive reference implementations of the operators."""

import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def shingles(text, width):
    tokens = split_lowercase_words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_groups(texts, width, threshold):
    """Return (id, shingle count, component, kept) rows using exact pairwise Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_jaccard = Fraction(str(threshold))
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, n in overlaps.items():
            if n * min_jaccard.denominator >= min_jaccard.numerator * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in find_connected_components(shingle_sets, edges).items()
    )


def compute_text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_unigram_scores(training_texts, texts):
    """Yield each text's token count, in-vocabulary count and add-one smoothed log10 probability."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        yield len(frequencies), sum(map(bool, frequencies)), math.fsum(
            math.log10((n + 1) / total) for n in frequencies
        )


def find_nearest_neighbours(vectors, query_ids, k):
    """Yield (query id, rank, neighbour id, distance) rows using brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - np.array(vectors[query_id], float), axis=1)
        top_k = [
            i for i in np.lexsort([ids, distances])[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), distances[i])
            for rank, i in enumerate(top_k, start=1)
        )
