"""Brute-force reference implementations used to verify operator results."""

import math
import re
from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256
from itertools import pairwise, product
from os.path import commonprefix

import xxhash

from ringside.llm.fingerprints import BASES, PRIME
from ringside.llm.quality_classifier import QualityModel
from ringside.llm.toxicity import ToxicityModel
from tests.llm.corpus import words


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    shingles = [" ".join(tokens[n : n + shingle_size]).encode() for n in starts]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_component_ids(ids: Sequence, has_edge: Callable[[int, int], bool]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    min_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        non_null_ids = [ids[node] for node in component if ids[node] is not None]
        min_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_ids[node] for node in range(len(ids))]


def simhash_groups(
    documents: list[dict], shingle_size: int = 3, max_distance: int = 3
) -> list[tuple]:
    ids = [doc["doc_id"] for doc in documents]
    hashes = [simhash(doc["text"], shingle_size) for doc in documents]
    groups = min_component_ids(
        ids, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )
    return list(zip(ids, hashes, groups))


def seeded_random_ints(seed: int, doc_id: int | None) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[n : n + 8], 16) for n in range(0, 64, 8)]


def fingerprint(text: str) -> str:
    """Compute the polynomial fingerprint one character at a time using Horner's rule."""

    def polynomial_hash(base: int) -> int:
        return reduce(
            lambda acc, char: (acc * base + ord(char) + 1) % PRIME, text[::-1], 0
        )

    return "".join(
        f"{value:08x}" for value in (len(text), *map(polynomial_hash, BASES))
    )


def prefix_suffix_overlap(a: str, b: str) -> tuple[int, int, float]:
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    return (
        prefix_len,
        suffix_len,
        (prefix_len + suffix_len) / max(len(a), len(b)) if a or b else 1.0,
    )


def _mix64(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def _word_hash(word: str) -> int:
    return (
        sum(_mix64(ord(char) | position << 21) for position, char in enumerate(word, 1))
        % 2**64
    )


def quality_buckets(text: str) -> list[int]:
    """Return hash buckets for words, word bigrams and character 2-4-grams of space-padded words."""
    hashes = [_word_hash(word) for word in text.split()]
    hashes += [_mix64((second - first) % 2**64) for first, second in pairwise(hashes)]
    for word, length in product(text.split(), (2, 3, 4)):
        for start in range(len(word) + 3 - length):
            ngram = map(ord, f" {word} "[start : start + length])
            hashes.append(
                reduce(lambda h, c: (h + c) * 0x9E3779B97F4A7C15 % 2**64, ngram, 0)
            )
    return [value >> 46 for value in hashes]


def quality_score(text: str, model: QualityModel) -> float:
    embeddings = model.embeddings[quality_buckets(text)].astype(float)
    logits = (
        embeddings.sum(axis=0) / max(len(embeddings), 1) @ model.weights + model.bias
    )
    return math.exp(logits[1]) / sum(map(math.exp, logits))


def toxic_sentences(text: str, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """Return the span and toxicity score of every sentence containing at least one word."""
    weights = dict(
        zip(model.buckets, model.weights / (1 + (model.fading * len(text)) ** 2))
    )
    lowered = text.replace("İ", "i").lower().replace("ς", "σ")
    spans = []
    for sentence in re.finditer(r"[^\W_](?:[^.!?\n。！？]*[^\W_])?", lowered):
        weight_sum = sum(
            weights.get(value >> 42, 0)
            for word in re.findall(r"[^\W_]+", sentence[0])
            for value in (
                _mix64(_word_hash(word)),
                _word_hash(word[:4]),
                _word_hash(word[:6]),
            )
        )
        baseline, probability = (
            1 / (1 + math.exp(2 - logit)) for logit in (0, weight_sum)
        )
        spans.append((*sentence.span(), (probability - baseline) / (1 - baseline)))
    return spans
