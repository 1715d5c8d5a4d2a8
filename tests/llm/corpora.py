"""Synthetic text generators and naive reference implementations for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Mapping
from itertools import combinations, product

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi nu pe ra si tu vo we".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, vocabulary: list[str] = VOCABULARY
) -> str:
    """Generate random text with Zipf-like word frequencies, ranked by position in the vocabulary."""
    return " ".join(
        rng.choices(
            vocabulary, [1 / (3 + rank) for rank in range(len(vocabulary))], k=n_words
        )
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def linked_groups(
    items: Mapping[int, object], are_linked: Callable[..., bool]
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the smallest ID in its connected component, by comparing all pairs."""
    neighbours = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in items}


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle bytes written by the local session's tasks."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()
