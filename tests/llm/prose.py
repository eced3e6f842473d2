"""Generators for synthetic words and text."""

import random

SYLLABLES = ("ka", "lo", "mi", "ren", "té", "su", "vo", "ñe", "bar", "di", "pu", "ge")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_words(rng: random.Random, original: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = original.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)
