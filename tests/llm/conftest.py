import random

import pytest

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def prose(rng):
    """Makes up texts of n words from a small vocabulary."""
    words = ["".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(400)]
    return lambda n: " ".join(rng.choices(words, k=n))
