"""Suffix arrays against sorting the suffixes."""

import random

import numpy as np

from fieldops.llm.suffix_array import suffix_array


def test_equals_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randrange(40))]
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(np.array(text, np.int64)).tolist() == want
