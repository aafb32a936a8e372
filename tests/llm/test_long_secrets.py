"""Pseudonyms of very long values; all secrets are made up for the test."""

import random
import re
import time

import pytest

from faultline.llm.pseudonyms import Permutation, pseudonymise

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
permute = Permutation(b"made-up key")


def secret(length, letters=LETTERS):
    rng = random.Random(length)
    return "".join(rng.choice(letters) for _ in range(length))


@pytest.mark.parametrize("letters", [LETTERS, "0123456789abcdef"])
@pytest.mark.parametrize("length", [99, 101, 600, 100_000])
def test_nothing_of_a_long_secret_survives(length, letters):
    old = secret(length, letters)
    text, found = pseudonymise(f"token={old} end", permute)
    new = re.fullmatch("token=(.*) end", text)[1]
    assert found == 1 and len(new) == length
    assert not any(old[i:i + 8] == new[i:i + 8] for i in range(length - 7))
    if length <= 600:  # in longer ones some runs are equal by chance, at other places
        assert not {old[i:i + 8] for i in range(length - 7)} & {new[i:i + 8] for i in range(length - 7)}
    assert pseudonymise(f"token={old} end", permute)[0] == text


@pytest.mark.parametrize("label", ["", "token: "])
def test_all_parts_of_a_web_token_change(label):
    parts = ["eyJ" + secret(30), "eyJ" + secret(80), secret(43)]
    text, found = pseudonymise(f"See {label}{'.'.join(parts)} here.", permute)
    new = text.removeprefix(f"See {label}").removesuffix(" here.").split(".")
    assert found == 1 and [len(p) for p in new] == [len(p) for p in parts]
    assert all(a != b for a, b in zip(new, parts))


def test_many_values_in_one_text():
    text = " ".join(f"user{i}@example.com" for i in range(8000))
    start = time.time()
    assert pseudonymise(text, permute)[1] == 8000
    assert time.time() - start < 5
