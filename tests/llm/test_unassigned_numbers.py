"""Personal numbers outside the assigned ranges. All of them are made up."""

from __future__ import annotations

import re

import pytest

from cairnflow.llm.pseudonyms import pseudonymise


@pytest.mark.parametrize("text", ["+1 (017) 555-7713", "(212) 055-7713", "+10175557713", "0.12.7.200", "239.1.2.3", "250.17.0.9"])
def test_values_outside_assigned_ranges_are_replaced(text):
    new, found = pseudonymise(f"at {text}.", b"k")
    assert found == 1 and text not in new
    if "." not in text:
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"at {text}.")


def test_assigned_and_other_numbers_never_share_a_pseudonym():
    numbers = [f"+1 ({area}) {exchange}-0000" for area in range(100, 400, 7) for exchange in range(100, 400, 7)]
    new = [pseudonymise(n, b"k")[0] for n in numbers]
    assert len(set(new)) == len(numbers)
    assigned = lambda n: n[4] > "1" and n[9] > "1"
    assert list(map(assigned, new)) == list(map(assigned, numbers))


@pytest.mark.parametrize("text", ["0.0.0.0", "255.255.255.0", "0.0.0.255", "017-555-7713"])
def test_masks_and_unmarked_numbers_stay(text):
    assert pseudonymise(text, b"k") == (text, 0)
