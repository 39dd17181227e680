"""Odd rows that every text operator must handle."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Invented texts: missing, empty, blank, one long word, repeats, signs and several scripts."""
    long_text = " ".join(f"w{i % 97} x{i % 89}" for i in range(60_000))
    return [None, "", "  \n\t ", "a" * 50_000, "the the the the", "ß Ünï 中文 текст   x", "\x00 zero", long_text, "the the the the"]
