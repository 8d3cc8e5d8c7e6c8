"""Shared vocabulary fixture for the tokenizer tests."""

import pytest

from farelake.llm.pieces import PieceVocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return PieceVocabulary()
