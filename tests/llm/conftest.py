import os
from pathlib import Path

import pytest

from profilemill.llm.corpus import resolve_tokenizer_path
from profilemill.llm.piece_model import PieceModel
from profilemill.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
