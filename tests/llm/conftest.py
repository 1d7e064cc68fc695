import os

import pytest
from sentencepiece import SentencePieceProcessor

from linkrank.llm import staging
from linkrank.llm.queries import PIECE_MODEL_FILE


@pytest.fixture
def salted(monkeypatch):
    """Force salted joins, normally used for skewed tables that are too large to broadcast."""
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(staging, "MIN_SHARD_ROWS", 2)
    monkeypatch.setattr(staging, "FILTER_BITS", 2)


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
