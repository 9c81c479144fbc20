"""Shared fixtures for the corpus tests."""

import pytest

from starcast import settings
from starcast.llm.jobs import PIECE_MODEL_FILE, TOKENIZER_FILE, tokenizer_path
from starcast.llm.stored import BROADCAST_MAX_ROWS_CONF


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, configure):
    """Run a test with default settings, then on the shuffle paths for tables too large to broadcast."""
    if request.param == "shuffled":
        configure(
            {
                BROADCAST_MAX_ROWS_CONF: -1,
                settings.HOT_KEY_MIN_ROWS: 5,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def both_tokenizers(tokenizer_file) -> tuple[str, str]:
    """Return the paths of a byte-level tokenizer and a SentencePiece model."""
    return tokenizer_file, tokenizer_path(PIECE_MODEL_FILE)
