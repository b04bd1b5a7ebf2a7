from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from moundmart.llm.tokens import DEFAULT_TOKENIZER, EOS_TOKEN_ID


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(vocabularies):
    """Return a reference encoder that tokenizes text in a single call and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(str(vocabularies / DEFAULT_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
