import os

import pytest

from tablewarden.llm.bpe import Vocabulary
from tablewarden.llm.stages import VOCABULARY_FILE
from tests.llm.models import build_tiktoken_encoder


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)
