import pytest
from tokenizers import Tokenizer

from pulseband.llm.queries import END_ID, VOCABULARY_FILE, load_default_vocabulary
from pulseband.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets a document's token IDs directly from the tokenizer and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
