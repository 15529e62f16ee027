import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
