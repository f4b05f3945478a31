import os

import pytest

from tests.support import get_folder_from_env


@pytest.fixture(scope="session")
def tokenizer_file():
    tokenizer_dir = get_folder_from_env("TOKENIZER_DIR", "the tokenizer files")
    return lambda filename: os.path.join(tokenizer_dir, filename)
