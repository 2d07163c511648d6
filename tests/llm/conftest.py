import os

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from shoptrail.llm.inputs import TOKENIZER_FILE, TOKENIZER_DIR_ENV_VAR, load_vocabulary
from tests.llm.corpus import make_edge_case_tables, write_corpus

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{TOKENIZER_FILE}")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), clashing=True, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), clashing=True)


@pytest.fixture(scope="session")
def plain_corpus(shop_dir):
    return shop_dir
