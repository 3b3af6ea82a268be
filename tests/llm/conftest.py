import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm.queries import VOCABULARY
from footfall.llm.tasks import prepare_session
from footfall.llm.tokenizer import tokenizer_file
from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def spark(spark):
    prepare_session(spark)
    return spark


@pytest.fixture(scope="session")
def corpus_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    return _load_reference_encoder(vocabulary)


@pytest.fixture(
    scope="session", params=[VOCABULARY, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def any_tokenizer(request):
    """Return the file path and reference ``encode`` function for each tokenizer type."""
    path = tokenizer_file(request.param)
    return path, _load_reference_encoder(path)


def _load_reference_encoder(path):
    """Return a function that encodes a whole text directly with the tokenizer library."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
