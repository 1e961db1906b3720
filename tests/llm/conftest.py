import pytest
import tiktoken

from tapehouse.llm import decontamination, selection
from tapehouse.llm.bpe import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tiktoken_encoding(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test with broadcast joins, and with the shuffle joins used above the broadcast limit."""
    if request.param == "shuffled":
        monkeypatch.setattr(selection, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
