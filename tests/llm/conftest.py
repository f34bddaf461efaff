import random

import pytest

from tests.llm.support import LANGUAGES, EDGE_CASE_TEXTS, generate_prose, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_shop) -> str:
    return sample_shop


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write duplicated edge-case texts, prose and one very long text, with boundary IDs and nulls in other columns."""
    rng = random.Random(1)
    texts = [(text, None) for text in EDGE_CASE_TEXTS * 2]
    texts += [
        (generate_prose(rng, rng.randint(1, 300), language), language)
        for language in [*LANGUAGES] * 20
    ]
    texts.append((generate_prose(rng, 200_000), "en"))
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    sources = ("a", "a", "a", "B", "", "é", None)
    documents = [
        (doc_id, text, lang, rng.choice(sources), None)
        for doc_id, (text, lang) in zip(ids, texts)
    ]
    labels = [
        (doc_id, rng.choice((1, 1, None)) if lang else 0, None)
        for doc_id, (_, lang) in zip(ids, texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents=documents, labels=labels
    )


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
