import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from footfall.llm.queries import TOKENIZER
from footfall.llm.tokenizing import resolve_vocabulary_path
from tests.helpers import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def prose(data_root) -> list[dict]:
    """Return the rows of the smallest documents table (sf0.001)."""
    return pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(prose) -> dict[int, str | None]:
    """Return regular texts by doc_id, plus each edge case under both a negative and a very large ID."""
    edge_cases = {
        factor * (n + 1): text
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for factor in (-1, 2**40)
    }
    return {row["doc_id"]: row["text"] for row in prose} | edge_cases


@pytest.fixture(scope="session")
def corpus_dir(spark, data_root, prose, texts, tmp_path_factory) -> str:
    """Write a dataset with ``texts`` as a multi-file documents table and return its directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = {row["doc_id"]: row["lang"] for row in prose}
    docs = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    make_df(spark, DOCUMENTS_SCHEMA, docs).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{data_root}/sf0.001/labels.parquet"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
