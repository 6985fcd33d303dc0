"""Fixtures that provide small corpora for the text operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from taktline.functions.frames import create_local_dataframe
from taktline.llm.vocabulary import Vocabulary

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture
def docs_of(spark):
    """Return a function that builds a documents DataFrame from texts. IDs default to 0, 1, 2, ..."""

    def build_docs(texts, ids=None):
        rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
        return create_local_dataframe(
            spark, rows, "doc_id long, text string"
        ).repartition(2)

    return build_docs


@pytest.fixture
def corpus_of(spark, tmp_path_factory):
    """Return a function that writes corpus tables from rows. Omitted trailing columns are null."""

    def write_corpus(**tables) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, ddl in SCHEMAS.items():
            schema = create_local_dataframe(spark, [], ddl).toArrow().schema
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    return write_corpus


@pytest.fixture(scope="session")
def sample_texts(medium_source) -> list[str]:
    """Return the sample corpus texts ordered by doc_id, which is sequential from 0."""
    return (
        pq.read_table(f"{medium_source}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
