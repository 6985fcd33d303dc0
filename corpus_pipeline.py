"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Empty input produces empty output, and rows with
the same id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm import bpe, decontamination, language, near_duplicates, pii
from taktline.llm.expressions import is_held_out, text_or_empty
from taktline.llm.tables import read_documents, read_table
from taktline.llm.vocabulary import Vocabulary
from taktline.sources.folders import materialize

# Smaller than for standalone encoding, because executors still hold memory from earlier stages.
_ENCODING_BATCH_BYTES = 16 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a trained language."""
    model = language.fit_languages(docs.filter(~is_held_out()))
    return language.remove_unidentified(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null texts are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and SHA-256 digest, treating null as empty.

    ``is_lossless`` indicates whether decoding the ids reproduces the original text.
    """
    vocabulary = Vocabulary.load()
    token_ids = F.col("token_ids")
    hashed_df = docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256))
    decoded_hash = F.sha2(bpe.decode(token_ids, vocabulary), 256)
    passthrough_columns = hashed_df.drop("text").columns
    return bpe.encode(
        hashed_df, vocabulary, passthrough_columns, _ENCODING_BATCH_BYTES
    ).withColumns(
        {
            "n_tokens": F.size(token_ids).cast("long"),
            "is_lossless": decoded_hash == F.col("text_sha256"),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
