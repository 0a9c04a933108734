"""Convert raw documents to token IDs: filter by quality, deduplicate, redact, mix and tokenise.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read back,
so losing an executor recomputes at most part of one stage.

All columns are nullable, and null text is treated as empty. Texts are not truncated, and empty input
produces empty output. Duplicate rows pass the first stage and are removed in the second. Extra columns
of any name pass through all stages but the last.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodatlas.checkpoints import new_run_dir
from moodatlas.llm import mixing, queries, simhash
from moodatlas.llm.secret_ledger import SecretLedger
from moodatlas.session import build_session, ensure_parallelism


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Without labels, keep all."""
    model = queries.build_quality_model(spark, docs, sf_dir)
    return ensure_parallelism(docs).where(model.score() >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in all documents and recompute ``n_chars`` where the text changed."""
    return SecretLedger(spark, new_run_dir(spark, "secret-ledger")).redact(
        docs, length="n_chars"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Emit each document 0, 1 or 2 times according to its source's sampling rate. Copies keep their ID."""
    weights = mixing.cyclic_weights(queries.MIX_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, mixing.word_count("text"), **queries.MIX_LIMITS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs and digests per input row. Null text produces no tokens."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Each stage writes to a new subdirectory of ``output`` named after the stage. ``output`` defaults to
    a new run directory on shared storage.
    """
    output = output or new_run_dir(spark, "corpus-pipeline")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
