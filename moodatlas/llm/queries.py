"""Queries that run each corpus operator with production parameters on the full tables of a data directory.

The directory contains ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as
``NAME.parquet``. Each query returns a report, using digests of spans and token ids to keep rows small.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from moodatlas.checkpoints import checkpoint, new_run_dir
from moodatlas.functions.sql import named
from moodatlas.llm import (
    byte_bpe,
    collocations,
    licenses,
    main_content,
    mixing,
    secret_ledger,
    simhash,
)
from moodatlas.llm.decontamination import find_contamination
from moodatlas.llm.embedding_dedup import cluster_embeddings
from moodatlas.llm.page_layouts import generate_synthetic_pages
from moodatlas.llm.permutation_index import PermutationIndex
from moodatlas.llm.quality import QualityModel, train_quality_model
from moodatlas.llm.sharding import shuffle_into_shards
from moodatlas.session import ensure_parallelism
from moodatlas.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
SIMHASH = {"shingle": 3, "max_distance": 3}
MIX_WEIGHTS = (3, 1, 2)
MIX_LIMITS = {"budget": 1.5, "max_repeats": 2.0}
SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, holding out 20% for evaluation."""
    return train_quality_model(
        docs, read(spark, data_dir, "labels").where(f"NOT {_HELD_OUT}")
    )


def vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return byte_bpe.Vocabulary.from_rank_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, digests of its token ids and decoded text, and ``packed_ids``."""
    encoded = byte_bpe.encode_for_training(
        ensure_parallelism(docs.select("doc_id", "text")), vocabulary()
    )
    digests = named(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "packed_ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights fitted on synthetic pages with varied layouts."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    weights = main_content.fit_weights(generate_synthetic_pages(spark))
    extracted = main_content.extract_main_text(ensure_parallelism(pages), weights)
    return extracted.select(
        "page_id", "url", "text", *named(n_chars="bigint(length(text))")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.where("vec_id % 50 = 0"), 5
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings, linking those with the same label and a cosine similarity of at least 0.93."""
    return cluster_embeddings(read(spark, data_dir, "embeddings"), 0.93)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix (0 if excluded), with its source's size and target."""
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")
    )
    # Ids may be null or duplicated, so checkpoint a surrogate key to join each copy back to its source row.
    sizes = checkpoint(
        sizes.select("*", *named(origin="monotonically_increasing_id()"))
    )
    planned = mixing.plan_mix(
        sizes, mixing.cyclic_weights(MIX_WEIGHTS), col("size"), **MIX_LIMITS
    )
    emitted = (
        mixing.emit_copies(planned).groupBy("origin").agg(*named(taken="sum(size)"))
    )
    report = planned.join(emitted.hint("merge"), "origin", "left")
    return report.select(
        "doc_id", "size", "source_size", "target", *named(taken="coalesce(taken, 0L)")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards with equal row counts.

    ``size`` and ``text_crc32`` are computed from the text after the shuffle.
    """
    sharded = shuffle_into_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes_expr = "binary(coalesce(text, ''))"
    digests = named(
        size=f"length({text_bytes_expr}) + 8L", text_crc32=f"crc32({text_bytes_expr})"
    )
    return sharded.select(
        "doc_id",
        *digests,
        *named(law="'rows'"),
        "shard",
        "slot",
        *named(grown_shard="int(NULL)"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out from training."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    score = build_quality_model(spark, documents, data_dir).score()
    scored = ensure_parallelism(documents).select(
        "doc_id", *named(held_out=_HELD_OUT), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = ensure_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    clusters = simhash.cluster_near_duplicates(documents, **SIMHASH)
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document declares and the positions of exact matches of the base phrases.

    ``score`` is the best match's edit similarity (``1 - edits / phrase length``), or 0 if there is no match.
    """
    notices = licenses.find_notices(
        ensure_parallelism(read(spark, data_dir, "documents").select("doc_id", "text"))
    )
    base_phrases = [notice.phrase for notice in licenses.BASE_NOTICES]
    exact_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    return notices.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        *named(
            n_base="bigint(size(base))",
            first_word="array_min(base.word)",
            last_word="array_max(base.word)",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_distinct(notices.label)), ',')",
            score="coalesce(array_max(transform(notices, m -> 1 - m.edits / length(m.phrase))), 0D)",
        ),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Given the ``ledger`` of an earlier run, only new texts are scanned.

    ``spans`` and ``base_sha256`` cover full matches; ``secret_spans`` covers only the parts to be masked.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_ledger.SecretLedger(
        spark, ledger or new_run_dir(spark, "secret-ledger")
    ).scan(documents)
    base_kinds = [rule.kind for rule in secret_ledger.BASE_RULES]

    def format_spans(spans_column: str, start_field: str = "start") -> str:
        return f"array_join(transform({spans_column}, s -> concat_ws(':', s.kind, s.{start_field}, s.`end`)), ',')"

    return scanned.withColumn(
        "base", F.filter("findings", lambda span: span["kind"].isin(base_kinds))
    ).select(
        "doc_id",
        *named(
            **{
                f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
                for kind in base_kinds
            }
        ),
        *named(
            base_sha256=f"sha2({format_spans('base')}, 256)",
            spans=format_spans("findings"),
            secret_spans=format_spans("findings", "secret_start"),
        ),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenise_documents(read(spark, data_dir, "documents")).drop("packed_ids")


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among those occurring at least ten times."""
    documents = ensure_parallelism(
        read(spark, data_dir, "documents").select("lang", "text")
    )
    candidates = collocations.mine_collocations(
        documents, longest=3, min_count=10, absorbed_percent=50
    )
    return collocations.top_collocations(candidates, 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with the benchmark, and which items match."""
    documents = ensure_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(
        documents, read(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        *named(
            n_items="bigint(size(items))",
            items_sha256="sha2(array_join(items, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )
