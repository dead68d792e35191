"""Corpus processing jobs. Each applies one operator to a full table in the ``source`` directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic, quality), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Jobs that
train a model hold out one fold of the documents and flag it, so that their results can be evaluated on data the model
has not seen.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.llm.batches import configure_arrow_batches
from aquifold.llm.bpe import encode_documents, load_tokenizer
from aquifold.llm.conversations import repair_conversations
from aquifold.llm.language import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from aquifold.llm.language_model import fit_language_model, score_documents
from aquifold.llm.licenses import fit_license_model, scan_licenses
from aquifold.llm.manifest import (
    Manifest,
    build_manifest,
    inclusion_proofs,
    verify_dataset,
)
from aquifold.llm.merkle import fingerprint_documents
from aquifold.llm.mixing import assign_cyclic_weights, plan_mixture
from aquifold.llm.neighbours import nearest_neighbours
from aquifold.llm.quality import add_text_statistics, fit_quality, score_quality
from aquifold.llm.simhash import near_duplicate_groups
from aquifold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from aquifold.llm.web_archives import (
    read_indexes,
    read_records,
    resolve_revisits,
    write_archives,
)
from aquifold.workspace import materialize, new_shared_path, repartition_for_parallelism

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure_arrow_batches(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null ID."""
    return F.expr(f"crc32(cast(doc_id AS string)) % {num_folds} <=> {fold}")


def _select_texts_with_holdout(docs: DataFrame, held_out: Column) -> DataFrame:
    return repartition_for_parallelism(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )


def train_language_identifier(spark: SparkSession, folder: str) -> LanguageIdentifier:
    """Train a language identifier on a 75% split of the documents."""
    return fit_language_identifier(
        read_table(spark, folder, "documents").where(~_is_held_out(4, 2))
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on an 80% split of the labels."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out(5, 0))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def tokenize(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, SHA-256 digests of the token IDs and decoded text, and ``token_ids``.

    ``tokenizer`` is the path to a tokenizer file. It defaults to the end-of-word BPE vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_documents(
        docs.select("doc_id", "text"),
        load_tokenizer(docs.sparkSession, path),
        decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's Merkle tree, with the root hash as its fingerprint."""
    docs = repartition_for_parallelism(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return fingerprint_documents(docs).selectExpr(
        "doc_id", "tree.root AS fingerprint", "tree"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language and language family of each document."""
    docs = _select_texts_with_holdout(
        read_table(spark, source, "documents"), _is_held_out(4, 2)
    )
    return identify_languages(docs, train_language_identifier(spark, source)).drop(
        "text"
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to web archives with deduplicated payloads, then read the records back."""
    pages = repartition_for_parallelism(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    archives = write_archives(pages, target or new_shared_path(spark, "archives"))
    records = resolve_revisits(read_records(read_indexes(archives)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and its predicted label at a threshold of 0.5."""
    docs = _select_texts_with_holdout(
        read_table(spark, source, "documents"), _is_held_out(5, 0)
    )
    scored = score_toxicity(docs, train_toxicity_model(spark, source))
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def source_mixture(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = WEIGHT_CYCLE,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return how many times each document is sampled in a mixture that assigns ``weights`` to sources round-robin."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    return plan_mixture(
        repartition_for_parallelism(docs),
        assign_cyclic_weights(docs, weights),
        budget=budget,
        max_epochs=max_epochs,
        seed=seed,
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log-probability under a recurrent language model trained on a 90% split."""
    docs = _select_texts_with_holdout(
        read_table(spark, source, "documents"), _is_held_out(10, 0)
    )
    return score_documents(docs, fit_language_model(docs.where("NOT held_out")))


def token_digests(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    docs = repartition_for_parallelism(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return tokenize(docs, tokenizer).drop("token_ids")


def near_duplicates(
    spark: SparkSession,
    source: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    docs = repartition_for_parallelism(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_embeddings(
    spark: SparkSession, source: str, neighbours: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose ID is a multiple of ``query_every``."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), neighbours
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences detected in each document and the paragraphs that matched."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scanned = scan_licenses(repartition_for_parallelism(docs), fit_license_model(docs))
    return scanned.select("doc_id", "license_family", "licenses", "findings")


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Repair each conversation at minimum edit cost, returning it with its violations and an audit log of the edits."""
    return repair_conversations(read_table(spark, source, "conversations"))


def document_manifest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save a Merkle manifest of the documents to ``target`` and return each document's inclusion proof."""
    manifest = build_manifest(read_table(spark, source, "documents"))
    manifest.save(target or new_shared_path(spark, "manifest"))
    return inclusion_proofs(manifest)


def verified_documents(spark: SparkSession, source: str, manifest: str) -> DataFrame:
    """Verify the documents against a saved manifest directory, marking each as intact, altered, missing or added."""
    return verify_dataset(
        Manifest.load(spark, manifest), read_table(spark, source, "documents")
    ).drop("proof")


def quality_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Train on 80% of the labels and return each document's quality probability and whether it meets ``threshold``."""
    docs = _select_texts_with_holdout(
        read_table(spark, source, "documents"), _is_held_out(5, 0)
    )
    features = materialize(add_text_statistics(docs).drop("text"))
    model = fit_quality(
        features, read_table(spark, source, "labels").where(~_is_held_out(5, 0))
    )
    scored = score_quality(features, model).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
