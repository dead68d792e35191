"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the session, the previous stage's full output, and the source table directory, whose labelled
documents are used to train the classifiers. Every stage but the last preserves its input columns, including any
extra ones, and every stage returns empty output for empty input. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aquifold.llm import jobs
from aquifold.llm.language import filter_by_language
from aquifold.llm.mixing import assign_cyclic_weights, mix_sources
from aquifold.llm.simhash import drop_near_duplicates
from aquifold.llm.toxicity import drop_toxic
from aquifold.workspace import materialize, repartition_for_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5. Null text is scored as an empty string."""
    return drop_toxic(
        repartition_for_parallelism(docs), jobs.train_toxicity_model(spark, sf_dir)
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where no trained language has a probability above 0.5, such as null or letterless texts."""
    return filter_by_language(
        repartition_for_parallelism(docs), jobs.train_language_identifier(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(
        repartition_for_parallelism(docs),
        shingle_words=jobs.SHINGLE_WORDS,
        max_distance=jobs.MAX_BIT_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Copies keep their ``doc_id``."""
    weights = assign_cyclic_weights(docs, jobs.WEIGHT_CYCLE)
    return mix_sources(
        repartition_for_parallelism(docs),
        weights,
        budget=jobs.MIX_BUDGET,
        max_epochs=jobs.MAX_EPOCHS,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and hash its token IDs and decoded text. Null text yields no tokens."""
    return jobs.tokenize(repartition_for_parallelism(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
