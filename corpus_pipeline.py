"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the
auxiliary tables `labels` and `benchmark`. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from clickstrata.llm.bpe import BpeEncoder, default_tokenizer_path
from clickstrata.llm.classifier import train_quality_classifier
from clickstrata.llm.decontamination import drop_contaminated
from clickstrata.llm.packing import pack_documents, with_checksums
from clickstrata.llm.simhash import drop_near_duplicates
from clickstrata.llm.surrogates import pseudonymize, get_surrogate_secret
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled `docs` and drop documents scoring below 0.5.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If no
    document is labelled, all rows are kept.
    """
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.probability("text") >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the lowest id per group.

    Duplicate rows collapse to one, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping all rows and updating `n_chars` for changed texts."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return pseudonymize(docs, get_surrogate_secret(spark), length_column=length_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences; null text yields just an end token."""
    return with_checksums(
        pack_documents(docs, BpeEncoder(spark, default_tokenizer_path()))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("retrieval_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result to shared storage."""
    df = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
        discard(*materialized)
        materialized = [df]
    return df
