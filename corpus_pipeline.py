"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the source directory, which contains the
``benchmark`` and ``labels`` tables. Every stage except the last returns documents with the same schema as its input.

All stages treat null text as empty, process text without truncation, drop rows with a null ``doc_id`` and deduplicate
on ``doc_id``. Other columns pass through even if they have nulls or conflicting names, and empty input produces empty
output. The first stage rejects empty text; later stages treat it as a document with no words.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_table, store
from starloom.llm.decontamination import decontaminate
from starloom.llm.mixing import MixtureTargets, resample_documents
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.quality import filter_by_quality
from starloom.llm.queries import write_and_verify_token_files, select_language_examples
from starloom.storage.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a weighted vote of the quality rules."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the overlapping text from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the language mix by downsampling high-resource languages without replacement."""
    return resample_documents(
        docs,
        select_language_examples(spark, sf_dir),
        MixtureTargets(flattening=0.7, max_rate=1.0),
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's location and checksum."""
    return write_and_verify_token_files(docs, target)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_languages),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage as Parquet, and write token files to ``target``."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = ()
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = (docs,)
    return write_stage(spark, docs, sf_dir, target)
