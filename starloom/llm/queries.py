"""Queries that run each corpus operator on the tables in a source folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    map_entries,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import find_contamination
from starloom.llm.language_model import score_documents
from starloom.llm.lines import remove_duplicate_lines
from starloom.llm.mixing import plan_mixture
from starloom.llm.near_duplicates import cluster_near_duplicates
from starloom.llm.personal_data import FORMATS, IDENTIFIER, find_personal_data
from starloom.llm.quality import score_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.spans import array_or_empty
from starloom.llm.token_files import read_token_files, tokenizer_path, write_token_files
from starloom.operators.sizing import coalesce_for_write
from starloom.storage.scratch import create_scratch_folder


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report per-document removal counts and a hash of the remaining bytes."""
    report = remove_repeats(
        read_table(spark, source, "documents"), min_bytes=400
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return coalesce_for_write(report, "doc_id")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets are at least 85% similar, and count each document's links."""
    return cluster_near_duplicates(
        read_table(spark, source, "documents"),
        shingle_words=4,
        threshold=0.85,
        count_links=True,
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, source, "documents"), is_held_out)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_table(spark, source, "documents"), max_edits=1, min_chars=1
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, and a hash of the matched item ids."""
    report = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def select_language_examples(
    spark: SparkSession, source: str, max_examples: int = 1_000_000
) -> DataFrame:
    """Select texts marked good and non-toxic in ``labels``, with their language as the ``domain`` training label.

    If more than ``max_examples`` qualify, roughly that many are sampled by id hash. This bounds the number of ids
    to broadcast, so the join does not shuffle any text.
    """
    eligible_ids = (
        read_table(spark, source, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    sampled_ids = eligible_ids.filter(
        pmod(xxhash64("doc_id"), lit(max(eligible_ids.count(), 1))) < max_examples
    )
    examples = read_table(spark, source, "documents").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    return examples.select("text", col("lang").alias("domain"))


def language_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Plan a mixture the same size as the corpus, weighting each language by the square root of its share."""
    plan = plan_mixture(
        read_table(spark, source, "documents"), select_language_examples(spark, source)
    )
    domain_scores = transform(
        map_entries("membership"),
        lambda entry: struct(entry["value"], entry["key"].alias("key")),
    )
    return plan.select(
        *("doc_id", "n_tokens"),
        array_max(domain_scores)["key"].alias("main_domain"),
        to_json("membership").alias("membership"),
        *("rate", "copies"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic quality signals, its probability of being good, and the filter decision."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = score_quality(read_table(spark, source, "documents"))
    return scores.select("doc_id", *signal_cols, "base_failed", "kept", "p_good")


def write_and_verify_token_files(
    docs: DataFrame, target: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset and a checksum of its token ids.

    If ``target`` is omitted, the files go to a scratch folder that exists for the lifetime of the application.
    """
    target = target or create_scratch_folder(docs.sparkSession)
    write_token_files(
        docs, target, tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    decoded = read_token_files(docs.sparkSession, target)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_contents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and summarise their contents."""
    return write_and_verify_token_files(read_table(spark, source, "documents"), target)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII counts by kind, its PII spans, and a hash of the fixed-format spans."""
    docs = read_table(spark, source, "documents")
    span = struct(
        array_position(lit(list(FORMATS)), col("kind")).alias("order"),
        "start",
        "end",
        "kind",
    )
    spans_by_doc = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    fixed_format_kinds = [kind for kind in FORMATS if kind != IDENTIFIER]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(array_or_empty("spans"), lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = {
        kind: size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in FORMATS
    }
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(spans_by_doc, "doc_id", "left")
        .select(
            *("doc_id", *(counts[kind] for kind in fixed_format_kinds)),
            sha2(format_spans(filter_spans(*fixed_format_kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans(filter_spans(*FORMATS)).alias("spans"),
            counts[IDENTIFIER],
        )
    )
