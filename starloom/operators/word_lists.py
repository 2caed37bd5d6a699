"""Match text columns against word and term lists.

A short list is inlined into one expression, so the texts are never shuffled. A list longer than
``spark.starloom.inlineListRows`` stays distributed and is joined, with the same result.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from starloom import settings
from starloom.functions import optimization_barrier
from starloom.functions.text import words
from starloom.operators.joins import skew_join
from starloom.storage.scratch import materialize

_ANCHOR_LENGTH = 4


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    limit = settings.inline_list_rows(df.sparkSession)
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def count_polar_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``positive_words`` and ``negative_words`` counts for each ``text``, using the lexicon for its ``lang``.

    Both are null if the language is missing from the lexicon (word, lang, is_positive).
    """
    entries = _collect_if_small(lexicon)
    if entries is None:
        return _count_sentiment_words_by_join(materialize(texts), lexicon)
    vocabulary = defaultdict(list)
    for entry in entries:
        vocabulary[entry.lang, entry.is_positive].append(entry.word)

    def count_occurrences(lang: str, is_positive: bool) -> Column:
        matches = F.filter(
            "_words", lambda word: word.isin(vocabulary[lang, is_positive])
        )
        return when(col("lang") == lang, size(matches))

    languages = sorted({entry.lang for entry in entries})
    counts = {
        name: coalesce(
            *(count_occurrences(lang, is_positive) for lang in languages),
            lit(None).cast("int"),
        )
        for name, is_positive in (("positive_words", True), ("negative_words", False))
    }
    return texts.withColumn("_words", words("text")).withColumns(counts).drop("_words")


def _count_sentiment_words_by_join(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    hashed_texts = texts.withColumn("_text_key", sha2("text", 256))
    distinct_texts = hashed_texts.select("lang", "_text_key", "text").distinct()
    tokens = materialize(
        distinct_texts.select("lang", "_text_key", explode(words("text")).alias("word"))
    )
    counts = (
        skew_join(tokens, lexicon, ["lang", "word"])
        .groupBy("lang", "_text_key")
        .agg(
            count_if("is_positive").alias("_positive"),
            count_if(~col("is_positive")).alias("_negative"),
        )
    )
    language_defaults = lexicon.select("lang", lit(0).alias("_none")).distinct()
    with_defaults = skew_join(hashed_texts, language_defaults, ["lang"], "left")
    with_counts = skew_join(
        with_defaults, materialize(counts), ["lang", "_text_key"], "left"
    )
    return with_counts.select(
        *texts.columns,
        coalesce("_positive", "_none").cast("int").alias("positive_words"),
        coalesce("_negative", "_none").cast("int").alias("negative_words"),
    )


def match_terms(texts: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """Find case-insensitive substring matches of ``terms`` (term_no, term) in each ``text``.

    Returns the unique ``key`` of each matching text with last_term and first_term (by term_no) and term_count.
    Duplicate terms count once.
    """
    term_struct = struct("term_no", "term")
    first_and_last = (
        F.min(term_struct).alias("first"),
        F.max(term_struct).alias("last"),
    )
    unique_terms = terms.groupBy(lower("term").alias("needle")).agg(*first_and_last)
    lower_texts = texts.filter(isnotnull("text")).select(
        key, lower("text").alias("haystack")
    )
    term_array = _to_array_literal(unique_terms)
    matches = (
        _match_terms_by_prefix_join(materialize(lower_texts), unique_terms, key)
        if term_array is None
        else _match_terms_by_scan(lower_texts, term_array, key)
    )
    return matches.selectExpr(
        key,
        "last.term AS last_term",
        "first.term AS first_term",
        "int(terms) AS term_count",
    )


def _to_array_literal(df: DataFrame) -> Column | None:
    """Convert a DataFrame to a literal array of structs, or return None if it is too large to inline."""
    json_rows = _collect_if_small(df.select(to_json(struct("*"))))
    if json_rows is None:
        return None
    return from_json(
        lit(f"[{','.join(entry for (entry,) in json_rows)}]"), ArrayType(df.schema)
    )


def _match_terms_by_scan(texts: DataFrame, term_array: Column, key: str) -> DataFrame:
    """Check every text against every term in an inlined array."""
    with_barrier = texts.withColumn("haystack", optimization_barrier("haystack"))
    matches = F.filter(term_array, lambda term: contains("haystack", term["needle"]))
    matched_texts = with_barrier.select(
        key, optimization_barrier(matches).alias("found")
    ).filter("size(found) > 0")
    last_and_first = (
        "array_max(found.last) AS last",
        "array_min(found.first) AS first",
    )
    return matched_texts.selectExpr(key, *last_and_first, "size(found) AS terms")


def _match_terms_by_prefix_join(
    texts: DataFrame, terms: DataFrame, key: str
) -> DataFrame:
    """Join term prefixes to each text's character n-grams, then verify the candidates against the full term."""
    prefixed_terms = materialize(
        terms.withColumn("anchor", substring("needle", 1, _ANCHOR_LENGTH))
    )
    lengths = [
        length
        for (length,) in prefixed_terms.select(F.length("anchor")).distinct().collect()
    ]
    substrings = [
        regexp_extract_all("haystack", lit(rf"(?s)(?=(.{{{length}}}))"), 1)
        for length in lengths or [0]
    ]
    ngrams = texts.select(
        key, explode(array_distinct(concat(*substrings))).alias("anchor")
    )
    matches = (
        skew_join(ngrams, prefixed_terms, ["anchor"])
        .join(texts, key)
        .filter(contains("haystack", "needle"))
    )
    last_and_first = (F.max("last").alias("last"), F.min("first").alias("first"))
    return matches.groupBy(key).agg(*last_and_first, count("*").alias("terms"))
