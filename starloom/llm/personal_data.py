"""Detect personal data (PII) using fixed formats and context patterns bootstrapped from their matches.

Addresses and numbers that match a validated format are the seeds. Their surrounding words become patterns, which
form a bipartite graph with the identifiers they occur with. Confidence propagates through the graph as in Snowball
(Agichtein and Gravano, 2000): a pattern is scored by its identifiers, and a high-confidence pattern yields new ones,
which in turn support further patterns. Accepted patterns are then matched against all texts to find other slot fillers.
Only built-in Spark functions are used.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.frames import union_all
from starloom.llm.corpus import (
    unused_column_name,
    store,
    select_texts,
    deduplicate_documents,
    bind_once,
    with_text,
    split_words,
)
from starloom.llm.spans import replace_spans, merge_spans, array_or_empty
from starloom.operators.joins import skew_join
from starloom.storage.scratch import release

# The kind assigned to values detected only from their context.
IDENTIFIER = "identifier"
_CONTEXT_CHARS = 64
# Pseudocount of non-PII values added when scoring a pattern, so a single seed is not enough to accept it.
_CONFIDENCE_SMOOTHING = 2
# A candidate slot filler: any word or number, including the punctuation that joins the parts of a handle.
_TOKEN = r"(?:(?<![@_])[@_]++)?[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*+(?:[./@-]++[\p{L}\p{M}\p{N}_]++)*+"
_SEPARATOR = r"[^\p{L}\p{N}\n]"
# Approximate number of texts in the first slot search. Each later batch multiplies the total by the growth factor.
_INITIAL_BATCH_SIZE = 2000
_BATCH_GROWTH_FACTOR = 8


class _Format(NamedTuple):
    """A regex, a required substring used to prefilter texts, and a validator for each match."""

    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        doubled = transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
        total = aggregate(
            doubled,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        return when(length(digits).between(13, 19), total % 10 == 0)

    return bind_once(_extract_digits(value), passes_luhn)


# Possessive quantifiers and lookbehinds don't change what these match. They keep time linear and stack depth bounded.
FORMATS = {
    "email": _Format(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: lit(True),
    ),
    "ip": _Format(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda value: ~value.rlike("25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3}"),
    ),
    "card": _Format(r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number),
    "phone": _Format(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # A string containing a digit, underscore or at sign, plus any following digit groups. Ordinary words and small
    # numbers are excluded, so a match can be treated as the same identifier wherever it occurs.
    IDENTIFIER: _Format(
        r"(?<![\w./@-])[A-Za-z./-]*+[0-9_@][\w./@-]*(?<=[A-Za-z0-9])(?:(?<=[0-9])\x20[0-9]++(?![A-Za-z]))*+",
        "",
        lambda value: (length(value) >= 6) | value.rlike("[A-Za-z]"),
    ),
}


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Find email addresses, IPv4 addresses, card and phone numbers, and identifiers that occur in the same contexts.

    The four formats are matched leftmost and without overlap within a kind; matches that fail validation are dropped.
    ``seeds`` may supply more known identifiers in a ``value`` column. An identifier never overlaps a validated match.
    An ordinary word or small number is reported only if it fills the slot of a pattern that still meets
    ``min_confidence`` with all such fillers counted.

    Returns one row per finding: ``doc_id``, ``kind``, ``start`` and ``end`` (0-based code points, end exclusive),
    ``value`` and ``confidence``. Null or empty texts have no findings. Rows with a null ``doc_id`` are dropped, the
    rest are deduplicated by ``doc_id``, and other columns are ignored. Duplicate texts add no support to a pattern.
    """
    texts = select_texts(docs)
    mentions = store(_extract_mentions(texts))
    validated = mentions.filter(col("kind") != IDENTIFIER)
    all_seeds = (
        validated.select("value")
        if seeds is None
        else validated.select("value").union(seeds.select("value"))
    )
    graph = store(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    trusted, patterns = _bootstrap(graph, all_seeds, iterations, min_confidence)
    discovered = skew_join(
        mentions.filter(col("kind") == IDENTIFIER), trusted, ["value"]
    )
    scored = validated.withColumn("confidence", lit(1.0)).unionByName(discovered)
    fillers = _find_slot_fillers(texts, mentions, patterns, min_confidence)
    findings = store(
        scored.select(
            "doc_id", "kind", "start", "end", "value", "confidence"
        ).unionByName(fillers)
    )
    release(mentions, graph, trusted, patterns, fillers)
    return findings


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[redacted]"
) -> DataFrame:
    """Replace each merged span of findings with ``replacement``, keeping all document columns."""
    spans_col = unused_column_name(docs, "spans")
    merged_spans = merge_spans(
        findings.select("doc_id", "start", "end")
    ).withColumnRenamed("spans", spans_col)
    joined = deduplicate_documents(docs).join(merged_spans, "doc_id", "left")
    return with_text(
        joined,
        when(isnull(spans_col), col("text")).otherwise(
            replace_spans("text", spans_col, replacement)
        ),
    ).drop(spans_col)


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return each trusted ``value`` and each accepted ``pattern``, with its ``confidence``.

    A value's confidence is 1 for a seed, otherwise that of the best pattern it occurs with. A pattern's confidence
    is the mean over ``n_seen`` values, a count that includes the smoothing pseudocount.
    """
    trusted = store(seeds.distinct().withColumn("confidence", lit(1.0)))
    patterns = store(
        graph.selectExpr("pattern", "0D AS confidence", "0L AS n_seen").limit(0)
    )
    smoothed_count = count("*") + _CONFIDENCE_SMOOTHING
    for _ in range(iterations):
        support = skew_join(graph, trusted, ["value"], "left").groupBy("pattern")
        scores = support.agg(
            (F.sum("confidence") / smoothed_count).alias("confidence"),
            smoothed_count.alias("n_seen"),
        )
        previous = trusted, patterns
        patterns = store(scores.filter(col("confidence") >= min_confidence))
        value_scores = (
            skew_join(graph, patterns, ["pattern"])
            .select("value", "confidence")
            .union(trusted)
        )
        trusted = store(
            value_scores.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        release(*previous)
    return trusted, patterns


def _find_slot_fillers(
    texts: DataFrame, mentions: DataFrame, patterns: DataFrame, min_confidence: float
) -> DataFrame:
    """Materialize findings for tokens that fill the slot of an accepted pattern and are not already mentions.

    Each pattern is rescored with these tokens counted, so a pattern like ``of the``, which precedes a few seeds and
    many ordinary words, flags none of those words. More tokens can only lower a score, so the texts are scanned in
    growing batches, each using only the patterns that still meet ``min_confidence``. This gives the same findings as
    a single scan, without enumerating every slot of a pattern that has already been rejected.
    """
    mention_spans = store(merge_spans(mentions.select("doc_id", "start", "end")))
    token_key = ["doc_id", "offset", "number"]
    matches = []
    accepted = store(patterns.select("pattern", "confidence"))
    for batch in _growing_batches(texts):
        matches.append(
            _match_slots(
                _extract_tokens(batch, mention_spans),
                accepted.select("pattern"),
                token_key,
            )
        )
        counts = (
            union_all(matches)
            .groupBy("pattern")
            .agg(count_distinct("value").alias("n_more"))
        )
        pattern_stats = patterns.join(counts, "pattern", "left").fillna(0, "n_more")
        scores = pattern_stats.selectExpr(
            "pattern", "confidence * n_seen / (n_seen + n_more) AS confidence"
        )
        release(accepted)
        accepted = store(scores.filter(col("confidence") >= min_confidence))
    scored_matches = skew_join(
        union_all(matches).select(*token_key, "pattern"), accepted, ["pattern"]
    )
    hits = store(
        scored_matches.groupBy(*token_key).agg(F.max("confidence").alias("confidence"))
    )

    end = col("offset") + F.sum("width").over(
        Window.partitionBy("doc_id", "offset").orderBy("number")
    )
    tokens = (
        _extract_tokens(texts.join(hits, "doc_id", "left_semi"), mention_spans)
        .withColumn("end", end)
        .join(hits, token_key)
    )
    start = (col("end") - length("value")).alias("start")
    fillers = store(
        tokens.select(
            "doc_id", lit(IDENTIFIER).alias("kind"), start, "end", "value", "confidence"
        )
    )
    release(mention_spans, *matches, accepted, hits)
    return fillers


def _growing_batches(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of increasing size that cover every text exactly once, assigned by a hash of ``doc_id``."""
    total = max(texts.count(), 1)
    bucket = pmod(xxhash64("doc_id"), lit(total))
    start, end = 0, _INITIAL_BATCH_SIZE
    while start < total:
        yield texts.filter((bucket >= start) & (bucket < end))
        start, end = end, end * _BATCH_GROWTH_FACTOR


def _match_slots(
    tokens: DataFrame, patterns: DataFrame, token_key: list[str]
) -> DataFrame:
    """Materialize each token's ``token_key`` columns and ``value``, with one row per ``pattern`` it matches."""
    anchors = store(
        patterns.select(
            regexp_extract("pattern", r"(\p{L}++)(?: _ |:)", 1).alias("anchor")
        ).distinct()
    )
    anchor = regexp_extract(
        lower(right("near", lit(_CONTEXT_CHARS))), rf"(\p{{L}}++){_SEPARATOR}*+\z", 1
    )
    candidates = skew_join(tokens.withColumn("anchor", anchor), anchors, ["anchor"])
    token_patterns = _context_patterns(concat("far", "near"), col("after"))
    slots = candidates.select(
        *token_key, "value", explode(token_patterns).alias("pattern")
    )
    matches = store(skew_join(slots, patterns, ["pattern"]))
    release(anchors)
    return matches


def _extract_tokens(texts: DataFrame, excluded_spans: DataFrame) -> DataFrame:
    """Return each token outside ``excluded_spans``, with its index (``number``) in the segment starting at ``offset``.

    ``far`` and ``near`` cover the two preceding tokens, and ``after`` covers the next one. ``width`` is the length of
    the token plus the gap before it.
    """
    spans = array_or_empty("spans")
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length("text")))

    def extract_segment(start: Column, end: Column) -> Column:
        return struct(
            start.alias("offset"),
            substr("text", start + 1, end - start).alias("stretch"),
        )

    def lag_array(name: str, steps: int) -> Column:
        return concat(lit([""] * steps), name).alias(f"{name}_{steps}")

    def lead_array(name: str) -> Column:
        return F.slice(name, 2, size(name)).alias(f"next_{name}")

    preceding = (lag_array("value", 2), lag_array("gap", 1), lag_array("value", 1))
    contexts = arrays_zip(
        *preceding, "gap", "value", lead_array("gap"), lead_array("value")
    )
    return (
        texts.join(excluded_spans, "doc_id", "left")
        .select("doc_id", inline(zip_with(starts, ends, extract_segment)))
        .select(
            "doc_id",
            "offset",
            split_words("stretch", _TOKEN).alias("value"),
            split("stretch", _TOKEN).alias("gap"),
        )
        .select("doc_id", "offset", posexplode(contexts).alias("number", "at"))
        .filter(isnotnull("at.value"))
        .select(
            *("doc_id", "offset", "number", "at.value"),
            (length("at.gap") + length("at.value")).alias("width"),
            concat("at.value_2", "at.gap_1").alias("far"),
            concat("at.value_1", "at.gap").alias("near"),
            concat_ws("", "at.next_gap", "at.next_value").alias("after"),
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return every valid format match with its offsets and context patterns."""
    matches = concat(*(_extract_matches(col("text"), kind) for kind in FORMATS))
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    valid = (
        texts.filter(col("text").rlike("[0-9_@]"))
        .select("doc_id", inline(matches))
        .repartition("doc_id")
        .withColumn("end", F.sum(col("skipped") + length("value")).over(match_window))
        .withColumn("start", col("end") - length("value"))
        .filter("is_valid")
    )
    is_fixed_format = col("kind") != IDENTIFIER
    doc_window = Window.partitionBy("doc_id")
    prev_end = F.max(when(is_fixed_format, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(when(is_fixed_format, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return (
        valid.withColumn(
            "overlaps",
            coalesce((prev_end > col("start")) | (next_start < col("end")), lit(False)),
        )
        .filter(is_fixed_format | ~col("overlaps"))
        .select("doc_id", "kind", "start", "end", "value", "patterns")
    )


def _extract_matches(text: Column, kind: str) -> Column:
    """Return an array of a format's matches. Spark reports no offsets, so they are derived from the split gaps."""
    pattern, required_text, is_valid = FORMATS[kind]

    def to_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                is_valid(value).alias("is_valid"),
                length(gaps[index]).alias("skipped"),
                _context_patterns(gaps[index], gaps[index + 1]).alias("patterns"),
            ),
        )

    def to_structs_or_null(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: to_structs(values, gaps)),
        )

    matches = when(
        text.contains(required_text),
        bind_once(regexp_extract_all(text, lit(pattern), 0), to_structs_or_null),
    )
    return coalesce(matches, array())


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two preceding words, the word on either side and a label like ``tel:``, where present."""
    before = lower(right(before, lit(_CONTEXT_CHARS)))
    after = lower(left(after, lit(_CONTEXT_CHARS)))

    def extract_word(context: Column, pattern: str) -> Column:
        return get(regexp_extract_all(context, lit(pattern), 1), 0)

    last = extract_word(before, rf"(\p{{L}}++){_SEPARATOR}*+\z")
    second_last = extract_word(
        before, rf"(\p{{L}}++){_SEPARATOR}++\p{{L}}++{_SEPARATOR}*+\z"
    )
    label = extract_word(before, rf"(\p{{L}}++)[\x20.]*+[:=]{_SEPARATOR}*+\z")
    following = extract_word(after, rf"^{_SEPARATOR}*+(\p{{L}}++)")
    slot, space = lit(" _ "), lit(" ")
    return array_compact(
        array(
            concat(second_last, space, last, slot),
            concat(last, slot, following),
            concat(label, lit(":")),
        )
    )
