"""Detect and mask personally identifiable information (PII) using only built-in Spark functions.

Regexes with validators find email addresses, IP addresses, card numbers and phone numbers, which
serve as seeds. Lexical patterns are induced from the surrounding words, and bootstrapping finds
other identifiers in high-confidence patterns, such as an account number after "reach me at".
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from earlytally.llm.bootstrap import ConfidenceConfig, expand_seeds
from earlytally.llm.corpus import document_key, read_corpus_table, select_texts
from earlytally.scratch import stage

LEARNED_KIND = "identifier"

_PII_SPANS_DDL = (
    "array<struct<kind: string, start: long, end: long, confidence: double>>"
)
_CONTEXT_CHARS = 48
# Shorter values, such as "42", count as the same instance only if their context words also match.
_MIN_UNAMBIGUOUS_CHARS = 6


class PiiKind(NamedTuple):
    """A PII category, with its regex and the validator that matches must pass."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "")
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    luhn_sum = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return length(_extract_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    PiiKind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    PiiKind("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card),
    PiiKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# Match only cased letters, since caseless scripts often have no space before a number.
_ALNUM = r"[0-9\p{LC}]"
_TOKEN_START = rf"(?<!{_ALNUM})(?<!{_ALNUM}[._/-])"
_DIGIT_GROUP = (
    r"(?:\(\+?[0-9]++\)"
    r"|(?![0-9]++(?:\.[0-9]++){3})[0-9](?:[./-]?+[0-9])*+(?!@|(?:_++|[./-])?+[0-9\p{LC}]))"
)

# Candidates for learned patterns to extract. A token consists of alphanumeric runs joined by
# punctuation. It needs a digit, underscore, dot or leading @ to distinguish it from a plain word.
_TOKEN_KIND = PiiKind(
    "token",
    rf"{_TOKEN_START}(?:@_*+|(?={_ALNUM})(?=(?:\p{{LC}}++[/-]?+)*+(?:[0-9]|(?:_++|\.){_ALNUM})))"
    rf"{_ALNUM}(?:(?:_++|[./-])?+{_ALNUM})*+",
    isnotnull,
)
_DIGIT_GROUPS_KIND = PiiKind(
    "digit groups",
    rf"(?=[0-9(+]){_TOKEN_START}\+?{_DIGIT_GROUP}(?:\h*+(?:[/-]\h*+)?+{_DIGIT_GROUP})++",
    isnotnull,
)
_ALL_KINDS = (*BASE_KINDS, _TOKEN_KIND, _DIGIT_GROUPS_KIND)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII counts by kind and the span locations for each document."""
    return summarize_spans(find_pii(read_corpus_table(spark, data_dir, "documents")))


def summarize_spans(doc_spans: DataFrame) -> DataFrame:
    """Return counts by base kind, a digest of the base spans, and all spans as kind:start:end."""

    def filter_spans(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("spans", lambda span: predicate(span["kind"]))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(name: str) -> Column:
        return (
            size(filter_spans(lambda kind: kind == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return doc_spans.select(
        "doc_id",
        *[count_spans(kind.name) for kind in BASE_KINDS],
        sha2(format_spans(filter_spans(lambda kind: kind != LEARNED_KIND)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: ConfidenceConfig = ConfidenceConfig(),
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for every row.

    Spans are (kind, start, end, confidence), sorted by kind and then start. Offsets are in code
    points, and the end is exclusive. Each base kind takes its leftmost non-overlapping matches and
    drops those that fail validation. Learned spans have the kind `identifier` and never overlap
    another span. They cover tokens with a digit, handles and spaced digit groups, but not plain
    words. `seeds` may list additional known identifiers in a `value` column, matched
    case-insensitively.

    Null or empty text has no spans, and long texts are not truncated. Duplicate rows and null ids
    get spans like any other row, but duplicates add no evidence for bootstrapping. Other columns
    are ignored, and empty input gives empty output.
    """
    kind_order = lit([*(kind.name for kind in BASE_KINDS), LEARNED_KIND])
    span = struct("kind", "start", "end", "confidence").alias("span")
    ranked_span = struct(array_position(kind_order, col("kind")), span)
    spans = _find_spans(docs, seeds, config).groupBy("key")
    spans = spans.agg(array_sort(collect_list(ranked_span))["span"].alias("spans"))
    return (
        select_texts(docs)
        .select("doc_id", document_key().alias("key"))
        .join(stage(spans), "key", "left")
        .select(
            "doc_id", coalesce("spans", array().cast(_PII_SPANS_DDL)).alias("spans")
        )
    )


def mask_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: ConfidenceConfig = ConfidenceConfig(),
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Everything else is
    unchanged, including null text.
    """
    doc_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = when(col("start") >= col("resume"), struct("start", "resume", "kind"))
    redactions = (
        _find_spans(docs, seeds, config)
        .withColumn("resume", coalesce(prev_max_end, lit(0)))
        .groupBy("key")
        .agg(
            array_sort(collect_list(redaction)).alias("cuts"),
            F.max("end").alias("tail"),
        )
    )
    # Slice a character array, because each substring call would rescan the text from the start.
    masked = expr(
        """transform(array(split(row.text, '')), chars -> array_join(transform(cuts, cut ->
               array_join(slice(chars, cut.resume + 1, cut.start - cut.resume), '')
               || '[' || upper(cut.kind) || ']'), ''))[0] || substring(row.text, tail + 1)"""
    )
    text = when(isnull("cuts"), col("row.text")).otherwise(masked)
    return (
        docs.select(document_key().alias("key"), struct("*").alias("row"))
        .join(stage(redactions), "key", "left")
        .select(inline(array(col("row").withField("text", text))))
    )


def _find_spans(
    docs: DataFrame, seeds: DataFrame | None, config: ConfidenceConfig
) -> DataFrame:
    """Find the mentions of seeds and of the instances bootstrapped from them."""
    mentions = stage(_extract_mentions(docs))
    seed_instances = mentions.filter(col("kind") != LEARNED_KIND).select("instance")
    if seeds is not None:
        seed_mentions = mentions.join(
            seeds.select(_value_hash()), "value_hash", "left_semi"
        )
        seed_instances = seed_instances.unionByName(seed_mentions.select("instance"))
    edges = mentions.select(explode("patterns").alias("pattern"), "instance")
    # A run of digit groups and a token inside it may both match; keep only the longer span.
    doc_window = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        mentions.join(expand_seeds(edges, seed_instances, config), "instance")
        .withColumn("covered", coalesce(prev_max_end, lit(0)))
        .filter((col("kind") != LEARNED_KIND) | (col("end") > col("covered")))
        .select("key", "kind", "start", "end", col("confidence").cast("double"))
    )


def _value_hash() -> Column:
    return xxhash64(lower("value")).alias("value_hash")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid base matches and the candidates outside them, with offsets and patterns."""
    kind_window = Window.partitionBy("key", "kind").orderBy("number")
    forward_window = Window.partitionBy("key").orderBy("start")
    reverse_window = Window.partitionBy("key").orderBy(desc("start"))
    is_base = col("kind").isin([kind.name for kind in BASE_KINDS])
    overlaps_base = (
        F.max(when(is_base, col("end"))).over(forward_window) > col("start")
    ) | (F.min(when(is_base, col("start"))).over(reverse_window) < col("end"))
    is_short = (col("kind") == _TOKEN_KIND.name) & (
        col("length") < _MIN_UNAMBIGUOUS_CHARS
    )
    groups_end = F.max(when(col("kind") == _DIGIT_GROUPS_KIND.name, col("end"))).over(
        forward_window
    )
    is_fragment = is_short & (groups_end >= col("end"))
    instance = when(
        is_base | (col("length") >= _MIN_UNAMBIGUOUS_CHARS), col("value_hash")
    )
    return (
        _extract_matches(docs)
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum(col("gap") + col("length")).over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .filter("is_valid")
        .withColumn(
            "wanted", is_base | ~coalesce(overlaps_base | is_fragment, lit(False))
        )
        .filter("wanted")
        .withColumn("instance", instance.otherwise(xxhash64("value_hash", "patterns")))
        .withColumn("kind", when(is_base, col("kind")).otherwise(LEARNED_KIND))
        .select("key", "kind", "start", "end", "value_hash", "instance", "patterns")
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract all matches of each kind, with their index (`number`) and `gap` from the previous one."""
    matches_by_kind = [
        struct(
            lit(kind.name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("value"),
            split("text", kind.pattern).alias("before"),
        )
        for kind in _ALL_KINDS
    ]
    checks = [
        when(col("kind") == kind.name, kind.is_valid(col("value")))
        for kind in _ALL_KINDS
    ]
    return (
        select_texts(docs)
        .filter(col("text").rlike(r"[0-9@_]|\.\p{LC}"))
        .select(document_key().alias("key"), "text")
        .select("key", inline(array(*matches_by_kind)))
        .withColumn("after", F.slice("before", 2, size("value")))
        .selectExpr(
            "key",
            "kind",
            "posexplode(arrays_zip(value, before, after)) AS (number, hit)",
        )
        .select("key", "kind", "number", "hit.*")
        .filter(col("value").isNotNull())
        .select(
            "key",
            "kind",
            "number",
            length("before").alias("gap"),
            length("value").alias("length"),
            coalesce(*checks).alias("is_valid"),
            _value_hash(),
            _context_pattern_hashes().alias("patterns"),
        )
    )


def _context_pattern_hashes() -> Column:
    """Hash a match's context patterns: one word before, two before, one on each side, two after."""

    def tokenize(context: Column) -> Column:
        normalized = regexp_replace(lower(context), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)

    words_before = tokenize(F.right("before", lit(_CONTEXT_CHARS)))
    words_after = tokenize(F.left("after", lit(_CONTEXT_CHARS)))
    far_left, left, right, far_right = (
        try_element_at(words_before if offset < 0 else words_after, lit(offset))
        for offset in (-2, -1, 1, 2)
    )
    patterns = array(
        concat(left, lit(" _")),
        concat(far_left, lit(" "), left, lit(" _")),
        concat(left, lit(" _ "), right),
        concat(lit("_ "), right, lit(" "), far_right),
    )
    return transform(array_compact(patterns), lambda pattern: xxhash64(pattern))
