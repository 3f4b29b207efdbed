"""Sentence-matching licence detection (German et al., 2010) as a map-only Spark SQL transform."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farflung.functions.columns import quoted
from farflung.llm.licence_rules import (
    CATEGORIES,
    LEGAL_WORDS,
    OR_LATER,
    RULES,
    SENTENCE_PATTERNS,
    SHORT_NAMES,
    UNKNOWN,
    UNKNOWN_PATTERN,
    LicenceRule,
)
from farflung.llm.texts import null_to_empty

# Licences are hard-wrapped, so a single newline does not end a sentence. Nor does "v." (version).
_SENTENCE_END = r"[.!?\n](?:(?<=[.!?])(?<!\bv\.)\s|(?<=\n)[ \t\r#*/]*\n)"
_DENIAL = (
    r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed) under"
    r"(?: (?!but\b)\S+){1,8}"
)


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
) -> DataFrame:
    """Add ``sentence_ids``, ``licences`` and ``licence_category`` to every row.

    ``sentence_ids`` lists the identifiers of all legal sentences in order, using ``unknown`` for a
    licensing sentence that matches no pattern or negates a licence. ``licences`` is sorted, and
    ``licence_category`` is their most restrictive category. If no licence is detected, the
    category is ``unknown`` (needs manual review) when there are legal sentences, and ``none``
    otherwise, including for null or empty text.

    Rows are processed independently, so duplicates are allowed. Existing columns with the output
    names are overwritten, and empty input gives empty output. Custom patterns disable the keyword
    prefilter, so every sentence is scanned, which is slower.
    """
    lowercased = docs.select(
        struct("*").alias("row"), lower(null_to_empty(text)).alias("text")
    )
    candidates = split("text", _SENTENCE_END)
    if set(sentences.items()) <= set(SENTENCE_PATTERNS.items()):
        candidates = when(_is_legal(col("text")), F.filter(candidates, _is_legal))
    normalised = transform(coalesce(candidates, array()), _normalise_sentence)
    sentence_ids = flatten(
        transform(normalised, lambda sentence: _identify_sentence(sentence, sentences))
    )
    scanned = lowercased.select("row", sentence_ids.alias("sentence_ids"))
    scanned = scanned.withColumn("matches", _match_rules(col("sentence_ids"), rules))

    strictest_category = get(lit(list(CATEGORIES)), array_min("matches.strictness"))
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    new_cols = {
        "sentence_ids": col("sentence_ids"),
        "licences": sort_array(array_distinct("matches.licence")),
        "licence_category": coalesce(strictest_category, fallback_category),
    }
    passthrough_cols = [
        f"row.{quoted(name)}" for name in docs.columns if name.lower() not in new_cols
    ]
    return scanned.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def _is_legal(text: Column) -> Column:
    return reduce(or_, (text.contains(word) for word in LEGAL_WORDS)) | text.rlike(
        SHORT_NAMES
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise spelling and separate words with single spaces, keeping only version-number dots."""
    for pattern, replacement in (
        (r"©|\(c\)", " copyright "),
        ("licenc", "licens"),
        (r"(gpl[ -]?v?\d(?:\.\d)?)\+", "$1 or later "),
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^\p{L}\p{N}.]+", " "),
        (_DENIAL, "unlicensed"),
    ):
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _identify_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the identifiers of the patterns that match a sentence, ordered by match position."""
    positions = (
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    )
    matched_ids = sort_array(
        F.filter(array(*positions), lambda match: match.place > 0)
    )["name"]

    def apply_unknown_fallback(ids: Column) -> Column:
        informative_ids = array_remove(ids, OR_LATER)
        is_unrelated = (size(informative_ids) == 0) & ~sentence.rlike(UNKNOWN_PATTERN)
        ids_or_unknown = when(size(ids) == 0, lit([UNKNOWN])).otherwise(ids)
        return when(is_unrelated, informative_ids).otherwise(ids_or_unknown)

    # Bind the expression to a lambda argument so that Spark evaluates it only once.
    return transform(array(matched_ids), apply_unknown_fallback)[0]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the matching rules, applying each to the sentences not consumed by earlier rules."""
    rule_array = array(
        *(
            struct(
                lit(rule.licence).alias("licence"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(_sequence_pattern(rule.sequence)).alias("pattern"),
                lit(rule.last_resort).alias("last_resort"),
            )
            for rule in rules
        )
    )
    no_matches = F.slice(rule_array, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        skip_fallback = rule.last_resort & (size(state.found) > 0)
        is_match = rlike(state.rest, rule.pattern) & ~skip_fallback
        remaining = regexp_replace(state.rest, rule.pattern, lit("<>")).alias("rest")
        next_state = struct(remaining, array_append(state.found, rule).alias("found"))
        return when(is_match, next_state).otherwise(state)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(sequence.alias("rest"), no_matches.alias("found"))
    matches = aggregate(rule_array, initial_state, apply_rule).found
    return when(size(sentence_ids) > 0, matches).otherwise(no_matches)


def _sequence_pattern(sequence: str) -> str:
    """Convert a sequence such as ``a|b c?`` to a regex over identifiers encoded as ``<a><c>``."""
    return re.sub(r"([\w|]+)", r"(?:<(?:\1)>)", sequence).replace(" ", "")
