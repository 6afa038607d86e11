"""Licence detection by sentence matching and rules (German, Manabe and Inoue, 2010), using only column expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from cityreach.llm.expressions import evaluate_once
from cityreach.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often line-wrapped, so a single newline ends a sentence only after an SPDX tag. "v. 2.0" is not split.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)\s|\n(?:[\s#*/]*\n|(?<=identifier: [^\n]{1,40}\n))"
)
_NORMALISATION_STEPS = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
    (r"(?:\bversion |\bv ?)(?=\d)", ""),
    (r"gplv?(?=\d)", "gpl "),
    # Mask negations such as "not licensed under" so they do not match as grants.
    (
        r"\b(?:not|never|no longer|isn t) (?:\w+ ){0,2}(?:under|subject to|governed by|into|in|to)\b",
        "denied",
    ),
)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Scan ``text`` and return each ``doc_id`` with its detected ``licenses``, ``category`` and ``sentence_ids``.

    Sentences without a legal keyword are skipped. An unmatched sentence that mentions licensing or redistribution
    is labelled ``unknown``, and rules cannot match across it. The category is the most restrictive among the detected
    licences. If there are none, it is ``proprietary`` if all rights are reserved, ``unknown`` if there are other
    sentence IDs, and otherwise ``none``, including for null or empty text. No shuffle is required.
    """
    with_ids = docs.select(
        "doc_id",
        evaluate_once(
            lower("text"), lambda text: _match_sentence_ids(text, patterns)
        ).alias("ids"),
    )
    with_rules = with_ids.withColumn("rules", _match_rules(col("ids"), rules))
    return with_rules.select(
        "doc_id",
        array_sort(array_distinct("rules.license")).alias("licenses"),
        when(size("rules") > 0, lit(list(CATEGORIES))[array_max("rules.strictness")])
        .when(array_contains("ids", "all-rights-reserved"), "proprietary")
        .when(size("ids") > 0, UNKNOWN)
        .otherwise("none")
        .alias("category"),
        col("ids").alias("sentence_ids"),
    )


def _contains_legal_stem(text: Column) -> Column:
    return reduce(lambda acc, stem: acc | text.contains(stem), LEGAL_STEMS, lit(False))


def _normalise(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, step: regexp_replace(text, *step),
            _NORMALISATION_STEPS,
            sentence,
        )
    )


def _match_sentence_ids(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the legal sentences in lowercased ``text``. Each clause of a sentence can yield its own ID."""

    def match_sentence(sentence: Column) -> Column:
        matches = (
            struct(
                regexp_instr(sentence, lit(rf"\b(?:{pattern})(?!\S)")).alias("at"),
                lit(sentence_id).alias("id"),
            )
            for sentence_id, pattern in patterns.items()
        )
        matched_ids = sort_array(
            F.filter(array(*matches), lambda match: match.at > 0)
        ).id
        mentions_licensing = sentence.rlike("licens|redistribut")
        return evaluate_once(
            matched_ids,
            lambda ids: when(
                (size(ids) == 0) & mentions_licensing, lit([UNKNOWN])
            ).otherwise(ids),
        )

    legal_sentences = F.filter(
        split(
            when(_contains_legal_stem(text), text).otherwise(""), _SENTENCE_END_PATTERN
        ),
        _contains_legal_stem,
    )
    return flatten(transform(transform(legal_sentences, _normalise), match_sentence))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules matching the IDs, encoded as ``<a><b>``. Rules run in order and replace matches with markers."""
    rule_structs = array(
        *(
            struct(
                lit(
                    "".join(f"<{sentence_id}>" for sentence_id in rule.sentences)
                ).alias("sequence"),
                lit(f"[{rule_idx}]").alias("mark"),
                lit(rule.license).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
            )
            for rule_idx, rule in enumerate(rules)
        )
    )
    return aggregate(
        rule_structs,
        concat(lit("<"), array_join(sentence_ids, "><"), lit(">")),
        lambda acc, rule: replace(acc, rule.sequence, rule.mark),
        lambda acc: F.filter(rule_structs, lambda rule: acc.contains(rule.mark)),
    )
