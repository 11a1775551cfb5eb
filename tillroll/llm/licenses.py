"""Sentence-based licence detection in a single scan, without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import with_derived_columns
from tillroll.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS, TERMS, Rule

_UNKNOWN = "-"

# Sentences end at a full stop followed by whitespace, a blank line or the end of a licence tag line. A single newline
# is not a boundary, because licence headers are line-wrapped; neither is the full stop in "v." before a version.
_SENTENCE_END_PATTERN = r"(?<!\bv)\.(?=\s)|\n[^\p{L}\p{N}\n]*+\n"
_TAG_LINE_PATTERN = (
    r"(?m)(?:spdx-license-identifier|^[^\p{L}\p{N}\n]{0,40}+licen[cs]e:)([^\n]*)"
)
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: str = KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document's ``text``.

    Each sentence matching ``keywords`` is normalised to lowercase words and tagged with the id of every matching
    pattern in ``sentences``, so all licences in a list or choice are detected. A line starting with ``License:``
    is treated as an SPDX tag. The resulting id sequence is then matched against ``rules`` from left to right.
    At each position the first matching rule consumes its sentences, so a licence that extends another must be
    listed before it. An unrelated sentence in the middle of a licence prevents a match.

    Adds ``licenses`` (distinct, in order of appearance), ``terms`` (the most restrictive matched, ``unclear`` if
    known sentences match no rule, otherwise ``none``) and ``license_sentences`` (the distinct ids matched). Null
    or empty texts have no licences. Rows are processed independently, so duplicates get the same result and empty
    input returns no rows.
    """
    rule_patterns = [rule.pattern(sentences) for rule in rules]

    def classify_sentence(sentence: Column) -> Column:
        matches = F.regexp_extract_all(
            sentence,
            F.lit("|".join(f"(?:{pattern})" for pattern in sentences.values())),
            0,
        )
        matched_ids = F.transform(
            matches,
            lambda match: _first_match(
                match, zip(sentences.values(), sentences, strict=True)
            ),
        )
        return F.when(F.size(matches) > 0, matched_ids).otherwise(F.lit([_UNKNOWN]))

    def normalise(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(sentence, _NON_WORD_PATTERN, " "))
        return F.when(
            sentence.rlike(keywords), F.replace(words, F.lit("licenc"), F.lit("licens"))
        )

    segments = F.split(
        F.regexp_replace(
            F.lower("text"), _TAG_LINE_PATTERN, ". spdx-license-identifier $1. "
        ),
        _SENTENCE_END_PATTERN,
    )
    text_segments = F.filter(segments, lambda segment: segment.rlike(r"\p{L}"))
    sentence_ids = F.flatten(
        F.transform(F.transform(text_segments, normalise), classify_sentence)
    )
    id_sequence = F.when(
        F.col("text").rlike(f"(?i){keywords}"), sentence_ids
    ).otherwise(F.array().cast("array<string>"))

    def derive_columns(ids: Column) -> dict[str, Column]:
        encoded_ids = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
        statements = F.regexp_extract_all(
            encoded_ids, F.lit("|".join(rule_patterns)), 0
        )
        anchored_patterns = [rf"\A{pattern}\z" for pattern in rule_patterns]
        names = zip(anchored_patterns, (rule.license for rule in rules), strict=True)
        strictness = zip(
            anchored_patterns, (TERMS.index(rule.terms) for rule in rules), strict=True
        )
        max_strictness = F.array_max(
            F.transform(
                statements, lambda statement: _first_match(statement, strictness)
            )
        )
        known_ids = F.array_remove(F.array_distinct(ids), _UNKNOWN)
        fallback_terms = F.when(F.size(known_ids) > 0, "unclear").otherwise("none")
        return {
            "licenses": F.array_distinct(
                F.transform(
                    statements, lambda statement: _first_match(statement, names)
                )
            ),
            "terms": F.coalesce(
                F.get(F.lit(list(TERMS)), max_strictness), fallback_terms
            ),
            "license_sentences": known_ids,
        }

    return with_derived_columns(docs, id_sequence, derive_columns)


def _first_match(text: Column, cases: Iterable[tuple[str, str | int]]) -> Column:
    return F.coalesce(
        *(F.when(text.rlike(pattern), F.lit(value)) for pattern, value in cases)
    )
