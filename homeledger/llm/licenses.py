"""Detect the licenses under which a document was published.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). The text is split into sentences, each sentence is normalized and
mapped to a license sentence ID, and the ID sequence is matched against ordered rules. A license
with an added, removed or reordered clause therefore matches no rule, and is reported as
unexplained rather than misclassified as the original. The scan uses only row-level Spark
expressions and requires no shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm import license_catalog as catalog
from homeledger.llm.license_catalog import Passage, Rule

# Line wrapping varies, so a single line break is treated as a space. However, notices often follow
# text with no closing period, so these phrases also start a new sentence.
_SENTENCE_START_PATTERN = (
    r"Copyright\W|(?:Licen[cs]ed|Released)\W+under|Permission\W+(?:is|to)\b|Redistributions?\s"
    r"|This\s|All\W+[Rr]ights|Alle\W+Rechte|Tous\W+droits|Todos\W+los"
)
_BEFORE_SENTENCE_START_PATTERN = rf"[ \t\n](?=[A-Z])(?={_SENTENCE_START_PATTERN})(?<!(?i:not|never|longer)\W{{1,20}})"
# Start with a single character class, which the regex engine can scan for fastest.
_SENTENCE_END_PATTERN = r"[.!?:\n](?:(?<=\n)[^\p{L}\p{N}\n]*+\n|(?<!\n|\b(?:[vV]|Inc|Ltd|Corp)\.)[\x22')]?\s)"
# A license field ends at the line break unless an AND, OR or WITH operator continues it.
_LICENSE_FIELD_PATTERN = (
    r"(SPDX-License-Identifier|Licen[cs]e(?<=(?:\A|\n)[^\p{L}\n]{0,20}Licen[cs]e)):\s*+"
    r"((?:[^\n]++|\n(?=[^\p{L}\n]*+(?:AND|OR|WITH)\b)|(?<=AND|OR|WITH)\n)*+)"
)
# Fallback sentence IDs: unrelated text, a possible condition, and unrecognized license text.
_PROSE = "prose"
_CONDITION = "condition"
_UNKNOWN = "unknown"
_PROSE_GAP_PATTERN = f"(?:<{_PROSE}>){{0,2}}"
_UNEXPLAINED_PATTERN = (
    f"<(?!(?:{_PROSE}|{_CONDITION}|copyright|rule)>)"
    f"|<rule>{_PROSE_GAP_PATTERN}<{_CONDITION}>|<{_CONDITION}>(?={_PROSE_GAP_PATTERN}(?:<copyright>)?<rule>)"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = tuple(catalog.RULES),
    key: str = "doc_id",
    passages: Mapping[str, Passage] = catalog.PASSAGES,
) -> DataFrame:
    """Return ``key``, sorted ``licenses``, ``usage``, ``sentences`` and ``n_unexplained`` per row.

    The full text is scanned. ``sentences`` lists the IDs of license-related sentences in order.
    Those that match no rule count as unexplained, as does a condition near a license. ``usage`` is
    the most restrictive category among the licenses, and at best ``unknown`` if anything is
    unexplained. It is ``unstated`` when there are no licenses and nothing is unexplained, including
    for null or empty ``text``. Rows are processed independently, so duplicate rows, null keys and
    empty inputs pass through. Other columns are ignored.
    """
    rule_patterns = [(rule.license, _build_sequence_pattern(rule)) for rule in rules]
    masked_sequence = F.regexp_replace(
        "sequence", _build_alternation(rule_patterns), "<rule>"
    )
    granted = F.array_remove("found", catalog.ALL_RIGHTS_RESERVED)
    sentences_sql = r"filter(split(stream, '[|]'), s -> s RLIKE r'\p{L}{2}')"
    joined_ids = F.expr(
        f"'<' || array_join(array_append(ids, '{_PROSE}'), '><') || '>'"
    )
    # No rule matches across prose, so collapse long runs of it to shorten the search.
    sequence = F.regexp_replace(joined_ids, f"(?:<{_PROSE}>){{4,}}+", f"<{_PROSE}>" * 3)
    return (
        docs.select(
            F.col(key).alias("id"), _normalize_sentences(F.col("text")).alias("stream")
        )
        .withColumn("stream", _replace_known_passages("stream", passages))
        .selectExpr(
            "id",
            f"flatten(transform({sentences_sql}, s -> {_build_sentence_ids_sql('s')})) AS ids",
        )
        .withColumn("sequence", sequence)
        .select(
            "id",
            F.array_sort(
                F.array_distinct(
                    F.expr(_build_all_matches_sql("sequence", rule_patterns))
                )
            ).alias("found"),
            F.array_remove(F.array_remove("ids", _PROSE), _CONDITION).alias(
                "sentences"
            ),
            F.regexp_count(masked_sequence, F.lit(_UNEXPLAINED_PATTERN)).alias(
                "n_unexplained"
            ),
        )
        .withColumn(
            "licenses", F.when(F.size(granted) > 0, granted).otherwise(F.col("found"))
        )
        .select(
            F.col("id").alias(key),
            "licenses",
            _classify_usage(),
            "sentences",
            "n_unexplained",
        )
    )


def _normalize_sentences(text: Column) -> Column:
    """Return lowercase, pipe-delimited sentences with punctuation and URLs removed.

    The British spelling "licence" is normalized to "license".
    """
    fields_delimited = F.when(
        text.contains("Licen"),
        F.regexp_replace(text, _LICENSE_FIELD_PATTERN, "|$1 $2|"),
    )
    starts_delimited = F.regexp_replace(
        F.coalesce(fields_delimited, text, F.lit("")),
        _BEFORE_SENTENCE_START_PATTERN,
        " |",
    )
    normalized = F.lower(F.regexp_replace(starts_delimited, _SENTENCE_END_PATTERN, "|"))
    for pattern, replacement in [
        (r"http(?<=\bhttp)s?://[^\s|]*+", ""),
        (r"\+(?<=[0-9]\+)", " or later "),
        (r"[^a-z |](?<![\p{L}\p{N}])", " "),
        (r"[ |](?:(?<=(\|))[ |]*+| *+(\|)[ |]*+|( )++)", "$1$2$3"),
    ]:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.replace(F.trim(normalized), F.lit("licenc"), F.lit("licens"))


def _replace_known_passages(text_col: str, passages: Mapping[str, Passage]) -> Column:
    """Replace each known passage with a ``#name`` marker, which cannot occur in normalized text."""
    candidate_pattern = "|".join(
        f"{passage.opening.replace(' ', '[ |]')}.{{{passage.length - len(passage.opening)}}}"
        for passage in passages.values()
    )
    prefilter_sql = _build_contains_any_sql(
        text_col, sorted({passage.opening.split()[0] for passage in passages.values()})
    )
    digest_cases = " ".join(
        f"WHEN '{passage.digest}' THEN '|#{name}|'"
        for name, passage in passages.items()
    )
    return F.expr(
        f"""aggregate(
        if({prefilter_sql}, array_distinct(regexp_extract_all({text_col}, r'{candidate_pattern}', 0)), array()),
        {text_col},
        (so_far, passage) -> replace(so_far, passage,
            CASE left(sha2(translate(passage, '|', ' '), 256), 16) {digest_cases} ELSE passage END))"""
    )


def _build_sentence_ids_sql(sentence: str) -> str:
    """Build SQL for a sentence's array of IDs. Only multi-license notices have more than one."""
    name_patterns = [
        (notice, rf"\b(?:{pattern})\b")
        for notice, pattern in catalog.NOTICE_NAME_PATTERNS.items()
    ]
    masked_sentence = (
        f"regexp_replace({sentence}, r'{_build_alternation(name_patterns)}', '@')"
    )
    sentence_patterns = [
        (name, f"^(?:{pattern})$")
        for name, pattern in catalog.SENTENCE_PATTERNS.items()
    ]
    condition_predicates = [
        rf"' ' || {sentence} RLIKE r' (?:{pattern})\b'"
        for pattern in catalog.CONDITION_PATTERNS
    ]
    # Use regexp_instr: inside a lambda, RLIKE would decode the long combined pattern per sentence.
    return f"""CASE
        WHEN startswith({sentence}, '#') THEN array(substr({sentence}, 2))
        WHEN regexp_instr({sentence}, r'^(?:{_build_alternation(catalog.SENTENCE_PATTERNS.items())})$') > 0
            THEN array({_build_first_match_sql(sentence, sentence_patterns)})
        WHEN ({_build_contains_any_sql(sentence, catalog.NOTICE_KEYWORDS)})
            AND {masked_sentence} RLIKE r'^(?:{catalog.NOTICE_SENTENCE_PATTERN})$'
            THEN {_build_all_matches_sql(sentence, name_patterns)}
        WHEN {_build_contains_any_sql(sentence, catalog.LEGAL_KEYWORDS)} THEN array('{_UNKNOWN}')
        WHEN {" AND ".join(condition_predicates)} THEN array('{_CONDITION}')
        ELSE array('{_PROSE}')
    END"""


def _build_contains_any_sql(text: str, words: Iterable[str]) -> str:
    return " OR ".join(f"contains({text}, '{word}')" for word in words)


def _build_sequence_pattern(rule: Rule) -> str:
    token_patterns = [
        f"(?:<(?:{'|'.join(map(re.escape, token.rstrip('?').split('|')))})>)"
        + "?" * ("?" in token)
        for token in rule.sentences.split()
    ]
    return "".join(token_patterns)


def _build_alternation(named_patterns: Iterable[tuple[str, str]]) -> str:
    return "|".join(pattern for _, pattern in named_patterns)


def _build_first_match_sql(text: str, named_patterns: Iterable[tuple[str, str]]) -> str:
    """Build SQL that returns the name of the first pattern that matches ``text``."""
    cases = [
        f"WHEN {text} RLIKE r'{pattern}' THEN '{name}'"
        for name, pattern in named_patterns
    ]
    return f"CASE {' '.join(cases)} END"


def _build_all_matches_sql(text: str, named_patterns: list[tuple[str, str]]) -> str:
    """Build SQL for the names of all matches, left to right. Earlier patterns take priority."""
    anchored_patterns = [(name, f"^(?:{pattern})$") for name, pattern in named_patterns]
    matches_sql = (
        f"regexp_extract_all({text}, r'{_build_alternation(named_patterns)}', 0)"
    )
    return f"transform({matches_sql}, found -> {_build_first_match_sql('found', anchored_patterns)})"


def _classify_usage() -> Column:
    def build_licenses_sql(*usages: str) -> str:
        names = ", ".join(
            f"'{name}'"
            for name, category in catalog.USAGE_BY_LICENSE.items()
            if category in usages
        )
        return f"array({names})"

    unknown_predicate = f"n_unexplained > 0 OR size(array_except(licenses, {build_licenses_sql(*catalog.USAGE_CATEGORIES)})) > 0"
    usage_col = F.lit("unstated")
    for usage in catalog.USAGE_CATEGORIES:
        predicate = (
            unknown_predicate
            if usage == _UNKNOWN
            else f"arrays_overlap(licenses, {build_licenses_sql(usage)})"
        )
        usage_col = F.when(F.expr(predicate), usage).otherwise(usage_col)
    return usage_col.alias("usage")
