"""Detect and redact personally identifiable information (PII).

Regex rules detect well-formed email addresses, IP addresses, card numbers and phone numbers, and
their spans are always kept. A trained span model adds what patterns cannot match reliably: names,
street addresses, secrets, local phone numbers and card numbers with an invalid check digit.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.arrays import as_texts
from homeledger.llm.pii_examples import LEXICON, generate_training_passages
from homeledger.llm.span_model import Span, SpanModel
from homeledger.llm.tasks import bounded_sample, map_column, quoted

RULE_KINDS = ["email", "ip", "card", "phone"]

# The patterns also consume prefixes that fail to match fully, which keeps the search linear.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)


def train_model(
    docs: DataFrame, sample_size: int = 500, n_examples: int = 4_800
) -> SpanModel:
    """Train the span model on synthetic PII inserted into text sampled from ``docs``.

    A twelve-word snippet is taken from each of at most ``sample_size`` documents. To train on
    manually annotated passages, call ``SpanModel.fit`` directly.
    """
    candidates = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)(?:[^\s0-9@]{1,30} ){12}"), 0
    )
    sample_df = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_size)
    rows = sample_df.select(
        F.array_min(F.transform(candidates, _with_hash_sort_key))["stretch"]
    ).collect()
    snippets = sorted(snippet for (snippet,) in rows if snippet and snippet.split())
    return SpanModel.fit(generate_training_passages(snippets, n_examples), LEXICON)


def detect_pii(
    docs: DataFrame, model: SpanModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the PII ``spans`` found in its full ``text``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``by_rule``
    flag. Spans are sorted by start, then by ``RULE_KINDS`` order. Spans from different rules may
    overlap; model spans covered by a rule span are dropped. Null or empty text yields no spans.
    Rows are processed independently, so duplicate rows, null ids and empty tables pass through. A
    ``keep`` column named ``spans`` is overwritten by the result.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [pa.array(_find(as_texts(texts), model), pa.list_(_SPAN_TYPE))]

    return map_column(docs, "text", detect_batch, _SPANS_SCHEMA, keep)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``docs`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text stays null, and other columns pass through.
    """

    def redact_batch(column: pa.Array) -> list:
        texts = as_texts(column)
        masked = pa.array(map(_mask_spans, texts, _find(texts, model)), pa.string())
        return [pc.if_else(column.is_valid(), masked, None)]

    masked_df = map_column(docs, "text", redact_batch, "text string", docs.columns)
    return masked_df.select(*map(quoted, docs.columns))


def rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches, skipping any that fail validation."""
    if "@" in text:
        yield from (
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    if not (first_digit := _DIGIT_PATTERN.search(text)):
        return
    for match in _IP_PATTERN.finditer(text, first_digit.start()):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if match[1] and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        ):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text, first_digit.start()):
        digits = _DIGIT_PATTERN.findall(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


def _with_hash_sort_key(stretch: Column) -> Column:
    return F.struct(F.xxhash64(stretch).alias("draw"), stretch.alias("stretch"))


def _passes_luhn(digits: list[str]) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find(texts: list[str], model: SpanModel) -> list[list[tuple]]:
    return [*map(_merge_spans, map(rule_spans, texts), model.predict(texts))]


def _merge_spans(ruled: Iterable[Span], guessed: Iterable[Span]) -> list[tuple]:
    """Return all rule spans plus the model spans that no rule span covers."""
    spans = [(*span, True) for span in ruled] + [(*span, False) for span in guessed]
    merged, max_rule_end = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        _, _, end, by_rule = span
        if by_rule or end > max_rule_end:
            merged.append(span)
        if by_rule:
            max_rule_end = max(max_rule_end, end)
    return sorted(
        merged, key=lambda span: (span[1], [*RULE_KINDS, span[0]].index(span[0]))
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
