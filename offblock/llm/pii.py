"""Detect and redact PII with built-in Spark functions, row by row and without a shuffle.

For each PII kind, a regex finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. The patterns never backtrack into a repeated group or
restart within a run of characters, so they use linear time and constant stack space on any input.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from offblock.llm.columns import slice_array, let, null_to_empty, prefix_scan

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_BONUS, _PENALTY = 0.3, 0.1
# Context words that suggest a matched number or address is not PII.
_NON_PII_CONTEXT_PATTERN = (
    "version|release|build|isbn|order|invoice|serial|sku|example|sample"
)
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, kind: string, end: int, score: double>>"
)


class Recognizer(NamedTuple):
    """Detection rule for one PII kind. Texts not matching the ``sign`` prefilter are skipped."""

    kind: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _checksum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Return the sum of ``term_fn(digit, position)`` modulo 10."""
    terms = transform(split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i))
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    digits = _extract_digits(value)
    return when(
        length(digits).between(12, 19), _checksum(reverse(digits), luhn_term) == 0
    )


def _is_routing_number(value: Column) -> Column:
    return _checksum(value, lambda digit, i: digit * lit([3, 7, 1])[i % 3]) == 0


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), mod97_step)
    return when(length(compact).between(15, 34), remainder == 1)


def _is_ip(value: Column) -> Column:
    octet_pattern = "^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _add_token_boundaries(pattern: str) -> str:
    """Wrap a pattern in lookarounds so it cannot match inside a longer word or number."""
    return rf"(?<![\w+.-]){pattern}(?![\w]|[.-][0-9])"


# The first five kinds meet the default threshold in any context; the rest need a context keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.7,
        "e-?mail|mail|contact|write",
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        "ip|host|server|address",
    ),
    Recognizer(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        "card|credit|debit|visa|mastercard|payment",
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        0.6,
        "phone|telephone|tel|call|mobile|fax",
    ),
    Recognizer(
        "iban",
        "[0-9]",
        _add_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _is_iban,
        0.7,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        "[0-9]",
        _add_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        "[0-9]",
        _add_token_boundaries("[0-9]{9}"),
        _is_routing_number,
        0.3,
        "routing|aba|bank",
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        "(?<![0-9] )"
        + _add_token_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.3,
        "phone|telephone|tel|call|mobile|fax",
    ),
)


def _score_match(recognizer: Recognizer, gaps: Column, i: Column) -> Column:
    """Score the match between gaps ``i`` and ``i + 1``. Context may span two earlier matches."""
    preceding_gaps = slice_array(gaps, greatest(i - 2, lit(0)), i + 1)
    left_context = right(array_join(preceding_gaps, " "), lit(_CONTEXT_BEFORE))
    context = concat_ws(" ", left_context, left(gaps[i + 1], lit(_CONTEXT_AFTER)))
    bonus = context.rlike(rf"(?i)\b(?:{recognizer.context})\b").cast("int") * _BONUS
    penalty = (
        context.rlike(rf"(?i)\b(?:{_NON_PII_CONTEXT_PATTERN})\b").cast("int") * _PENALTY
    )
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find valid spans. Spark gives no match offsets, so sum the match and gap lengths instead."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, ends: Column) -> Column:
            span = struct(
                (ends[i + 1] - length(value)).alias("start"),
                lit(rank).alias("rank"),
                lit(recognizer.kind).alias("kind"),
                ends[i + 1].alias("end"),
                _score_match(recognizer, gaps, i).alias("score"),
            )
            return when(recognizer.is_valid(value), span)

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: transform(
                matches, lambda value, i: build_span(value, i, ends)
            ),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return _spans_or_empty(exists(matches, recognizer.is_valid), spans)

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(start, kind, end, score)``, sorted by start, then recognizer order."""
    by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_prefilter.setdefault(recognizer.sign, []).append(
            _find_validated_spans(text, recognizer, rank)
        )
    candidates = [
        _spans_or_empty(text.rlike(regex), concat(*spans))
        for regex, spans in by_prefilter.items()
    ]
    accepted = F.filter(concat(*candidates), lambda span: span.score >= min_score)
    return transform(sort_array(accepted), lambda span: span.dropFields("rank"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(slice_array(chars, start, end), "")

        def redact_span(span: Column, i: Column) -> Column:
            tag = format_string("[%s]", upper(span.kind))
            prefix_and_tag = concat(substring(max_ends[i], span.start), tag)
            return when(span.start >= max_ends[i], prefix_and_tag)

        suffix = substring(element_at(max_ends, -1), size(chars))
        return concat_ws("", transform(spans, redact_span), suffix)

    redacted = let(
        prefix_scan(spans.end, greatest),
        lambda max_ends: let(
            split(text, ""), lambda chars: replace_spans(chars, max_ends)
        ),
    )
    return when(size(spans) == 0, text).otherwise(redacted)


def with_pii_redaction(
    docs: DataFrame,
    output_col: str = "personal_data",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a struct column with the PII ``spans`` in the full ``text`` and the ``redacted`` text.

    Offsets are in code points and ends are exclusive. Matches of one kind are leftmost and
    non-overlapping, and a match that fails validation is not retried in a shorter form. Spans of
    different kinds may overlap. A null text has no spans and is redacted to an empty string.
    """
    text = null_to_empty("text")
    spans = col(output_col)
    spans_df = docs.withColumn(output_col, find_pii_spans(text, recognizers, min_score))
    return spans_df.withColumn(
        output_col, struct(spans.alias("spans"), redact(text, spans).alias("redacted"))
    )
