"""Test PII span detection against Python's ``re``. All addresses and numbers are synthetic."""

import random
import re

from offblock.llm.pii import with_pii_redaction
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, get_physical_plan
from tests.support import assert_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(spark, texts):
    rows = with_pii_redaction(documents(spark, enumerate(texts))).collect()
    return [row.personal_data for row in sorted(rows, key=lambda row: row.doc_id)]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        *"0125..@+- ()a_😀\n",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "255",
        "256",
        "0007",
    ]
    parts += ["ann@mail.test", "+1 (555) 010-0199", " example order ", "x.y"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, "😀 a@b.c_d@e.f 1.2.3.4, " * 4000]),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = with_pii_redaction(documents(spark, rows)).select(
        "text", "personal_data.spans"
    )
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for text, spans in result_rows:
        base_spans = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_PII_RULES
        ]
        assert base_spans == reference_spans(text), text


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "DE89370400440532013000.": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "SSN: 219-09-9999, 078-05-1120": ["ssn", "ssn"],
        "part 219-09-9999": [],
        "SSN: 666-09-9999": [],
        "routing 123456780": ["routing_number"],
        "routing 123456789": [],
        "call (555) 010-0199": ["local_phone"],
        "call +1 555 010 0199": ["phone"],
        "plain words of 2024": [],
    }
    kinds = [
        [span.kind for span in result.spans] for result in detect_pii(spark, cases)
    ]
    assert kinds == list(cases.values())


def test_context_words_adjust_score(spark):
    results = detect_pii(
        spark, ["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is the SERVER"]
    )
    assert [result.spans[0].score for result in results] == [0.5, 0.6, 0.9]


def test_redaction_covers_overlapping_spans(spark):
    rows = [(1, "😀 1.2.3.4@mail.test, +1 555 010 0199!"), (2, None), (3, "clean")]
    result = with_pii_redaction(documents(spark, rows)).select(
        "doc_id", "personal_data.redacted"
    )
    assert_rows(result, [(1, "😀 [EMAIL], [PHONE]!"), (2, ""), (3, "clean")])


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1 " * 200_000,
        "7" * 400_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    assert [len(result.spans) for result in detect_pii(spark, texts)] == [0, 0, 0, 1]


def test_plan_has_no_python_udf_or_shuffle(spark, small_tables):
    plan = get_physical_plan(
        with_pii_redaction(spark.read.parquet(f"{small_tables}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
