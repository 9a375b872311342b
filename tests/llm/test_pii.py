"""Test PII masking against reference Python regexes. All names, addresses and numbers are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    collect_and_check,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)
from wardpulse.llm.pii import DisclosureConfig, sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ENTITIES_ONLY = DisclosureConfig(threshold=2.0)


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_entity_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern in REFERENCE_PATTERNS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = "a@b.c x _ @ . . - + +1 ( ) 0 25 255 256 0007 1.2.3.4 10.0. 555-0100 4111111111111111 é 😀".split()
    fragments += [" ", " ", "\n", "4111 1111 1111 1111", "+44 20 7946 0000"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(800)
    ] + make_edge_case_rows()
    actual = collect_and_check(
        sanitise(documents(spark, rows), ENTITIES_ONLY), "doc_id", "spans", "text"
    )
    assert in_order(row[:2] for row in actual) == in_order(
        (doc_id, reference_entity_spans(text)) for doc_id, text in rows
    )
    rows_without_pii = in_order(
        row for row in rows if not reference_entity_spans(row[1])
    )
    assert (
        in_order((doc_id, text) for doc_id, spans, text in actual if not spans)
        == rows_without_pii
    )


def test_masks_entities_regardless_of_text_length_or_entity_density(spark):
    cases = {
        "é ann@example.org, 😀 10.0.0.1": "é [EMAIL], 😀 [IP]",
        "+3056 930902 5904 or 4111-1111-1111-1111.": "[PHONE] or [CARD].",
        "1.2.3.4@example.org!": "[EMAIL]!",
        "1 " * 100_000 + "a" * 100_000 + "@ " + "7" * 100_000: None,
        "é 10.0.0.1 " * 20_000: "é [IP] " * 20_000,
    }
    actual = collect_and_check(
        sanitise(documents(spark, list(enumerate(cases)))), "doc_id", "text"
    )
    assert actual == [
        (n, masked or text) for n, (text, masked) in enumerate(cases.items())
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_generalises_or_redacts_disclosing_terms_across_corpus(
    spark, request, capsys, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)
    rows = [
        (n, f"ask the Zyxwell in Marlowick at zw@example.org note{n}") for n in range(6)
    ]
    rows += [(6, "é zyxwell left Marlowick"), (7, "ask Quorble at q@example.org")]
    rows += [(n, "Copied Vexmoor v@example.org") for n in range(8, 14)]
    rows += [
        (n, f"{generate_text(rng, 20)} ask at the market in town, note")
        for n in range(14, 200)
    ]
    result_df = sanitise(documents(spark, rows))
    actual = collect_and_check(result_df, "doc_id", "text", "spans")
    assert [text for _, text, _ in actual[5:9]] == [
        "ask the [REDACTED] in mar* at [EMAIL] note5",
        "é [REDACTED] left mar*",
        "ask Quorble at [EMAIL]",
        "Copied Vexmoor [EMAIL]",
    ]
    assert actual[6][2] == [
        {"kind": "term", "start": 2, "end": 9},
        {"kind": "term", "start": 15, "end": 24},
    ]
    assert [row[:2] for row in actual[14:]] == rows[14:]
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_redacts_name_when_entity_is_distant_or_absent(spark):
    rng = random.Random(2)
    body = "thanks for the kind letter " * 40
    rows = [(n, f"Dear Zyxwell, {body} note{n} zw@example.org") for n in range(3)]
    rows += [(n, f"Quorble q@example.org note{n}") for n in range(3, 6)] + [
        (6, "Quorble left")
    ]
    rows += [
        (n, f"Dear {generate_text(rng, 20)}, thanks for the kind letter")
        for n in range(7, 200)
    ]
    actual = collect_and_check(
        sanitise(documents(spark, rows)), "doc_id", "text", "spans"
    )
    assert actual[0][1] == f"Dear [REDACTED], {body} note0 [EMAIL]"
    assert [span["kind"] for span in actual[0][2]] == ["term", "email"]
    assert [text for _, text, _ in actual[5:7]] == [
        "[REDACTED] [EMAIL] note5",
        "[REDACTED] left",
    ]
    assert [row[:2] for row in actual[7:]] == rows[7:]


def test_handles_empty_input(spark):
    assert collect_and_check(sanitise(documents(spark, [])), "spans") == []
