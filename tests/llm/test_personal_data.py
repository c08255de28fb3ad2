"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlens.llm.jobs import scan_personal_data
from recordlens.llm.privacy.personal_data import (
    PII_KINDS,
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from recordlens.llm.privacy.transducers import OffsetMap
from recordlens.llm.spans import apply_edits
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, read_input_rows


def is_valid_card_number(digits):
    weighted = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def reference_spans(text):
    def extract_digits(match):
        return re.sub(r"\D", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: is_valid_card_number(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@._- +1(😀İ１",
    "b.c",
    "25",
    "300",
    "4111",
    "4111111111111111",
    " at ",
    " dot ",
    "[at]",
    "one ",
    "two",
    "\N{ZERO WIDTH SPACE}",
    "org",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    spans = personal_spans(text)
    assert [span[:3] for span in spans if span[3]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "Ann.Lee(AT)mail.example(DOT)org"),
        ("email", "ann at example dot org"),
        *[
            ("email", f"ann at example dot {tld}")
            for tld in ("it", "co", "us", "se", "pl")
        ],
        ("email", "ann at example (dot) museum"),
        ("email", "ann at example dot xn--3e0b707e"),
        ("email", "ann.lee at example.it"),
        ("email", "ann at example [.] org"),
        ("email", "ann.lee at example.org"),
        ("email", "ann_at_example_dot_org"),
        ("email", "ann @ example . org"),
        ("email", "ana arroba ejemplo punto es"),
        ("email", "ann＠example．org"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}nn@ex\N{CYRILLIC SMALL LETTER A}mple.org",
        ),
        ("email", "ann\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.org"),
        ("email", "ann  at   example  dot  org"),
        ("email", "ann  [ at ]  example (  dot  )  org"),
        ("email", "ann at " + "sub dot " * 20 + "x" * 70 + " dot org"),
        ("email", "a.b" + "c" * 100 + " at example.org"),
        ("ip", "192 dot 168 dot one dot 5"),
        ("ip", "19 two dot 0 dot 2 dot 7"),
        ("card", "4111 1111 1111 111 one"),
        ("phone", "+1 five 55 123 4567"),
        ("phone", "+44 20 7946 zero 958"),
        ("phone", "+one" + " " * 30 + "five 55 123 4567"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "four " + "one " * 14 + "ONE"),
        ("card", "4111 1111 one one one one 1111"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "plus one, five five five, zero one zero zero"),
        ("phone", "+49 fünf fünf fünf null eins null null"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    text = f"İ😀 see\N{ZERO WIDTH SPACE} one two (dot) times: {disguised}; and so on"
    obfuscated_spans = [span for span in personal_spans(text) if not span[3]]
    assert [(label, text[start:end]) for label, start, end, _ in obfuscated_spans] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot on the map, at example.org or at noon. Meet @ 5.30.",
        "One or two, three at most. Un deux trois. Это обычный текст.",
        "Call +1 555 123 4567 one day, or try un 10.0.2.7.",
        "We are at 192.0.2.7, or at ann.org@example.org.",
    ],
)
def test_deobfuscation_adds_no_false_positives_on_prose(text):
    assert all(is_rule_match for *_, is_rule_match in personal_spans(text))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 3), st.text("xy", max_size=2)))
)
def test_offset_map_matches_per_character_tracking(steps):
    edits, source_spans, cursor = [], [], 0
    for n_kept, n_replaced, replacement in steps:
        source_spans += [(pos, pos + 1) for pos in range(cursor, cursor + n_kept)]
        edits.append((cursor + n_kept, cursor + n_kept + n_replaced, replacement))
        source_spans += [edits[-1][:2]] * len(replacement)
        cursor += n_kept + n_replaced
    assert len(apply_edits("." * cursor, edits)) == len(source_spans)
    offsets = OffsetMap(edits)
    assert [
        offsets.source(pos, pos + 1) for pos in range(len(source_spans))
    ] == source_spans


def test_exact_span_recall_on_mixed_obfuscations(record_property):
    rng = random.Random(1)
    names = "zero one two three four five six seven eight nine".split()
    variants = {
        str(digit): [f" {name} ", chr(0xFF10 + digit)]
        for digit, name in enumerate(names)
    }
    variants |= {
        "@": [" at ", "  at  ", "[at]", " (AT) ", "＠"],
        ".": [" dot ", "  dot ", "[.]", "．"],
    }
    variants |= {
        "+": ["plus "],
        "a": ["\N{CYRILLIC SMALL LETTER A}"],
        "e": ["e\N{ZERO WIDTH SPACE}"],
    }
    identifiers = [
        "ann.lee@mail.example.org",
        "192.0.2.147",
        "4111111111111111",
        "+442079460958",
    ]

    def is_detected(kind, identifier):
        rate = rng.random()
        parts = [
            rng.choice(variants.get(c, [c])) if rng.random() < rate else c
            for c in identifier
        ]
        obfuscated = "".join(parts).strip().replace("+ ", "+")
        spans = personal_spans(f"Try: {obfuscated}; thanks")
        return (kind, 5, 5 + len(obfuscated)) in [span[:3] for span in spans]

    recall = [
        sum(is_detected(*case) for _ in range(500)) / 500
        for case in zip(PII_KINDS, identifiers)
    ]
    record_property("recall", recall)
    # The "at" in "ann dot lee at example.org" and the "one" in "one 92.0.2.7" could be ordinary prose.
    assert min(recall[:2]) >= 0.95 and recall[2:] == [1, 1]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "a.", " at", "one ", "a@", "+1", "[", "a dot "]
    + [" ", "a1_at_", "1 one ", "at dot dot "],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    personal_spans(unit * 100_000)
    assert time.process_time() - start < 5


def test_redaction_on_edge_cases(spark):
    pii_text = "😀 ann at example dot org, +1 192.0.2.77 0"
    docs = [*make_edge_case_documents(), Doc(99, pii_text), Doc(99, pii_text)]
    redacted_df = redact_personal_data(documents(spark, docs))
    redacted_text = "😀 <EMAIL>, <PHONE>"
    expected = [
        (doc.doc_id, redacted_text if doc.text == pii_text else doc.text)
        for doc in docs
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(redacted_df, "spans")


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_scan_personal_data_matches_reference_on_sample(spark, sample):
    def expected_row(row):
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    expected = map(expected_row, read_input_rows(sample, "documents"))
    assert_same_rows(scan_personal_data(spark, sample), expected)
