"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from earlytally.llm.bootstrap import ConfidenceConfig, expand_seeds
from earlytally.llm.pii import _extract_mentions, find_pii, mask_pii, personal_data
from tests.llm.rows import make_documents, generate_text


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, rows, **options) -> dict:
    results = find_pii(make_documents(spark, rows), **options).collect()
    assert len(results) == len(rows)
    return {row.doc_id: [span[:3] for span in row.spans] for row in results}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (017) 555-",
        "1.2.",
        "00255",
        "256",
        "7713",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "é",
        "🙂",
        "\n",
        "_",
        "10.0.0.1",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(1500)
    ]
    rows += [(-1, None), (None, "a@b.cd"), (-2, "1.2.3.4, " * 20_000)] + rows[:50]
    actual = {
        i: [s for s in spans if s[0] in REFERENCE_DETECTORS]
        for i, spans in collect_spans(spark, rows).items()
    }
    assert actual == {doc_id: reference_spans(text) for doc_id, text in rows}


def test_long_repetitions_do_not_hang_or_overflow(spark):
    fragments = ["7", "a", "1 ", "a.", "1.x", "a-"]
    rows = [
        (i, f"x@y{fragment * 300_000}! {fragment * 300_000}, 10.0.0.1")
        for i, fragment in enumerate(fragments)
    ]
    spans_by_doc = collect_spans(spark, rows)
    assert all(("ip", len(text) - 8, len(text)) in spans_by_doc[i] for i, text in rows)


def test_confidence_propagates_and_decays_across_iterations(spark):
    edges = [("near", f"seed{i}") for i in range(40)] + [
        ("near", f"new{i}") for i in range(4)
    ]
    edges += [("far", f"new{i}") for i in range(4)] * 2 + [("far", "farther")]
    edges += [("vague", "seed0")] * 50 + [("vague", f"word{i}") for i in range(5)]
    expanded_df = expand_seeds(
        spark.createDataFrame(edges, "pattern string, instance string"),
        spark.createDataFrame([(f"seed{i}",) for i in range(40)], "instance string"),
        ConfidenceConfig(least_confidence=0.7, doubt=0),
    )
    confidences = {
        name: round(float(c), 2)
        for name, c in expanded_df.collect()
        if "seed" not in name
    }
    assert confidences == {"farther": 0.73} | {f"new{i}": 0.91 for i in range(4)}


def test_patterns_learned_from_seeds_detect_unseen_identifiers(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 5)} reach me at u{i}@example.com {generate_text(-i, 5)}",
        )
        for i in range(40)
    ]
    rows += [(100 + i, f"the member number M-{1000 + i} is valid") for i in range(20)]
    rows += [
        (50, "Reach me at: KX-20931."),
        (51, "ask kx-20931 now"),
        (52, "model QZ-7741 is new"),
    ]
    rows += [
        (60 + i, f"{generate_text(i, 3)} Tel: +49 30 555 01{i:02d}") for i in range(20)
    ]
    rows += [(53, "tel. 030/5550199")]
    assert [
        i for i, spans in collect_spans(spark, rows).items() if i >= 100 and spans
    ] == []

    seeds_df = spark.createDataFrame(
        [(f"m-{1000 + i}",) for i in range(19)], "value string"
    )
    spans_by_doc = collect_spans(spark, rows, seeds=seeds_df)
    assert spans_by_doc[50] == [("identifier", 13, 21)]
    assert spans_by_doc[51] == [("identifier", 4, 12)]
    assert spans_by_doc[52] == []
    assert spans_by_doc[53] == [("identifier", 5, 16)]
    assert spans_by_doc[119] == [("identifier", 18, 24)]


def test_high_confidence_patterns_capture_full_handles_and_spaced_numbers(spark):
    # The handles and numbers are synthetic test data.
    handles = ["jdoe_42", "@jdoe", "jörg_doe", "jane.doe"]
    numbers = ["030 555 0199", "(030) 555-0199", "42"]
    cases = {f"Reach me at {value}.": "Reach me at [IDENTIFIER]." for value in handles}
    cases |= {f"Tel: {value}, thanks": "Tel: [IDENTIFIER], thanks" for value in numbers}
    cases |= {
        "ask JDOE_42 now": "ask [IDENTIFIER] now",
        "Tel: 5550199 12": "Tel: [IDENTIFIER]",
        "Tel: 030 555 0188 10.0.0.1": "Tel: [IDENTIFIER] [IP]",
    }
    cases |= {
        text: text for text in ("see page 42", "sold 120 000 units", "call snake_case")
    }
    rows = [
        (100 + i, f"reach me at u{i}@example.com Tel: +49 30 555 01{i:02d}")
        for i in range(60)
    ]
    masked_rows = mask_pii(
        make_documents(spark, rows + list(enumerate(cases)))
    ).collect()
    assert {r.doc_id: r.text for r in masked_rows if r.doc_id < 100} == dict(
        enumerate(cases.values())
    )


def test_masking_replaces_only_pii_spans(spark):
    rows = [(1, "🙂 a@b.cd, é 10.0.0.1"), (2, "+4111 1111 1111 1111 x 10.0.0.1@b.cd!")]
    docs = make_documents(
        spark, rows + rows[:1] + [(3, None), (4, "clean 4.0"), (5, "")]
    )
    masked_df = mask_pii(docs)
    assert masked_df.columns == docs.columns
    assert sorted(row[:2] for row in masked_df.collect()) == [
        (1, "🙂 [EMAIL], é [IP]"),
        (1, "🙂 [EMAIL], é [IP]"),
        (2, "+[CARD] x [EMAIL]!"),
        (3, None),
        (4, "clean 4.0"),
        (5, ""),
    ]


def test_query_plans_contain_no_python_udfs(spark, capsys):
    docs = spark.range(3).selectExpr("id AS doc_id", "'a@b.cd' AS text")
    for df in (_extract_mentions(docs), find_pii(docs), mask_pii(docs)):
        df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input(spark):
    assert collect_spans(spark, []) == {}


def test_job_matches_reference_regexes(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    results = personal_data(spark, medium_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
