"""Spans of personal data against plain regular expressions.  All data here are made up."""

import re

from fieldops.llm.personal_data import KINDS, examples, personal_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(spans)


def test_base_spans_equal_plain_patterns(spark):
    texts = [None, "", "😀 a.b@c.de, é x@y.z_w@v.u 1.2.3.4.5.6.7.8.9 300.1.1.1 0001.2.3.255", "4111 1111-1111 1111 and 4111111111111112",
             "+1 (555) 010-9999 ++44 20 7946 0958. +12", "a@b a@b.c.d@e.f -@-.- @x.y", "4111111111111111+49.30.123456.7", "1" * 3000,
             "x" * 50_000 + "@a.b", "call (555) 010-4477 now, mail joe [at] example [dot] org", "a@b.c" * 400, "9 " * 2000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "x"), (3, texts[3], "x")]
    rows += [(100 + i, f"call +1 (555) 010-{1000 + i} or {10 ** 12 + i * 7}", "x") for i in range(60)]
    got = personal_spans(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()
    assert len(got) == len(rows)
    for r, (_, text, _) in zip(got, rows):
        assert [(s.start, s.order, s.end) for s in r.base] == plain(text)
        assert set(r.base) <= set(r.spans)


def test_national_numbers_and_spelt_addresses_are_added(spark):
    rows = [(i, f"reach us at +1 (555) 010-{1000 + i} or ann{i}@example.org, order {10 ** 12 + i * 7} is done")
            for i in range(200)]
    # More of them than of the fixed patterns' own forms.
    rows += [(1000 + i, f"so (555) 010-{2000 + i} it is, and joe [at] example{i} [dot] org too") for i in range(400)]
    for part in (rows, rows[200:203]):
        for r in personal_spans(spark.createDataFrame(part, "doc_id long, text string")).collect():
            added = [s.value for s in r.spans if s not in r.base]
            i = r.doc_id - 1000
            assert added == ([f"(555) 010-{2000 + i}", f"joe [at] example{i} [dot] org"] if i >= 0 else [])


def test_empty_table(spark):
    assert personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_is_an_example(spark):
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    found = examples(ids.selectExpr("doc_id", "concat('order ', 1000000000000 + doc_id, ' is done') AS text"))
    assert found.count() == 30_000
    assert found.select("half").distinct().count() == 2
