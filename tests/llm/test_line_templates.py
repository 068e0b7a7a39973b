"""Dropping recurring lines: both ways to apply them agree. All texts are made up for the tests."""

import pytest

from macroseries.llm import line_templates

FOOTER = "all rights to this page number {} belong to its authors\nshort line"


@pytest.mark.parametrize("sent", [0, 500_000])
def test_lines_are_dropped_alike_whether_sent_or_joined(spark, monkeypatch, sent):
    monkeypatch.setattr(line_templates, "SENT_LINES", sent)
    own = [" ".join(f"w{i}x{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60)) for i in range(12)]
    own = ["".join(chr(97 + (ord(c) + 3 * i) % 26) if c.isalnum() else c for c in text) for i, text in enumerate(own)]
    rows = [(i, f"{text}\n\n{FOOTER.format(i)}\n{FOOTER.format(i)}", 7, "a") for i, text in enumerate(own)]
    rows += [(100, None, 7, "a"), (101, "", 7, "a"), (None, own[0], 7, "a"), (0, rows[0][1], 7, "a"), (102, "lone words here " * 20_000, 7, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, cut string")
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == ["doc_id", "text", "n_chars", "cut", "dropped_lines"]
    expected = []
    for i, text, n, cut in rows:
        kept = text.replace(FOOTER.format(i).split("\n")[0] + "\n", "") if text and "page number" in text else text
        expected.append((i, kept, n if kept == text else len(kept), cut, 0 if kept == text else 2))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected, key=key)
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0
