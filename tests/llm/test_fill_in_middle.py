"""Moving the middle of texts, against a plain statement of the rule. All texts are made up for the tests."""

import hashlib
import re

from macroseries.llm import fill_in_middle

TEXTS = [None, "", "a", " ", "word", "two words\n", "é ü　x-y", "Ünï c0de, line\r\nnext 😀 end", "holds <M> itself", "<", "P><S", "<P", "x" * 70_000, "a b " * 30_000]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_texts_are_cut_and_exchanged_as_stated_and_rebuilt_exactly(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 20)] + [(None, "no id"), (3, "the same id"), (3, "the same id")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, form string, output string")
    found = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()
    key = lambda row: (row[0] is not None, row[0] or 0, row[-1])
    assert sorted((tuple(r) for r in found), key=key) == sorted(((i, *expected(i, t), t or "") for i, t in rows), key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs.limit(0))).count() == 0
