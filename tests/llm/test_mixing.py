"""The source mix against a plain sampling in Python; all texts are made up."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from macroseries.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def documents(spark, sizes, source=lambda i: "s"):
    return spark.createDataFrame([(i, source(i), " ".join(["w"] * n)) for i, n in enumerate(sizes)], SCHEMA)


def plain_sample(rows, rest):
    """Doc ids taken from (doc_id, size, luck): chances by bisection, then random odds over inclusion odds until the words are reached."""
    low, high = 0.0, 1.0
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(1, level * n.bit_length()) * n for _, n, _ in rows) < rest else (low, level)
    order = []
    for doc_id, size, luck in rows:
        chance = min(1, low * size.bit_length())
        order.append((luck / (1 - luck) * (1 - chance) / chance, doc_id, size))
    taken, words, left = set(), 0, []
    for place, doc_id, size in sorted(order):
        if not left and words + size <= rest:
            taken.add(doc_id)
            words += size
        else:
            left.append((abs(size - (rest - words)), place, doc_id, size))
    fitting = [x for x in left if x[3] < 2 * (rest - words)]
    return taken | ({min(fitting)[2]} if fitting else set())


@pytest.mark.parametrize("share", [0.4, 1.3])
def test_equals_a_plain_pareto_sample(spark, share):
    sizes = [1 + (i * i) % 90 for i in range(900)]
    drawn = mixing.with_draws(documents(spark, sizes, lambda i: f"s{i % 3}"))
    rows = mixing.with_copies(drawn, mixing.sampling_plan(drawn, share=share)).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"], r["rest"], r["whole"]].append((r["doc_id"], r["size"], r["luck"]))
    assert len(by_source) == 3
    for (source, rest, whole), own in by_source.items():
        sampled = {r["doc_id"] for r in rows if r["source"] == source and r["copies"] > whole}
        assert sampled == (plain_sample(own, rest) if rest else set())


def test_documents_are_included_as_often_as_their_chances_ask(spark):
    drawn = mixing.with_draws(documents(spark, [1, 12, 100] * 4000))
    copies = mixing.with_copies(drawn, mixing.sampling_plan(drawn, share=0.5))
    found = copies.groupBy("size").agg(F.avg("copies").alias("rate"), F.first("chance").alias("chance"), F.count("*").alias("n")).orderBy("size").collect()
    assert found[0]["chance"] < found[1]["chance"] / 3 < found[2]["chance"] / 4
    for r in found:
        assert abs(r["rate"] - r["chance"]) < 4 * math.sqrt(r["chance"] * (1 - r["chance"]) / r["n"])


def test_repeated_rows_and_clashing_columns_are_kept(spark):
    extra = documents(spark, [3, 3, 0, 5] * 5).withColumns({"size": F.lit("own"), "level": F.lit(1), "place": F.lit(None), "copies": F.lit(2)})
    mixed = mixing.mix_sources(extra.union(extra))
    assert mixed.columns == extra.columns
    assert {r["size"] for r in mixed.collect()} == {"own"}
