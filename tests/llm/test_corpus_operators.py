"""The corpus operators against brute force, exact round trips and planted cases.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macroseries.llm import (chat_format, fingerprints, line_templates, mixing, near_duplicates, packing, token_files, tokens,
                             toxicity, vector_search, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "it's  two\n\nlines\n", "é ü　x <|endoftext|>", "a b c d e f g " * 3000]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("ka lo mi nu pe ra so tu ve wy".split()) + draw.choice("bel dor fin gas hul".split()) + str(draw.randint(0, 9) or "") for _ in range(n))


def table(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@lru_cache
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def encode(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD_TEXTS)
    for group in range(6):
        base = prose(group, 60 + 20 * group).split()
        for copy in range(8):
            draw, own = random.Random(100 * group + copy), list(base)
            for _ in range(copy % 4):
                own[draw.randrange(len(own))] = f"edit{copy}"
            texts.append(" ".join(own))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_documents(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group] if group[i] != group[j] else group
    lowest = [min(k for k, g in enumerate(group) if g == own) for own in group]
    assert found == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}
    assert near_duplicates.similar_documents(table(spark, ["x"]).limit(0)).count() == 0


def test_many_copies_do_not_part_a_small_region():
    nodes = np.array([1] + [2] * 4000 + [3])
    rows = [pa.record_batch({"pivot": np.full(len(x), 9), "node": x, "n": np.full(len(x), 50)}) for x in np.array_split(nodes, 3)]
    found = [(r["a"], r["b"]) for batch in near_duplicates._region_pairs(iter(rows)) for r in batch.to_pylist()]
    assert sorted(found) == [(1, 2), (1, 3), (2, 3)]


def test_added_tokens_are_found_within_documents_only():
    texts = ["a <|endoftext|> b", "x<|endoftext|><|endoftext|>\n\n<|endoftext|>y", "ends in <|endof", "text|> begins", "  <|endoftext|>  "]
    ids, counts = tokens.Encoder(tokens.default_tokenizer()).encode(next(words.slices(pa.array(texts))))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [encode(t) for t in texts]


def test_region_join_connects_exactly_the_linked_sets():
    draw = np.random.default_rng(5)
    base = [draw.integers(0, 2 ** 63, 100, dtype=np.uint64) for _ in range(4)]
    sets = [np.unique(np.concatenate([base[i % 4][draw.permutation(100)[:92]], draw.integers(0, 2 ** 63, 6, dtype=np.uint64)])) for i in range(120)]
    def grouped(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(k for k, g in enumerate(group) if g == own) for own in group}
    every = [(i, j) for i in range(120) for j in range(i) if 100 * len(s := np.intersect1d(sets[i], sets[j])) >= 80 * (len(sets[i]) + len(sets[j]) - len(s))]
    assert grouped(near_duplicates.join_region(sets, np.arange(120))) == grouped(every)


@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 2 ** 32])
def test_token_blocks_round_trip(top):
    for count in (0, 1, 127, 128, 1000):
        ids = np.random.default_rng(count).integers(0, top, count).astype(np.uint32)
        data, starts = token_files.encode_blocks(ids)
        assert (token_files.decode_blocks(data, starts, count) == ids).all()


def test_token_files_hold_every_document(spark, tmp_path):
    token_files.write_token_files(table(spark, ODD_TEXTS), f"{tmp_path}/tokens")
    rows = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [[*encode(t), token_files.END_ID] for t in ODD_TEXTS]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_packed_pieces_restore_the_documents(spark):
    rows = packing.pack_documents(table(spark, ODD_TEXTS), size=64).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*encode(text), packing.END_ID]
    for sequence in {r["sequence_id"] for r in rows}:
        pieces = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert (sum(n for _, n in pieces)).bit_count() == 1


def test_mix_comes_near_its_targets(spark):
    documents = table(spark, [prose(i, 5 + i % 40) for i in range(3000)] + [None, ""], lambda i: None if i % 7 == 0 else f"s{i % 3}")
    drawn = mixing.with_draws(documents)
    plan = mixing.sampling_plan(drawn)
    sums = mixing.with_copies(drawn, plan).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(sums) == 4 and all(abs(r["taken"] - r["target"]) < 0.01 * r["target"] and r["most"] <= 2 for r in sums)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    texts = ["a b\nc d", "c d\na b", "a b", "c d", prose(1, 200), prose(1, 150) + " " + prose(2, 50), prose(3, 200)]
    marked = fingerprints.fingerprints(table(spark, texts), "text", "own")
    own = {r["doc_id"]: r["own"] for r in marked.collect()}
    assert own[0] == own[1] != own[2]
    row = spark.createDataFrame([(own[0], own[2], own[3], own[4], own[5], own[6])], "both array<long>, one array<long>, other array<long>, x array<long>, y array<long>, z array<long>")
    found = row.select(fingerprints.combine(F.col("one"), F.col("other")).alias("sum"), fingerprints.combine(F.col("both"), F.col("other"), -1).alias("rest"),
                       fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), fingerprints.likeness(F.col("x"), F.col("z")).alias("far")).first()
    assert found["sum"] == own[0] and found["rest"] == own[2]
    assert found["near"] > 0.55 > 0.35 > found["far"]


def test_chat_format_reads_back_with_control_strings_inside(spark):
    draw, parts = random.Random(2), ["[INST]", "</s>", "<", "[", "\\", "s>", "<<SYS>>", "[ROLE]", "/INST]", "x", "\n"]
    rows = [(c, t, r, "".join(draw.choice(parts) for _ in range(9))) for c in range(60) for t, r in enumerate(["system", "user", "assistant", "tool"][:1 + c % 4])]
    rows += [(99, 0, "user", None), (99, 1, "assistant", ""), (100, 0, "assistant", "first")]
    found = {r["conv_id"]: r for r in chat_format.formatted_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv]
        said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in own)
        assert found[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256("".join(r[3] or "" for r in own if r[2] == "assistant").encode()).hexdigest()
    assert found[99]["valid"] and not found[100]["valid"]


def test_lines_that_recur_in_different_documents_go_and_copies_stay(spark):
    shared = "this passage number 7 stands in many otherwise different documents of the corpus"
    copies = [prose(1000, 30) + "\n" + prose(1001, 30)] * 5
    texts = [prose(i, 20) + "\n" + shared.replace("7", str(i)) + "\n" + prose(i + 500, 20) for i in range(10)] + copies + [None, ""]
    rows = line_templates.drop_recurring_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:10]] == [prose(i, 20) + "\n" + prose(i + 500, 20) for i in range(10)]
    assert [r["text"] for r in rows[10:]] == copies + [None, ""]


def test_footers_of_several_lines_go(spark):
    footer = "\n".join(prose(2000 + i, 10) for i in range(4))
    own = [prose(i, 45) for i in range(20)]
    rows = line_templates.drop_recurring_lines(table(spark, [f"{t}\n{footer}" for t in own])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == own


def test_number_tables_stay(spark):
    draw = random.Random(8)
    texts = ["\n".join(" ".join(str(draw.randint(0, 10 ** 6)) for _ in range(4 + 6 * (j % 2))) for j in range(6)) + "\n" + prose(50 + i, 40) for i in range(8)]
    rows = line_templates.drop_recurring_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null").toPandas()
    right = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert right >= 0.75 * (found.predicted == 1).sum() and right >= 0.8 * (found.toxic == 1).sum()


def test_neighbours_reach_the_recall(spark):
    draw = np.random.default_rng(4)
    data = draw.standard_normal((3000, 16))
    data[10:50] = data[10]
    rows = [(i, x.tolist()) for i, x in enumerate(data)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query in range(0, 3000, 50):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 20 * 60 and found.groupby("query_id").size().eq(20).all()


def test_words_split_at_ascii_blanks_only():
    part = next(words.slices(pa.array(["a b c\x1fd\x0be", "f"])))
    found = words.find_words(part)
    assert [part.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == ["a b", "c\x1fd", "e", "f"]
