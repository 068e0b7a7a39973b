"""Order-independent document fingerprints that can be updated.

A fingerprint is a wide vector: the sum, modulo powers of two, of one vector per
paragraph. The first lanes hash whole paragraphs, so fingerprints are equal when
the paragraphs are, in any order. The other lanes count hashed pairs of
neighbouring words of the paragraph; how far two fingerprints lie apart there
tells how much of the texts differs. Adding or subtracting a paragraph's vector
gives the fingerprint of the text with that paragraph inserted or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.llm.tables import stored

#: Lanes that hash whole paragraphs, each modulo 2**31; one hash fills two of them.
EXACT_LANES = 4
EXACT_MASK = (1 << 31) - 1
#: Longs that hold two word-pair counters each, modulo 2**32; a text cannot have so many pairs.
COUNTERS = 32
COUNTER_MASK = (1 << 32) - 1
ONES = 1 << 32 | 1


def fingerprints(texts: DataFrame, text: str, name: str) -> DataFrame:
    """The fingerprint of column ``text`` as ``name``, an array of longs, beside all other columns.

    The other columns must tell the rows apart: rows equal in them are added up as
    one text. The last element counts the word pairs. A null text counts as empty,
    and an empty text as one empty paragraph.

    Words are rows while they are counted, which keeps the work in generated code;
    each task adds up its texts before anything is shuffled.
    """
    keys = [c for c in texts.columns if c != text]
    column = lambda part: f"{name}_{part}"
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias(column("paragraph")))
    hashes = [F.xxhash64(F.lit(seed), column("paragraph")).alias(column(f"hash{seed}")) for seed in range(EXACT_LANES // 2)]
    words = paragraphs.select(*keys, *hashes, F.split(column("paragraph"), " ").alias(column("words")))
    words = words.select("*", F.posexplode(column("words")).alias(column("at"), column("word")))
    pairs = words.withColumn(column("pair"), F.xxhash64(column("word"), F.get(F.col(column("words")), F.col(column("at")) + 1)))
    exact = [F.sum(F.when(F.col(column("at")) == 0, F.shiftrightunsigned(column(f"hash{i // 2}"), 31 * (i % 2)).bitwiseAND(F.lit(EXACT_MASK))).otherwise(F.lit(0)))
             for i in range(EXACT_LANES)]
    counted = [F.sum(F.shiftrightunsigned(column("pair"), i).bitwiseAND(F.lit(ONES))) for i in range(COUNTERS)]
    return pairs.groupBy(*keys).agg(F.array(*(lane.bitwiseAND(F.lit(EXACT_MASK)) for lane in exact), *counted, F.count("*")).alias(name))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 for each element."""
    return F.concat_ws("", F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (sign 1) or deleting (-1) the paragraphs of ``right``."""
    def lane(x, y, i):
        total = x + F.lit(sign) * y
        return total.bitwiseAND(F.lit(EXACT_MASK)) if i < EXACT_LANES else total
    return F.array(*(lane(left[i], right[i], i) for i in range(EXACT_LANES + COUNTERS + 1)))


def likeness(left: Column, right: Column) -> Column:
    """How much two texts have in common by their word pairs, from 0 to 1.

    A counter, read as a sum of signs, has as its expected square the sum of the
    squared frequencies of the pairs; so the products of both texts' counters,
    set against their squares, give about the overlap of those frequencies.
    A pair that a text repeats often thus weighs the same on both sides.
    """
    end = EXACT_LANES + COUNTERS
    def signs(fingerprint: Column) -> Column:
        lanes = F.slice(fingerprint, EXACT_LANES + 1, COUNTERS)
        counters = F.concat(F.transform(lanes, lambda x: x.bitwiseAND(F.lit(COUNTER_MASK))), F.transform(lanes, lambda x: F.shiftrightunsigned(x, 32)))
        return F.transform(counters, lambda x: (x * 2 - fingerprint[end]).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
    shared = total(F.zip_with(signs(left), signs(right), lambda x, y: 2 * x * y))
    squares = total(F.zip_with(signs(left), signs(right), lambda x, y: x * x + y * y))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), shared / F.greatest(squares, F.lit(1.0))))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited version, and compare them with the following text.

    ``versions`` has doc_id, text, edited_text, ``place`` (unique) and
    ``next_place``, the place of the following document. Returns one row each.
    """
    texts = versions.select(
        "doc_id", "place", "next_place", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.encode(F.coalesce("edited_text", F.lit("")), "UTF-8"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited_text")).alias("version", "version_text"))
    rows = stored(fingerprints(texts, "version_text", "own"), "fingerprints")
    originals = rows.where("version = 0")
    edited = rows.where("version = 1").select("place", F.col("own").alias("edited"))
    following = originals.select(F.col("place").alias("next_place"), F.col("own").alias("following"))
    return originals.join(edited, "place").join(following, "next_place").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
