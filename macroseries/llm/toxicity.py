"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of insulting words (from a list, and learned from
labelled documents), how many of them stand close to a second-person word, and
rates of capitals, punctuation and obfuscated spelling. Isotonic regression on
labelled documents that the trees have not seen turns their output into
probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table, stored
from macroseries.llm.words import LOWER, SPACE, Slice, find_words, slices, span_hashes, split
from macroseries.session import ship_package

#: Insults and slurs of everyday language, in the languages of the corpus.
INSULTS = """
arschloch asshole bastard bitch blöd cabrón clown clueless con connard coward crap creep cretin cunt damn depp
despicable disgusting dreck dumb dumbass dummkopf enculé estúpido filth filthy fool freak fuck fucker fucking garbage
gilipollas gross hate hideous idiot idiota idiote idiotic idiots imbecile imbécil imbécile jerk kill liar loser losers
lunatic merde mierda miserable moron moronic morons nasty nazi pathetic pendejo pig pigs psycho puta putain pute rat
retard retarded ridiculous rubbish salaud salope scheisse scheiße schlampe scum scumbag shit shut slut stupid stupide
subhuman sucks terrible tonto trash ugly useless vermin vile whore worthless wretched
""".split()
#: Words that address the reader.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi vous votre tú usted ustedes vosotros".split()
#: Characters that stand for letters in obfuscated words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: The model is fitted on a random sample of about so many labelled documents.
SAMPLE = 12_000
#: Learned words: most of them, fewest toxic documents that have one, and how many times likelier it makes the label.
LEARNED, MIN_TOXIC, LIFT = 400, 4, 3.0
#: Words between an insult and a second-person word that count as close.
CLOSE = 4
#: Bytes of text in which signs between letters are looked for at once; the ends of a text are judged with the texts beside it.
SIGN_BYTES = 4 << 20
#: Documents with at least this score are toxic.
THRESHOLD = 0.3

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
PLAIN = LOWER.copy()
for _symbol, _letter in LOOKALIKES.items():
    PLAIN[ord(_symbol)] = ord(_letter)


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(span_hashes(data, np.concatenate([[0], ends[:-1]]), ends))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def letter_words(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case runs of letters within a slice, hashed, and the document of each."""
    words = find_words(Slice(0, np.where(LETTER[part.data], part.data, 32).astype(np.uint8), part.offsets))
    return span_hashes(LOWER[part.data], words.starts, words.ends), np.repeat(np.arange(len(part)), np.diff(words.bounds))


def text_features(part: Slice, learned: np.ndarray) -> np.ndarray:
    """One row of features for each document of a slice; all zero for an empty text."""
    data = part.data
    inner = np.zeros(len(data), bool)
    inner[1:-1] = ~LETTER[data[1:-1]] & (data[1:-1] > 32) & LETTER[data[:-2]] & LETTER[data[2:]]
    return np.concatenate([_features(own, inner[part.offsets[own.first]:part.offsets[own.first + len(own)]], learned) for own in split(part)])


def _features(part: Slice, inner: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """The features of a small slice, of which ``inner`` marks the signs between letters."""
    n, data = len(part), part.data
    hashes, document = letter_words(part)
    listed = _among(hashes, _hash_words(INSULTS))
    suspect = _among(hashes, learned)
    hits = np.flatnonzero(listed | suspect)
    addressed = np.flatnonzero(_among(hashes, _hash_words(SECOND_PERSON)))
    after = np.searchsorted(addressed, hits)
    near = np.zeros(len(hits), bool)
    for neighbour in (after - 1, after):
        inside = (neighbour >= 0) & (neighbour < len(addressed))
        other = addressed[np.clip(neighbour, 0, max(len(addressed) - 1, 0))] if len(addressed) else hits
        near |= inside & (np.abs(other - hits) <= CLOSE) & (document[np.minimum(other, len(document) - 1)] == document[hits])

    kept = LETTER[PLAIN[data]] | SPACE[data]
    position = np.concatenate([[0], np.cumsum(kept)])
    compact = Slice(0, PLAIN[data][kept], position[part.offsets])
    spelled = find_words(compact)
    respelled = _among(span_hashes(compact.data, spelled.starts, spelled.ends), np.union1d(_hash_words(INSULTS), learned))
    spelled_in = np.repeat(np.arange(n), np.diff(spelled.bounds))

    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.offsets])
    count = lambda rows: np.bincount(rows, minlength=n)
    words, length = np.maximum(count(document), 1), np.maximum(np.diff(part.offsets), 1)
    visible = data > 32
    insults, learned_hits, hidden = count(document[listed]), count(document[suspect]), count(spelled_in[respelled])
    return np.stack([
        insults / words, np.minimum(insults, 20), learned_hits / words, np.minimum(learned_hits, 20),
        count(document[hits][near]) / words, np.maximum(hidden - count(document[hits]), 0) / words,
        total((data >= 65) & (data <= 90)) / length, total(visible & (data < 128) & ~LETTER[data]) / length, total(data == 33) / length,
        total(inner) / length, np.log1p(count(document))], axis=1)


def features_of(text: Column, learned: np.ndarray) -> Column:
    """The features of a text column as an array."""
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([text_features(part, learned) for part in slices(texts, SIGN_BYTES)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
    return features(text)


def learned_words(sample: DataFrame) -> np.ndarray:
    """Hashes of words that make the label likelier, from labelled documents (text, toxic)."""
    def counts(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                hashes, document = letter_words(part)
                order = np.lexsort((document, hashes))
                hashes, document = hashes[order], document[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
                words, place = np.unique(hashes[new], return_inverse=True)
                marked = np.bincount(place, toxic[part.first + document[new]], len(words))
                seen = np.bincount(place, minlength=len(words))
                yield pa.record_batch({"word": words.view(np.int64), "toxic": marked.astype(np.int64), "seen": seen.astype(np.int64)})

    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    words = map_batches(sample.select("text", "toxic"), counts, "word long, toxic long, seen long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    lift = F.col("toxic") / (F.col("seen") + 2)
    chosen = words.where(F.col("toxic") >= MIN_TOXIC).where(lift >= LIFT * share).orderBy(F.desc("toxic"), "word").limit(LEARNED).collect()
    return np.sort(np.array([row["word"] for row in chosen], np.int64).view(np.uint64))


class ToxicityModel:
    """Trees, their calibration and the learned words; fitted by ``fit_toxicity``."""

    def __init__(self, words: np.ndarray, trees=None, calibration=None):
        self.words, self.trees, self.calibration = words, trees, calibration

    def margin(self, documents: DataFrame) -> DataFrame:
        """Add the trees' raw output for the text as ``toxicity_margin``."""
        ship_package(documents.sparkSession)
        rows = documents.withColumn("toxicity_features", array_to_vector(features_of(F.col("text"), self.words)))
        return (self.trees.transform(rows).withColumn("toxicity_margin", vector_to_array("toxicity_raw")[1])
                .drop("toxicity_features", "toxicity_raw", "toxicity_probability", "toxicity_prediction"))

    def _scored(self, documents: DataFrame) -> DataFrame:
        """Each row as one column ``row``, whatever its columns are called, beside its ``toxicity``."""
        rows = documents.select(F.struct("*").alias("row"), "text")
        if self.trees is None:
            return rows.select("row", F.lit(0.0).alias("toxicity"))
        scored = self.calibration.transform(self.margin(rows))
        return scored.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity")).alias("toxicity"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, the probability of the label, to every row; null and empty texts have one too.

        Without labelled documents of both kinds to learn from, it is 0. A column
        of that name is replaced; all others stay. Repeated rows are scored alike,
        and an empty table gives an empty one.
        """
        own = [F.col("row")[c].alias(c) for c in documents.columns if c != "toxicity"]
        return self._scored(documents).select(*own, "toxicity")

    def keep_below(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The documents that score below ``threshold``, with all their columns and no other."""
        return self._scored(documents).where(F.col("toxicity") < threshold).select("row.*")


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` random rows of ``labels`` (doc_id, toxic) and their texts.

    Labels that are null, or differ for the same doc_id, are not used.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    share = sample / max(known.count(), 1)
    chosen = F.broadcast(known.where(draw < share).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))))
    rows = stored(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"), "part").coalesce(12), "toxicity-sample")
    fitting, rest = rows.where("part > 0"), rows.where("part = 0")
    words = learned_words(fitting.where("part > 1"))
    if fitting.select("toxic").distinct().count() < 2 or rest.select("toxic").distinct().count() < 2:
        return ToxicityModel(words)
    ship_package(documents.sparkSession)
    vectors = stored(fitting.where("part = 1").unionByName(fitting.where("part > 1")).select(
        "toxic", array_to_vector(features_of(F.col("text"), words)).alias("toxicity_features")).coalesce(4), "toxicity-features")
    trees = (GBTClassifier(labelCol="toxic", featuresCol="toxicity_features", maxIter=20, maxDepth=4, stepSize=0.2, seed=1, minInstancesPerNode=5)
             .setPredictionCol("toxicity_prediction").setProbabilityCol("toxicity_probability").setRawPredictionCol("toxicity_raw").fit(vectors))
    model = ToxicityModel(words, trees)
    model.calibration = IsotonicRegression(labelCol="toxic", featuresCol="toxicity_margin", predictionCol="toxicity").fit(stored(model.margin(rest).select("toxic", "toxicity_margin"), "toxicity-margins"))
    return model


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def standard_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model fitted on the stored documents and labels outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_held_out_fold(F.col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents."""
    scored = standard_model(spark, data_dir).score(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
