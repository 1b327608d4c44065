"""Topic model of citation titles: LDA topics, keywords, dominant topics and a 2-D map.

The model is MLlib's online LDA; each iteration is one distributed pass over
all documents. Only model parameters (k x V weights, V bounded by the
vocabulary's ``size``) live on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import PCA, CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from editwars.operators.ordering import desc_then_asc, global_index, top_n_per_group
from editwars.operators.skew import stats_of

# Topic models are not fitted to corpora of this many documents or fewer.
MIN_DOCUMENTS = 10
# Parts of a large corpus for each core during a fit, and the documents that a part should have at least.
SHARES_PER_CORE = 3
SMALLEST_SHARE = 1_000

TOPIC_TERMS_SCHEMA = "topic int, term string, weight double"


def topic_documents(tokens: DataFrame, bow: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Documents with at least one vocabulary term, with a sparse ``features`` vector."""
    terms = [r["term"] for r in vocabulary.orderBy("index").select("term").collect()]
    nonempty = bow.where(F.size("indices") > 0).select("entity_id", "pos")
    docs = tokens.join(nonempty, ["entity_id", "pos"], "left_semi")
    # A model needs a term even when the vocabulary, and so the document table, is empty.
    model = CountVectorizerModel.from_vocabulary(terms or [""], inputCol="tokens", outputCol="features")
    return model.transform(docs)


def enough_documents(docs: DataFrame) -> bool:
    """Whether a corpus is large enough for a topic model."""
    return docs.limit(MIN_DOCUMENTS + 1).count() > MIN_DOCUMENTS


def fit_topics(docs: DataFrame, k: int = 5, passes: int = 10, seed: int = 1) -> LDAModel | None:
    """Online LDA over all documents, ``passes`` full passes; None for tiny corpora."""
    if not enough_documents(docs):
        return None
    lda = LDA(k=k, maxIter=passes, optimizer="online", subsamplingRate=1.0, seed=seed,
              featuresCol="features", topicDistributionCol="topic_weights")
    # Every pass reads all documents; keep their vectors (memory, then disk)
    # for the duration of the fit instead of re-reading them per pass. Equal
    # shares for all cores keep a pass from waiting for one last, large part;
    # small corpora gain nothing from more tasks.
    vectors = docs.select("features")
    shares = SHARES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    if vectors.count() >= shares * SMALLEST_SHARE:
        vectors = vectors.repartition(shares)
    cached = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return lda.fit(cached)
    finally:
        cached.unpersist()


def topic_terms(model: LDAModel | None, vocabulary: DataFrame) -> DataFrame:
    """One row per topic and vocabulary term with the term's probability in the topic."""
    spark = vocabulary.sparkSession
    if model is None:
        return spark.createDataFrame([], TOPIC_TERMS_SCHEMA)
    described = model.describeTopics(maxTermsPerTopic=model.vocabSize())
    pairs = described.select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("p"))
    vocab = F.broadcast(vocabulary.select(F.col("index").alias("_i"), "term"))
    return pairs.select(F.col("topic").cast("int").alias("topic"), F.col("p.termIndices").alias("_i"),
                        F.col("p.termWeights").cast("double").alias("weight")) \
        .join(vocab, "_i").select("topic", "term", "weight")


def topic_keywords(terms: DataFrame, n: int = 3) -> DataFrame:
    """Each topic's n heaviest terms (ties by term), joined with ', '."""
    top = top_n_per_group(terms, ["topic"], desc_then_asc("weight", ["term"]), n)
    return top.groupBy("topic").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]),
                     ", ").alias("keywords"))


def topic_weights(model: LDAModel, docs: DataFrame) -> DataFrame:
    """Per document: its dense array of k topic weights."""
    return model.transform(docs).select("entity_id", "pos",
                                        vector_to_array("topic_weights").alias("weights"))


def dominant_topics(weights: DataFrame, keywords: DataFrame, titles: DataFrame) -> DataFrame:
    """Per document: best topic (lowest on ties), its rounded share, keywords and title."""
    best = weights.select(
        "entity_id", "pos",
        (F.array_position("weights", F.array_max("weights")) - 1).cast("int").alias("dominant_topic"),
        F.round(F.array_max("weights"), 4).alias("topic_perc_contrib"))
    named = best.join(F.broadcast(keywords.withColumnRenamed("topic", "dominant_topic")), "dominant_topic", "left")
    with_text = named.join(titles.select("entity_id", "pos", F.col("title").alias("text")), ["entity_id", "pos"])
    numbered = global_index(with_text, [F.col("entity_id").asc(), F.col("pos").asc()], "document_no")
    return numbered.select(F.col("document_no").cast("long"), "entity_id", "pos", "dominant_topic",
                           "topic_perc_contrib", "keywords", "text")


def topic_map(weights: DataFrame, dominant: DataFrame) -> DataFrame:
    """Documents on the first two principal axes of their centred topic weights."""
    k_row = weights.select(F.size("weights").alias("k")).first()
    if k_row is None:
        return weights.sparkSession.createDataFrame([], "entity_id bigint, pos int, x double, y double, topic int")
    k = k_row["k"]
    means = stats_of(weights, **{f"m{i}": F.avg(F.col("weights")[i]) for i in range(k)})
    centred = weights.select(
        "entity_id", "pos",
        array_to_vector(F.array(*[F.col("weights")[i] - means[f"m{i}"] for i in range(k)])).alias("centred"))
    pca = PCA(k=2, inputCol="centred", outputCol="_xy").fit(centred)
    xy = pca.transform(centred).select("entity_id", "pos", vector_to_array("_xy").alias("_xy"))
    return xy.join(dominant.select("entity_id", "pos", F.col("dominant_topic").alias("topic")), ["entity_id", "pos"]) \
        .select("entity_id", "pos", F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"), "topic")
