"""Text analysis of citation titles: tokens, word frequencies, phrases, and
the topic model with its keywords, dominant topics and map."""

from __future__ import annotations

from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession

from editwars.operators import citations as cit
from editwars.operators import text as tx
from editwars.operators import topics as tp
from editwars.plans import tables as t
from editwars.warehouse import Warehouse


def _clean_tokens(wh: Warehouse, extra: tuple = ()) -> DataFrame:
    """Title tokens without stop words; stored unless there are ``extra`` ones, as most text reports read them more than once."""
    def build() -> DataFrame:
        return tx.remove_stopwords(tx.tokenize_titles(t.scored_citations(wh)), wh.raw("stopword_list"), extra)

    return build() if extra else wh.stored("title_tokens", build)


def tokenize_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case word tokens of every titled scored citation."""
    return tx.tokenize_titles(t.scored_citations(t.warehouse(spark, source_dir)))


def title_tokens_without_stopwords(spark: SparkSession, source_dir: str, extra: tuple = ()) -> DataFrame:
    """Title tokens without stop words, placeholders and the citation's host words."""
    return _clean_tokens(t.warehouse(spark, source_dir), tuple(extra))


def host_word_frequencies(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Top title words per host with counts and frequency relative to the top word."""
    return tx.word_frequencies(_clean_tokens(t.warehouse(spark, source_dir)), "host", n)


def folded_word_frequencies(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Host word frequencies with plurals counted under their singular."""
    return tx.word_frequencies(_clean_tokens(t.warehouse(spark, source_dir)), "host", n, fold=True)


def title_bigram_phrases(spark: SparkSession, source_dir: str, min_count: int = 5, n: int = 100) -> DataFrame:
    """Adjacent word pairs of titles ranked by log-likelihood ratio."""
    return tx.bigram_phrases(_clean_tokens(t.warehouse(spark, source_dir)), min_count, n)


def word_cloud_counts(spark: SparkSession, source_dir: str, host: str = "www.ledgerdaily.example",
                      fraction: float = 0.1, lo: float = 0.1, hi: float = 0.3, n: int = 100) -> DataFrame:
    """Word counts for one host's word cloud.

    Its 200 most reverted titled citations, hash-sampled, kept in the ratio
    range, tokenized without stop words, counted and ranked.
    """
    wh = t.warehouse(spark, source_dir)
    top = cit.top_citations_by_host(t.scored_citations(wh), 200, host)
    rows = cit.metric_range(cit.sample_rows(top, fraction, 1), "ratio", lo, hi)
    tokens = tx.remove_stopwords(tx.tokenize_titles(rows), wh.raw("stopword_list"))
    return tx.overall_word_frequencies(tokens, n)


def _vocabulary(wh: Warehouse, tokens: DataFrame, min_df: int, max_df: float, size: int) -> DataFrame:
    return wh.stored(f"title_vocabulary-{min_df}-{max_df}-{size}", lambda: tx.build_vocabulary(tokens, min_df, max_df, size))


def title_vocabulary(spark: SparkSession, source_dir: str, min_df: int = 10, max_df: float = 0.95,
                     size: int = 100_000) -> DataFrame:
    """Title terms pruned by document frequency, numbered from 0."""
    wh = t.warehouse(spark, source_dir)
    return _vocabulary(wh, _clean_tokens(wh), min_df, max_df, size)


def title_bag_of_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title: vocabulary indices of its tokens and their counts."""
    wh = t.warehouse(spark, source_dir)
    tokens = _clean_tokens(wh)
    return tx.bag_of_words(tokens, _vocabulary(wh, tokens, 10, 0.95, 100_000))


def _topic_model(wh: Warehouse, docs: DataFrame, k: int, passes: int, seed: int) -> LDAModel | None:
    """The model for these parameters, fitted once for each state of the source folder and stored; None for tiny corpora."""
    if not tp.enough_documents(docs):
        return None
    folder = wh.ensure(f"topic_model-{k}-{passes}-{seed}",
                       lambda path: tp.fit_topics(docs, k, passes, seed).write().overwrite().save(path))
    return LocalLDAModel.load(folder)


class TopicModelRun:
    """A topic model with the tables every topic report needs; reports with the same parameters share them."""

    def __init__(self, spark: SparkSession, source_dir: str, k: int = 5, passes: int = 10, seed: int = 1):
        wh = t.warehouse(spark, source_dir)
        self.tokens = _clean_tokens(wh)
        self.vocabulary = _vocabulary(wh, self.tokens, 10, 0.95, 100_000)
        self.bow = wh.stored("title_bag_of_words", lambda: tx.bag_of_words(self.tokens, self.vocabulary))
        self.docs = wh.stored("topic_documents",
                              lambda: tp.topic_documents(self.tokens, self.bow, self.vocabulary))
        self.model = _topic_model(wh, self.docs, k, passes, seed)
        self.terms = tp.topic_terms(self.model, self.vocabulary)
        self.titles = t.scored_citations(wh)
        self.spark = spark

    def dominant(self) -> DataFrame:
        if self.model is None:
            return self.spark.createDataFrame([], "document_no bigint, entity_id bigint, pos int, dominant_topic int, "
                                                  "topic_perc_contrib double, keywords string, text string")
        weights = tp.topic_weights(self.model, self.docs)
        return tp.dominant_topics(weights, tp.topic_keywords(self.terms, 10), self.titles)


def title_topic_model(spark: SparkSession, source_dir: str, k: int = 5, passes: int = 10) -> DataFrame:
    """A k-topic LDA model of citation titles: every topic's term probabilities."""
    return TopicModelRun(spark, source_dir, k, passes).terms


def topic_keywords(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Each topic labelled with its n heaviest terms."""
    return tp.topic_keywords(TopicModelRun(spark, source_dir).terms, n)


def dominant_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title: its dominant topic, that topic's share, keywords and the title text."""
    return TopicModelRun(spark, source_dir).dominant()


def topic_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles placed on the first two principal axes of their topic weights."""
    run = TopicModelRun(spark, source_dir)
    if run.model is None:
        return spark.createDataFrame([], "entity_id bigint, pos int, x double, y double, topic int")
    weights = tp.topic_weights(run.model, run.docs)
    return tp.topic_map(weights, run.dominant())
