"""Machine learning models trained on the crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import exports, models
from linkrank.learning.links import mark_later_added, suggest_links
from linkrank.plans.workspace import new_checkpoint_path
from linkrank.sources.archive import Archive


def spam_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each page's probability of being link spam."""
    archive = Archive(spark, folder)
    return models.train_spam(
        archive.table("web_links"),
        archive.table("page_reviews"),
        new_checkpoint_path(spark, "spam"),
    )


def topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each page's most likely topic."""
    archive = Archive(spark, folder)
    return models.train_topics(
        archive.table("web_links"),
        archive.table("page_reviews"),
        new_checkpoint_path(spark, "topics"),
    )


def traffic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each page's traffic with a model trained on the ``visits`` vector."""
    archive = Archive(spark, folder)
    visits = archive.table("vector_entries").filter("vector_name = 'visits'")
    return models.train_traffic(
        archive.table("web_links"), visits, new_checkpoint_path(spark, "traffic")
    )


def link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest five new links per source page and flag those later added by the change feed."""
    archive = Archive(spark, folder)
    return mark_later_added(
        suggest_links(archive.edges()), archive.table("link_changes")
    )


def walk_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a 32-dimensional, unit-length random-walk embedding for each page."""
    return exports.store_embeddings(
        Archive(spark, folder).table("web_links"),
        new_checkpoint_path(spark, "embeddings"),
    )
