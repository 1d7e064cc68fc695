"""Training and scoring jobs. Training writes ``predictions``, a ``quality`` report and the ``model``, if any."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from linkrank.learning.labels import (
    TrainingResult,
    get_latest_labels,
    get_training_labels,
)
from linkrank.learning.spam import learn_spam, build_spam_features, predict_spam_scores
from linkrank.learning.topics import learn_topics
from linkrank.learning.traffic import (
    learn_traffic,
    predict_traffic,
    build_traffic_features,
)
from linkrank.operators.graph import valid_edges
from linkrank.plans.workspace import write_table
from linkrank.sources.files import require_absent
from linkrank.sources.vector_files import write_report


def train_spam(links: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Train a link spam classifier on reviewed pages and score every page."""
    return _train(learn_spam, links, reviews, output)


def train_topics(links: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Infer every page's topic from the reviewed pages and the links."""
    return _train(learn_topics, links, reviews, output)


def train_traffic(links: DataFrame, visits: DataFrame, output: str) -> DataFrame:
    """Train a model to predict visits from ranks and degrees, and estimate every page's traffic."""
    return _train(learn_traffic, links, visits, output)


def score_spam(
    links: DataFrame, reviews: DataFrame, model: str, output: str
) -> DataFrame:
    """Score pages from a new crawl with a saved spam model."""
    features = build_spam_features(
        valid_edges(links), get_training_labels(get_latest_labels(reviews, "is_spam"))
    )
    return write_table(
        predict_spam_scores(PipelineModel.load(model), features),
        f"{output}/predictions",
    )


def score_traffic(links: DataFrame, model: str, output: str) -> DataFrame:
    """Predict traffic for pages from a new crawl with a saved model."""
    predictions = predict_traffic(
        PipelineModel.load(model), build_traffic_features(valid_edges(links))
    )
    return write_table(predictions, f"{output}/predictions")


def _train(
    train_fn: Callable[..., TrainingResult],
    links: DataFrame,
    labels: DataFrame,
    output: str,
) -> DataFrame:
    require_absent(links.sparkSession, output, "model", "quality", "predictions")
    result = train_fn(valid_edges(links), labels)
    if result.model is not None:
        result.model.save(f"{output}/model")
    write_report(result.quality, f"{output}/quality")
    return write_table(result.predictions, f"{output}/predictions")
