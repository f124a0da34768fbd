"""Live tables of results for incoming search and recommendation requests.

A request can be redelivered at any time, so every request ID is kept in the deduplication state.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators.analyzers import Analyzer
from lodgelens.operators.factorization import RatingModel
from lodgelens.operators.recommendations import answer_requests
from lodgelens.operators.requests import (
    deduplicate_requests,
    filter_requests_with_positive_k,
)
from lodgelens.operators.search import search
from lodgelens.operators.tfidf import Index
from lodgelens.streaming.live_table import LiveTable
from lodgelens.workspace import materialize


class SearchAnswersTable(LiveTable):
    """Serves search requests from a stored index.

    Pass the output of `build_listing_vectors` as `vectors` to speed up searches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: Index,
        analyzer: Analyzer,
        vectors: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._index = index
        self._analyzer = analyzer
        self._vectors = vectors

    def on_stream(self, stream: DataFrame) -> DataFrame:
        return deduplicate_requests(stream)

    def on_batch(self, batch: DataFrame) -> DataFrame:
        requests = filter_requests_with_positive_k(materialize(batch, self.spark))
        return search(requests, self._index, self._analyzer, self._vectors)


class RecommendationsTable(LiveTable):
    """Serves recommendation requests from a stored rating model."""

    def __init__(self, spark: SparkSession, path: str, model: RatingModel) -> None:
        super().__init__(spark, path)
        self._model = model

    def on_stream(self, stream: DataFrame) -> DataFrame:
        return deduplicate_requests(stream)

    def on_batch(self, batch: DataFrame) -> DataFrame:
        return answer_requests(materialize(batch, self.spark), self._model)
