"""TF-IDF stages with one vector dimension per term. The vocabulary is kept as a DataFrame regardless of size."""

from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame

from foldspar.operators.text import STOP_WORDS, numbered_terms, tfidf_vectors
from foldspar.stages.base import Stage, TableModel, setting


class _TfidfParams(HasInputCol, HasOutputCol):
    stopWords = setting("stopWords", "the words that are no terms")

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(stopWords=list(STOP_WORDS))


class TfidfModel(TableModel, _TfidfParams):
    """TF-IDF model whose ``table`` holds ``term``, ``term_index`` and ``idf``. Ignores out-of-vocabulary terms."""

    numTerms = setting("numTerms", "the number of terms")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_terms = self.getOrDefault(self.numTerms)
        stop_words = self.getOrDefault(self.stopWords)
        return tfidf_vectors(
            dataset,
            self.getInputCol(),
            self.table,
            n_terms,
            self.getOutputCol(),
            stop_words,
        )


class Tfidf(Stage, Estimator, _TfidfParams):
    """Estimator that fits a vocabulary and smoothed inverse document frequencies on a text column."""

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        vocabulary = numbered_terms(
            dataset, self.getInputCol(), self.getOrDefault(self.stopWords)
        )
        return self._copyValues(TfidfModel(vocabulary, numTerms=vocabulary.count()))
