"""``pyspark.ml`` Pipeline stages for the cleaner, the featurizers and the classifier.

They use standard ML vectors, so they work with Spark's own stages, evaluators and tuning.
Fitted state is kept in DataFrames, so rows need a unique id to join on, named by ``idCol``.
"""

from typing import Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType

from moodmill.functions.grams import ngram_bag
from moodmill.functions.labels import N_CLASSES
from moodmill.operators.cleaning import Cleaner
from moodmill.operators.features import TFIDF, FeatureSpec, Featurizer
from moodmill.operators.vector_scoring import score_vectors
from moodmill.operators.vectors import dense_cells
from moodmill.training.descent import Descent
from moodmill.training.fitting import MATRIX_PENALTY, Recipe, TrainingTask, fit_model
from moodmill.training.kernels import BIAS
from moodmill.training.lbfgs import Lbfgs


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose parameters are given as keyword arguments."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def _get(self, name: str):
        return self.getOrDefault(name)


class _TableModel(_Stage, Model):
    """A fitted stage whose state is a DataFrame, saved as Parquet alongside its parameters."""

    table: DataFrame

    @classmethod
    def _of(cls, estimator: Estimator, table: DataFrame) -> Self:
        model = estimator._copyValues(cls())
        model.table = table
        return model

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model


class TextCleaner(_Stage, Transformer, HasInputCol, HasOutputCol):
    """Converts a text column to an array of terms. See `Cleaner`."""

    stopWords = _param(
        "stopWords", "the stop list; English if unset", TypeConverters.toListString
    )
    stem = _param("stem", "whether words are stemmed", TypeConverters.toBoolean)
    defaults = {"inputCol": "text", "outputCol": "terms", "stem": True}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        has_stop_words = self.isSet(self.stopWords)
        base = (
            Cleaner.from_stop_list(self._get("stopWords"))
            if has_stop_words
            else Cleaner.english()
        )
        cleaner = Cleaner(base.stop_words, self._get("stem"))
        return dataset.withColumn(
            self.getOutputCol(), cleaner.terms(self.getInputCol())
        )


class _VectorizerParams(_Stage, HasInputCol, HasOutputCol):
    idCol = _param("idCol", "a unique id, in corpus order", TypeConverters.toString)
    orders = _param("orders", "the gram orders", TypeConverters.toListInt)
    minFreq = _param(
        "minFreq", "the least total occurrences of a gram", TypeConverters.toInt
    )
    weighting = _param("weighting", "tfidf, count or binary", TypeConverters.toString)
    normalize = _param(
        "normalize", "whether rows get unit length", TypeConverters.toBoolean
    )
    defaults = {
        "inputCol": "terms",
        "outputCol": "features",
        "idCol": "doc_id",
        "orders": list(TFIDF.orders),
        "minFreq": TFIDF.min_freq,
        "weighting": TFIDF.weighting,
        "normalize": True,
    }

    def _spec(self) -> FeatureSpec:
        return FeatureSpec(
            tuple(self._get("orders")), self._get("minFreq"), self._get("weighting")
        )

    def _docs(self, dataset: DataFrame) -> DataFrame:
        bag = ngram_bag(self.getInputCol(), self._spec().orders)
        return dataset.select(col(self._get("idCol")).alias("doc_id"), bag.alias("bag"))


class GramVectorizerModel(_VectorizerParams, _TableModel):
    """Converts arrays of terms to sparse vectors. `table` is the vocabulary."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        featurizer = Featurizer(self._spec(), self.table)
        features = featurizer.vectors(
            self._docs(dataset), normalize=self._get("normalize")
        )
        vector = _to_vector(sort_array("cells"), featurizer.n_features)
        id_column = self._get("idCol")
        vectors = features.select(
            col("doc_id").alias(id_column), vector.alias(self.getOutputCol())
        )
        return dataset.join(vectors, id_column)


class GramVectorizer(_VectorizerParams, Estimator):
    """Fits a vocabulary whose features are indexed by first occurrence. See `Featurizer`."""

    def _fit(self, dataset: DataFrame) -> GramVectorizerModel:
        featurizer = Featurizer.fit(self._docs(dataset), self._spec(), numbered=True)
        return GramVectorizerModel._of(self, featurizer.vocabulary)


class _ClassifierParams(
    _Stage, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
):
    idCol = _param("idCol", "a unique id", TypeConverters.toString)
    numClasses = _param(
        "numClasses", "labels run from 0 to this less 1", TypeConverters.toInt
    )
    penalty = _param("penalty", "the L2 penalty", TypeConverters.toFloat)
    balanced = _param(
        "balanced", "whether rare classes weigh more", TypeConverters.toBoolean
    )
    solver = _param("solver", "lbfgs or descent", TypeConverters.toString)
    epochs = _param("epochs", "the epochs of descent", TypeConverters.toInt)
    rate = _param("rate", "the first learning rate of descent", TypeConverters.toFloat)
    decay = _param("decay", "the rate's factor per epoch", TypeConverters.toFloat)
    batchSize = _param(
        "batchSize", "the rows per update; 0 for all", TypeConverters.toInt
    )
    defaults = {
        "idCol": "doc_id",
        "numClasses": N_CLASSES,
        "penalty": MATRIX_PENALTY,
        "balanced": True,
        "solver": "lbfgs",
        "epochs": 30,
        "rate": 0.1,
        "decay": Descent.decay,
        "batchSize": 0,
    }

    def _rows(self, dataset: DataFrame, *extra_columns: Column) -> DataFrame:
        cells = _to_cells(col(self.getFeaturesCol()))
        doc_id = col(self._get("idCol"))
        return dataset.select(
            doc_id.alias("doc_id"), cells.alias("cells"), *extra_columns
        )


class SoftmaxClassifierModel(_ClassifierParams, _TableModel):
    """Adds class probabilities and the predicted class. `table` is (idx, weights)."""

    losses = _param("losses", "the loss after each epoch", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bias = self.table.filter(col("idx") == BIAS).first()["weights"]
        id_column = self._get("idCol")
        scored = score_vectors(self._rows(dataset), self.table, bias).select(
            col("doc_id").alias(id_column),
            array_to_vector(col("proba")).alias(self.getProbabilityCol()),
            col("pred").cast("double").alias(self.getPredictionCol()),
        )
        return dataset.join(scored, id_column)


class SoftmaxClassifier(_ClassifierParams, Estimator):
    """Fits a class-weighted, L2-regularised softmax regression to sparse or dense vectors."""

    def _fit(self, dataset: DataFrame) -> SoftmaxClassifierModel:
        recipe = Recipe(self._solver(), self._get("penalty"), self._get("balanced"))
        train_df = self._rows(
            dataset, col(self.getLabelCol()).cast("int").alias("label")
        )
        result = fit_model(TrainingTask(train_df, recipe), self._get("numClasses"))
        model = SoftmaxClassifierModel._of(self, result.weights.frame())
        return model._set(losses=[epoch.loss for epoch in result.history])

    def _solver(self) -> Descent | Lbfgs:
        match self._get("solver"):
            case "lbfgs":
                return Lbfgs()
            case "descent":
                schedule = map(self._get, ("epochs", "rate", "decay"))
                return Descent(*schedule, batch_size=self._get("batchSize") or None)
            case unknown:
                raise ValueError(f"The solver must be lbfgs or descent, not {unknown}.")


def _to_vector(cells: Column, size: int) -> Column:
    """Convert sorted cells to a sparse ML vector via JSON, the only way without a Python UDF."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        cells["idx"].alias("indices"),
        cells["val"].alias("values"),
    )
    return from_json(to_json(array(fields)), ArrayType(VectorUDT()))[0]


def _to_cells(vector: Column) -> Column:
    fields = unwrap_udt(vector)
    sparse = arrays_zip(fields["indices"].alias("idx"), fields["values"].alias("val"))
    return coalesce(sparse, dense_cells(fields["values"]))
