"""Softmax model scoring: sum the weighted n-grams per document and class, then apply softmax.

Small models are broadcast and each document is scored within its row. This needs no shuffle or
state, so it also works on streaming DataFrames. Larger models are joined to the n-grams instead.
Multiple models are scored together, using intermediate columns suffixed with the model's index.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from moodmill.frames import run_concurrently, columns_except, union_all
from moodmill.functions.labels import unpack_class_columns
from moodmill.functions.products import SharedModel, compute_model_sums
from moodmill.functions.sums import sql_sum
from moodmill.functions.term_table import TermTable
from moodmill.operators.features import Featurizer, required_gram_orders
from moodmill.operators.joins import lookup_join, group_after_shuffle
from moodmill.operators.vocabulary import IS_FIRST_ENTRY, explode_bag
from moodmill.session import MAX_BROADCAST_BYTES

# Default number of terms in a prediction's explanation.
TOP_WORDS = 15
PREDICTION_FIELDS = ("proba", "pred", "confidence")


@dataclass(frozen=True, eq=False)
class TextModel(Featurizer):
    """A featurizer whose vocabulary also has ``weights``, an array with one weight per class.

    If set, `known_terms` supplies (term, w_0, ...), plus ``idf`` if used, instead of collecting
    them from the vocabulary.
    """

    bias: tuple[float, ...]
    known_terms: Callable[[], pa.Table] | None = field(default=None, kw_only=True)

    @cached_property
    def shared(self) -> SharedModel:
        """The model, broadcast on first access. Only for models that pass `can_broadcast`."""
        terms = (self.known_terms or self._fetch_terms)().sort_by("term")
        term_table = TermTable.of(terms.append_column("place", [np.arange(len(terms))]))
        broadcast = self.vocabulary.sparkSession.sparkContext.broadcast(term_table)
        return SharedModel(
            broadcast, self.spec.orders, self.spec.weighting, len(self.bias)
        )

    def _fetch_terms(self) -> pa.Table:
        weight_exprs = (
            f"weights[{label}] AS w_{label}" for label in range(len(self.bias))
        )
        return self.vocabulary.selectExpr("term", "idf", *weight_exprs).toArrow()


def can_broadcast(models: Collection[TextModel]) -> bool:
    """Return whether the models' combined size is within the broadcast limit."""
    spark = next(iter(models)).vocabulary.sparkSession
    sizes = run_concurrently(spark, lambda model: model.extent, dict(enumerate(models)))
    return sum(size.n_bytes for size in sizes.values()) <= MAX_BROADCAST_BYTES.of(spark)


def score(
    docs: DataFrame,
    models: Mapping[str, TextModel],
    fields: Sequence[str] = PREDICTION_FIELDS,
    *,
    explain: str | None = None,
    top_words: int = TOP_WORDS,
) -> DataFrame:
    """Score documents with any number of models in a single pass.

    ``bag`` is replaced by ``n_terms`` and one struct per model, named by its key in `models`.
    `fields` selects the struct fields from:

    - ``n_known`` and ``n_matched``: the distinct and total counts of in-vocabulary n-grams;
    - ``logits`` and ``proba``: one value per class;
    - ``pred`` and ``confidence``: the most probable class (lowest on ties) and its probability.

    A document with no in-vocabulary n-grams is scored by the biases alone. `explain` names a model
    whose top contributing terms are added as ``words``, an array of (term, strength, scores).
    """
    passthrough_cols = [*columns_except(docs, "bag"), "n_terms"]
    model_list = list(models.values())
    explain_idx = None if explain is None else list(models).index(explain)
    sum_scores = (
        _sum_scores_per_row if can_broadcast(model_list) else _sum_scores_by_join
    )
    sums_df = sum_scores(docs, model_list, explain_idx, top_words)
    scored = _with_softmax(
        sums_df,
        [_logit_exprs(model_idx, model) for model_idx, model in enumerate(model_list)],
    )
    result_cols = [
        struct(*_fields(model_idx, fields)).alias(name)
        for model_idx, name in enumerate(models)
    ]
    return scored.select(
        *passthrough_cols, *result_cols, *([] if explain is None else ["words"])
    )


def unpivot_scores(
    scored: DataFrame, id_cols: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Unpivot the structs from `score`. `id_cols` maps each struct to its identifier columns."""
    structs = [struct(*columns, f"`{name}`.*") for name, columns in id_cols.items()]
    return scored.select(*columns_except(scored, *id_cols), inline(array(*structs)))


def predictions(
    docs: DataFrame,
    models: Mapping[str, TextModel],
    fields: Sequence[str] = PREDICTION_FIELDS,
) -> DataFrame:
    """Return the result of `score` in long format, with one row per document and ``model``."""
    id_cols = {name: [lit(name).alias("model")] for name in models}
    return unpivot_scores(score(docs, models, fields), id_cols)


def class_and_confidence(model: str) -> list[Column]:
    """Flatten a model's struct from `score` into <model>_pred and <model>_confidence."""
    return [
        col(f"{model}.{name}").alias(f"{model}_{name}")
        for name in ("pred", "confidence")
    ]


def class_and_probabilities(model: str) -> list[Column]:
    """Flatten a model's struct into <model>_pred and <model>_p_{negative,neutral,positive}."""
    pred = col(f"{model}.pred").alias(f"{model}_pred")
    return [pred, *unpack_class_columns(f"{model}.proba", f"{model}_p")]


def _sum_scores_per_row(
    docs: DataFrame, models: Sequence[TextModel], explained: int | None, top_words: int
) -> DataFrame:
    broadcast_models = run_concurrently(
        docs.sparkSession, lambda model: model.shared, dict(enumerate(models))
    )
    sums = compute_model_sums(
        "bag", list(broadcast_models.values()), explained, top_words
    )
    return docs.withColumn("bag", sums).select(*columns_except(docs, "bag"), "bag.*")


def _sum_scores_by_join(
    docs: DataFrame, models: Sequence[TextModel], explained: int | None, top_words: int
) -> DataFrame:
    """Sum scores via a vocabulary join, with one aggregate per class to stay in Spark codegen."""
    agg_exprs = [
        expr
        for model_idx, model in enumerate(models)
        for expr in _totals(model_idx, model)
    ]
    if explained is not None:
        agg_exprs.append(_top_words_expr(explained, models[explained], top_words))
    by_document = group_after_shuffle(
        _join_vocabulary(docs, models), *columns_except(docs, "bag"), "n_terms"
    )
    return by_document.agg(*map(F.expr, agg_exprs))


def _merge_vocabularies(models: Sequence[TextModel]) -> DataFrame:
    """Merge all models' idf and weights into one row per n-gram, so each is looked up only once.

    Models stored with the same number of buckets are merged bucket by bucket.
    """
    # A union preserves its inputs' bucketing only for a column without a table qualifier.
    merged = union_all(
        model.vocabulary.selectExpr(
            "term AS gram",
            f"idf AS _idf_{model_idx}",
            *(
                f"weights[{label}] AS _w_{model_idx}_{label}"
                for label in range(len(model.bias))
            ),
        )
        for model_idx, model in enumerate(models)
    )
    if len(models) > 1:
        agg_exprs = [
            F.expr(f"max({name}) AS {name}") for name in columns_except(merged, "gram")
        ]
        merged = merged.groupBy("gram").agg(*agg_exprs)
    return merged.withColumnRenamed("gram", "term")


def _join_vocabulary(docs: DataFrame, models: Sequence[TextModel]) -> DataFrame:
    """Return known n-grams with each model's value and weights, at least one row per document."""
    sizes = run_concurrently(
        docs.sparkSession, lambda model: model.extent, dict(enumerate(models))
    )
    bucket_counts = {model.n_buckets for model in models}
    joined = lookup_join(
        explode_bag(docs, required_gram_orders(model.spec for model in models)),
        _merge_vocabularies(models),
        ["term"],
        "left",
        table_bytes=sum(size.n_bytes for size in sizes.values()),
        n_buckets=bucket_counts.pop() if len(bucket_counts) == 1 else 0,
    )
    value_exprs = [
        f"{model.spec.raw_value(f'_idf_{model_idx}')} AS _value_{model_idx}"
        for model_idx, model in enumerate(models)
    ]
    match_conditions = (
        f"_idf_{model_idx} IS NOT NULL" for model_idx in range(len(models))
    )
    return joined.filter(" OR ".join([*match_conditions, IS_FIRST_ENTRY])).selectExpr(
        "*", *value_exprs
    )


def _totals(model_idx: int, model: TextModel) -> list[str]:
    """Build the aggregates for a model's logits. L2 normalization can be applied after summing."""
    value_col = f"_value_{model_idx}"
    return [
        f"count({value_col}) AS _known_{model_idx}",
        f"sum(if({value_col} IS NULL, 0, n)) AS _matched_{model_idx}",
        f"sqrt(sum({value_col} * {value_col})) AS _length_{model_idx}",
        *(
            f"sum({value_col} * _w_{model_idx}_{label}) AS _dot_{model_idx}_{label}"
            for label in range(len(model.bias))
        ),
    ]


def _logit_exprs(model_idx: int, model: TextModel) -> list[str]:
    return [
        f"{bias}D + coalesce(try_divide(_dot_{model_idx}_{label}, _length_{model_idx}), 0D)"
        for label, bias in enumerate(model.bias)
    ]


def _top_words_expr(model_idx: int, model: TextModel, count: int) -> str:
    """Build an aggregate that returns a document's top `count` n-grams by absolute score."""
    scores = [
        f"_w_{model_idx}_{label} * _value_{model_idx}"
        for label in range(len(model.bias))
    ]
    max_abs_score = (
        f"array_max(array({', '.join(f'abs({score})' for score in scores)}))"
    )
    sort_struct = f"struct(-{max_abs_score} AS weakness, term, array({', '.join(scores)}) AS scores)"
    ranked = (
        f"sort_array(collect_list(if(_value_{model_idx} IS NULL, NULL, {sort_struct})))"
    )
    output_struct = (
        "struct(word.term AS term, -word.weakness AS strength, word.scores AS scores)"
    )
    return f"transform(slice({ranked}, 1, {count}), word -> {output_struct}) AS words"


def _with_softmax(df: DataFrame, logits: Sequence[Sequence[str]]) -> DataFrame:
    """Add ``_logits_<index>`` and ``_proba_<index>`` for each model's list of logit expressions.

    The maximum logit is subtracted before exponentiating to prevent overflow.
    """
    logit_exprs, exp_exprs, proba_exprs = [], [], []
    for model_idx, expressions in enumerate(logits):
        labels = range(len(expressions))
        exp_logits = [
            f"exp(_logits_{model_idx}[{label}] - array_max(_logits_{model_idx}))"
            for label in labels
        ]
        probabilities = [
            f"_odds_{model_idx}[{label}] / _total_{model_idx}" for label in labels
        ]
        logit_exprs.append(f"array({', '.join(expressions)}) AS _logits_{model_idx}")
        exp_exprs.append(f"array({', '.join(exp_logits)}) AS _odds_{model_idx}")
        exp_exprs.append(f"{sql_sum(exp_logits)} AS _total_{model_idx}")
        proba_exprs.append(f"array({', '.join(probabilities)}) AS _proba_{model_idx}")
    return (
        df.selectExpr("*", *logit_exprs)
        .selectExpr("*", *exp_exprs)
        .selectExpr("*", *proba_exprs)
    )


def _fields(model_idx: int, names: Sequence[str]) -> list[Column]:
    """Return the requested output fields for a model. Spark prunes any unused aggregates."""
    proba_col = f"_proba_{model_idx}"
    field_exprs = {
        "n_known": f"_known_{model_idx}",
        "n_matched": f"_matched_{model_idx}",
        "logits": f"_logits_{model_idx}",
        "proba": proba_col,
        "pred": f"int(array_position({proba_col}, array_max({proba_col})) - 1)",
        "confidence": f"array_max({proba_col})",
    }
    return [F.expr(f"{field_exprs[name]} AS {name}") for name in names]
