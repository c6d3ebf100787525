"""The ``linear`` model format: robust scaling and regression parameters stored in one JSON document."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeworks.functions import finite_or_null, is_present, literal, named, quoted
from gaugeworks.functions.json_values import parse_number
from gaugeworks.operators.documents import JsonDocuments

_STORED_TYPE = (
    "struct<features: array<string>, medians: array<string>, scales: array<string>, weights: array<string>, "
    "intercept: string>"
)


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept + sum(weight * (value - median) / scale)`` over its features."""

    features: Sequence[str]
    medians: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]
    intercept: float

    def terms(self) -> list[tuple[str, float, float, float]]:
        """Return a ``(feature, median, scale, weight)`` tuple for each feature."""
        return list(
            zip(self.features, self.medians, self.scales, self.weights, strict=True)
        )

    def prediction(self) -> str:
        """Build the SQL prediction expression, which evaluates to null unless all feature columns are finite."""
        term_exprs = (
            _build_term_expr(feature, *map(literal, params))
            for feature, *params in self.terms()
        )
        return "(" + " + ".join([literal(self.intercept), *term_exprs]) + ")"

    def to_bytes(self) -> bytes:
        """Serialise the model to JSON bytes for the model registry."""
        return json.dumps(vars(self), separators=(",", ":"), allow_nan=False).encode()


def with_parameters(models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Decode stored models into ``parameters`` and ``input_names`` columns, both null for invalid models.

    A valid model has the linear format, arrays of equal length and no zero scale, and uses only ``features``.
    ``parameters`` holds the intercept and one ``terms`` entry for each of ``features``, in the same order: its
    median, scale and weight, or null if the model does not use it.
    """
    json_expr = (
        "if(model_format = 'linear', try_validate_utf8(string(model_data)), NULL)"
    )
    documents = JsonDocuments(models_df.select("*", *named(_text=json_expr)), "_text")
    array_exprs = {
        f"_{name}": f"transform(_stored.{name}s, text -> {parse_number('text')})"
        for name in ("median", "scale", "weight")
    }
    features_expr = f"array({', '.join(map(literal, features))})"
    is_valid_term = f"array_contains({features_expr}, t._feature) AND {is_present('t._median', 't._weight')} AND t._scale != 0"
    is_valid_model = f"_intercept IS NOT NULL AND forall(_terms, t -> {is_valid_term})"

    # Merge duplicate terms for a feature into its first term, adjusting the intercept to compensate.
    merged_term_expr = """if(size(same) = 0, NULL, named_struct(
        'median', same[0]._median,
        'scale', same[0]._scale,
        'weight', aggregate(same, 0D, (sum, t) -> sum + t._weight * try_divide(same[0]._scale, t._scale))))"""
    intercept_expr = """aggregate(_by_feature, _intercept, (total, same) ->
        aggregate(same, total, (sum, t) -> sum + t._weight * try_divide(same[0]._median - t._median, t._scale)))"""
    terms_expr = f"transform(_by_feature, same -> {merged_term_expr})"
    parameters_expr = (
        f"named_struct('intercept', {intercept_expr}, 'terms', {terms_expr})"
    )

    return (
        documents.rows.select("*", *named(_stored=documents.get(_STORED_TYPE)))
        .select(
            "*",
            *named(
                _feature="_stored.features",
                _intercept=parse_number("_stored.intercept"),
                **array_exprs,
            ),
        )
        .select("*", *named(_terms="arrays_zip(_feature, _median, _scale, _weight)"))
        .select(
            "*",
            *named(
                _by_feature=f"transform({features_expr}, name -> filter(_terms, t -> t._feature = name))"
            ),
        )
        .select("*", *named(_usable=is_valid_model))
        .select(
            *map(quoted, models_df.columns),
            *named(
                parameters=f"if(_usable, {parameters_expr}, NULL)",
                input_names="if(_usable, _feature, NULL)",
            ),
        )
    )


def build_prediction_expr(parameters_col: str, features: Sequence[str]) -> str:
    """Build the SQL prediction from ``parameters_col``; null if that column is null or a used feature is not finite."""
    term_exprs = [f"{parameters_col}.intercept"]
    for index, feature in enumerate(features):
        term = f"{parameters_col}.terms[{index}]"
        term_exprs.append(
            f"if({term} IS NULL, 0D, {_build_term_expr(feature, f'{term}.median', f'{term}.scale', f'{term}.weight')})"
        )
    return "(" + " + ".join(term_exprs) + ")"


def _build_term_expr(feature: str, median: str, scale: str, weight: str) -> str:
    return f"{weight} * ({finite_or_null(quoted(feature))} - {median}) / {scale}"
