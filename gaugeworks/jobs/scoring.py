"""Batch scoring with a single stored model, selected by device or by id.

Both jobs add ``model_id`` and the prediction to every row. If no model matches, both columns are null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeworks.functions import literal
from gaugeworks.models.registry import get_device_model
from gaugeworks.models.scoring import score_with_model
from gaugeworks.schemas import LABEL, TAG_FEATURES


def score_with_device_model(
    df: DataFrame,
    registry_df: DataFrame,
    device: str,
    features: Sequence[str] = TAG_FEATURES,
    output_col: str = LABEL,
) -> DataFrame:
    """Score all rows with the current model for ``device``, regardless of each row's own device."""
    return score_with_model(
        df, get_device_model(registry_df, device), features, output_col
    )


def score_with_model_id(
    df: DataFrame,
    models_df: DataFrame,
    model_id: int,
    features: Sequence[str],
    output_col: str = LABEL,
) -> DataFrame:
    """Score all rows with the model identified by ``model_id``."""
    return score_with_model(
        df, models_df.filter(f"id = {literal(model_id)}"), features, output_col
    )
