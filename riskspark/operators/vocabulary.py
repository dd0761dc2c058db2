"""The indicator vocabulary of the feature table, and the stages that apply it.

Only values that are some customer's mode get an indicator. The vocabulary is
fitted once, saved with the model, and never refitted while scoring; a modal
value outside it sets all indicators of its kind to 0. A customer has one
indicator of each kind at most, so indicators are kept as sparse vectors and a
vocabulary may have any size.
"""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = (("Cat", "modal_category"), ("Channel", "modal_channel"))
#: The columns that hold a customer's indicator names, and the vector over the whole vocabulary.
NAMES, INDICATORS = "indicator_names", "indicators"


def _own_names() -> Column:
    return F.array(*(F.concat(F.lit(f"{kind}_"), F.col(column)) for kind, column in KINDS))


def fit_vocabulary(modes: DataFrame) -> CountVectorizerModel:
    """The vocabulary of ``modes``: all Cat names in code-point order, then all Channel names.

    The model counts the names in column NAMES; see ``indicator_stages``.
    """
    names = [r.name for r in modes.select(F.explode(_own_names()).alias("name")).distinct().collect()]
    order = [f"{kind}_" for kind, _ in KINDS]
    names.sort(key=lambda name: (next(i for i, start in enumerate(order) if name.startswith(start)), name))
    return CountVectorizerModel.from_vocabulary(names, inputCol=NAMES, outputCol=INDICATORS)


def indicator_stages(vocabulary: CountVectorizerModel) -> list[Transformer]:
    """Pipeline stages that add INDICATORS to a table of customers with their modal values."""
    own = ", ".join(f"concat('{kind}_', {column})" for kind, column in KINDS)
    return [SQLTransformer(statement=f"SELECT *, array({own}) AS {NAMES} FROM __THIS__"), vocabulary]


def names_literal(names: list[str]) -> Column:
    """All names as one array literal, however many there are."""
    return F.from_json(F.lit(json.dumps(names)), "array<string>")


def column_names(names: list[str]) -> list[str]:
    """A column name for each name. One that differs from an earlier one only by case gets a number, since tables don't tell such columns apart."""
    known, columns = {name.lower() for name in names}, []
    taken = set()
    for name in names:
        column, number = name, 1
        while column.lower() in taken or (number > 1 and column.lower() in known):
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns.append(column)
    return columns


def vocabulary_frame(vocabulary: CountVectorizerModel, spark) -> DataFrame:
    """One row per indicator: kind, value, column_name and position."""
    rows = [(*name.split("_", 1), name, i) for i, name in enumerate(vocabulary.vocabulary)]
    return spark.createDataFrame(rows, "kind string, value string, column_name string, position int")


def one_hot_long(modes: DataFrame, vocabulary: CountVectorizerModel) -> DataFrame:
    """Long form: one row per customer and vocabulary column_name with its 0/1 indicator."""
    rows = modes.select("CustomerId", _own_names().alias("own"), F.explode(names_literal(vocabulary.vocabulary)).alias("column_name"))
    return rows.select("CustomerId", "column_name", F.array_contains("own", F.col("column_name")).cast("int").alias("indicator"))
