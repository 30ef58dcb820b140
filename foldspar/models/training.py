"""Training data preparation and cross-validation folds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, unwrap_udt
from pyspark.sql.types import ArrayType

from foldspar.functions.columns import ColumnLike, column, quote_identifier
from foldspar.operators.layout import repartition_and_checkpoint
from foldspar.operators.preprocessing import TabularPreprocessor
from foldspar.sources.fingerprints import fingerprint, row_checksum


def feature_array(names: Sequence[str], fill_value: float = 0.0) -> Column:
    """Build the ``features`` array of doubles, replacing missing and infinite values with ``fill_value``."""
    # A single SQL expression needs one call to Spark; building hundreds of Column objects would take seconds.
    values = (f"double({quote_identifier(name)})" for name in names)
    finite_values = (
        f"if(abs({value}) < double('inf'), {value}, double('{fill_value}'))"
        for value in values
    )
    return expr(f"array({', '.join(finite_values)}) AS features")


def as_vector(df: DataFrame, name: str) -> Column:
    """Return an array or vector column as MLlib vectors."""
    return (
        array_to_vector(column(name))
        if isinstance(df.schema[name].dataType, ArrayType)
        else column(name)
    )


def as_array(df: DataFrame, name: str) -> Column:
    """Return an array or vector column as arrays."""
    return (
        column(name)
        if isinstance(df.schema[name].dataType, ArrayType)
        else vector_to_array(column(name))
    )


@dataclass(frozen=True)
class TrainingTable:
    """Checkpointed training data with a unique key, ``features``, ``label`` and ``weight``.

    May include scoring-only rows. Classes are encoded from 0 to ``n_classes`` - 1;
    ``n_classes`` is 0 for regression.
    """

    rows: DataFrame
    key: str
    feature_names: Sequence[str]
    n_classes: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        feature_names: Sequence[str],
        label: ColumnLike,
        *,
        keep: Sequence[str] = (),
        n_classes: int = 0,
        fill_value: float = 0.0,
    ) -> "TrainingTable":
        """Assemble the feature columns, passing through the ``keep`` columns and ``weight`` if present."""
        kept_cols = [key, *keep, *(["weight"] if "weight" in df.columns else [])]
        rows = df.select(
            *map(column, kept_cols),
            column(label).alias("label"),
            feature_array(feature_names, fill_value),
        )
        return cls.of(rows, key, feature_names, n_classes)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        feature_names: Sequence[str],
        n_classes: int = 0,
        trees_per_pass: int = 1,
    ) -> "TrainingTable":
        """Create a training table from a DataFrame that already has ``features`` and ``label``.

        A single random forest trains all its trees in each pass; ``trees_per_pass`` scales the task count to match.
        """
        if not feature_names:
            raise ValueError("there are no features to learn from")
        # Declaring the class count keeps probability arrays full length when a fold lacks a rare class.
        metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": n_classes}} if n_classes else {}
        )
        weight = col("weight") if "weight" in df.columns else lit(1.0)
        typed_df = df.withColumns(
            {"label": col("label").cast("double"), "weight": weight}
        )
        rows, n_labelled = repartition_and_checkpoint(
            typed_df.withMetadata("label", metadata),
            key,
            "label IS NOT NULL",
            trees_per_pass,
        )
        if not n_labelled:
            raise ValueError("there are no labelled rows to learn from")
        return cls(rows, key, list(feature_names), n_classes)

    def examples(self, condition: str, features_col: str = "features") -> DataFrame:
        """Filter rows by a SQL condition and expose ``features_col`` as the ``features`` vector."""
        return self.rows.filter(condition).withColumn(
            "features", as_vector(self.rows, features_col)
        )

    def fingerprint(self, folds: Sequence["Fold"]) -> str:
        """Return a digest of the training data for ``folds``, excluding scoring-only rows."""
        checksums = [
            row_checksum(
                [self.key, "label", "weight", name, self._rounded(features_col)],
                column(name).isNotNull(),
            )
            for name, features_col in dict.fromkeys(
                (fold.column, fold.features) for fold in folds
            )
        ]
        return fingerprint(self.rows.agg(*checksums).first())

    def _rounded(self, features_col: str) -> Column:
        """Cast features to single precision, since the low-order bits of aggregates depend on summation order."""
        if isinstance(self.rows.schema[features_col].dataType, ArrayType):
            return column(features_col).cast("array<float>")
        vector_struct = unwrap_udt(column(features_col))
        return vector_struct.withField(
            "values", vector_struct["values"].cast("array<float>")
        )


class Fold(NamedTuple):
    """A cross-validation split that trains on rows where ``column`` differs from ``number``.

    If ``number`` is None, it trains on all folds. ``features`` names the input column, which
    differs between folds when preprocessing is fitted per fold.
    """

    column: str
    number: int | None
    features: str = "features"

    @property
    def learns_from(self) -> str:
        name = quote_identifier(self.column)
        return (
            f"{name} IS NOT NULL" if self.number is None else f"{name} <> {self.number}"
        )

    @property
    def leaves_out(self) -> str:
        return (
            "false"
            if self.number is None
            else f"{quote_identifier(self.column)} <=> {self.number}"
        )


def list_folds(df: DataFrame, *columns: str, refit: bool = False) -> list[Fold]:
    """List the non-empty folds of each fold column. If ``refit`` is set, append a split that trains on all folds."""
    fold_numbers = df.agg(
        *[sort_array(collect_set(column(name))) for name in columns]
    ).first()
    if invalid_cols := [
        name for name, numbers in zip(columns, fold_numbers) if len(numbers) < 2
    ]:
        raise ValueError(
            f"cross-validation needs labelled rows in at least two folds of {invalid_cols}"
        )
    folds = [
        Fold(name, number)
        for name, numbers in zip(columns, fold_numbers)
        for number in numbers
    ]
    return [*folds, Fold(columns[0], None)] if refit else folds


def preprocess_within_folds(
    df: DataFrame,
    key: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    encode: Callable[[TabularPreprocessor, DataFrame, str], DataFrame],
    keep: Sequence[str] = (),
    n_classes: int = 0,
) -> tuple[TrainingTable, list[Fold]]:
    """Build a training table with imputation and encoding fitted separately for each fold and the full refit.

    ``df`` must have ``fold`` and ``label``, and ``encode`` is ``TabularPreprocessor.one_hot`` or ``ordinal``.
    The table has one features column per returned fold instead of a single ``features`` column.
    """
    folds = [
        fold._replace(features=f"features_{fold.number}")
        for fold in list_folds(df, "fold", refit=True)
    ]
    train_filters = [fold.learns_from for fold in folds]
    output_cols = [fold.features for fold in folds]
    rows = df.select(
        *map(column, [key, *keep, "fold", "label", *numeric, *categorical])
    )
    for name, fitted in zip(
        output_cols,
        TabularPreprocessor.fit_each(df, numeric, categorical, "fold", train_filters),
    ):
        rows = encode(fitted, rows, name)
    rows = rows.select(*map(column, [key, *keep]), "fold", "label", *output_cols)
    return TrainingTable.of(rows, key, [*numeric, *categorical], n_classes), folds
