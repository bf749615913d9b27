"""The four recipe step types and the logic to apply them in sequence."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from lanebook.functions.text import named
from lanebook.operators import cleaning


class RecipeError(ValueError):
    """Raised when a recipe is invalid or cannot be applied."""


@dataclass(frozen=True)
class MassEdit:
    """Replace the listed values in one column with their target values."""

    op: ClassVar[str] = "core/mass-edit"
    column: str
    edits: cleaning.Edits

    def apply(self, df: DataFrame, row_key: Sequence[str] = ()) -> DataFrame:
        return cleaning.mass_edit(df, self.column, self.edits, row_key)


@dataclass(frozen=True)
class AddColumn:
    """Insert a column computed from a Column or Spark SQL expression at a zero-based index.

    If the expression fails on a row, the cell is left blank when ``blank_on_error`` is set;
    otherwise the job fails.
    """

    op: ClassVar[str] = "core/column-addition"
    column: str
    value: Column | str
    index: int
    blank_on_error: bool = True

    def apply(self, df: DataFrame) -> DataFrame:
        return cleaning.add_column(
            df, self.column, self.value, self.index, self.blank_on_error
        )


@dataclass(frozen=True)
class RemoveColumn:
    """Drop a column."""

    op: ClassVar[str] = "core/column-removal"
    column: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(self.column)


@dataclass(frozen=True)
class RemoveRows:
    """Drop rows whose cell is a listed value or blank; ``invert`` negates the condition."""

    op: ClassVar[str] = "core/row-removal"
    column: str
    values: Sequence[str] = ()
    blank: bool = True
    invert: bool = False

    def selection(self) -> Column:
        return cleaning.selection(self.column, self.values, self.blank, self.invert)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.selection())


Step = MassEdit | AddColumn | RemoveColumn | RemoveRows
Recipe = Sequence[Step]

KNOWN_OPS = (MassEdit.op, AddColumn.op, RemoveColumn.op, RemoveRows.op)

# The only supported mode and error policy, and the flags that steps must leave disabled.
SUPPORTED_MODE = "row-based"
BLANK_ON_ERROR = "set-to-blank"
UNSUPPORTED_EDIT_FLAGS = ("fromBlank", "fromError")
UNSUPPORTED_FACET_FLAGS = ("selectError", "omitBlank", "omitError")


def apply_recipe(df: DataFrame, recipe: Recipe, carry: Sequence[str] = ()) -> DataFrame:
    """Apply the recipe's steps sequentially without shuffling the rows.

    ``carry`` lists pass-through metadata columns, such as the row position. They come first in the
    result and are ignored when resolving the index of an added column.
    """

    def get_data_columns(frame: DataFrame) -> list[Column]:
        return [named(name) for name in frame.columns if name not in carry]

    df = df.select(*get_data_columns(df), *carry)
    for step_no, step in enumerate(recipe, start=1):
        require_applicable(df, step, step_no)
        df = step.apply(df, carry) if isinstance(step, MassEdit) else step.apply(df)
    return df.select(*carry, *get_data_columns(df))


def require_applicable(df: DataFrame, step: Step, step_no: int) -> None:
    """Raise ``RecipeError`` unless the step's column exists or, for ``AddColumn``, is new."""
    if isinstance(step, AddColumn) == (step.column in df.columns):
        problem = "exists already" if isinstance(step, AddColumn) else "does not exist"
        raise RecipeError(f"Step {step_no}: column {step.column!r} {problem}.")
