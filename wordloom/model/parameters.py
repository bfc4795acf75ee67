"""Convert a model's weights, optimizer state and classes between tables and arrays."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from wordloom.model.network import ParameterLayout, bias_corrected_rate
from wordloom.plans.joins import BROADCAST_LIMIT_SETTING, broadcast_limit
from wordloom.settings import HIDDEN_UNITS, WindowShape

CELL_COLUMNS = ("tensor", "row_no", "col_no")
STATE_COLUMNS = ("weight", "adam_m", "adam_v")
OUTPUT_TENSORS = ("w_out", "b_out")

_ABSENT = -1


@dataclass(frozen=True, eq=False)
class Model:
    """A model that is small enough to broadcast. The factory methods enforce the size limit.

    Attributes:
        shape: The shape of the input windows.
        layout: The tensor sizes.
        classes: ``(token, class_no)`` sorted by ``class_no``. A class's row index is its *label*.
        cells: ``(tensor, row_no, col_no)`` of the stored cells.
        places: The column index in ``state`` of each stored cell.
        state: Weights and both Adam moments. The network's parameters come first, followed by any
            out-of-bounds stored cells, which have no effect. Missing cells are fixed at 0.
        steps: The optimizer step count for each column of ``state``, or -1 for a missing cell.
    """

    shape: WindowShape
    layout: ParameterLayout
    classes: pa.Table
    cells: pa.Table
    places: np.ndarray
    state: np.ndarray
    steps: np.ndarray

    @classmethod
    def new(
        cls,
        classes: DataFrame,
        shape: WindowShape = WindowShape(),
        hidden: int = HIDDEN_UNITS,
        seed: int = 0,
    ) -> "Model":
        """Initialize a model with Xavier weights (Glorot and Bengio, 2010) and forget bias 1."""
        class_table, layout = _collect_classes(classes, shape, hidden)
        state = np.zeros((3, layout.n_params()))
        w_in, w_rec, bias, w_out, _ = layout.split(state[0])
        rng = np.random.default_rng(seed)
        for matrix in (w_in, w_rec, w_out):
            matrix[:] = rng.normal(0, np.sqrt(2 / sum(matrix.shape)), matrix.shape)
        bias[0, hidden : 2 * hidden] = 1
        cells = _build_cell_index(layout, class_table["class_no"].to_numpy())
        indices = np.arange(len(cells))
        return cls(
            shape, layout, class_table, cells, indices, state, np.zeros_like(indices)
        )

    @classmethod
    def from_tables(
        cls,
        weights: DataFrame,
        classes: DataFrame,
        shape: WindowShape = WindowShape(),
        hidden: int = HIDDEN_UNITS,
    ) -> "Model":
        """Load a model from its weight and class tables."""
        class_table, layout = _collect_classes(classes, shape, hidden)
        state_df = weights.select(*CELL_COLUMNS, *STATE_COLUMNS, "adam_step")
        stored = _collect_if_small(state_df, _max_cells(weights.sparkSession))
        indices = _flat_indices(stored, layout, class_table["class_no"])
        size = max(layout.n_params(), indices.max(initial=0) + 1)
        state = np.zeros((3, size))
        steps = np.full(size, _ABSENT)
        state[:, indices] = [stored[name].to_numpy() for name in STATE_COLUMNS]
        steps[indices] = stored["adam_step"].to_numpy()
        return cls(
            shape,
            layout,
            class_table,
            stored.select(CELL_COLUMNS),
            indices,
            state,
            steps,
        )

    @cached_property
    def step(self) -> int:
        """The maximum optimizer step count across all cells."""
        return int(self.steps.max(initial=0))

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per stored cell, with its weight, moments and step count."""
        columns = dict(zip(CELL_COLUMNS, self.cells.columns))
        columns |= dict(zip(STATE_COLUMNS, self.state[:, self.places]))
        return spark.createDataFrame(
            pa.table(columns | {"adam_step": self.steps[self.places]})
        )

    def class_table(self, spark: SparkSession) -> DataFrame:
        """Return the classes as a ``(token, class_no, label)`` DataFrame."""
        labels = pa.array(np.arange(len(self.classes), dtype=np.int32))
        return spark.createDataFrame(self.classes.append_column("label", labels))

    def share_weights(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(self.state[0])

    def step_rates(
        self, learning_rate: float, n_steps: int, step_offset: int = 0
    ) -> list[np.ndarray | float]:
        """Return Adam's bias-corrected rates for ``n_steps`` steps, skipping the next ``step_offset``.

        A rate is an array only if step counts differ between cells.
        """
        steps = self._steps_by_cell
        next_steps = (
            np.maximum(steps, 0) + step_offset + i for i in range(1, n_steps + 1)
        )
        rate = np.where(steps == _ABSENT, 0.0, learning_rate)
        return [bias_corrected_rate(rate, t) for t in next_steps]

    @cached_property
    def _steps_by_cell(self) -> np.ndarray | np.integer:
        return self.steps if self.steps.min() < self.steps.max() else self.steps[0]

    def advanced(self, state: np.ndarray, n_steps: int = 1) -> "Model":
        """Return a copy with the given ``state`` and step counts incremented by ``n_steps``."""
        steps = np.where(self.steps == _ABSENT, _ABSENT, self.steps + n_steps)
        return replace(self, state=state, steps=steps)


def _max_cells(spark: SparkSession) -> int:
    return broadcast_limit(spark) // (8 * len(STATE_COLUMNS))


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table:
    if df.count() > max_rows:
        raise ValueError(
            f"the model is too large to broadcast: raise {BROADCAST_LIMIT_SETTING}, or train it"
            " with wordloom.model.full_vocabulary, whose output layer stays distributed"
        )
    return df.toArrow()


def _collect_classes(
    classes: DataFrame, shape: WindowShape, hidden: int
) -> tuple[pa.Table, ParameterLayout]:
    cell_budget = (
        _max_cells(classes.sparkSession)
        - ParameterLayout(shape.dim, hidden, 0).n_params()
    )
    table = _collect_if_small(
        classes.select("token", "class_no"), cell_budget // (hidden + 1)
    )
    if len(table) == 0 or len(table["class_no"].unique()) < len(table):
        raise ValueError(
            "a model needs at least one class, and a different class_no for each"
        )
    return table.sort_by("class_no").combine_chunks(), ParameterLayout(
        shape.dim, hidden, len(table)
    )


def _build_cell_index(layout: ParameterLayout, class_nos: np.ndarray) -> pa.Table:
    tables = []
    for name, shape in layout.shapes().items():
        rows, columns = np.indices(shape, dtype=np.int32).reshape(2, -1)
        if name in OUTPUT_TENSORS:
            columns = class_nos[columns].astype(np.int32)
        tables.append(
            pa.table([pa.repeat(name, len(rows)), rows, columns], names=CELL_COLUMNS)
        )
    return pa.concat_tables(tables)


def _flat_indices(
    cells: pa.Table, layout: ParameterLayout, class_nos: pa.ChunkedArray
) -> np.ndarray:
    rows = cells["row_no"].to_numpy()
    col_nos = cells["col_no"]
    labels = (
        pc.index_in(col_nos.cast(class_nos.type), class_nos)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    indices = np.full(len(cells), _ABSENT)
    for name, grid in zip(layout.shapes(), layout.split(np.arange(layout.n_params()))):
        columns = labels if name in OUTPUT_TENSORS else col_nos.to_numpy()
        in_bounds = (
            (0 <= rows)
            & (rows < grid.shape[0])
            & (0 <= columns)
            & (columns < grid.shape[1])
        )
        in_bounds &= pc.equal(cells["tensor"], name).to_numpy()
        indices[in_bounds] = grid[rows[in_bounds], columns[in_bounds]]
    out_of_bounds = indices == _ABSENT
    indices[out_of_bounds] = layout.n_params() + np.arange(out_of_bounds.sum())
    return indices
