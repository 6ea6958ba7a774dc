"""In-memory representation of a fitted model and its serialization to model table rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.operators.scaling import CONSTANT_TOLERANCE
from pricewright.trees.ensemble import LEAF, Ensemble, SplitRules, Trees
from pricewright.trees.packing import pack_trees, unpack_trees

# The stored node fields that define the tree structure.
LINK_COLUMNS = ("tree_no", "node_no", "left_no", "right_no")


class Scaler(NamedTuple):
    """A model's feature ``names``, their indices (``columns``) and their scaling parameters."""

    names: Sequence[str]
    columns: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def identity(cls, names: Sequence[str]) -> Scaler:
        return cls(
            names, np.arange(len(names)), np.zeros(len(names)), np.ones(len(names))
        )

    @classmethod
    def fit(cls, kind: str, names: Sequence[str], train: np.ndarray) -> Scaler:
        """As :func:`pricewright.operators.scaling.fit_scalers`, for rows already at hand."""
        low = np.fmin.reduce(train)
        high = np.fmax.reduce(train)
        center, spread = low, high - low
        if kind == "standard":
            n_values = np.maximum(np.count_nonzero(~np.isnan(train), axis=0), 1)
            center = np.where(low < high, np.nansum(train, axis=0) / n_values, low)
            spread = np.sqrt(np.nansum((train - center) ** 2, axis=0) / n_values)
        has_variance = (
            high - low > CONSTANT_TOLERANCE * np.maximum(abs(low), abs(high))
        ) & (spread > 0)
        return cls(
            names, np.arange(len(names)), center, np.where(has_variance, spread, 1.0)
        )

    def without(self, excluded: Sequence[str]) -> Scaler:
        indices = [i for i, name in enumerate(self.names) if name not in excluded]
        return Scaler(
            [self.names[i] for i in indices], *(array[indices] for array in self[1:])
        )

    def apply(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.columns] - self.center) / self.spread


class Shard(NamedTuple):
    """A shard's range of tree indices and the base value of each member of the full model."""

    trees: range
    base: np.ndarray


class Model(NamedTuple):
    """An ensemble and the scaler applied to its training features.

    If ``is_refit`` is true, the members are bootstrap refits rather than the original boosted
    model. If ``shard`` is set, the ensemble holds only that shard's contribution to the full model.
    """

    scaler: Scaler
    ensemble: Ensemble
    is_refit: bool = False
    shard: Shard | None = None

    @classmethod
    def from_stored(cls, stored: pa.Table, feature_names: Sequence[str]) -> Model:
        """Load a model from a one-row model table, for inputs in ``feature_names`` order."""
        scaler_params = stored["scaler"][0].values
        names = scaler_params.field("feature")
        scaler = Scaler(
            names.to_pylist(),
            pc.index_in(names, pa.array(feature_names, names.type)).to_numpy(),
            scaler_params.field("center").to_numpy(),
            scaler_params.field("spread").to_numpy(),
        )
        if "packed" in stored.column_names:
            trees, rules = unpack_trees(stored["packed"][0].as_buffer(), len(names))
        else:
            trees, rules = read_nodes(stored["nodes"][0].values, names)
        refit_bases = (
            "refit_bases" in stored.column_names and stored["refit_bases"][0].as_py()
        )
        base = np.array(refit_bases or stored["base_value"])
        trees = trees._replace(roots=trees.roots.reshape(len(base), -1))
        ensemble = Ensemble(stored["learner"][0].as_py(), base, trees, rules)
        return cls(scaler, ensemble, bool(refit_bases))

    @property
    def base(self) -> np.ndarray:
        """The base value (initial prediction) of each member of the full model."""
        return (self.shard or self.ensemble).base

    def as_shard(self, first_tree: int, n_trees: int) -> Model:
        """Return this model as the shard starting at ``first_tree`` in a model of ``n_trees``."""
        shard = Shard(
            range(first_tree, first_tree + self.ensemble.trees.roots.shape[1]),
            self.base,
        )
        return self._replace(
            ensemble=self.ensemble.as_shard(first_tree, n_trees), shard=shard
        )

    def to_stored(self, nodes_per_row: float = math.inf) -> dict[str, pa.Array]:
        """Serialize to the ``learner``, ``base_value``, ``scaler`` and ``nodes`` model columns.

        Large models are split at tree boundaries into rows of about ``nodes_per_row`` nodes.
        Features with no training values have no scaling or splits and are omitted. The trees of
        multiple refits are stored consecutively.
        """
        trees = self.ensemble.trees
        names = pa.array(self.scaler.names, pa.string())
        tree_indices = self.shard.trees if self.shard else range(trees.roots.shape[1])
        n_rows = min(
            max(math.ceil(len(trees.rule) / nodes_per_row), 1), len(tree_indices)
        )
        nodes = (
            _write_nodes(self.ensemble, names, chunk)
            for chunk in np.array_split(tree_indices, n_rows)
        )
        return {
            **self._described(n_rows),
            "nodes": pa.concat_arrays(map(to_single_row_list, nodes)),
        }

    def to_packed(self, nodes_per_row: float = math.inf) -> dict[str, pa.Array]:
        """Like :meth:`to_stored`, but refits that fit in one row use ``packed``, not ``nodes``."""
        if (
            not self.is_refit
            or self.shard
            or len(self.ensemble.trees.rule) > nodes_per_row
        ):
            stored = self.to_stored(nodes_per_row)
            return {**stored, "packed": pa.nulls(len(stored["nodes"]), pa.binary())}
        packed = pack_trees(self.ensemble, ~np.isnan(self.scaler.center))
        return {
            **self._described(1),
            "nodes": pa.nulls(1),
            "packed": pa.array([packed]),
        }

    def _described(self, n_rows: int) -> dict[str, pa.Array]:
        names = pa.array(self.scaler.names, pa.string())
        scaler_params = _to_struct_array(
            feature=names, center=self.scaler.center, spread=self.scaler.spread
        )
        return {
            "learner": pa.repeat(self.ensemble.learner, n_rows),
            "base_value": pa.repeat(self.base[0], n_rows),
            "scaler": pa.repeat(
                to_single_row_list(scaler_params.filter(~np.isnan(self.scaler.center)))[
                    0
                ],
                n_rows,
            ),
        }


def to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, mapping nulls to NaN."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_column(values: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_single_row_list(values: pa.Array) -> pa.Array:
    """Wrap ``values`` in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def link_nodes(
    tree_no: pa.Array, node_no: pa.Array, left_no: pa.Array, right_no: pa.Array
) -> Trees:
    """Rebuild the tree structure from unordered stored nodes. Values and covers are set to zero."""
    tree_offset = _fill_nulls(tree_no).astype(np.int64) << 32
    node_ids = tree_offset + _fill_nulls(node_no)
    sort_order = np.argsort(node_ids)
    node_indices = np.arange(len(node_ids))
    is_split = left_no.is_valid().to_numpy(zero_copy_only=False)

    def find_child_indices(child_no: pa.Array) -> np.ndarray:
        positions = np.searchsorted(
            node_ids, tree_offset + _fill_nulls(child_no), sorter=sort_order
        )
        return np.where(is_split, sort_order[positions], node_indices)

    return Trees(
        roots=sort_order[None, (node_ids == tree_offset)[sort_order]],
        rule=np.where(is_split, node_indices + 1, LEAF),
        left=find_child_indices(left_no),
        right=find_child_indices(right_no),
        value=np.zeros(len(node_ids)),
        cover=np.zeros(len(node_ids)),
    )


def read_nodes(
    nodes: pa.StructArray, feature_names: pa.Array
) -> tuple[Trees, SplitRules]:
    """Deserialize unordered ``nodes`` into trees and rules that index into ``feature_names``."""

    def read_field(name: str, default: float | bool = 0) -> np.ndarray:
        return _fill_nulls(nodes.field(name), default)

    structure = link_nodes(*map(nodes.field, LINK_COLUMNS))
    trees = structure._replace(
        value=read_field("leaf_value"), cover=read_field("cover").astype(float)
    )
    feature_indices = (
        pc.index_in(nodes.field("feature"), feature_names).fill_null(0).to_numpy()
    )
    return trees, SplitRules.numbered_from_one(
        feature_indices, read_field("threshold"), read_field("missing_left", False)
    )


def _fill_nulls(column: pa.Array, default: float | bool = 0) -> np.ndarray:
    return column.fill_null(default).to_numpy(zero_copy_only=False)


def _write_nodes(
    ensemble: Ensemble, feature_names: pa.Array, tree_indices: np.ndarray
) -> pa.StructArray:
    """Serialize each member's trees at ``tree_indices``, using ensemble-wide tree numbers."""
    trees, rules = ensemble.trees, ensemble.rules
    level = trees.roots[:, tree_indices].ravel()
    tree_no = np.full(len(trees.rule), -1)
    tree_no[level] = (
        np.arange(trees.roots.size).reshape(trees.roots.shape)[:, tree_indices].ravel()
    )
    while len(parents := level[trees.rule[level] != LEAF]):
        level = np.append(trees.left[parents], trees.right[parents])
        tree_no[level] = np.tile(tree_no[parents], 2)
    nodes = np.argsort(tree_no, kind="stable")[np.count_nonzero(tree_no < 0) :]
    node_no = np.zeros(len(tree_no), dtype=np.int32)
    node_no[nodes] = np.arange(len(nodes)) - np.searchsorted(
        tree_no[nodes], tree_no[nodes]
    )
    rule = trees.rule[nodes]
    is_leaf = rule == LEAF
    return _to_struct_array(
        tree_no=tree_no[nodes].astype(np.int32),
        node_no=node_no[nodes],
        feature=feature_names.take(pa.array(rules.feature[rule], mask=is_leaf)),
        threshold=pa.array(rules.threshold[rule], mask=is_leaf),
        missing_left=pa.array(rules.missing_left[rule], mask=is_leaf),
        left_no=pa.array(node_no[trees.left[nodes]], mask=is_leaf),
        right_no=pa.array(node_no[trees.right[nodes]], mask=is_leaf),
        leaf_value=pa.array(trees.value[nodes], mask=~is_leaf),
        cover=np.minimum(trees.cover[nodes], np.iinfo(np.int32).max).astype(np.int32),
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
