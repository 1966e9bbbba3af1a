"""Model persistence.

A model is stored as a directory of plain tables so that any tool can inspect it::

    model_trees.parquet      one row per tree
    model_features.parquet   the ordered feature list
    model_classes.parquet    the class dictionary (optional if every tree has a class name)
    model_info.json          version and link function (optional, defaults to "1.0.0" and softmax)

`save_model` writes these to a new generation and commits it atomically, so scoring jobs see either
the old model or the new one, never a mix of both.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from flowsentry.models.trees import (
    LEAF,
    MAX_MODEL_BYTES,
    LinkFunction,
    Tree,
    TreeEnsemble,
)
from flowsentry.operators.classes import ClassDictionary
from flowsentry.operators.relational import create_literal_df
from flowsentry.schema import DEFAULT_MODEL_VERSION, MODEL_FEATURES_SCHEMA, build_schema
from flowsentry.sources import files
from flowsentry.sources.inputs import get_input_path
from flowsentry.sources.tables import GenerationStore

# Children are indices into the node list. A boosted tree has a class name and one ``leaf_value``
# per leaf; a random forest tree has no class name and uses ``leaf_values``, one value per class.
_NODE_SCHEMA = build_schema(
    feature=StringType(),
    threshold=DoubleType(),
    yes_child=IntegerType(),
    no_child=IntegerType(),
    missing_child=IntegerType(),
    cover=DoubleType(),
    leaf_value=DoubleType(),
    leaf_values=ArrayType(DoubleType()),
)
MODEL_TREES_SCHEMA = build_schema(
    tree_id=LongType(),
    boost_round=IntegerType(),
    class_name=StringType(),
    nodes=ArrayType(_NODE_SCHEMA),
)
# Trees use several times more memory in tabular form, so read and write large models in chunks.
NODES_PER_WRITE = 250_000
FILE_BYTES_PER_READ = 8 << 20


def create_feature_list_df(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Convert an ordered feature list to a DataFrame of ``feature`` and ``feature_pos``."""
    return create_literal_df(spark, posexplode(lit(list(features)))).selectExpr(
        "col AS feature", "pos AS feature_pos"
    )


def save_model(spark: SparkSession, model: TreeEnsemble, model_dir: str) -> str:
    """Save ``model``, its feature list and its class dictionary as the current generation.

    Returns the generation's path, which still loads this exact model after later saves.
    """
    store = GenerationStore(spark, model_dir)
    generation = store.next_number()
    output_dir = store.folder(generation)
    chunk_ids = (
        np.cumsum([len(tree.feature) for tree in model.trees]) // NODES_PER_WRITE
    )
    for chunk_id in np.unique(chunk_ids):
        table = _trees_to_table(model, np.flatnonzero(chunk_ids == chunk_id))
        trees_df = spark.createDataFrame(table, MODEL_TREES_SCHEMA)
        trees_df.write.mode("append").parquet(get_input_path(output_dir, "model_trees"))
    create_feature_list_df(spark, model.features).write.parquet(
        get_input_path(output_dir, "model_features")
    )
    classes_df = ClassDictionary(model.classes).to_frame(spark)
    classes_df.write.parquet(get_input_path(output_dir, "model_classes"))
    metadata = {"version": model.version, "link": model.link}
    files.create(spark, f"{output_dir}/model_info.json", json.dumps(metadata).encode())
    store.commit(generation, {"base": generation})
    return output_dir


def _resolve_current_folder(spark: SparkSession, model_dir: str) -> str:
    store = GenerationStore(spark, model_dir)
    manifest = store.current()
    return store.folder(manifest["base"]) if manifest else model_dir


def _get_validated_path(
    spark: SparkSession, model_dir: str, table_name: str, max_bytes: int
) -> str:
    path = get_input_path(model_dir, table_name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The saved model is incomplete: {path} is missing")
    if files.size_in_bytes(spark, path) > max_bytes:
        raise ValueError(f"{path} exceeds the {max_bytes} bytes that a task may hold")
    return path


def load_feature_list(spark: SparkSession, model_dir: str) -> tuple[str, ...]:
    """Load the ordered feature names of the model that `load_model` would return."""
    path = _get_validated_path(
        spark,
        _resolve_current_folder(spark, model_dir),
        "model_features",
        MAX_MODEL_BYTES,
    )
    feature_rows = spark.read.schema(MODEL_FEATURES_SCHEMA).parquet(path).collect()
    return tuple(
        row.feature for row in sorted(feature_rows, key=lambda row: row.feature_pos)
    )


def load_model(
    spark: SparkSession, model_dir: str, max_bytes: int = MAX_MODEL_BYTES
) -> TreeEnsemble:
    """Load the latest committed model, falling back to tables stored directly in ``model_dir``.

    Files larger than ``max_bytes`` are rejected before they are read.
    """
    model_dir = _resolve_current_folder(spark, model_dir)
    metadata = {"version": DEFAULT_MODEL_VERSION, "link": LinkFunction.SOFTMAX}
    if files.exists(spark, f"{model_dir}/model_info.json"):
        metadata |= json.loads(files.read(spark, f"{model_dir}/model_info.json"))
    features = load_feature_list(spark, model_dir)
    path = _get_validated_path(spark, model_dir, "model_trees", max_bytes)
    tree_entries = (
        sorted(_read_trees(spark, path, features), key=itemgetter(0))
        if features
        else []
    )
    if not tree_entries:
        raise ValueError(f"The saved model in {model_dir} has no features or no trees")
    if files.exists(spark, get_input_path(model_dir, "model_classes")):
        classes_df = spark.read.parquet(
            _get_validated_path(spark, model_dir, "model_classes", max_bytes)
        )
        classes = tuple(sorted(row.label for row in classes_df.collect()))
    else:
        classes = tuple(sorted({class_name for _, class_name, _ in tree_entries}))

    trees = tuple(
        (
            tree
            if class_name is None
            else replace(tree, first_class=classes.index(class_name))
        )
        for _, class_name, tree in tree_entries
    )
    return TreeEnsemble(
        features,
        classes,
        trees,
        LinkFunction(metadata["link"]),
        metadata["version"],
        max_bytes,
    )


def _read_trees(
    spark: SparkSession, path: str, features: Sequence[str]
) -> Iterator[tuple[tuple[int, int], str | None, Tree]]:
    """Yield ``((boost_round, tree_id), class_name, tree)`` tuples, reading files in chunks."""
    trees_df = spark.read.schema(MODEL_TREES_SCHEMA).parquet(path)
    num_chunks = math.ceil(files.size_in_bytes(spark, path) / FILE_BYTES_PER_READ)
    chunk_id_col = pmod(xxhash64("_metadata.file_name"), lit(num_chunks))
    for chunk_id in range(num_chunks):
        table = trees_df.where(chunk_id_col == chunk_id).toArrow()
        metadata_columns = (
            table[name].to_pylist() for name in ("boost_round", "tree_id", "class_name")
        )
        for nodes, boost_round, tree_id, class_name in zip(
            table["nodes"], *metadata_columns
        ):
            yield (boost_round, tree_id), class_name, _tree_from_nodes(
                nodes.values, features, boost_round
            )


def _tree_from_nodes(
    nodes: pa.StructArray, features: Sequence[str], boost_round: int
) -> Tree:
    def field_to_numpy(name: str) -> np.ndarray:
        return (
            nodes.field(name).fill_null(0).to_numpy().copy()
        )  # A view would keep the Arrow table in memory.

    feature_indices = pc.index_in(nodes.field("feature"), pa.array(features))
    if feature_indices.null_count != nodes.field("feature").null_count:
        raise ValueError(
            "A tree splits on a feature that the model's feature list lacks"
        )
    feature_indices = feature_indices.fill_null(LEAF).to_numpy()
    leaf_mask = feature_indices == LEAF
    values = field_to_numpy("leaf_value")[:, None]
    if len(class_probs := nodes.field("leaf_values").flatten()):
        values = np.zeros((len(nodes), len(class_probs) // leaf_mask.sum()))
        values[leaf_mask] = class_probs.to_numpy().reshape(-1, values.shape[1])
    tree = Tree(
        feature=feature_indices,
        threshold=field_to_numpy("threshold"),
        yes=field_to_numpy("yes_child"),
        no=field_to_numpy("no_child"),
        missing=field_to_numpy("missing_child"),
        cover=field_to_numpy("cover"),
        value=values,
        first_class=0,
        boost_round=boost_round,
    )
    return tree.with_distinct_values() if len(class_probs) else tree


def _trees_to_table(model: TreeEnsemble, tree_ids: np.ndarray) -> pa.Table:
    trees = [model.trees[tree_id] for tree_id in tree_ids]

    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([getattr(tree, name) for tree in trees])

    feature_indices = concat_field("feature")
    values = np.concatenate([tree.values_of() for tree in trees])
    leaf_mask = feature_indices == LEAF
    has_scalar_leaves = values.shape[1] == 1
    list_lengths = (
        np.zeros(len(leaf_mask), int)
        if has_scalar_leaves
        else leaf_mask * values.shape[1]
    )
    split_fields = ("threshold", "yes", "no", "missing")
    nodes = pa.StructArray.from_arrays(
        [
            pa.array(model.features).take(pa.array(feature_indices, mask=leaf_mask)),
            *(pa.array(concat_field(name), mask=leaf_mask) for name in split_fields),
            pa.array(concat_field("cover")),
            pa.array(values[:, 0], mask=~(leaf_mask & has_scalar_leaves)),
            _to_list_array(list_lengths, pa.array(values[list_lengths > 0].ravel())),
        ],
        _NODE_SCHEMA.names,
    )
    columns = {
        "tree_id": tree_ids,
        "boost_round": [tree.boost_round for tree in trees],
        "class_name": [
            model.classes[tree.first_class] if has_scalar_leaves else None
            for tree in trees
        ],
        "nodes": _to_list_array(np.array([len(tree.feature) for tree in trees]), nodes),
    }
    return pa.table(columns).cast(to_arrow_schema(MODEL_TREES_SCHEMA))


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths; a length of 0 produces null."""
    offsets = pa.array(np.append(0, lengths.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(lengths == 0))
