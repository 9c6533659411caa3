"""Helpers to build small inputs and compare results."""

import io
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from hashlib import md5
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offercast.operators.hot_keys import HOT_KEY_ROWS_CONF
from offercast.plans.features import FEATURES, FLAG_FEATURES
from offercast.queries.folder import TABLES, table_path
from offercast.queries.statements import load_statement

# Force the large-data code paths (hot key handling and shuffle joins) on small inputs.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_CONF: "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


def write_data_dir(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all tables to a data directory as Parquet. Unspecified tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def copy_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str | pa.Table
) -> str:
    """Symlink the tables in ``data_dir``, overriding some with Arrow tables or SQL run on it."""
    for name in TABLES:
        path = table_path(str(output_dir), name)
        override = overrides.get(name)
        if override is None:
            Path(path).symlink_to(table_path(data_dir, name))
        else:
            pq.write_table(
                run_sql(override, data_dir) if isinstance(override, str) else override,
                path,
            )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(sql))


def run_statement_as_arrow(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return an Arrow table."""
    return run_sql(load_statement(name), data_dir)


def run_statement_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_statement_as_arrow(name, data_dir).to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples. Float and nested columns may be inexact, so only break ties."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    inexact = [
        pa.types.is_floating(t) or pa.types.is_nested(t) for t in table.schema.types
    ]

    def sort_key(row: tuple) -> tuple:
        exact = [
            (v is not None, v) for v, skip in zip(row, inexact, strict=True) if not skip
        ]
        return exact, repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} is not {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Run a query and return each physical plan node with its metrics. AQE must be disabled."""
    df.collect()
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(as_java(node.children()))
    return [
        (
            node.simpleString(100),
            {name: m.value() for name, m in as_java(node.metrics()).items()},
        )
        for node in nodes
    ]


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(physical_plan(writer._df, "formatted"))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fit_newton_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Return the exact L2-regularised logistic coefficients, followed by the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = logistic_probability(x, weights)
        gradient = penalty @ weights + c * design.T @ (p - y)
        weights -= np.linalg.solve(
            penalty + c * (design.T * (p * (1 - p))) @ design, gradient
        )
    return weights


def logistic_probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


def forest_probability(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, max_depth: int
) -> np.ndarray:
    """Predict probabilities for ``x_test`` using a 20-tree random forest with exact Gini splits."""
    rng = np.random.default_rng(0)

    def fit_predict_tree(
        rows: np.ndarray, x_test: np.ndarray, remaining_depth: int
    ) -> np.ndarray:
        splits = []
        probabilities = np.full(len(x_test), y[rows].mean())
        feature_subset = rng.permutation(x.shape[1])[: math.isqrt(x.shape[1])]
        for feature in (
            feature_subset if remaining_depth and 0 < y[rows].mean() < 1 else ()
        ):
            sorted_rows = rows[np.argsort(x[rows, feature])]
            left_sizes = np.flatnonzero(np.diff(x[sorted_rows, feature])) + 1
            left_sums = np.cumsum(y[sorted_rows])[left_sizes - 1]
            purity = left_sums**2 / left_sizes + (y[rows].sum() - left_sums) ** 2 / (
                len(rows) - left_sizes
            )
            if len(left_sizes):
                splits.append(
                    (purity.max(), feature, sorted_rows[left_sizes[purity.argmax()]])
                )
        if splits:
            _, feature, split_row = max(splits)
            train_mask, test_mask = (
                v[:, feature] < x[split_row, feature] for v in (x[rows], x_test)
            )
            probabilities[test_mask] = fit_predict_tree(
                rows[train_mask], x_test[test_mask], remaining_depth - 1
            )
            probabilities[~test_mask] = fit_predict_tree(
                rows[~train_mask], x_test[~test_mask], remaining_depth - 1
            )
        return probabilities

    return np.mean(
        [
            fit_predict_tree(rng.integers(len(x), size=len(x)), x_test, max_depth)
            for _ in range(20)
        ],
        0,
    )


def brute_force_nearest(
    query: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple:
    """Return the indices and Euclidean distances of the query's ``k`` nearest neighbours."""
    squared_distances = ((points - query) ** 2).sum(axis=1)
    nearest = np.lexsort((ids, squared_distances.round(9)))[:k]
    return nearest, np.sqrt(squared_distances[nearest])


def to_matrix(rows: pd.DataFrame, columns: Sequence[str] = FEATURES) -> np.ndarray:
    return rows[list(columns)].to_numpy(float)


def reference_probability(
    train: pd.DataFrame, test: pd.DataFrame, c=2, columns=FEATURES
) -> np.ndarray:
    weights = fit_newton_logistic(
        to_matrix(train, columns), train["responded"].to_numpy(), c
    )
    return logistic_probability(to_matrix(test, columns), weights)


def reference_accuracy(
    train: pd.DataFrame, test: pd.DataFrame, c=2, columns=FEATURES
) -> float:
    return (
        (reference_probability(train, test, c, columns) > 0.5) == test["responded"]
    ).mean()


def standardise(
    rows: pd.DataFrame, fit_rows: pd.DataFrame, columns=FEATURES
) -> pd.DataFrame:
    """Convert numeric features to z-scores using the mean and standard deviation of ``fit_rows``."""
    numeric = [name for name in columns if name not in FLAG_FEATURES]
    return rows.assign(
        **(rows[numeric] - fit_rows[numeric].mean()) / fit_rows[numeric].std(ddof=0)
    )


def split_train_validation(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    hashes = np.array(
        [int(md5(f"42:{seq}".encode()).hexdigest()[:8], 16) for seq in rows["seq"]]
    )
    return rows[hashes / 2**32 >= 0.33], rows[hashes / 2**32 < 0.33]
