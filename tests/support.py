"""Test DataFrame builders and assertions that ignore row order and tolerate floating-point error."""

from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfrank.plans.sql import build_statement
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable
from shelfrank.sources.shop import TABLES

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(offset_days):
    """Return the timestamp ``offset_days`` days after ``START``, or None if the offset is None."""
    return None if offset_days is None else START + timedelta(days=offset_days)


def event(
    at=0,
    kind="view",
    product=1,
    category=1,
    code=None,
    brand=None,
    price=1.0,
    user=1,
    session="s",
):
    """Build an event log row timestamped ``at`` days after ``START``."""
    return (
        day(at),
        kind,
        product,
        category,
        code,
        brand,
        price if price is None else float(price),
        user,
        session,
    )


def table(spark, rows, schema):
    """Create a DataFrame via Arrow so that reading it requires no Python workers."""
    column_names = (
        spark.createDataFrame([], schema).columns
        if isinstance(schema, str)
        else schema.names
    )
    columns = [
        pa.array([row[index] for row in rows]) for index in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, column_names), schema)


def make_event_table(spark, rows):
    return table(spark, rows, schemas.EVENTS)


def make_factor_table(spark, id_col, ids, vectors):
    rows = [
        (int(entity_id), vector)
        for entity_id, vector in zip(ids, np.asarray(vectors, np.float32).tolist())
    ]
    return table(spark, rows, f"{id_col} bigint, features array<float>")


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last and timestamps in UTC."""
    rows = [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_dict(df, key_cols, value_col):
    """Collect ``value_col`` into a dict keyed by one or more columns. Composite keys are tuples."""
    if isinstance(key_cols, str):
        return dict(collect_tuples(df, key_cols, value_col))
    return {row[:-1]: row[-1] for row in collect_tuples(df, *key_cols, value_col)}


def run_duckdb_query(data_dir, sql, extra_tables=()):
    with duckdb.connect() as connection:
        for name in (*TABLES, *extra_tables):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir, query_name):
    """Run the library's reference SQL for ``query_name`` in DuckDB and return an Arrow table."""
    return run_duckdb_query(data_dir, build_statement(query_name))


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, with a float tolerance of 1e-9."""
    actual, expected = (
        rows if isinstance(rows, pa.Table) else rows.toArrow()
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        else:
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differences, f"{name}: {differences[:5]}"


def _sort_rows(rows):
    scalar_cols = [
        column for column in rows.columns if not pa.types.is_list(column.type)
    ]
    sort_keys = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 6)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    key_names = [str(index) for index in range(len(sort_keys))]
    return rows.take(
        pc.sort_indices(
            pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
        )
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_writing(*folder_names):
    """Inject a failure just before a commit to a table in any of these folders, and assert that it is raised."""
    original_commit = CommitTable._commit

    def fail_or_commit(self, *args, **kwargs):
        if self.path.endswith(folder_names):
            raise SimulatedJobFailure
        original_commit(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(CommitTable, "_commit", fail_or_commit)
        yield
