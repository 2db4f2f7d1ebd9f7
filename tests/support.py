"""Test data builders and helpers for comparing results with the SQL definitions. All test data is synthetic."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tagshelf import Rules
from tagshelf.definitions import load_sql_definition, with_shared_views
from tagshelf.functions.days import server_day_to_date
from tagshelf.tables import APPS, DOWNLOAD_COUNTS, INPUT_TABLES

# Snapshot day of the sample tables. The SQL definitions and most tests assume the same day.
SAMPLE_RULES = Rules(current_day=5375)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,3)": pa.decimal128(6, 3),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def make_app_row(
    app_id,
    name,
    kind="APPLICATION",
    editors="7",
    store_rating="4",
    downloads="100+",
    status=1,
    category="tools",
):
    ratings = (
        None if rating is None else Decimal(rating)
        for rating in (editors, store_rating)
    )
    return (app_id, name, kind, category, *ratings, 10, Decimal(0), downloads, status)


def make_timestamp(day, clock="12:00:00"):
    return datetime.datetime.combine(
        server_day_to_date(day), datetime.time.fromisoformat(clock)
    )


def links(app_id, nodes, day, editor="ann", clock="12:00:00", loaded=None):
    return [
        (app_id, node, make_timestamp(day, clock), editor, loaded or day)
        for node in nodes
    ]


def make_tracking_row(
    name, day, impression=1, detail=0, market=0, install=0, uninstall=0, loaded=None
):
    return (
        name,
        day,
        impression,
        detail,
        market,
        install,
        uninstall,
        loaded or day or 0,
    )


def make_tagged_catalog(tag_sets):
    """Build input rows for a catalog whose packages have the given tag sets."""
    packages = list(enumerate(tag_sets.items(), 1))
    return {
        "apps": [make_app_row(app_id, name) for app_id, (name, _) in packages],
        "tlink": [
            link
            for app_id, (_, nodes) in packages
            for link in links(app_id, nodes, 5290)
        ],
    }


def write_table(path, table, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_inputs(output_dir, **rows):
    assert set(rows) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_table(
            Path(output_dir) / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(output_dir)


def write_modified_copy(source, output_dir, **queries):
    """Copy the tables in ``source``, replacing those named in ``queries`` with the result of SQL on the originals."""
    conn = connect_duckdb(source)
    for table in INPUT_TABLES:
        relation = conn.sql(
            with_shared_views(queries.get(table.name, f"FROM {table.name}"))
        )
        relation.write_parquet(f"{output_dir}/{table.name}.parquet")
    return str(output_dir)


def write_dirty_copy(source, output_dir):
    """Copy the tables, injecting nulls into nullable columns, duplicate rows and duplicate package names."""
    queries = {}
    for table in INPUT_TABLES:
        non_null_columns = {*table.key, "loaded_day", "server_day"}
        select_list = ", ".join(
            (
                column
                if column in non_null_columns
                else f"if(hash(t, '{column}') % 40 = 0, NULL, {column}) AS {column}"
            )
            for column in table.columns
        )
        duplicates_sql = (
            "" if table.key else "UNION ALL FROM blanked b WHERE hash(b) % 20 = 0"
        )
        queries[table.name] = (
            f"WITH blanked AS (SELECT {select_list} FROM {table.name} t) FROM blanked {duplicates_sql}"
        )
    queries[APPS.name] = f"""
        SELECT * REPLACE (if(id % 50 = 0, lag(packagename) OVER (ORDER BY id), packagename) AS packagename)
        FROM ({queries[APPS.name]})"""
    queries[DOWNLOAD_COUNTS.name] += " UNION ALL VALUES (5373, NULL, 500)"
    return write_modified_copy(source, output_dir, **queries)


def connect_duckdb(data_dir):
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        conn.sql(f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'")
    return conn


def query_duckdb(data_dir, query):
    """Run a DuckDB query and return its rows. The query may use the shared views of the SQL definitions."""
    return connect_duckdb(data_dir).sql(with_shared_views(query)).fetchall()


def get_sql_definition(function):
    """Return the SQL definition of a job or report, or None if it has none."""
    try:
        return load_sql_definition(
            function.__module__.rpartition(".")[0], function.__name__
        )
    except FileNotFoundError:
        return None


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows):
    def sort_key(value):
        return (
            (True, 0)
            if value is None
            else (False, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual, expected):
    def values_match(a, b):
        return (
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )

    actual, expected = in_order(actual), in_order(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(spark, function, data_dir):
    """Run a job or report, assert that it matches its SQL definition, and return its rows."""
    result_df = function(spark, str(data_dir))
    expected = connect_duckdb(data_dir).sql(get_sql_definition(function))
    assert result_df.columns == expected.columns
    rows = collect_sorted_rows(result_df)
    assert_same_rows(rows, expected.fetchall())
    return rows


def run_checks_concurrently(request, check):
    """Run ``check`` concurrently for the selected tests that use the calling fixture, since a single small query
    leaves most cores idle. Return a future per function, from which each test reads its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    functions = [test.callspec.params["function"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {function: pool.submit(check, function) for function in functions}


@contextmanager
def recorded_plans(spark):
    """Yield a list that captures the physical plan for each ``collect``, ``isEmpty`` or ``write`` in the block."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    write = df_class.write.fget
    collect = df_class.collect
    is_empty = df_class.isEmpty
    patches = {
        "write": property(lambda rows: write(record_plan(rows))),
        "collect": lambda rows: collect(record_plan(rows)),
        "isEmpty": lambda rows: is_empty(record_plan(rows)),
    }
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), patch.multiple(df_class, **patches):
        yield plans


def count_file_scans(plans, path):
    """Count the file scans in ``plans`` whose path contains ``path``."""
    return sum(
        "FileScan" in line and path in line
        for plan in plans
        for line in plan.splitlines()
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
