"""Helpers for building small test tables and comparing results. All rows are synthetic."""

import csv
import math
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sales_margin.schemas import TABLE_SCHEMAS
from sales_margin.sources.tables import table_path
from sales_margin.sql_statements import sql_statement

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Force large-data plans on small inputs: many partitions, and shuffle instead of broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_timestamp(days=0, **offset):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days, **offset)


def make_sale(**values):
    return {
        "vin": "v1",
        "options_code": "A",
        "option_desc": "Tow bar",
        "model_text": "K412 Estate",
        "sales_price": 1000.0,
        "dealer_id": 1,
        "sold_at": make_timestamp(),
        "received_on": date(2024, 1, 2),
        **values,
    }


def make_cost_lines(*lines):
    """Build sequentially numbered cost sheet rows from (option, model, cost) tuples."""
    return [
        {
            "row_no": row_no,
            "options_code": option,
            "model": model,
            "material_cost": cost,
        }
        for row_no, (option, model, cost) in enumerate(lines, 1)
    ]


def change(change_id, effective_at, cost, **values):
    return {
        "change_id": change_id,
        "options_code": "A",
        "model": "K412",
        "material_cost": cost,
        "withdrawn": False,
        "effective_at": effective_at,
        **values,
    }


def make_delivery_rows(*files):
    """Build file and line rows from (delivery, dataset, header, *lines). File ids start at 1."""
    file_rows, line_rows = [], []
    for file_id, (delivery_id, dataset, header, *lines) in enumerate(files, 1):
        file_rows.append(
            {
                "file_id": file_id,
                "delivery_id": delivery_id,
                "dataset": dataset,
                "source_name": f"upload_{file_id}.csv",
                "destination_name": f"{dataset}.csv",
                "header_line": header,
            }
        )
        for line in lines:
            line_rows.append(
                {
                    "line_id": 10 * (len(line_rows) + 1),
                    "file_id": file_id,
                    "line_text": line,
                }
            )
    return file_rows, line_rows[::-1]


def arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_sales_df(spark, *rows):
    return make_input_df(spark, "option_sales", rows)


def make_cost_sheet_df(spark, *lines):
    return make_input_df(spark, "option_costs", make_cost_lines(*lines)[::-1])


def make_delivery_dfs(spark, *files):
    file_rows, line_rows = make_delivery_rows(*files)
    return make_input_df(spark, "source_files", file_rows), make_input_df(
        spark, "source_lines", line_rows
    )


def write_tables(folder, **tables):
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def run_reference_sql(name, data_dir, select="SELECT * FROM result"):
    """Run ``select`` in DuckDB with the named query as CTE ``result``; return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(
            f"WITH result AS ({sql_statement(name)}) {select}"
        ).to_arrow_table()


def write_text(path, *lines):
    """Write the lines to a text file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def published(folder):
    """Read the current CSV output without Spark and return distinct headers and sorted records."""
    versions = [int(marker.name) for marker in Path(folder).glob("_published/[0-9]*")]
    folder = Path(folder, f"v{max(versions)}" if versions else "")
    headers, records = set(), []
    for path in folder.glob("part-*"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = map(tuple, csv.reader(file))
        headers.add(header)
        records += rows
    return headers, sorted(records)


def to_sorted_tuples(data, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_row_sort_key)


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.schema.types == expected.schema.types
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_table), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_file_mtimes(folder):
    """Return the modification time of each data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def corrupt_files(paths):
    """Overwrite data files with invalid bytes so that any job reading them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"x" * path.stat().st_size)


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0.0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
