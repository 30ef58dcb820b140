"""Helpers for writing small synthetic input tables and collecting results in key order."""

from foldspar.operators.aggregates import create_small_df


def write(spark, data_dir, table, **columns):
    """Write the given columns as a Parquet table and return the data directory.

    The key and row_no default to the row index, split to "train", and all other columns to null.
    """
    row_numbers = range(len(next(iter(columns.values()))))
    column_data = {
        table.key: list(map(str, row_numbers)),
        "row_no": row_numbers,
        "split": ["train"] * len(row_numbers),
    } | columns
    rows = zip(
        *[column_data.get(name, [None] * len(row_numbers)) for name in table.columns]
    )
    create_small_df(spark, list(rows), table.ddl).write.parquet(
        f"{data_dir}/{table.name}.parquet"
    )
    return str(data_dir)


def values(df, *column_names):
    rows = df.sort(df.columns[0]).select(*column_names).collect()
    return [tuple(row) if len(column_names) > 1 else row[0] for row in rows]
