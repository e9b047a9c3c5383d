"""Small input tables made up in a test, written where a job looks for them."""

from fundprep.sources.tables import FUND_SHEET_WIDTH, SCHEMAS, table_path


def sheet(**cells):
    """A fund sheet row from the given columns: ``sheet(c0="1")``."""
    return tuple(cells.get(f"c{i}") for i in range(FUND_SHEET_WIDTH))


def written(spark, folder, **tables):
    """Write each table's rows with its declared schema; returns the folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(folder), name))
    return str(folder)


def rows(df, *columns):
    """The rows as sorted tuples, decimals and numbers as text."""
    found = df.select(*columns) if columns else df
    return sorted((tuple(None if v is None else str(v) for v in r) for r in found.collect()), key=repr)
