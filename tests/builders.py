"""Build small test tables from row dictionaries; omitted columns default to null."""

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.schema import STYLE_RATINGS, TABLE_TYPES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def style(*leading, rest=50):
    """Return style ratings that start with the given values and are padded with ``rest``."""
    values = [*leading, *[rest] * (len(STYLE_RATINGS) - len(leading))]
    return dict(zip(STYLE_RATINGS, values, strict=True))


def make_player(player_id, edition=23, update=2, tags="CM", **columns):
    key = {"player_id": player_id, "fifa_version": edition, "fifa_update": update}
    return {**key, "player_positions": tags, **style(), **columns}


def make_file_lines(file_name, *lines):
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def make_arrow_table(name, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def frame(spark, rows, name="players"):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet; tables with no rows given are written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
