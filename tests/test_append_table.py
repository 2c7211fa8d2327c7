from pathlib import Path

import pytest

from feedgauge.sources.append_table import AppendTable
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import LONG, STRING, schema
from tests.compare import assert_rows_equal
from tests.rows import create_df
from tests.test_day_table import SimulatedCrash, stop_while_noting

TOTALS_SCHEMA = schema(name=STRING, total=LONG, peak=LONG)


@pytest.fixture
def table(spark, folder):
    return AppendTable(
        spark,
        f"{folder}/table",
        TOTALS_SCHEMA,
        {"total": "sum", "peak": "max"},
        fan_in=2,
    )


def test_append_is_idempotent_and_compacts_parts(spark, table):
    assert_rows_equal(table.read(), [])
    for load_number in (1, 2, 2, 3, 4, 4, 5):
        df = create_df(
            spark,
            [(None, 1, load_number), (str(load_number % 2), 10, 0)],
            TOTALS_SCHEMA,
        )
        table.append(df, load_id=str(load_number))
    assert_rows_equal(table.read(), [(None, 5, 5), ("0", 20, 0), ("1", 30, 0)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_interrupted_append_is_not_visible_until_retried(spark, table, monkeypatch):
    df = create_df(spark, [("a", 1, 1)], TOTALS_SCHEMA)
    table.append(df, "one")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_note", stop_while_noting(Folder.write_note))
        table.append(df, "two")
    assert_rows_equal(table.read(), [("a", 1, 1)])
    table.append(df, "two")
    assert_rows_equal(table.read(), [("a", 2, 1)])
