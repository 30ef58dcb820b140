"""Test order-dependent operators against pandas on data that spans many blocks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from foldspar.operators.ordering import (
    BLOCK,
    assign_row_positions,
    preview,
    running_totals,
    sort_with_index,
)

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def readings():
    """Return readings with a hot key (half the rows), a null key, many single-row groups and a long run of NaNs."""
    rng = np.random.default_rng(1)
    stations = rng.choice(["hot", None, "small", "alone"], 600, p=[0.5, 0.2, 0.2, 0.1])
    pdf = pd.DataFrame(
        {"tick": np.arange(600) * 3, "station": stations, "x": rng.normal(size=600)}
    )
    pdf.loc[pdf.station == "alone", "station"] += pdf.tick.astype(str)
    pdf.loc[
        (rng.random(600) < 0.4) | pdf.index.isin([0, 1, *range(150, 420), 599]), "x"
    ] = np.nan
    return pdf


@pytest.fixture
def table(spark, readings):
    return spark.createDataFrame(pa.Table.from_pandas(readings)).repartition(5)


def in_order(df):
    return df.toPandas().sort_values("tick", ignore_index=True)


def test_index_and_running_totals_within_groups(table, readings):
    groups = readings.tick.groupby(readings.station.fillna(""))
    assert list(
        in_order(sort_with_index(table, ["tick"], ["station"])).row_index
    ) == list(groups.cumcount())
    totals = in_order(running_totals(table, ["tick"], ["tick"], ["station"]))
    assert list(totals.running_tick) == list(groups.cumsum())
    assert list(totals.total_tick) == list(groups.transform("sum"))


def test_skewed_group_is_split_across_blocks(table):
    sizes = (
        assign_row_positions(table, ["tick"], ["station"])
        .rows.groupBy(BLOCK)
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == 8
    assert sizes.max() < 120


def test_preview_returns_head_and_tail_in_ascending_order(table):
    assert [
        (row.line_no, row.tick) for row in preview(table, 2, ["tick"]).collect()
    ] == [(1, 0), (2, 3)]
    assert [row.tick for row in preview(table, 2, ["tick"], tail=True).collect()] == [
        1794,
        1797,
    ]
