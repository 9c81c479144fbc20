"""The wide attribute table has one column per attribute key, for arbitrary key names."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.operators.wide_attributes import pivot_attributes
from starcast.plans import features
from starcast.plans.inputs import Inputs
from tests.comparison import assert_same_rows, get_executed_plan


def write_attributes_dataset(tmp_path, *attributes):
    ids = [f"b{n}" for n in range(len(attributes))]
    table = pa.table(
        {"business_id": ids, "attributes": pa.array(attributes, pa.string())}
    )
    pq.write_table(table, tmp_path / "businesses.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["odd_data", "small_data"])
def test_cells_match_reference_pivot_of_flattened_rows(spark, request, tables):
    data, values = request.getfixturevalue(tables), {}
    flat_rows = features.business_attributes_flat(spark, data).collect()
    for business, attribute, value in sorted(flat_rows):
        values[business, attribute] = {"True": "1", "False": "0"}.get(value, value)
    defaults = {"BikeParking": "0", "BusinessAcceptsCreditCards": "0"}
    expected = [
        (business, column_no, name, values.get((business, name), defaults.get(name)))
        for business in pq.read_table(f"{data}/businesses.parquet")[
            "business_id"
        ].to_pylist()
        for column_no, name in enumerate(sorted({name for _, name in values}), start=1)
    ]
    assert_same_rows(features.business_attributes_wide(spark, data), expected)


def test_invalid_and_colliding_keys_get_unique_column_names(spark, tmp_path):
    attributes = {
        "WiFi": "True",
        "wifi": "no",
        "a.b": "1",
        "a": {"b": "2"},
        "`é` x": "",
        "": "False",
    }
    data = write_attributes_dataset(
        tmp_path,
        json.dumps(attributes),
        '{"business_id": 7, "BikeParking": "True"}',
        None,
    )
    cells = features.business_attributes_wide(spark, data, f"{tmp_path}/output")
    names = ["", "BikeParking", "WiFi", "`é` x", "a.b", "business_id", "wifi"]
    assert_same_rows(
        cells.select("column_no", "attribute").distinct(), enumerate(names, start=1)
    )
    assert pq.read_table(tmp_path / "output/attributes").sort_by(
        "business_id"
    ).to_pydict() == {
        "business_id": ["b0", "b1", "b2"],
        "attribute": [0, None, None],
        "BikeParking": [0, 1, 0],
        "WiFi": [1, None, None],
        "x": ["", None, None],
        "a_b": ["2", None, None],
        "business_id_2": [None, "7", None],
        "wifi_2": ["no", None, None],
    }


def test_exceeding_max_columns_raises_without_writing_output(spark, tmp_path):
    data = write_attributes_dataset(
        tmp_path, *(json.dumps({f"key{n}": n}) for n in range(4))
    )
    with pytest.raises(ValueError, match="more than 3 different attributes"):
        features.business_attributes_wide(
            spark, data, f"{tmp_path}/output", max_columns=3
        )
    assert not (tmp_path / "output").exists()
    assert features.business_attributes_wide(spark, data, max_columns=4).count() == 16


def test_no_attributes_writes_only_id_column(spark, tmp_path):
    data = write_attributes_dataset(tmp_path, "{}", None, "not JSON")
    assert (
        features.business_attributes_wide(spark, data, f"{tmp_path}/output").collect()
        == []
    )
    assert pq.read_table(tmp_path / "output/attributes").shape == (3, 1)


def test_pivot_does_not_shuffle_businesses(spark, small_data):
    wide_df = pivot_attributes(Inputs(spark, small_data).raw("businesses"))
    assert "Exchange" not in get_executed_plan(wide_df)
