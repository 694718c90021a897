"""Tests for file formats and shared storage. All malformed lines and files are synthetic."""

import json
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridshift.sources import catalog_csv, jsonl, storage
from gridshift.sources.dataset import RAW_COLUMNS
from tests.compare import assert_same_rows, list_data_files, to_sorted_tuples
from tests.rows import CATALOG, CUTOFF, make_df, to_json_line, point, make_upload

VALID_POINT = point(CUTOFF, 12.5, fetched="2024-01-01 12:00:00.000123")


def parse_uploaded_lines(spark, lines):
    uploads = make_df(spark, [make_upload(1, "\n".join(lines))], "landing_files")
    return jsonl.parse_lines(jsonl.split_upload_lines(uploads))


def test_each_line_gets_first_matching_rejection_reason(spark):
    expected = {
        to_json_line(VALID_POINT): None,
        to_json_line(VALID_POINT, without="value"): None,
        to_json_line(VALID_POINT, value=3, region='Süd "1"', note={"a": [1]}): None,
        to_json_line(VALID_POINT, filter_id=-(2**63), timestamp_ms=0): None,
        to_json_line(VALID_POINT)[:-1]: "malformed",
        to_json_line(VALID_POINT) + to_json_line(VALID_POINT): "malformed",
        f"[{to_json_line(VALID_POINT)}]": "malformed",
        to_json_line(VALID_POINT, value=float("nan")): "malformed",
        to_json_line(VALID_POINT).replace("12.5", "012.5"): "malformed",
        to_json_line(VALID_POINT).replace('DE"', "DE\t"): "malformed",
        to_json_line(VALID_POINT).replace("12.5", '"12\t'): "malformed",
        "{}": "missing_field",
        to_json_line(VALID_POINT, region=None, value="x"): "missing_field",
        to_json_line(VALID_POINT, without="region", Region="DE"): "missing_field",
        to_json_line(VALID_POINT, value="12.5"): "bad_type",
        to_json_line(VALID_POINT, value=True): "bad_type",
        to_json_line(VALID_POINT, filter_id="410"): "bad_type",
        to_json_line(VALID_POINT, filter_id=410.5): "bad_type",
        to_json_line(VALID_POINT, timestamp_ms=2**63): "bad_type",
        to_json_line(VALID_POINT, region=7): "bad_type",
        to_json_line(VALID_POINT, ingestion_date="2024-02-31"): "bad_type",
        to_json_line(VALID_POINT, ingestion_date="0000-01-01"): "bad_type",
        to_json_line(VALID_POINT, fetched_at="2024-01-01T12:00:00"): "bad_type",
        to_json_line(VALID_POINT, fetched_at="2024-01-01T12:61:00+00:00"): "bad_type",
    }
    assert (
        dict(to_sorted_tuples(parse_uploaded_lines(spark, expected), "line", "reason"))
        == expected
    )


@given(
    values=st.lists(
        st.none() | st.floats(allow_nan=False, allow_infinity=False), min_size=20
    )
)
def test_parsing_is_independent_of_field_order(spark, values):
    rows = [VALID_POINT._replace(value=value) for value in values]
    original = [to_json_line(row) for row in rows]
    reordered = [json.dumps(json.loads(text), sort_keys=True) for text in original]
    assert to_sorted_tuples(
        parse_uploaded_lines(spark, original + reordered), *RAW_COLUMNS
    ) == to_sorted_tuples(make_df(spark, rows * 2))


def test_blank_lines_are_numbered_but_not_returned(spark):
    uploads = make_df(
        spark, [make_upload(1, "a\r\n\n \t\nb"), make_upload(2, "")], "landing_files"
    )
    assert to_sorted_tuples(jsonl.split_upload_lines(uploads), "line_no", "line") == [
        (1, "a"),
        (4, "b"),
    ]


def test_points_jsonl_round_trip_is_lossless(spark, tmp_path):
    values = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, None, None]
    rows = [VALID_POINT._replace(value=value) for value in values]
    rows += [
        VALID_POINT._replace(region=region)
        for region in ("de", "a/b=c", "", " ", "%41", "Süd")
    ]
    assert jsonl.write_points(make_df(spark, rows), str(tmp_path)) == len(rows)
    assert to_sorted_tuples(
        jsonl.read_points(spark, str(tmp_path))
    ) == to_sorted_tuples(make_df(spark, rows))


def test_written_lines_include_all_fields(spark, tmp_path):
    row = VALID_POINT._replace(value=None)
    jsonl.write_points(make_df(spark, [row]), str(tmp_path))
    (file,) = list_data_files(tmp_path)
    assert file.parent == tmp_path / "filter=4067/region=DE/resolution=day"
    assert json.loads(file.read_text()) == json.loads(to_json_line(row))


def test_partition_path_does_not_override_record_fields(spark, tmp_path):
    partition_dir = tmp_path / "filter=1/region=AT/resolution=hour"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.jsonl").write_text(to_json_line(VALID_POINT) + "\r\n\r\n")
    parsed_df = jsonl.parse_lines(jsonl.read_folder_lines(spark, str(tmp_path)))
    assert to_sorted_tuples(parsed_df, *RAW_COLUMNS) == [VALID_POINT]
    assert to_sorted_tuples(jsonl.read_points(spark, str(tmp_path))) == [VALID_POINT]


def test_catalog_csv_round_trip_is_lossless(spark, tmp_path):
    edge_case_rows = [
        (1, "", " padded ", "x"),
        (2, "two\nlines", 'back\\slash, "quote"', "NULL"),
    ]
    catalog = make_df(spark, CATALOG + edge_case_rows, "series_catalog")
    catalog_csv.write_catalog(catalog, str(tmp_path / "csv"))
    assert_same_rows(catalog_csv.read_catalog(spark, str(tmp_path / "csv")), catalog)


@pytest.mark.parametrize(
    "text",
    [
        "filter_id,filter_name_en,filter_name_de,category\n1,a,b,c\n",
        "filter_id,filter_name_de,filter_name_en,category\none,a,b,c\n",
    ],
    ids=["swapped header", "id in words"],
)
def test_read_catalog_fails_on_invalid_csv(spark, tmp_path, text):
    (tmp_path / "lookup.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog_csv.read_catalog(spark, str(tmp_path / "lookup.csv")).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert to_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_write_and_read_leave_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    jsonl.write_points(make_df(spark, [VALID_POINT]), str(tmp_path))
    jsonl.read_points(spark, str(tmp_path))
    assert spark.conf.getAll == original_conf


def test_range_files_are_serialized_after_shuffle_and_sort(
    spark, tmp_path, monkeypatch
):
    rows = [VALID_POINT._replace(region=region) for region in ("DE", "a b/~*ü", "DE")]
    range_bounds = {"range_start": lit(CUTOFF), "range_end": lit(CUTOFF)}
    points = make_df(spark, rows).withColumns(range_bounds)
    plans = []
    original_agg = type(points).agg

    def agg_spy(self, *columns):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return original_agg(self, *columns)

    monkeypatch.setattr(type(points), "agg", agg_spy)
    assert jsonl.write_range_files(points, str(tmp_path)) == 3
    line_counts = {
        file.parts[-4]: file.read_text().count("\n")
        for file in tmp_path.rglob("*.jsonl")
    }
    assert line_counts == {"region=DE": 2, "region=a+b%2F%7E*%C3%BC": 1}
    (plan,) = plans
    assert "line#" not in plan[plan.index("Sort") :]


def test_tasks_write_directly_to_local_disk_using_spark_partition_layout(
    spark, tmp_path, monkeypatch
):
    regions = "DE", "de", "DE", "", "a b/ü=%", "../x"
    points = make_df(spark, [VALID_POINT._replace(region=region) for region in regions])
    jsonl.write_points(points, f"{tmp_path}/packed", compress=True, dt=lit(CUTOFF))
    monkeypatch.delattr(jsonl, "write_files")
    for _ in range(2):
        assert jsonl.write_points(points, f"file:{tmp_path}/plain", dt=lit(CUTOFF)) == 6
    uncompressed_dirs, compressed_dirs = (
        {file.parent.relative_to(root) for file in list_data_files(root)}
        for root in (tmp_path / "plain", tmp_path / "packed")
    )
    assert uncompressed_dirs == compressed_dirs
    assert to_sorted_tuples(
        jsonl.read_points(spark, f"{tmp_path}/plain")
    ) == to_sorted_tuples(points.union(points))
