"""Declared-schema reading, curation, adapters and report writing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import rows_of, same_rows
from pyspark.sql import functions as F

from shopframe.plans import suite
from shopframe.plans.reports import TASKS
from shopframe.sources import reports as report_io
from shopframe.sources import storage
from shopframe.sources.schemas import PRODUCT, REVIEW
from shopframe.sources.tables import SchemaMismatch, adapt_input, read_input


def test_schema_mismatch_fails(spark, scratch):
    # a made-up table whose rating column has the wrong type
    pq.write_table(pa.table({"asin": ["a"], "overall": ["five"]}),
                   os.path.join(scratch, "review.parquet"))
    with pytest.raises(SchemaMismatch):
        read_input(spark, scratch, "review")


def test_curate_round_trip_and_rerun(spark, small_dir, scratch):
    first = {r["table_name"]: r for r in suite.curate(spark, small_dir, scratch).collect()}
    assert set(first) == {"review", "product", "product_processed",
                          "ml_features_train", "ml_features_test"}
    assert all(r["rows_read"] == r["rows_written"] for r in first.values())
    # a stopped run leaves a partial folder; the rerun's folder supersedes it
    os.makedirs(os.path.join(scratch, "99991231T000000000000-partial", "review.parquet"))
    suite.curate(spark, small_dir, scratch)
    curated = suite.latest_curated(spark, scratch, "product")
    original = read_input(spark, small_dir, "product")
    assert same_rows(rows_of(curated), rows_of(original))[0]
    assert len([name for name in storage.list_dirs(spark, scratch) if name != "_staging"]) == 3
    # a curated run folder is a valid input folder for every job
    from shopframe.plans import reports

    folder = suite.latest_curated_dir(spark, scratch)
    assert "partial" not in folder
    assert reports.rating_summary(read_input(spark, folder, "review"),
                                  read_input(spark, folder, "product")).first()["count_total"] \
        == original.count()


def test_a_run_that_stops_half_way_leaves_nothing(spark, small_dir, scratch, monkeypatch):
    read = suite.read_input

    def broken(spark, root, name, **options):
        rows = read(spark, root, name, **options)
        # one table fails while it is written, after others are complete
        return rows.withColumn("price", F.raise_error(F.lit("stopped")).cast("double")) if name == "product" else rows

    with monkeypatch.context() as patched:
        patched.setattr(suite, "read_input", broken)
        with pytest.raises(Exception, match="stopped"):
            suite.curate(spark, small_dir, scratch)
    assert storage.list_dirs(spark, scratch) in ([], ["_staging"])
    assert storage.list_dirs(spark, f"{scratch}/_staging") == []
    with pytest.raises(FileNotFoundError):
        suite.latest_curated_dir(spark, scratch)
    suite.curate(spark, small_dir, scratch)
    assert suite.latest_curated(spark, scratch, "product").count() == read_input(spark, small_dir, "product").count()


def test_adapt_rdd_and_pandas(spark, odd_dir):
    product = read_input(spark, odd_dir, "product")
    want = rows_of(product)
    from_rdd = suite.adapt_product(spark, odd_dir)
    assert same_rows(rows_of(from_rdd), want)[0]
    pdf = pq.read_table(f"{odd_dir}/product.parquet").to_pandas()
    from_pandas = adapt_input(spark, pdf, PRODUCT)
    assert same_rows(rows_of(from_pandas), want)[0]
    assert same_rows(rows_of(adapt_input(spark, product, PRODUCT)), want)[0]


def test_adapt_rejects_missing_columns(spark):
    import pandas as pd

    with pytest.raises(SchemaMismatch):
        adapt_input(spark, pd.DataFrame({"asin": ["a"]}), REVIEW)


def test_report_written_once(spark, scratch):
    report = spark.createDataFrame([(1, None)], "a BIGINT, b DOUBLE")
    back = report_io.save_report(report, scratch, "task_x")
    assert back.collect()[0]["b"] is None
    text = open([os.path.join(scratch, "task_x", f) for f in os.listdir(os.path.join(scratch, "task_x"))
                 if f.endswith(".json")][0]).read()
    assert '"b":null' in text
    with pytest.raises(FileExistsError):
        report_io.save_report(report, scratch, "task_x")
    assert storage.list_dirs(spark, os.path.join(scratch, "_staging")) == []


def test_report_suite_resumes(spark, small_dir, scratch):
    from shopframe.plans import reports

    # a stopped earlier run finished the first two reports
    reports.rating_report(spark, small_dir, output_root=scratch)
    reports.category_rank_report(spark, small_dir, output_root=scratch)
    before = os.path.getmtime(os.path.join(scratch, "task_1", "_SUCCESS"))
    out = {r["task"]: r for r in suite.run_reports(spark, small_dir, scratch).collect()}
    assert os.path.getmtime(os.path.join(scratch, "task_1", "_SUCCESS")) == before
    assert [out[t]["field_count"] for t in sorted(TASKS.values())] == [7, 7, 7, 8, 5, 3, 1, 5]
    assert {r["report"] for r in out.values()} == set(TASKS)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_formats_round_trip(spark, odd_dir, scratch, fmt):
    from shopframe.sources.tables import write_csv, write_json

    for name in ("product", "review"):
        df = read_input(spark, odd_dir, name)
        target = os.path.join(scratch, f"{name}.{fmt}")
        (write_json if fmt == "json" else write_csv)(df, target)
        back = read_input(spark, scratch, name, fmt=fmt)
        assert same_rows(rows_of(back), rows_of(df))[0], name


def test_csv_type_errors_fail(spark, scratch):
    # deliberately malformed rows, made up for the test
    path = os.path.join(scratch, "ml_features_train.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("row_id,features,overall\n1,\"[1.0,2.0]\",4.0\n2,\"[1.0,2.0]\",four\n")
    with pytest.raises(Exception):
        read_input(spark, scratch, "ml_features_train", fmt="csv").collect()
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("row_id,overall\n1,4.0\n")
    with pytest.raises(SchemaMismatch):
        read_input(spark, scratch, "ml_features_train", fmt="csv")


def test_tune_for_input(spark, small_dir):
    from shopframe.session import tune_for_input

    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        parts = tune_for_input(spark, small_dir)
        assert parts == spark.sparkContext.defaultParallelism
        assert tune_for_input(spark, small_dir, target_partition_bytes=1 << 10) > parts
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_adapt_pandas_on_spark(spark, odd_dir):
    review = read_input(spark, odd_dir, "review")
    product = read_input(spark, odd_dir, "product")
    for df, schema in ((review, REVIEW), (product, PRODUCT)):
        back = adapt_input(spark, df.pandas_api(), schema)
        assert same_rows(rows_of(back), rows_of(df))[0]


def test_adapt_pandas_missing_values(spark):
    import pandas as pd

    from shopframe.sources.schemas import ML_FEATURES

    # made-up rows: a missing id (pandas turns the column into floats) and NA
    pdf = pd.DataFrame({"row_id": [1.0, None], "features": [[1.0, 2.0], None],
                        "overall": [4.0, pd.NA]})
    rows = sorted(adapt_input(spark, pdf, ML_FEATURES).collect(), key=lambda r: r["row_id"] or 0)
    assert [tuple(r) for r in rows] == [(None, None, None), (1, [1.0, 2.0], 4.0)]


def test_command_line_runner(spark, small_dir, scratch):
    from shopframe.cli import main

    target = os.path.join(scratch, "shapes")
    assert main(["catalog.nested_shape_audit", small_dir, "--show", "0", "--save", target]) == 0
    assert spark.read.parquet(target).count() > 0
    assert main(["catalog.top_rated_products", small_dir, "--show", "0",
                 "--param", "min_ratings=1"]) == 0


def test_register_views(spark, small_dir):
    from shopframe.sources.tables import register_views

    names = register_views(spark, small_dir, prefix="t_")
    assert names == ["t_review", "t_product", "t_product_processed",
                     "t_ml_features_train", "t_ml_features_test"]
    n = spark.sql("SELECT count(*) FROM t_product").first()[0]
    assert n == read_input(spark, small_dir, "product").count()
