"""Check that file-based builds avoid one listing task per directory and parse the network only once."""

from __future__ import annotations

from kerbside.ingest.network import reference_table
from kerbside.plans.from_files import build_from_files
from kerbside.sources.files import read_upload_files
from tests import building as b
from tests.plans import get_physical_plan, writes


def test_upload_listing_batches_directories_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    n_dirs = 20 * max(sc.defaultParallelism, 2)
    for n in range(n_dirs):
        upload_dir = tmp_path / f"commuter_id={n}/upload_id={n}/uploaded_at=1"
        upload_dir.mkdir(parents=True)
        (upload_dir / "legs.csv").write_text("trip")
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        uploads_df = read_upload_files(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert b.rows_of(uploads_df, "upload_id") == [(n,) for n in range(n_dirs)]
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= n_dirs / 5


def test_published_models_do_not_reparse_network_json(spark, tmp_path):
    records = [
        *b.route("7A", "AB"),
        b.make_service_record("7A"),
        b.make_stop_record("A"),
        b.make_stop_record("B"),
    ]
    reference_table(spark, str(tmp_path)).overwrite(
        b.make_dataframe(spark, "raw_reference", records)
    )
    with writes() as written:
        report = build_from_files(spark, str(tmp_path))
    for name in ("dim_stops", "dim_routes", "fct_headways"):
        assert "from_json" not in get_physical_plan(
            written[f"{tmp_path}/{name}/commit=1"]
        )
    assert dict(b.rows_of(report, "table_name", "n_rows"))["dim_routes"] == 2
