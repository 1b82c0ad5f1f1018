from paylens.__main__ import main
from paylens.jobs import JOBS


def test_every_job_takes_a_session_and_a_folder():
    import inspect

    assert len(JOBS) >= 60
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_command_line_writes_result(spark, sf0001, scratch):
    out = scratch / "cli_out"
    main(["top_physicians", sf0001, str(out)])
    assert spark.read.parquet(str(out)).count() == 50


def test_workspace_lasts_between_runs(spark, sf0001, scratch):
    from paylens.workspace import Workspace

    keep = ["--workspace", str(scratch / "kept"), "--database", "kept"]
    for _ in range(2):
        main(["dispute_model_experiment", sf0001, *keep])
    ws = Workspace.lasting(spark, str(scratch / "kept"), "kept")
    assert ws.table("experiment_runs").count() == 2
    main(["predict_disputes_batch", sf0001, str(scratch / "predicted"), *keep, "--model", ws.path("dispute_model")])
    assert spark.read.parquet(str(scratch / "predicted")).count() == ws.table("dispute_predictions").count() > 0
