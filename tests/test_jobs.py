from ledgerbook.jobs import JOBS
from ledgerbook.plans.statements import available


def test_catalogue_covers_every_statement():
    assert set(available()) <= set(JOBS)


def test_every_job_takes_spark_and_folder():
    import inspect

    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "tables_dir"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name
