"""The command line lists every job of the plan modules."""

from flowcast.__main__ import jobs, main


def test_jobs_cover_the_plan_modules(capsys):
    names = jobs()
    for expected in ("map_style_table", "forecast_warnings", "qinit_fallback", "inflow_from_runoff", "resample_flow"):
        assert expected in names
    main(["list"])
    assert "map_style_table" in capsys.readouterr().out.split()
