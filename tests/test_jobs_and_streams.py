"""End-to-end jobs (written files, refusal to overwrite, resume) and the
streaming jobs (restarts must not double count)."""

import glob
import os

import pytest

from quarry.operators import weather as wx
from quarry.plans import jobs
from quarry.sources.graph_text import read_ranked_adjacency
from quarry.sources.lines import read_text_files
from quarry.sources.weather import temperature_lines
from quarry.streaming import feeds


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _text(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(p, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


# Made-up feed lines for the test, including short and malformed lines.
SALES = ["a,b,c,d,e,f,g,France", "a,b,c,d,e,f,g,Peru", "a,b,c,d,e,f,g,France,x", "short,line"]
WEATHER = ["ST1,18800101,TMAX,100,,,E,", "ST1,18800101,TMIN,-20,,,E,", "ST2,18810101,TMAX,-3,,,E,", "ST2,18820101,TMAX,4", "bad"]


def test_sales_report_writes_tab_lines_and_refuses_existing_target(spark, tmp_path):
    _write(str(tmp_path / "in" / "2019" / "batch-1.csv"), SALES)
    target = str(tmp_path / "report")
    rows = jobs.sales_country_report(spark, str(tmp_path / "in"), target, fmt="text")
    assert sorted(map(tuple, rows.collect())) == [("France", 2), ("Peru", 1)]
    assert sorted(_text(target)) == ["France\t2", "Peru\t1"]
    with pytest.raises(Exception):
        jobs.sales_country_report(spark, str(tmp_path / "in"), target, fmt="text")


def test_station_reports(spark, tmp_path):
    _write(str(tmp_path / "in" / "by_year" / "1880.csv"), WEATHER)
    src = str(tmp_path / "in")
    means = str(tmp_path / "means")
    jobs.station_means_report(spark, src, means, fmt="text")
    jobs.station_means_report(spark, src, means, fmt="text")  # a rerun replaces the report
    assert sorted(_text(means)) == ["ST1,-20.0,100.0", "ST2,NaN,0.5"]
    series = str(tmp_path / "series")
    jobs.station_year_series_report(spark, src, series, fmt="text")
    files = [p for p in glob.glob(os.path.join(series, "bucket=*", "part-*")) if os.path.getsize(p) > 0]
    assert len({os.path.dirname(p) for p in files}) == len(files)
    assert sorted(_text(series)) == ["ST1,[(1880,-20.0,100.0)]", "ST2,[(1881,NaN,-3.0),(1882,NaN,4.0)]"]
    totals = str(tmp_path / "totals")
    jobs.station_tmax_totals(spark, src, totals, fmt="text")
    assert sorted(_text(totals)) == ["ST1,100,1", "ST2,1,2"]


def test_replace_refuses_a_folder_it_did_not_write(spark, tmp_path):
    _write(str(tmp_path / "in" / "x.csv"), WEATHER)
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not a report")
    with pytest.raises(FileExistsError):
        jobs.station_means_report(spark, str(tmp_path / "in"), str(foreign), fmt="text")
    assert (foreign / "keep.txt").exists()


ADJ = ["A~~~B,C", "B~~~C,X", "C~~~A,D", "D~~~", "E~~~A"]


def test_indexed_rank_job_writes_pieces_and_resumes(spark, tmp_path):
    _write(str(tmp_path / "adj" / "part-0"), ADJ)
    target = str(tmp_path / "out")
    top = jobs.indexed_rank_job(spark, str(tmp_path / "adj"), target, "standard", rounds=3, fmt="text")
    assert sorted(_text(f"{target}/index")) == ["A~~0", "B~~1", "C~~2", "D~~3", "E~~4", "X~~5"]
    assert sorted(_text(f"{target}/matrix")) == ["0:1,0.5#2,0.5", "1:2,0.5#5,0.5", "2:0,0.5#3,0.5", "3:", "4:0,1.0", "5:"]
    assert len(glob.glob(f"{target}/rank/round-*")) == 4
    resumed = jobs.indexed_rank_job(spark, str(tmp_path / "adj"), target, "standard", rounds=10, fmt="text")
    fresh = jobs.indexed_rank_job(spark, str(tmp_path / "adj"), str(tmp_path / "fresh"), "standard", rounds=10, fmt="text")
    a = {r["page"]: r["rank"] for r in resumed.collect()}
    b = {r["page"]: r["rank"] for r in fresh.collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    assert a["A"] == pytest.approx(0.226200, abs=1e-6)
    assert len(_text(f"{target}/top")) == 6 and top.count() == 6


def test_page_dump_jobs_write_layouts(spark, tmp_path):
    # Made-up dump pages for the test; one link holds a comma.
    pages = [
        'A:<html><div id="bodyContent"><a href="./B.html"/><a href="./C.html"/></div></html>',
        'B:<html><div id="bodyContent"><a href="./Paris,_Texas.html"/></div></html>',
        'C:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
        "D:<html/>",
    ]
    _write(str(tmp_path / "dump" / "pages-0.xml"), pages)
    out = str(tmp_path / "adj")
    result = jobs.page_dump_to_adjacency(spark, str(tmp_path / "dump"), out, fmt="text")
    assert result.counts["N"] == 3
    assert sorted(_text(f"{out}/graph")) == ["INITIAL~~~A~~~B,C", "INITIAL~~~C~~~A", "INITIAL~~~D~~~"]
    back = {r["page"]: (r["rank"], r["links"]) for r in read_ranked_adjacency(read_text_files(spark, f"{out}/graph"), "initial").collect()}
    assert back == {"A": (None, ["B", "C"]), "C": (None, ["A"]), "D": (None, [])}
    ranked = str(tmp_path / "ranked")
    top = jobs.page_dump_rank_top100(spark, str(tmp_path / "dump"), ranked, rounds=2, fmt="text")
    assert top.count() == 4
    round2 = read_ranked_adjacency(read_text_files(spark, f"{ranked}/rounds/round-0002"), "ranked").collect()
    ranks = {r["page"]: r["rank"] for r in top.collect()}
    assert {r["page"]: r["rank"] for r in round2} == {k: v for k, v in ranks.items() if k != "B"}
    lines = _text(f"{ranked}/top")
    assert len(lines) == 4 and " , " in lines[0]


def test_bzip2_dump_reads_like_plain_text(spark, tmp_path):
    import bz2

    from quarry.operators.links import link_graph
    from quarry.sources.graph_text import read_page_dump

    page = 'A:<html><div id="bodyContent"><a href="./B.html"/></div></html>'
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "pages-1.xml.bz2").write_bytes(bz2.compress((page + "\n").encode("utf-8")))
    _write(str(tmp_path / "dump" / "pages-2.xml"), ['C:<html><div id="bodyContent"/></html>'])
    got = {r["page"]: r["links"] for r in link_graph(read_page_dump(read_text_files(spark, str(tmp_path / "dump")))).collect()}
    assert got == {"A": ["B"], "C": []}


def test_sparse_product_job_lines_and_counts(spark, tmp_path):
    _write(str(tmp_path / "m" / "mat_a" / "a.csv"), ["0,0,1.0", "0, 1, 2.0", "1 ,1 ,3.0", "bad"])
    _write(str(tmp_path / "m" / "mat_b" / "b.csv"), ["0,0,4.0", "1,0,-2.0", "1,1,5.0"])
    result = jobs.sparse_product_job(spark, str(tmp_path / "m"), str(tmp_path / "c"), fmt="text")
    assert result.counts == {"a": 3, "b": 3, "product": 4}
    assert sorted(_text(str(tmp_path / "c"))) == ["0 ,0 ,0.0", "0 ,1 ,10.0", "1 ,0 ,-6.0", "1 ,1 ,15.0"]


def _run_stream(spark, start, landing, root, deliveries, schema):
    checkpoint, output = f"{root}/checkpoint", f"{root}/output"
    for k, lines in enumerate(deliveries):
        _write(os.path.join(landing, f"part-{k}.csv"), lines)
        query = start(spark, landing, checkpoint, output, fmt="text", available_now=True)
        query.awaitTermination()
        query.stop()
        # A restart with nothing new must not count anything twice.
        query = start(spark, landing, checkpoint, output, fmt="text", available_now=True)
        query.awaitTermination()
        query.stop()
    return feeds.latest_published(spark, output, schema)


def test_sales_stream_survives_restarts(spark, tmp_path):
    deliveries = [SALES[:2], SALES[2:], SALES[:1]]
    got = _run_stream(spark, feeds.sales_by_country_stream, str(tmp_path / "land"), str(tmp_path / "s"), deliveries, feeds.SALES_COUNT_SCHEMA)
    assert sorted(map(tuple, got.collect())) == [("France", 3), ("Peru", 1)]


def test_station_streams_equal_batch(spark, tmp_path):
    late = ["ST1,18800105,TMAX,50,,,E,", "ST2,18810101,TMIN,7"]
    deliveries = [WEATHER[:3], WEATHER[3:], late]
    means = _run_stream(spark, feeds.station_means_stream, str(tmp_path / "land1"), str(tmp_path / "m"), deliveries, feeds.STATION_MEANS_SCHEMA)
    batch_lines = spark.createDataFrame([(f"f{k}", k, line) for k, line in enumerate(WEATHER + late)], "file string, offset bigint, line string")
    batch = wx.station_means(temperature_lines(batch_lines))
    assert sorted(map(tuple, means.collect())) == sorted(map(tuple, batch.collect()))
    series = _run_stream(spark, feeds.station_year_series_stream, str(tmp_path / "land2"), str(tmp_path / "y"), deliveries, feeds.STATION_SERIES_SCHEMA)
    want = wx.station_year_series(wx.station_year_means(temperature_lines(batch_lines)))
    norm = lambda df: sorted((r["station"], [tuple(e) for e in r["series"]]) for r in df.collect())
    assert norm(series) == norm(want)


def test_page_dump_rank_job_resumes_after_a_stop(spark, tmp_path):
    # Made-up dump pages for the test.
    pages = [
        'A:<html><div id="bodyContent"><a href="./B.html"/><a href="./C.html"/></div></html>',
        'B:<html><div id="bodyContent"><a href="./C.html"/><a href="./X.html"/></div></html>',
        'C:<html><div id="bodyContent"><a href="./A.html"/><a href="./D.html"/></div></html>',
        "D:<html/>",
        'E:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    ]
    _write(str(tmp_path / "dump" / "pages-0.xml"), pages)
    src, target = str(tmp_path / "dump"), str(tmp_path / "ranked")
    jobs.page_dump_rank_top100(spark, src, target, rounds=2, fmt="text")
    resumed = {r["page"]: r["rank"] for r in jobs.page_dump_rank_top100(spark, src, target, rounds=4, fmt="text").collect()}
    fresh = {r["page"]: r["rank"] for r in jobs.page_dump_rank_top100(spark, src, str(tmp_path / "fresh"), rounds=4, fmt="text").collect()}
    assert resumed.keys() == fresh.keys() == set("ABCDE")
    assert all(resumed[k] == pytest.approx(fresh[k], rel=1e-12) for k in fresh)
    assert len(glob.glob(f"{target}/rounds/round-*")) == 4


def test_a_report_replaces_what_a_stopped_run_left(spark, tmp_path, monkeypatch):
    _write(str(tmp_path / "in" / "x.csv"), WEATHER)
    target = tmp_path / "report"

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr("quarry.sources.writers.delete_file", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.station_means_report(spark, str(tmp_path / "in"), str(target), fmt="text")
    monkeypatch.undo()
    (target / "_SUCCESS").unlink()  # as if the run had stopped while writing
    jobs.station_means_report(spark, str(tmp_path / "in"), str(target), fmt="text")
    assert sorted(_text(str(target))) == ["ST1,-20.0,100.0", "ST2,NaN,0.5"]
    assert not (tmp_path / "_report.writing").exists()


def test_layouts_always_have_ten_files(spark, tmp_path):
    _write(str(tmp_path / "in" / "x.csv"), WEATHER)
    for job, name in ((jobs.station_year_series_report, "series"), (jobs.station_year_layout_files, "layout")):
        job(spark, str(tmp_path / "in"), str(tmp_path / name), fmt="text")
        assert len(glob.glob(str(tmp_path / name / "bucket=*" / "part-*"))) == 10


def test_a_resumed_dump_job_writes_the_round_whose_text_is_missing(spark, tmp_path):
    dump = ['A:<html><div id="bodyContent"><a href="./B.html">b</a></div></html>', 'B:<html><div id="bodyContent"><a href="./A.html">a</a></div></html>']
    _write(str(tmp_path / "in" / "pages.xml"), dump)
    target = tmp_path / "out"
    jobs.page_dump_rank_top100(spark, str(tmp_path / "in"), str(target), rounds=2, fmt="text")
    (target / "rounds" / "round-0002" / "_SUCCESS").unlink()  # as if the run had stopped before this text was complete
    jobs.page_dump_rank_top100(spark, str(tmp_path / "in"), str(target), rounds=3, fmt="text")
    for k in (1, 2, 3):
        assert len(_text(str(target / "rounds" / f"round-{k:04d}"))) == 2
        assert (target / "rounds" / f"round-{k:04d}" / "_SUCCESS").exists()
