"""Golden cases: text files through each batch job to its text output, in order."""

import glob
import os
import subprocess
import sys

import pytest

from linework.sources import layouts
from linework.plans import jobs
from linework.sources.text import read_lines


def write_input(folder, lines, name="part-0.txt"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return folder


def output_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def run(spark, scratch, runner, lines, *extra_dirs, **kw):
    src = write_input(os.path.join(scratch, "in"), lines)
    outs = [os.path.join(scratch, d) for d in (*extra_dirs, "out")]
    result = runner(read_lines(spark, src), *outs, **kw)
    return output_lines(outs[-1]), result


def test_word_count(spark, scratch):
    got, _ = run(spark, scratch, jobs.run_word_count_job, ["the cat  the", "The\tcat,", "", "a b"])
    assert got == ["The\t1", "a b\t1", "cat\t1", "cat,\t1", "the\t2"]


def test_char_count(spark, scratch):
    got, _ = run(spark, scratch, jobs.run_char_count_job, ["ab a", "", "é"])
    assert got == ["\t1", " \t1", "a\t2", "b\t1", "é\t1"]


def test_branch_int_mean(spark, scratch):
    lines = ["1,10", "1,15", "01,22,extra", "2,-3", "2,-4", "10,7"]
    got, _ = run(spark, scratch, jobs.run_branch_int_mean_job, lines)
    assert got == ["1\t15", "2\t-3", "10\t7"]


def test_branch_int_mean_sorted_stages(spark, scratch):
    lines = ["10,7", "1,10", "1,15", "01,22,extra", "2,-3", "2,-4"]
    got, result = run(spark, scratch, jobs.run_branch_int_mean_sorted_job, lines, "stage")
    assert got == ["1\t15", "2\t-3", "10\t7"]
    assert sorted(output_lines(os.path.join(scratch, "stage"))) == sorted(got)
    assert [tuple(r) for r in result.collect()] == [(1, 15), (2, -3), (10, 7)]


@pytest.mark.parametrize("bad", ["1, 5", "1,5.0", "1", "", "branch,amount", "1,2147483648"])
def test_branch_int_mean_fails_on_bad_line(spark, scratch, bad):
    with pytest.raises(Exception):
        run(spark, scratch, jobs.run_branch_int_mean_job, [bad])


def test_branch_mean_ranking(spark, scratch):
    lines = ["b1,10", "b1,15.5", "b2, 3", "b2,4,", "01,7", "1,7", "b3,1,2", "b4,", ""]
    got, _ = run(spark, scratch, jobs.run_branch_mean_ranking_job, lines, "temp")
    assert got == ["b2\t3.5", "01\t7.0", "1\t7.0", "b1\t12.75"]
    with pytest.raises(Exception):
        run(spark, os.path.join(scratch, "again"), jobs.run_branch_mean_ranking_job, ["branch,amount"], "temp")


def test_non_a_marks(spark, scratch):
    lines = ["1,Ana,A", "2,Bo,B", "3,Cy, A", "4,Di,a", "5,Ed,A+,x", "2,Bo,B"]
    got, _ = run(spark, scratch, jobs.run_non_a_marks_job, lines)
    assert got == [" A\tCy", "A+\tEd", "B\tBo", "B\tBo", "a\tDi"]


@pytest.mark.parametrize("bad", ["6,Flo,", ""])
def test_non_a_marks_fails_on_short_line(spark, scratch, bad):
    with pytest.raises(Exception):
        run(spark, scratch, jobs.run_non_a_marks_job, [bad])


def test_names_by_grade_and_counters(spark, scratch):
    lines = ["1, Bo ,x,y, O", "2,Ana,x,y,O,extra", "3,Ana,x,y,O", "4,,x,y,O", "5,\tCy,x,y,B",
             "6,,x,y,C", "7,Di,x,y", "8,Ed,x,y,", "9,Flo", "10,Gus,x", ""]
    got, (_, counters) = run(spark, scratch, jobs.run_names_by_grade_job, lines)
    assert got == ["B\tCy", "C\t", "O\tAna, Ana, Bo"]
    assert counters == {"four_field_lines": 2, "invalid_lines": 3}


def test_keyed_matrix_sum_over_addend_files(spark, scratch):
    src = os.path.join(scratch, "in")
    write_input(src, ["0,0@1", "0,1@2", "1,1@4"], "addend-1.txt")
    write_input(src, ["0,0@5", "0,1@-2"], "addend-2.txt")
    write_input(src, ["0,0@1"], "addend-3.txt")
    jobs.run_keyed_matrix_sum_job(read_lines(spark, src), os.path.join(scratch, "out"))
    assert output_lines(os.path.join(scratch, "out")) == ["0,0\t7", "0,1\t0", "1,1\t4"]


@pytest.mark.parametrize("bad", ["0,0", "0,0@x"])
def test_keyed_matrix_sum_fails(spark, scratch, bad):
    with pytest.raises(Exception):
        run(spark, scratch, jobs.run_keyed_matrix_sum_job, [bad])


def test_coordinate_transpose(spark, scratch):
    got, _ = run(spark, scratch, jobs.run_coordinate_transpose_job, ["0@1@5", "0@1@5", "1@0@0", "0@10@7", "r@c@-1"])
    assert got == ["0@1\t0", "10@0\t7", "1@0\t5", "1@0\t5", "c@r\t-1"]
    with pytest.raises(Exception):
        run(spark, os.path.join(scratch, "again"), jobs.run_coordinate_transpose_job, ["0@1"])


def test_tagged_product_3x3(spark, scratch):
    lines = ["A,0,0,1", "A,0,1,2", "A,1,1,3", "A,2,0,1", "A,2,1,-1",
             "B,0,0,4", "B,0,1,5", "B,1,0,4", "B,1,2,6",
             "A,3,0,9", "A,0,3,9", "B,3,0,9", "B,0,3,9", "C,0,0,9", ""]
    got, _ = run(spark, scratch, jobs.run_tagged_product_3x3_job, lines)
    assert got == ["0,0,12", "0,1,5", "0,2,12", "1,0,12", "1,2,18", "2,1,5", "2,2,-6"]


@pytest.mark.parametrize("bad", ["A,0,0", "A,0,0,x"])
def test_tagged_product_fails(spark, scratch, bad):
    with pytest.raises(Exception):
        run(spark, scratch, jobs.run_tagged_product_3x3_job, [bad])


@pytest.mark.parametrize("distance,expected", [(2, ["a\t(e)", "b\t(a)", "c\t(a,b,b,c)"]), (1, []), (3, [])])
def test_inbound_links(spark, scratch, distance, expected):
    lines = ["a b,c", "  b\tc,c", "c c", "d", "e a, b", ""]
    got, _ = run(spark, scratch, jobs.run_inbound_links_job, lines, click_distance=distance)
    assert got == expected


def test_existing_output_folder_fails_before_work(spark, scratch):
    src = write_input(os.path.join(scratch, "in"), ["a b"])
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        jobs.run_word_count_job(read_lines(spark, src), out)
    assert os.listdir(out) == []


def test_command_line(scratch):
    src = write_input(os.path.join(scratch, "in"), ["x y x"])
    out = os.path.join(scratch, "out")
    env = dict(os.environ)
    cmd = [sys.executable, "-m", "linework"]
    ok = subprocess.run([*cmd, "word_count", src, out], env=env, capture_output=True, timeout=300)
    assert ok.returncode == 0, ok.stderr.decode()[-2000:]
    assert output_lines(out) == ["x\t2", "y\t1"]
    again = subprocess.run([*cmd, "word_count", src, out], env=env, capture_output=True, timeout=300)
    assert again.returncode != 0
    wrong = subprocess.run([*cmd, "branch_mean_ranking", src, out], env=env, capture_output=True, timeout=300)
    assert wrong.returncode == 2


@pytest.mark.parametrize(
    ("parse", "column", "line"),
    [
        (layouts.decimal_bills, "branch_id", "017,abc"),
        (layouts.int_bills, "branch_id", "17,abc"),
        (layouts.keyed_cells, "cell", "3,4@x"),
        (layouts.coordinate_cells, "i", "1@2@x"),
        (layouts.tagged_cells, "i", "A,1,2,x"),
    ],
)
def test_a_bad_value_fails_the_job_even_where_only_keys_are_used(lines_df, parse, column, line):
    with pytest.raises(Exception, match="x|abc"):
        parse(lines_df([line])).select(column).distinct().collect()
