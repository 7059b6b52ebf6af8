"""The five jobs from text files to text files over the sample export."""

import os
from sample import LINES


def _write_sample(folder, terminator="\n"):
    os.makedirs(os.path.join(folder, "SURVEY"), exist_ok=True)
    with open(os.path.join(folder, "SURVEY", "line0001.e00"), "w", newline="") as f:
        f.write("".join(line + terminator for line in LINES))


def test_command_line(spark, tmp_folder, capsys):
    from coordmill.cli import main

    source = os.path.join(tmp_folder, "input")
    _write_sample(source)
    assert main(["etl", "--folder", source, "--transform", os.path.join(tmp_folder, "t"),
                 "--delivery", os.path.join(tmp_folder, "d")]) == 0
    assert main(["signal", "--folder", source, "--out", os.path.join(tmp_folder, "s")]) == 0
    assert main(["offsets", "--folder", source, "--out", os.path.join(tmp_folder, "o")]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert out == ['{"job": "etl", "rows": 17}', '{"job": "signal", "rows": 14}',
                   '{"job": "offsets", "rows": 20}']
