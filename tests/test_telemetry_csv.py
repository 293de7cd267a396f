"""CSV telemetry binds by heading. The rows are made up for the tests."""

import pytest

from millsense.sources.telemetry_csv import HEADINGS, read_telemetry_csv


def _write(folder, headings, *rows, name="export.csv"):
    path = folder / name
    path.write_text("\n".join([",".join(headings), *rows]) + "\n")
    return str(path)


def test_columns_bind_by_heading(spark, tmp_path):
    row = '0,0,0,0,0,1,12,41.5,1480,309.1,298.3,NA," M,""x""\ny",77'
    read = read_telemetry_csv(spark, _write(tmp_path, reversed(HEADINGS.values()), row, "," * 13)).collect()
    assert read[0][:8] == (77, ' M,"x"\ny', "NA", 298.3, 309.1, 1480.0, 41.5, 12.0) and read[0]["machine_failure"] == 1
    assert set(read[1]) == {None}


def test_missing_headings_are_named(spark, tmp_path):
    headings = [h for h in HEADINGS.values() if h not in ("Torque [Nm]", "UDI")]
    with pytest.raises(ValueError, match=r"UDI, Torque \[Nm\]"):
        read_telemetry_csv(spark, _write(tmp_path, headings, "," * 11))


def test_every_file_binds_by_its_own_header(spark, tmp_path):
    """The temperature columns swap places, and one file has a column more."""
    folder = tmp_path / "two parts"
    folder.mkdir()
    headings = list(HEADINGS.values())
    swapped = [*headings[:3], headings[4], headings[3], *headings[5:]]
    _write(folder, headings, "1,L1,L,300.5,310.5,1500,40,10,0,0,0,0,0,0", "2,L2,L,301.5,311.5,1500,40,10,0,0,0,0,0,0", name="a 100%.csv")
    _write(folder, ["Note", *swapped], '"see, below",3,L3,L,312.5,302.5,1500,40,10,0,0,0,0,0,0', name="b.csv")
    (folder / "empty.csv").touch()
    rows = read_telemetry_csv(spark, str(folder)).collect()
    assert {(r["udi"], r["air_temp_k"], r["process_temp_k"]) for r in rows} == {(1, 300.5, 310.5), (2, 301.5, 311.5), (3, 302.5, 312.5)}
    _write(folder, [h for h in headings if h != "TWF"], name="c.csv")
    with pytest.raises(ValueError, match="TWF"):
        read_telemetry_csv(spark, str(folder))
