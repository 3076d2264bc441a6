import pytest

from footfall.plans.reports import catalog_landmarks
from footfall.schemas import HOLIDAYS
from footfall.sources.delimited import MissingColumns, read_csv
from footfall.sources.raw import read_table

# Made up to hold everything that delimited text could lose.
DIFFICULT = [None, "", " ", "\\N", "\\", '"', '""', 'a"b,c', "a\nb", "a\r\nb", "\r", "\t x ", "#", '\\"', "é日本🙂", "NULL", "\x00", "﻿"]


def table_rows(spark, data_dir, name):
    return catalog_landmarks(spark, data_dir) if name == "landmark_meta" else read_table(spark, data_dir, name)


def test_headers_are_checked(spark, tmp_path):
    (tmp_path / "a.csv").write_text("holiday_name,day\nx,2024-01-01\n")
    with pytest.raises(MissingColumns, match="holiday_date"):
        read_csv(spark, str(tmp_path / "a.csv"), HOLIDAYS)
    (tmp_path / "b.csv").write_text("holiday_name,holiday_date\nx,2024-01-01,more\n")
    with pytest.raises(Exception, match="Malformed"):
        read_csv(spark, str(tmp_path / "b.csv"), HOLIDAYS).collect()
    folder = tmp_path / "two"
    folder.mkdir()
    (folder / "1.csv").write_text("holiday_name,holiday_date\nx,2024-01-01\n")
    (folder / "2.csv").write_text("holiday_date,holiday_name\n2024-01-02,y\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(folder), HOLIDAYS).collect()
