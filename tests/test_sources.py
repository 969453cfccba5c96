"""Readers for raw seed, county, crime and page files (made-up files)."""

import datetime as dt

from geoprofile.plans import seeds
from geoprofile.sources import tables


def test_postal_csv_keeps_every_row_and_leading_zeros(spark, tmp_path):
    path = tmp_path / "XX_postal_codes.csv"
    path.write_text("Zip Code,Place Name,State,State Abbreviation,County,Latitude,Longitude\r\n"
                    "00501,Holtsville,New York,NY,Suffolk,40.8154,-73.0451\r\n"
                    "00544 ,Holtsville,New York,NY,Suffolk,40.8154,-73.0451\r\n")
    df = tables.scan_postal_codes_csv(spark, str(path))
    assert df.columns == [f.name for f in tables.POSTAL_SCHEMA.fields]
    assert sorted(r.zip_code for r in df.collect()) == ["00501", "00544"]
    assert sorted(r.zip_code for r in seeds.zip_frontier(df).collect()) == ["00501", "00544"]


def test_county_text_lists(spark, tmp_path):
    (tmp_path / "AZ_counties.txt").write_text("Pinal\r\nMaricopa \r\nSanta Cruz\r\n\r\n")
    (tmp_path / "OH_counties.txt").write_text("Adams\n")
    lines = tables.scan_county_list_text(spark, str(tmp_path / "*_counties.txt"))
    got = {(r.state, r.county, r.stem, r.first_line)
           for r in seeds.county_seed_load(lines).collect()}
    assert got == {("AZ", "Pinal", "Pinal_County-AZ", 1), ("AZ", "Maricopa", "Maricopa_County-AZ", 2),
                   ("AZ", "Santa Cruz", "Santa Cruz_County-AZ", 3), ("OH", "Adams", "Adams_County-OH", 1)}


def test_crime_csvs_take_state_from_file_name(spark, tmp_path):
    (tmp_path / "AZ_crime.csv").write_text("zip_code,crime_index\n85001,150.8 \n85002,n/a\n")
    (tmp_path / "PA_crime.csv").write_text("zip_code,crime_index\n15001,99.1\n")
    rows = tables.scan_crime_csv(spark, str(tmp_path / "*_crime.csv"))
    postal = spark.createDataFrame([("85001",)], "zip_code string")
    got = {(r.state, r.zip_code): (r.crime_index, r.in_seeds)
           for r in seeds.crime_index_load(rows, postal).collect()}
    assert got == {("AZ", "85001"): (150.8, True), ("AZ", "85002"): (None, False),
                   ("PA", "15001"): (99.1, False)}


def test_page_archive_formats(spark, tmp_path):
    t = dt.datetime(2016, 4, 1)
    df = spark.createDataFrame([(1, "http://places.example/zips/1.html", t, t, 200, "<p>x</p>")],
                               tables.ARCHIVE_SCHEMA)
    df.write.json(str(tmp_path / "json"))
    back = tables.scan_page_archive(spark, str(tmp_path / "json"), "json")
    assert back.first().html == "<p>x</p>"
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "85001.html").write_text("<html>page</html>")
    files = tables.scan_page_archive(spark, str(tmp_path / "files"), "files").first()
    assert files.url.endswith("85001.html") and files.html == "<html>page</html>"
