"""Archive lines: zip round trip and lenient parsing of made-up drop contents."""

import os
import tempfile
import zipfile

from rateline.sources import archives, zips

# Made-up drop contents for the tests: ratings with dirty lines, movies with a BOM.
RATINGS_TEXT = "1::2::4.5::946771200\r\n 3::4::.5::946771200 \n\n5\t6\t4\t946771200\n7::8::NA::946771200\n1::2::4.5::946771200\n"
MOVIES_TEXT = "﻿1::Alpha (1995)::A|B\n2::Two::Colons:: (2000)::A\nm3::Bad (1990)::A\n4::   ::A\n5::Short (2001)\n"
README_TEXT = "Summary\nThis drop holds 6 rating records and 5 movie records.\n"


def _write_zip(folder, name):
    path = os.path.join(folder, name)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("data/ratings.dat", RATINGS_TEXT.encode())
        zf.writestr("data/movies.dat", MOVIES_TEXT.encode())
        zf.writestr("data/README.txt", README_TEXT.encode())
    return path


def test_zip_round_trip_and_parsing(spark):
    folder = tempfile.mkdtemp(prefix="rateline-zips-")
    _write_zip(folder, "drop-000-0.zip")
    _write_zip(folder, "drop-001-0.zip")
    lines = zips.read_zip_archives(spark, folder)
    got = sorted((r.archive, r.member, r.line_no, r.line) for r in lines.collect())
    assert len(got) == 2 * (6 + 5 + 2)
    assert ("drop-000-0.zip", "data/ratings.dat", 1, "1::2::4.5::946771200\r") in got
    assert ("drop-000-0.zip", "data/movies.dat", 1, "﻿1::Alpha (1995)::A|B") in got

    parsed = sorted(tuple(r) for r in archives.parse_rating_lines(lines).collect() if r.archive == "drop-000-0.zip")
    assert parsed == [("drop-000-0.zip", 1, 1, 2, 4.5, 946771200), ("drop-000-0.zip", 2, 3, 4, 0.5, 946771200),
                      ("drop-000-0.zip", 5, 7, 8, None, 946771200), ("drop-000-0.zip", 6, 1, 2, 4.5, 946771200)]

    movies = {r.line_no: r for r in archives.parse_movie_lines(lines).collect() if r.archive == "drop-000-0.zip"}
    assert movies[1].movieId == 1 and movies[1].title == "Alpha (1995)"
    assert movies[2].title == "Two" and movies[2].genres == "Colons:: (2000)::A"
    assert movies[3].movieId is None and movies[5].genres == ""

    quarantine = {(r.archive, r.member, r.line_no): r.reason for r in archives.archive_quarantine(lines).collect()}
    first = {k[1:]: v for k, v in quarantine.items() if k[0] == "drop-000-0.zip"}
    assert first == {("data/ratings.dat", 3): "empty", ("data/ratings.dat", 4): "field_count",
                     ("data/ratings.dat", 5): "bad_number", ("data/movies.dat", 3): "bad_number",
                     ("data/movies.dat", 4): "no_title", ("data/movies.dat", 5): "field_count"}

    loaded = {(r.userId, r.movieId): r for r in archives.load_archive_ratings(lines).collect()}
    assert loaded[(1, 2)].n_lines == 4 and (loaded[(1, 2)].archive, loaded[(1, 2)].line_no) == ("drop-000-0.zip", 1)

    manifest = {(r.archive, r.member): r for r in archives.archive_manifest(
        lines, archives.archive_quarantine(lines)).collect()}
    m = manifest[("drop-000-0.zip", "data/ratings.dat")]
    assert (m.n_lines, m.n_quarantined, m.n_valid, m.declared, m.matches) == (6, 3, 3, 6, True)
    assert manifest[("drop-000-0.zip", "data/README.txt")].n_valid is None


def test_movie_upsert_latest_drop_wins(spark):
    lines = spark.createDataFrame(
        [("a.zip", "data/movies.dat", 1, "1::Old (1990)::A"), ("b.zip", "data/movies.dat", 1, "1::New (1990)::B"),
         ("b.zip", "data/movies.dat", 2, "9::Added (2001)::C")],
        "archive string, member string, line_no long, line string")
    movies = spark.createDataFrame([(1, "Stored (1990)", "A"), (2, "Kept (1991)", "D")],
                                   "movieId long, title string, genres string")
    out = {r.movieId: r for r in archives.upsert_movies(movies, archives.archive_movie_winners(lines)).collect()}
    assert out[1].title == "New (1990)" and out[1].source == "b.zip"
    assert out[2].source is None and out[9].title == "Added (2001)"


def test_equal_archive_names_and_bad_bytes_stay_visible(spark, tmp_path):
    for folder, text in (("a", b"1::2::3::4"), ("b/c", b"1::2::\xe9::4")):
        (tmp_path / folder).mkdir(parents=True)
        with zipfile.ZipFile(tmp_path / folder / "drop.zip", "w") as drop:
            drop.writestr("data/ratings.dat", text)
    got = {(r.archive, r.line) for r in zips.read_zip_archives(spark, str(tmp_path)).collect()}
    assert got == {("a/drop.zip", "1::2::3::4"), ("b/c/drop.zip", "1::2::\\xe9::4")}
