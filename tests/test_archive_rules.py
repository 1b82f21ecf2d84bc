"""Number texts and the movie lines that count, on made-up lines."""

import pytest

from rateline.functions import columns as C
from rateline.sources import archives


@pytest.mark.parametrize("text, number", [("12", 12), ("12\r", None), ("12\n", None), ("+7", 7), ("1x", None)])
def test_digits_end_where_the_text_ends(spark, text, number):
    row = spark.createDataFrame([(text,)], "t string").select(C.parse_long("t"), C.parse_decimal("t")).first()
    assert tuple(row) == (number, number)


def test_a_line_without_genres_can_win_its_movie(spark):
    lines = [("a", 1, "7::Old (1990)::Drama"), ("b", 1, "7::Only Title (1999)"), ("b", 2, "7:: ::Drama"), ("b", 3, "0::Zero::War")]
    table = spark.createDataFrame([(a, archives.MOVIES_MEMBER, n, t) for a, n, t in lines],
                                  "archive string, member string, line_no long, line string")
    assert [tuple(r) for r in archives.archive_movie_winners(table).collect()] == [(7, "Only Title (1999)", "", "b")]
