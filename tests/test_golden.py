"""Hand-written rows with known results: parsing quirks, month boundaries, tag summaries
and the genre leaderboard."""

import pytest
from pyspark.sql import functions as F

from reelstats.operators import genres, stats, tags
from reelstats.schemas import REFERENCE_GENRE_LABELS
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines, parse_tag_lines

# Sample catalogue, rating and tag lines, made up for this test.
MOVIE_LINES = [
    "1^ Alpha (2003) ^ ^88 minutes^March 3, 2004^2003^English|Français ^Action|Crime ^A|B|A ^D1",
    "2^Beta^^90 minutes^^1996^English^Musical|Drama^A^D2",
    "3^Gamma^^90 minutes^^1997^English^Sci-Fi|Drama^A^D3",
    "4^Delta^^90 minutes^^1998^English^Science Fiction|TV Movie^A^D4",
    "5^Epsilon^^90 minutes^^1999^English^drama|Drama^A^D5^ignored",
    "6^Unrated^^90 minutes^^2000^English^Drama^A^D6",
    "7^No genre^^90 minutes^^2001^English^^A^D7",
]
RATING_LINES = [
    "1,1,4.0,1262303999",
    "2,1,5.0,1262304000",
    "1,2,3.0,1260500000",
    "1,2,4.0,1260500000",
    "1,3,3.5,1260500000",
    "2,4,2.0,1137500000",
    "3,5,5.0,1137500000",
    "3,7,1.0,0",
    "3,99,4.5,2147483647",
]
TAG_LINES = [
    "15,1,heist,1137500000",
    "16,1, heist ,1137500001",
    "16,1,Heist,1137500002",
    "15,2,it's \"fine\",1137500000",
    "15,3,,1137500000",
    "17,3,space,1137500000",
    "15,99,orphan,1137500000",
]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.fixture(scope="module")
def movies(spark):
    return parse_movie_lines(lines(spark, MOVIE_LINES)).rows


@pytest.fixture(scope="module")
def ratings(spark):
    return parse_rating_lines(lines(spark, RATING_LINES)).rows


@pytest.fixture(scope="module")
def tag_rows(spark):
    return parse_tag_lines(lines(spark, TAG_LINES)).rows


def test_movie_fields_are_trimmed_and_extra_fields_ignored(movies):
    rows = {r.mid: r for r in movies.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1].name == "Alpha (2003)"
    assert rows[1].describe == ""
    assert rows[1].language == "English|Français"
    assert rows[5].directors == "D5"
    assert rows[7].genres == ""


def test_counts_and_averages(ratings):
    cnt = {r.mid: r.cnt for r in stats.rate_more_movies(ratings).collect()}
    avg = {r.mid: r.avg for r in stats.average_movies(ratings).collect()}
    assert cnt == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 7: 1, 99: 1}
    assert avg == {1: 4.5, 2: 3.5, 3: 3.5, 4: 2.0, 5: 5.0, 7: 1.0, 99: 4.5}


def test_months_in_utc_and_shanghai(ratings):
    utc = {(r.mid, r.yearmonth): r["count"] for r in stats.rate_more_recently_movies(ratings).collect()}
    assert utc == {
        (1, 200912): 1, (1, 201001): 1, (2, 200912): 2, (3, 200912): 1,
        (4, 200601): 1, (5, 200601): 1, (7, 197001): 1, (99, 203801): 1,
    }
    shanghai = stats.rate_more_recently_movies(ratings, "Asia/Shanghai")
    assert {r.yearmonth for r in shanghai.filter("mid = 1").collect()} == {201001}


def test_tag_summaries(movies, tag_rows):
    summary = {r.mid: r.tags for r in tags.movie_tag_summary(tag_rows).collect()}
    assert summary == {1: "Heist|heist", 2: "it's \"fine\"", 3: "|space", 99: "orphan"}
    joined = {r.mid: r.tags for r in tags.movies_with_tags(movies, tag_rows).collect()}
    assert joined == {1: "Heist|heist", 2: "it's \"fine\"", 3: "|space", 4: None, 5: None, 6: None, 7: None}


def test_leaderboard(movies, ratings):
    board = genres.genre_leaderboard(movies, ratings)
    got = {}
    for r in board.orderBy("genres", "rank").collect():
        got.setdefault(r.genres, []).append((r.rid, r.score))
    assert got == {
        "Action": [(1, 4.5)],
        "Crime": [(1, 4.5)],
        "Drama": [(5, 5.0), (2, 3.5), (3, 3.5)],
        "Music": [(2, 3.5)],
        "Science": [(4, 2.0)],
        "Tv": [(4, 2.0)],
    }
    top2 = genres.genre_leaderboard(movies, ratings, k=2).filter(F.col("genres") == "Drama")
    assert [r.rid for r in top2.orderBy("rank").collect()] == [5, 2]
    misspelt = genres.genre_leaderboard(movies, ratings, REFERENCE_GENRE_LABELS)
    assert misspelt.filter(F.col("genres").isin("Crime", "Ccrime")).count() == 0


def test_nested_leaderboard_schema(movies, ratings):
    nested = genres.genre_top_movies_nested(movies, ratings)
    assert nested.schema.simpleString() == "struct<genres:string,recs:array<struct<rid:bigint,score:double>>>"
    drama = nested.filter("genres = 'Drama'").first().recs
    assert [(e.rid, e.score) for e in drama] == [(5, 5.0), (2, 3.5), (3, 3.5)]


# Malformed lines, made up for this test.
@pytest.mark.parametrize(
    "parser,line,ok",
    [
        (parse_rating_lines, "", False),
        (parse_rating_lines, "userId,movieId,rating,timestamp", False),
        (parse_rating_lines, "1,2,3.0", False),
        (parse_rating_lines, "1,2,3.0,2147483648", False),
        (parse_rating_lines, "1, 2,3.0,5", True),
        (parse_rating_lines, "1,2,3.5e0,5,,,", True),
        (parse_rating_lines, "1,2,NaN,5", True),
        (parse_rating_lines, "1,2,four,5", False),
        (parse_rating_lines, "1;2;3.0;5", False),
        (parse_rating_lines, "１,2,3.0,5", False),
        (parse_rating_lines, "1,2,,5", False),
        (parse_movie_lines, "8^n^d^t^i^s^l^g^a^", False),
        (parse_movie_lines, "8^n^d^t^i^s^l^g^a^ ", True),
        (parse_movie_lines, " 8 ^n^d^t^i^s^l^g^a^b\r", True),
        (parse_tag_lines, '1,2,"a, b",5', False),
        (parse_tag_lines, "1,2,a,3,5", True),
        (parse_tag_lines, "1,2,\u00a0x\u00a0,3", True),
    ],
)
def test_malformed_lines(spark, parser, line, ok):
    parsed = parser(lines(spark, [line]))
    assert parsed.rows.count() == (1 if ok else 0)
    assert parsed.rejects.count() == (0 if ok else 1)


def test_comma_inside_tag_shifts_fields(spark):
    rows = parse_tag_lines(lines(spark, ["1,2,a,3,5", "1,2, x ,3", "1,2,\u00a0x\u00a0,3"])).rows
    got = sorted((r.tag, r.timestamp) for r in rows.collect())
    # Spaces are trimmed; no-break spaces (U+00A0) stay.
    assert got == [("a", 3), ("x", 3), ("\u00a0x\u00a0", 3)]


def test_strict_mode_fails_on_a_malformed_line(spark):
    parsed = parse_rating_lines(lines(spark, ["1,2,3.0,5", "bad"]), strict=True)
    with pytest.raises(Exception, match="malformed ratings line"):
        parsed.both.collect()


def test_last_field_holding_a_line_break_character_is_kept(spark):
    values = [f"8^n^d^t^i^s^l^g^a^{last}" for last in ("\r", "\u0085")]
    assert parse_movie_lines(lines(spark, values)).rows.count() == 2
