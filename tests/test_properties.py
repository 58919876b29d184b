"""Round trips and laws that hold for any input."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.operators import genres, stats, tags, validation
from reelstats.plans import reports
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines, parse_tag_lines
from reelstats.sources.read import read_table

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
SCORE = st.one_of(
    st.sampled_from([0.5 * i for i in range(11)]),
    st.floats(allow_nan=True, allow_infinity=True),
)
PAD = st.text(alphabet=" \t\r\x00\x1f", max_size=3)


def render(score: float) -> str:
    if math.isnan(score):
        return "NaN"
    if math.isinf(score):
        return "Infinity" if score > 0 else "-Infinity"
    return repr(score)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(INT32, INT32, SCORE, INT32, PAD, PAD, st.integers(0, 3)), min_size=1, max_size=40),
)
def test_rating_lines_round_trip(spark, rows):
    lines = [
        f"{a}{uid}{b},{mid},{b}{render(score)}{a},{ts}{b}" + "," * commas
        for uid, mid, score, ts, a, b, commas in rows
    ]
    parsed = parse_rating_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = sorted(((r.uid, r.mid, render(r.score), r.timestamp) for r in parsed.rows.collect()))
    want = sorted(((uid, mid, render(score), ts) for uid, mid, score, ts, *_ in rows))
    assert got == want
    assert parsed.rejects.count() == 0


TEXT = st.text(alphabet=st.characters(blacklist_characters="^", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(INT32, st.lists(TEXT, min_size=9, max_size=9)), min_size=1, max_size=20))
def test_movie_lines_round_trip(spark, rows):
    strip = "".join(chr(c) for c in range(0x21))
    lines = ["^".join([str(mid)] + fields) + "^x" for mid, fields in rows]
    parsed = parse_movie_lines(spark.createDataFrame([(v,) for v in lines], "value string")).rows
    got = sorted((r.mid,) + tuple(r)[1:] for r in parsed.collect())
    want = sorted((mid,) + tuple(f.strip(strip) for f in fields) for mid, fields in rows)
    assert got == want


def test_laws_on_given_tables(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    movies = read_table(spark, sf001, "movies")
    tag_rows = read_table(spark, sf001, "tags")
    n = ratings.count()
    per_movie = stats.rate_more_movies(ratings)
    assert per_movie.agg(F.sum("cnt")).first()[0] == n
    monthly = stats.rate_more_recently_movies(ratings).groupBy("mid").agg(F.sum("count").alias("m"))
    assert monthly.join(per_movie, "mid").filter("m != cnt").count() == 0
    assert monthly.count() == per_movie.count()
    assert tags.movies_with_tags(movies, tag_rows).count() == movies.count()
    assert stats.ratings_per_user(ratings).agg(F.sum("cnt")).first()[0] == n
    rs = stats.movie_rating_stats(ratings)
    assert rs.filter("raters > cnt").count() == 0
    orphans = validation.orphans(ratings, movies).count()
    known = ratings.join(movies.select("mid").distinct(), "mid", "left_semi").count()
    assert orphans + known == n
    for row in genres.genre_top_movies_nested(movies, ratings).collect():
        scores = [e.score for e in row.recs]
        assert 1 <= len(scores) <= 10
        finite = [s for s in scores if s is not None and not math.isnan(s)]
        assert finite == sorted(finite, reverse=True)


def test_load_law(spark, sf001):
    from reelstats.plans import runs

    summary = {r.table: (r.loaded, r.rejected) for r in runs.load_job(spark, sf001).collect()}
    for table, lines in (("movies", "movie_lines"), ("ratings", "rating_lines"), ("tags", "tag_lines")):
        assert sum(summary[table]) == read_table(spark, sf001, lines).count()
    ingested = reports.ingest_ratings(spark, sf001).count()
    assert summary["ratings"][0] == ingested


TAG_TEXT = st.text(
    alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), max_size=15
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(INT32, INT32, TAG_TEXT, INT32), min_size=1, max_size=30))
def test_tag_lines_round_trip(spark, rows):
    strip = "".join(chr(c) for c in range(0x21))
    lines = [f"{uid},{mid},{tag},{ts}" for uid, mid, tag, ts in rows]
    parsed = parse_tag_lines(spark.createDataFrame([(v,) for v in lines], "value string")).rows
    got = sorted(tuple(r) for r in parsed.collect())
    want = sorted((uid, mid, tag.strip(strip), ts) for uid, mid, tag, ts in rows)
    assert got == want
